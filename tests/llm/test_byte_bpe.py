import base64
import os

import numpy as np
import pytest
import tiktoken

from tallyframe.llm import byte_bpe
from tests.llm.conftest import ODD_TEXTS, phrases


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_those_of_the_rank_library_and_decode_back(ranks_path, odd_docs, no_docs):
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs, ranks_path), ranks_path).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded) == texts[row.doc_id].encode()
    at_once = byte_bpe.encode_texts(odd_docs, ranks_path, with_decoded=True)
    assert sorted(at_once.collect(), key=str) == sorted(rows, key=str)
    assert byte_bpe.encode_texts(no_docs, ranks_path).count() == 0


def test_word_store_starts_afresh_without_changing_ids(ranks_path, monkeypatch):
    texts = phrases(1, 60, 40) + [t or "" for t in ODD_TEXTS if "\0" not in (t or "")]
    codec = byte_bpe.Codec(byte_bpe.model_text(ranks_path))
    monkeypatch.setattr(byte_bpe, "KEPT_WORDS", 100)
    for text in texts:
        ids, _ = codec.encode([text])
        assert ids.tolist() == codec.tokenizer.encode(text, add_special_tokens=False).ids


def test_offsets_name_every_character_a_token_touches(ranks_path, spark):
    text = "naïve 🙂 ok"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = byte_bpe.encode_texts(docs, ranks_path, with_offsets=True).first()
    codec = byte_bpe.Codec(byte_bpe.model_text(ranks_path))
    data, ends = codec.pieces.decode(np.frombuffer(row.ids, "<u4"))
    owner = [i for i, c in enumerate(text) for _ in c.encode()]
    for a, b, start, end in zip([0, *ends], ends, row.char_starts, row.char_ends):
        assert (start, end) == (owner[a], owner[b - 1] + 1)
