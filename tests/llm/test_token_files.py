import os

import numpy as np
from tokenizers import Tokenizer

from tallyframe.llm import token_files


def test_files_hold_every_document_in_id_order(spark, odd_docs, no_docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    files = token_files.write_token_files(odd_docs, f"file://{scratch}/all", path, end_id=2, shards=4)
    assert files.id_type == "<u2" and len(files.shards) > 1
    rows = token_files.read_token_files(spark, files).collect()
    start = 0
    expected = []
    for doc_id, text in sorted((r.doc_id, r.text or "") for r in odd_docs.collect()):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, ids.tobytes()))
        start += len(ids)
    assert sorted((r.doc_id, r.start, bytes(r.ids)) for r in rows) == expected
    none = token_files.write_token_files(no_docs, f"{scratch}/none", path)
    assert none.shards == () and token_files.read_token_files(spark, none).count() == 0
