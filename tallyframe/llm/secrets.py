"""Secret scanning: fixed credential patterns plus strings that zstandard cannot compress.

Fixed patterns find credential assignments, access-key ids and long hexadecimal strings.
Beyond them, every long token that follows a sensitive word is a candidate. Its novelty is
the number of bytes it adds to the compressed text before it, with a dictionary of common
identifiers loaded into the compressor, divided by its length. Names, words and repeated
code compress well; random key material does not.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallyframe.llm.text import bounded, documents_of, texts_of

KINDS = ("assign", "access", "hex", "novel")
SPANS = "array<struct<kind:string,start:long,end:long>>"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12

SENSITIVE = ("password", "passwd", "passphrase", "secret", "token", "apikey", "api_key", "api-key", "credential",
             "bearer", "authorization", "private_key", "private key", "access_key", "access key", "signature")
SENSITIVE_WORD = re.compile("|".join(map(re.escape, SENSITIVE)), re.I | re.A)
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
REACH = 48        # a candidate starts at most so many characters after the sensitive word
CONTEXT = 512     # characters before the candidate that the compressor has seen
MIN_NOVELTY = 0.7  # compressed bytes added for each character of the candidate
WORDY_NOVELTY = 0.9  # the same for candidates without a digit: joined words reach 0.88, random letters about 0.98
DIGIT = re.compile("[0-9]")

# Common identifiers and phrases of code, configuration and logs.
IDENTIFIERS = """
self this return function class import from const static public private protected void string int float double
boolean true false null none undefined new delete try catch finally throw raise except while for else elif switch
case default break continue async await yield lambda config configuration settings environment variable default_value
get_value set_value username user_name user_id account_id client_id client_secret access_token refresh_token
authorization bearer credentials certificate private_key public_key secret_key signature session_id session_token
request response headers content_type content_length application json http https localhost example com index
password passphrase encrypted decrypted encode decode base64 sha256 placeholder changeme your_api_key_here
connection database host port timeout retries message error warning info debug exception traceback
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 xxxxxxxxxxxxxxxx ---------------- ================
"""


class NoveltyMeter:
    """Marginal compressed size of a string, given what stands before it and an identifier dictionary."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=9, dict_data=primed)

    def added_bytes(self, before: str, candidate: str) -> int:
        size = lambda text: len(self._compressor.compress(text.encode()))
        return size(before + candidate) - size(before)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the fixed patterns, leftmost and non-overlapping within a kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return found


def novel_spans(text: str, meter: NoveltyMeter, taken: list[tuple[int, int, int]],
                min_novelty: float = MIN_NOVELTY) -> list[tuple[int, int, int]]:
    """Incompressible tokens shortly after a sensitive word that no other span touches.

    Each sensitive word answers for the text up to the next one, so a text is read once however
    many there are.
    """
    found = []
    taken = sorted(taken)
    starts = [start for start, _, _ in taken]
    furthest = list(accumulate((end for _, _, end in taken), max))
    after = [word.end() for word in SENSITIVE_WORD.finditer(text)]
    before_next = [word.start() for word in SENSITIVE_WORD.finditer(text)][1:] + [len(text)]
    for begin, stop in zip(after, before_next):
        for m in TOKEN.finditer(text, begin, stop):
            if m.start() > begin + REACH:
                break
            earlier = bisect_left(starts, m.end())
            if earlier and furthest[earlier - 1] > m.start():
                continue
            before = text[max(0, m.start() - CONTEXT): m.start()]
            least = min_novelty if DIGIT.search(m.group()) else max(min_novelty, WORDY_NOVELTY)
            if meter.added_bytes(before, m.group()) >= least * len(m.group()):
                found.append((m.start(), 3, m.end()))
    return found


def spans_of(text: str, meter: NoveltyMeter, min_novelty: float = MIN_NOVELTY) -> list[tuple[int, int, int]]:
    """All secrets of one text as (start, kind number, end), in text order."""
    lowered = text.lower()
    if not any(word in lowered for word in SENSITIVE):
        return sorted([(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
                      + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])
    found = base_spans(text)
    return sorted(found + novel_spans(text, meter, found, min_novelty))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 identifiers: str = IDENTIFIERS, min_novelty: float = MIN_NOVELTY) -> DataFrame:
    """Every secret of every text: doc_id and spans (kind, start, end in code points, end exclusive).

    One row for each input row. A null or empty text has no spans; repeated rows give repeated
    results; an empty table gives none; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter(identifiers)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in bounded(batches, "text"):
            spans = [[{"kind": KINDS[k], "start": start, "end": end} for start, k, end in spans_of(t, meter, min_novelty)]
                     for t in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(kind))],
                                             ["doc_id", "spans"])

    return documents_of(docs, id_col, text_col).mapInArrow(scan, f"doc_id long, spans {SPANS}")


def redact(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    """The text with every stretch covered by spans replaced by one mask."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = None,
                   mask: str = "[secret]", identifiers: str = IDENTIFIERS,
                   min_novelty: float = MIN_NOVELTY) -> DataFrame:
    """All rows and columns, with secrets masked in the text and `length_col` (if named) set anew.

    Texts without secrets stay as they are, null included.
    """
    schema = docs.schema

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter(identifiers)
        for batch in bounded(batches, text_col):
            at = batch.schema.get_field_index(text_col)
            texts = batch.column(at).to_pylist()
            masked = {}
            for i, text in enumerate(texts):
                if text and (spans := spans_of(text, meter, min_novelty)):
                    masked[i] = redact(text, spans, mask)
            if masked:
                batch = batch.set_column(at, batch.schema.field(at),
                                         pa.array([masked.get(i, t) for i, t in enumerate(texts)], batch.schema.field(at).type))
                if length_col:
                    n = batch.schema.get_field_index(length_col)
                    lengths = [len(masked[i]) if i in masked else v for i, v in enumerate(batch.column(n).to_pylist())]
                    batch = batch.set_column(n, batch.schema.field(n), pa.array(lengths, batch.schema.field(n).type))
            yield batch

    return docs.mapInArrow(clean, schema)
