"""Byte-level BPE over whole texts with a local rank file.

The library's regular expression runs out of stack on very long texts, so a
long text is first cut where the expression always ends a match: between a
character that is no white space and white space after it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import blocks

#: How the rank files' vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The characters that ``\s`` means there (Unicode's White_Space).
_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_BOUNDARY = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_LONG_SPACE = re.compile(f"[{_SPACE}]{{4096,}}")
PIECE_CHARS = 1 << 16


@lru_cache(maxsize=4)
def load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content (one base64 token and its rank a line)."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at safe boundaries into pieces of about ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := _BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str, size: int = PIECE_CHARS) -> list[int]:
    """Token ids of a text, as ``encode_ordinary`` gives them for any length."""
    if len(text) <= size:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    for piece in safe_pieces(text, size):
        start = 0
        for run in _LONG_SPACE.finditer(piece):
            # a run of white space before a word is one match without its last character
            end = run.end() - (run.end() < len(piece))
            ids += encoding.encode_ordinary(piece[start:run.start()])
            ids += encoding._encode_single_piece(piece[run.start():end])
            start = end
        ids += encoding.encode_ordinary(piece[start:])
    return ids


def tokenize(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
             with_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``id_col``, n_tokens, ids (array, if ``with_ids``), ids_sha256 (of
    the decimal ids joined by commas) and decoded_sha256 (of the decoded
    bytes).  A null text counts as empty and has no tokens; other columns of
    the input are not read, and rows that repeat stay separate rows.
    """
    with open(rank_file, "rb") as file:  # a vocabulary: fixed size, sent with the tasks
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in blocks(batches, limit=1 << 20):
            ids = [encode(encoding, text or "") for text in batch.column("text").to_pylist()]
            columns = [batch.column("id"), pa.array([len(x) for x in ids], pa.int64())]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
            columns.append(pa.array([hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in ids], pa.string()))
            columns.append(pa.array([hashlib.sha256(encoding.decode_bytes(x)).hexdigest() for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [id_col, "n_tokens", *["ids"] * with_ids, "ids_sha256", "decoded_sha256"]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens long, {'ids array<int>, ' * with_ids}ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
