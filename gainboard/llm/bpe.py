"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F

from gainboard.llm.storage import ship_package

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Texts above this many characters are encoded piece by piece.
PIECE_CHARS = 50_000
# No match of the pattern holds white space after another character, so a
# text may always be cut in front of white space that follows a word.
_SAFE_CUT = regex.compile(r"(?<=\S)(?=\s)")
_LONG_BLANK = regex.compile(r"\s{10000,}")


def default_rank_file() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@functools.lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token and rank per line), without special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def split_safely(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` into pieces of about ``size`` characters whose encodings join to that of the text."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _encode_piece(encoding: tiktoken.Encoding, piece: str) -> list[int]:
    """Encode one piece; very long blank runs are matched here, since the
    library's pattern engine gives up on them.

    A run before a word leaves its last character to the word's own match.
    """
    ids: list[int] = []
    start = 0
    for run in _LONG_BLANK.finditer(piece):
        end = run.end() if run.end() == len(piece) else run.end() - 1
        ids += encoding.encode_ordinary(piece[start:run.start()])
        ids += encoding._encode_single_piece(piece[run.start():end])
        start = end
    return ids + encoding.encode_ordinary(piece[start:])


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text of any length."""
    if len(text) <= PIECE_CHARS:
        return _encode_piece(encoding, text)
    return [i for piece in split_safely(text) for i in _encode_piece(encoding, piece)]


def encode(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids",
           rank_file: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each text in ``ids_col`` (array of int).

    A NULL or empty text gives an empty array; repeated rows stay repeated. An
    existing column named ``ids_col`` is replaced. The rank file is read on
    the executors, by default from the folder named by ``TOKENIZER_DIR``.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_file or default_rank_file())
        ids = [np.array(encode_text(encoding, text.as_py() or ""), np.int32) for text in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else [], pa.int32()))
    # Marked so that Spark runs it once, however many columns are made from the ids.
    return docs.withColumn(ids_col, to_ids.asNondeterministic()(F.col(text_col)))


def decode(tokens: DataFrame, ids_col: str = "token_ids", bytes_col: str = "decoded",
           rank_file: str | None = None) -> DataFrame:
    """``tokens`` with the raw bytes of each id array in ``bytes_col``; NULL ids give empty bytes."""
    ship_package(tokens.sparkSession)

    @F.arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_file or default_rank_file())
        return pa.array([encoding.decode_bytes(row.as_py() or []) for row in ids], pa.binary())
    return tokens.withColumn(bytes_col, to_bytes(F.col(ids_col)))
