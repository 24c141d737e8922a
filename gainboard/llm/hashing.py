"""Hashing the tokens of whole batches of texts with NumPy, without building strings."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed together up to this many bytes; a longer one is taken alone.
CHUNK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BLANKS = b" \t\n\v\f\r"


def byte_classes(*groups: bytes, rest: int = 1) -> np.ndarray:
    """A class per byte value: 0 for the first group (separators), then ``rest + 1``, ... for the others."""
    classes = np.full(256, rest, np.uint8)
    for number, group in enumerate(groups):
        classes[list(group)] = rest + number if number else 0
    return classes


# Words between white space, as one class.
WORDS = byte_classes(BLANKS)
# Runs of letters and digits (with all bytes above ASCII) and runs of other signs.
WORDS_AND_SIGNS = byte_classes(BLANKS, bytes(b for b in range(128) if not chr(b).isalnum() and b not in BLANKS))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed 64-bit values of a seed."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _STEP + mix(np.array([seed], np.uint64)))


@functools.lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = random_words(256, 1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: np.uint64) -> np.ndarray:
        powers = np.full(n + 1, base, np.uint64)
        powers[0] = 1
        return np.cumprod(powers, out=powers)
    return run(_STEP), run(_STEP_BACK)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of ``texts`` in chunks: first row, bytes, and row offsets into them. NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running sums of byte values by place, from which ``span_hashes`` takes its hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(fold_case)[data] * _powers(max(len(data), CHUNK_BYTES))[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes between starts and ends; equal bytes have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers(max(len(sums) - 1, CHUNK_BYTES))[1][starts])


def token_hashes(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray,
                 fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the row of every token in a chunk, in text order.

    A token is a longest run of bytes of one class other than 0 within a row.
    ``fold_case`` makes A-Z count as a-z.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    kinds = classes[data]
    begins = np.ones(size, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=begins[1:])
    begins[offsets[:-1][offsets[:-1] < size]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], size)
    real = kinds[starts] > 0
    starts, ends = starts[real], ends[real]
    hashes = span_hashes(prefix_sums(data, fold_case), starts, ends)
    return hashes, np.searchsorted(offsets, starts, "right") - 1
