"""Passages that repeat one phrase over and over, found with a grammar of each text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gainboard.llm.hashing import mix
from gainboard.llm.storage import ship_package

# A run holds its phrase this often at least, and this many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6
# Texts are taken together up to this many bytes; a longer one is taken alone.
CHUNK_BYTES = 1 << 20
# Pairs of places compared at once.
SLICE = 1 << 18

Level = tuple[np.ndarray, np.ndarray]


def _numbered(first: np.ndarray, second: np.ndarray, start: int) -> tuple[np.ndarray, int]:
    """A symbol from ``start`` on for every different pair of numbers, and the next free one."""
    pairs, symbols = np.unique(first << 32 | second, return_inverse=True)
    return symbols + start, start + len(pairs)


def _replace(symbols: np.ndarray, starts: np.ndarray, changed: np.ndarray, second: np.ndarray, free: int) -> tuple[Level, int]:
    """The next level, with a symbol at each of ``starts``: a new one where several are ``changed`` into one."""
    new = symbols[starts]
    new[changed], free = _numbered(new[changed], second[changed], free)
    return (new, np.append(starts, len(symbols))), free


def build_grammar(symbols: np.ndarray, fixed: int) -> list[Level]:
    """Compress a sequence of numbers level by level, in blocks and in pairs by turns.

    Block compression turns every run of one symbol into a single one. Pair
    compression deals all symbols into left and right ones and joins each left
    one with a right one after it. What becomes of a symbol depends on its
    neighbours alone, so equal stretches are compressed alike but for their
    ends. Symbols below ``fixed`` are never joined.

    A level is its symbols and where each one's part begins in the level below,
    with the end of that level. Equal symbols stand for equal stretches.
    """
    levels = [(symbols, np.arange(len(symbols) + 1))]
    free = int(symbols.max()) + 1
    for turn in range(64):
        size = len(symbols)
        starts = np.append(0, np.flatnonzero(symbols[1:] != symbols[:-1]) + 1)
        if len(starts) < size:
            lengths = np.diff(starts, append=size)
            level, free = _replace(symbols, starts, lengths > 1, lengths, free)
            levels.append(level)
            symbols = level[0]
        left = (mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1)).astype(bool)
        joined = np.append(left[:-1] & ~left[1:] & (symbols[:-1] >= fixed) & (symbols[1:] >= fixed), False)
        if joined.any():
            starts = np.flatnonzero(~np.append(False, joined[:-1]))
            level, free = _replace(symbols, starts, joined[starts], np.append(symbols[1:], 0)[starts], free)
            levels.append(level)
            symbols = level[0]
        if len(symbols) <= 4 * fixed:
            break
    return levels


@dataclass(frozen=True)
class Extensions:
    """Answers how far the stretches from two places on are equal, from a grammar's levels laid end to end."""
    symbols: np.ndarray
    alike: np.ndarray   # How many equal symbols follow from here on, this one included.
    up: np.ndarray      # The symbol above that begins here, or -1.
    down: np.ndarray    # The first symbol of this one's part below, or -1.

    @classmethod
    def of(cls, levels: list[Level], backwards: bool = False) -> Extensions:
        if backwards:
            levels = [(symbols[::-1], starts[-1] - starts[::-1]) for symbols, starts in levels]
        offsets = np.cumsum([0, *(len(symbols) for symbols, _ in levels)])
        alike, up, down = (np.full(offsets[-1], -1) for _ in range(3))
        for number, (symbols, starts) in enumerate(levels):
            here = np.arange(len(symbols))
            ends = np.append(np.flatnonzero(symbols[1:] != symbols[:-1]) + 1, len(symbols))
            alike[offsets[number] + here] = np.repeat(ends, np.diff(ends, prepend=0)) - here
            if number:
                below = offsets[number - 1] + starts[:-1]
                down[offsets[number] + here] = below
                up[below] = offsets[number] + here
        return cls(np.concatenate([symbols for symbols, _ in levels]), alike, up, down)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the longest equal stretches from places ``a`` and ``b`` on, pair by pair.

        A pair climbs while a symbol begins at both places, passes equal
        symbols, and descends from the first difference. Each level takes a few steps.
        """
        lengths = np.zeros(len(a), np.int64)
        pair, start, rising = np.arange(len(a)), a, np.ones(len(a), bool)
        while len(pair):
            above = self.up[a], self.up[b]
            climbs = rising & (above[0] >= 0) & (above[1] >= 0)
            equal = ~climbs & (self.symbols[a] == self.symbols[b])
            falls = ~climbs & ~equal
            rising = rising & ~falls
            done = falls & (self.down[a] < 0)
            lengths[pair[done]] = a[done] - start[pair[done]]
            step = np.minimum(self.alike[a], self.alike[b])
            a, b = (np.where(climbs, high, np.where(equal, at + step, self.down[at])) for at, high in zip((a, b), above))
            a, b, pair, rising = a[~done], b[~done], pair[~done], rising[~done]
        return lengths


def _candidates(symbols: np.ndarray, text: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places with the same word one period later, and the period, in slices.

    A run of period q is at least 4q long, so it holds a multiple of 3q with a
    full period after it. Looking at those alone makes about n log n places.
    """
    found, size = [], 0
    for period in range(1, longest // LEAST_REPEATS + 1):
        places = np.arange(0, len(symbols) - period, (LEAST_REPEATS - 1) * period)
        places = places[symbols[places] == symbols[places + period]]
        places = places[text[places] == text[places + period]]
        if len(places):
            found.append((places, np.full(len(places), period)))
            size += len(places)
        if size >= SLICE:
            yield tuple(np.concatenate(part) for part in zip(*found))
            found, size = [], 0
    if found:
        yield tuple(np.concatenate(part) for part in zip(*found))


def find_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs in lists of words: text number, first word, length and period, by text, start and period."""
    sizes = np.array([len(words) for words in texts])
    # Every text stands between marks of its own, which equal nothing else.
    marks = np.cumsum([0, *(sizes + 1)])
    numbers, fresh = {}, count(len(marks))
    symbols = np.arange(marks[-1] + 1)
    for words, mark in zip(texts, marks):
        symbols[mark + 1:mark + 1 + len(words)] = [numbers.setdefault(word, next(fresh)) for word in words]
    symbols[marks] = np.arange(len(marks))
    text = np.repeat(np.arange(len(marks)), np.append(sizes + 1, 1))

    levels = build_grammar(symbols, len(marks))
    onwards, backwards = Extensions.of(levels), Extensions.of(levels, backwards=True)
    runs = [np.zeros((3, 0), np.int64)]
    for places, period in _candidates(symbols, text, int(sizes.max(initial=0))):
        before = backwards.common(len(symbols) - places, len(symbols) - places - period)
        length = before + period + onwards.common(places, places + period)
        long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        runs.append(np.unique(np.stack([(places - before)[long], length[long], period[long]]), axis=1))
    start, length, period = np.unique(np.concatenate(runs, axis=1), axis=1)
    # One stretch may come with multiples of its period; the smallest comes first.
    first = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    return text[start], start - marks[text[start]] - 1, length, period


def _collapse(words: list[bytes], starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray) -> bytes:
    if not len(starts):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts + periods, 1)
    np.add.at(change, starts + lengths, -1)
    return b" ".join(compress(words, np.cumsum(change[:-1]) == 0))


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, list[list[bytes]]]]:
    chunk, first, size = [], 0, 0
    for number, text in enumerate(texts):
        if chunk and size + len(text) > CHUNK_BYTES:
            yield first, chunk
            chunk, first, size = [], number, 0
        # Splits at ASCII white space only.
        chunk.append(text.split())
        size += len(text)
    if chunk:
        yield first, chunk


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text with its runs, and with each run cut down to one copy of its phrase.

    A run is a longest stretch of words (between ASCII white space) in which
    words one period apart are equal, with at least four periods and six words;
    its period is the smallest one. Returns per input row ``doc_id``,
    ``n_words``, ``runs`` (structs of ``start``, ``length`` and ``period`` in
    words, by start and period) and ``collapsed``, the words that are left,
    joined by one space. A NULL or blank text has no runs and an empty result.
    Repeated rows come out each time; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    read = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.encode(text_col, "UTF-8"), F.lit(b"")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _chunks(batch.column("text").to_pylist()):
                text, *run = find_runs(texts)
                ends = np.searchsorted(text, np.arange(len(texts) + 1))
                runs = pa.StructArray.from_arrays([pa.array(part, pa.int64()) for part in run], ["start", "length", "period"])
                left = [_collapse(words, *(part[a:b] for part in run)) for words, a, b in zip(texts, ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)), pa.array([len(words) for words in texts], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(left, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])
    id_type = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(run, f"doc_id {id_type}, n_words long, "
                           "runs array<struct<start: long, length: long, period: long>>, collapsed string")
