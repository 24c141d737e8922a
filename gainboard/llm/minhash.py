"""Near-duplicate documents by MinHash with tensored banding."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gainboard.llm import hashing
from gainboard.llm.components import connected_components, pair_blocks, whole_groups
from gainboard.llm.storage import keep, sent_if_few, ship_package

# Two collections of HALVES half-keys, each of two MinHash values. Every pair of
# a left and a right half-key is the key of one table: 64 tables of four values
# from 32 values in all. At a similarity of 0.8 a pair shares no table with
# probability 2 * (1 - 0.8**2)**8 = 0.0006.
HALVES = 8
VALUES = 4 * HALVES
_FACTORS = hashing.random_words(VALUES, 2) | np.uint64(1)
_SHINGLE_FACTORS = hashing.random_words(64, 3) | np.uint64(1)
# Members of larger buckets are first compared with a few of them only.
SMALL_BUCKET = 8
# Members of a bucket that are compared with each other in one piece.
CELL = 4096
CELL_KEY = ["key", "cell_a", "cell_b"]
# Counters for how common shingles are.
COUNTERS = 1 << 20


def least_agreeing(similarity: float) -> int:
    """MinHash values in which a pair must agree to be verified: five standard deviations below the mean."""
    return int(VALUES * similarity - 5 * (VALUES * similarity * (1 - similarity)) ** 0.5)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of all runs of ``words`` lower-cased words, in text order.

    A text with fewer words gives the whole sequence as one.
    """
    tokens, rows = hashing.token_hashes(data, offsets, hashing.WORDS, fold_case=True)
    if not len(tokens):
        return tokens, rows
    hashes = tokens * _SHINGLE_FACTORS[0]
    full = np.ones(len(tokens), bool)
    for k in range(1, words):
        same = np.append(rows[k:] == rows[:-k], np.zeros(min(k, len(rows)), bool))
        hashes[same] += np.roll(tokens, -k)[same] * _SHINGLE_FACTORS[k]
        full &= same
    first = np.append(True, rows[1:] != rows[:-1])
    short = np.bincount(rows, minlength=len(offsets) - 1)[rows] < words
    taken = full | (first & short)
    return hashing.mix(hashes[taken]), rows[taken]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, sorted within each row, and where each row's begin and end."""
    hashes, rows = shingle_hashes(data, offsets, words)
    bounds = np.searchsorted(rows, np.arange(len(offsets)))
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    ends = np.cumsum([0, *map(len, sets)])
    return np.concatenate(sets) if sets else hashes, ends


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in hashing.text_chunks(batch.column("text")):
                members, ends = shingle_sets(data, offsets, words)
                counts = np.diff(ends)
                full = np.flatnonzero(counts)
                starts = ends[:-1][full]
                values = np.zeros((len(counts), VALUES), np.uint32)
                digest = np.zeros((len(counts), 2), np.uint64)
                if len(full):
                    for j, factor in enumerate(_FACTORS):
                        values[full, j] = np.minimum.reduceat(members * factor, starts) >> np.uint64(32)
                    digest[full, 0] = np.add.reduceat(members, starts)
                    digest[full, 1] = np.add.reduceat(hashing.mix(members), starts)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(counts)), pa.array(counts),
                    pa.array([row.tobytes() for row in digest], pa.binary()),
                    pa.array([row.tobytes() for row in values], pa.binary())],
                    ["doc_id", "n_shingles", "set_id", "values"])
    return run


def _table_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All table keys of each sketch: a left and a right half-key, and the table's number."""
    for batch in batches:
        if not len(batch):
            continue
        left, right = half_keys(np.frombuffer(b"".join(batch.column("values").to_pylist()), np.uint32))
        table = np.arange(HALVES * HALVES, dtype=np.uint64)
        keys = hashing.mix(left[:, :, None] * np.uint64(3) + right[:, None, :]).reshape(len(batch), -1)
        keys = hashing.mix(keys + table).view(np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array(keys.ravel()), batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(batch)), len(table))))],
            ["key", "doc_id"])


def half_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Left and right half-keys of sketches, each packed from two MinHash values."""
    packed = values.reshape(-1, VALUES).view(np.uint64)
    return packed[:, :HALVES], packed[:, HALVES:]


def _pairs_in_cells(promising: Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]):
    """Promising pairs (``a``, ``b``) of different components within the cells of sorted rows.

    ``promising`` gets the rows and returns a function that judges pairs of
    row numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, ends in whole_groups(batches, CELL_KEY):
            judge = promising(cells)
            ids, known, block, a, b = (cells.column(c).to_numpy() for c in (
                "doc_id", "component", "block", "cell_a", "cell_b"))
            rows = np.arange(len(cells))
            found = [np.zeros((0, 2), np.int64)]
            # Compare every row with the one after it in its group, then the second after it, and so on.
            for ahead in range(1, int((ends - rows).max())):
                rows = rows[rows + ahead < ends[rows]]
                i, j = rows, rows + ahead
                near = (known[i] != known[j]) & ((a[i] == b[i]) | (block[i] != block[j]))
                i, j = i[near], j[near]
                good = judge(i, j)
                found.append(np.stack([ids[i[good]], ids[j[good]]], axis=1))
            pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return run


def _by_sketch(similarity: float):
    """Judge pairs by their sizes and the MinHash values in which they agree."""
    def promising(cells: pa.Table):
        values = np.frombuffer(b"".join(cells.column("values").to_pylist()), np.uint32).reshape(-1, VALUES)
        sizes = cells.column("n_shingles").to_numpy()

        def judge(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            return ((np.minimum(sizes[i], sizes[j]) >= similarity * np.maximum(sizes[i], sizes[j]))
                    & ((values[i] == values[j]).sum(axis=1) >= least_agreeing(similarity)))
        return judge
    return promising


def _by_position(similarity: float):
    """Judge pairs by how much their sets can share, given the place of a common shingle in each.

    Both sets are in one order and share nothing before their first common
    shingle, so they share at most what follows it in either.
    """
    def promising(cells: pa.Table):
        sizes, place = cells.column("n_shingles").to_numpy(), cells.column("place").to_numpy()

        def judge(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            most = np.minimum(sizes[i] - place[i], sizes[j] - place[j])
            return most >= similarity / (1 + similarity) * (sizes[i] + sizes[j]) - 1e-6
        return judge
    return promising


def _compared(members: DataFrame, promising) -> DataFrame:
    """Promising pairs of different components (``component``) that share a ``key``."""
    cells = pair_blocks(members, "key", "doc_id", CELL)
    return cells.repartition(*CELL_KEY).sortWithinPartitions(*CELL_KEY).mapInArrow(
        _pairs_in_cells(promising), "a long, b long")


def _rare_first(members: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of every set: as many as make sure that similar sets have one in common.

    ``members`` has ``doc_id``, ``component`` and ``members``; returns ``key``
    (the shingle), ``doc_id``, ``component``, ``n_shingles`` and ``place``.
    Shingles are counted in a table of fixed size, so rarity is approximate,
    but the order is the same for all sets, which is all that it takes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            hashes = np.frombuffer(b"".join(batch.column("members").to_pylist()), np.uint64)
            total += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    counted = members.select("members").mapInArrow(count, "counter long, n long").groupBy("counter").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["counter"]] = counted["n"]
    counts = members.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = [], []
            for one in batch.column("members"):
                hashes = np.frombuffer(one.as_buffer(), np.uint64)
                order = np.lexsort((hashes, counts.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)]))
                length = len(hashes) - int(np.ceil(similarity * len(hashes) - 1e-6)) + 1
                keys.append(hashes[order[:length]].view(np.int64))
                places.append(np.arange(length))
            if keys:
                row = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
                sizes = pa.array([len(one.as_buffer()) // 8 for one in batch.column("members")])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(keys)), batch.column("doc_id").take(row), batch.column("component").take(row),
                    sizes.take(row), pa.array(np.concatenate(places))],
                    ["key", "doc_id", "component", "n_shingles", "place"])

    return members.select("doc_id", "component", "members").mapInArrow(
        rarest, "key long, doc_id long, component long, n_shingles long, place long")


def _shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The full shingle sets (``members``, as packed hashes) of the documents in ``ids``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in hashing.text_chunks(batch.column("text")):
                members, ends = shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(ends) - 1),
                    pa.array([members[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    ["doc_id", "members"])
    return docs.join(sent_if_few(ids), "doc_id", "left_semi").mapInArrow(sets, "doc_id long, members binary")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for one, other in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                good.append(shared >= similarity * (len(x) + len(y) - shared) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    return keep(both.mapInArrow(confirm, "a long, b long"), "minhash-links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    similarity: float = 0.8) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of their word shingles of ``similarity`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct
    shingles), ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is the document itself). A text with fewer words
    than ``words`` is one shingle; one without words, or NULL, links with
    nothing. Ids are whole numbers; a row without one is kept and links with
    nothing. Repeated rows all get the same answer. Other columns are ignored.

    Equal sets are one class from the start. Classes in a small bucket are all
    compared, those in a large one with a few centres. Where that leaves a
    large bucket in several components, an exact search by rare shingles
    finds the links between them. So large groups cost few pairs, and yet no
    link between their members is missed.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = keep(docs.mapInArrow(
        _sketches(words), "doc_id long, n_shingles long, set_id binary, values binary"), "minhash-sketches")
    linkable = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = keep(linkable.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                                                  F.first("values").alias("values")), "minhash-classes")

    tables = keep(classes.select("doc_id", "values").mapInArrow(_table_keys, "key long, doc_id long"),
                  "minhash-tables")
    shared = tables.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    buckets = keep(tables.join(shared, "key"), "minhash-buckets")
    small, large = buckets.filter(F.col("n") <= SMALL_BUCKET), buckets.filter(F.col("n") > SMALL_BUCKET)
    sketch = classes.select("doc_id", "n_shingles", "values")
    alone = small.select("key", "doc_id", F.col("doc_id").alias("component")).join(sketch, "doc_id")
    pairs = _compared(alone, _by_sketch(similarity))
    # A bucket's centres come first in a few fixed orders of all documents, so buckets mostly share them.
    orders = F.col("doc_id"), F.xxhash64("doc_id"), F.xxhash64("doc_id", F.lit(1))
    centres = large.groupBy("key").agg(F.array(*[F.min_by("doc_id", order) for order in orders]).alias("centres"))
    stars = large.join(centres, "key").select(F.explode("centres").alias("a"), F.col("doc_id").alias("b"))
    pairs = keep(pairs.union(stars.filter("a != b")).distinct(), "minhash-pairs")
    needed = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "doc_id")
    needed = keep(needed, "minhash-needed")
    sets = keep(_shingle_sets(docs, needed, words).dropDuplicates(["doc_id"]), "minhash-sets")
    links = _verified(pairs, sets, similarity)

    groups = connected_components(links)
    members = large.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = members.groupBy("key").agg(F.min("component").alias("one"), F.max("component").alias("other")).filter(
        "one < other").select("key")
    mixed = members.join(mixed, "key").select("doc_id", "component").distinct()
    rare = _rare_first(keep(mixed.join(sets, "doc_id"), "minhash-open"), similarity)
    pairs = keep(_compared(rare, _by_position(similarity)).distinct(), "minhash-pairs")
    links = links.union(_verified(pairs, sets, similarity))

    # Equal sets hang on the smallest id among them.
    equal = sketches.join(classes.select("set_id", F.col("doc_id").alias("first_id")), "set_id", "left")
    groups = connected_components(links).withColumnRenamed("node", "first_id")
    labelled = equal.join(groups, "first_id", "left")
    found = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("doc_id"))
    return labelled.select("doc_id", "n_shingles", found.alias("component_id")).withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
