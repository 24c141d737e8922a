"""Connected components, and splitting large groups into blocks for pairwise work."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gainboard.llm.storage import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph: ``node`` and ``component``, the smallest node reachable.

    ``edges`` has the columns ``a`` and ``b`` of one ordered type; repeated
    edges and loops do no harm. Only nodes with an edge to another node are
    returned.

    Each round every node points its larger neighbours, then its smaller ones,
    at the smallest node it knows, until all edges point at the smallest node
    of their component. The number of rounds grows with the logarithm of the
    size of the longest chain. Neighbours are never gathered in one place: a
    node's smallest neighbour is a partial aggregate that its edges join.
    """
    edges = keep(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "components")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        # Every larger neighbour of a node now points at the least of the node and its neighbours.
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        # Every smaller neighbour, and the node itself, points at the smallest one.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = keep(small.select("e.*").filter("a != b").distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            # The smallest node of a component belongs to it as well.
            return edges.union(edges.select("b", "b").distinct()).toDF("node", "component")
        state = now


def pair_blocks(members: DataFrame, key: str, item: str, size: int) -> DataFrame:
    """Split the members of every ``key`` so that each pair of them meets in a cell of bounded size.

    Adds ``cell_a``, ``cell_b`` (with ``key``, the cell) and ``block``. A group
    of n members has about n/``size`` blocks, and every block meets every
    block once. Two members of one block meet in the cell where ``cell_a`` and
    ``cell_b`` are that block, others in the cell of their two blocks; compare
    a pair in a cell with two different numbers only if its blocks differ.
    """
    counts = members.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("blocks"))
    placed = members.join(counts, key).withColumn("block", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int"))
    met = placed.withColumn("_met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumns({"cell_a": F.least("block", "_met"), "cell_b": F.greatest("block", "_met")}).drop(
        "blocks", "_met")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Re-cut sorted batches so that no group of equal ``keys`` is split; with the end of each row's group."""
    waiting = None
    for batch in (*batches, None):
        table = waiting if batch is None else pa.Table.from_batches([batch])
        if batch is not None and waiting is not None:
            table = pa.concat_tables([waiting, table])
        if table is None or not len(table):
            continue
        columns = [table.column(k).to_numpy() for k in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        bounds = np.concatenate([[0], changes, [len(table)]])
        whole = len(bounds) - (1 if batch is None else 2)
        waiting = table.slice(bounds[whole])
        if whole:
            yield table.slice(0, bounds[whole]), np.repeat(bounds[1:whole + 1], np.diff(bounds[:whole + 1]))
