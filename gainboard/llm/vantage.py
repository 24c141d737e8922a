"""Nearest neighbours with one vantage-point tree per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from gainboard.llm.storage import keep
from gainboard.llm.vectors import scaled, unit, unpack, usable_vectors

SHARD = 8192
# Queries that search a tree together.
QUERIES = 4096
LEAF = 128


class VantageTree:
    """A vantage-point tree over unit vectors, searched for many queries at once.

    Every inner node splits its points at their median distance from one of
    them. By the triangle inequality, a query with its k-th best match at
    distance t can skip the side whose border is further away than t;
    ``factor`` below one shrinks t and skips more, one is exact.
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.points, self.ids = points[order], ids[order]
        self.root = self._build(np.arange(len(ids)))

    def _build(self, members: np.ndarray):
        if len(members) > LEAF:
            centre = self.points[members[len(members) // 2]]
            distance = np.sqrt(np.maximum(2 - 2 * self.points[members] @ centre, 0))
            border = np.median(distance)
            inside = distance <= border
            if not inside.all():
                return centre, border, self._build(members[inside]), self._build(members[~inside])
        return members

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances and row numbers of the ``k`` nearest points to each query but those with its own id.

        Missing matches have an infinite distance.
        """
        best = np.full((len(queries), k), np.inf)
        rows = np.zeros((len(queries), k), np.int64)

        def look(members: np.ndarray, asked: np.ndarray) -> None:
            for start in range(0, len(members), LEAF * 8):
                part = members[start:start + LEAF * 8]
                # Rounded, so that equal points tie whatever order the sums were taken in.
                distance = np.round(2 - 2 * queries[asked] @ self.points[part].T, 12)
                distance[own[asked][:, None] == self.ids[part]] = np.inf
                distance = np.concatenate([best[asked], distance], axis=1)
                number = np.concatenate([rows[asked], np.broadcast_to(part, (len(asked), len(part)))], axis=1)
                first = np.lexsort((number, distance), axis=-1)[:, :k]
                best[asked] = np.take_along_axis(distance, first, 1)
                rows[asked] = np.take_along_axis(number, first, 1)

        def visit(node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                look(node, asked)
                return
            centre, border, inside, outside = node
            gap = np.sqrt(np.maximum(2 - 2 * queries[asked] @ centre, 0)) - border
            within = gap <= 0
            visit(inside, asked[within])
            visit(outside, asked[~within])
            reach = np.sqrt(np.maximum(best[asked, -1], 0)) * factor + 1e-6
            visit(outside, asked[within & (-gap <= reach)])
            visit(inside, asked[~within & (gap <= reach)])

        visit(self.root, np.arange(len(queries)))
        return best, rows


def _search_shards(k: int, factor: float):
    """Searches rows that come by shard, each shard's points before its queries.

    So every tree is built once, and any number of queries passes by it.
    """
    def search(tree: VantageTree, vectors: np.ndarray, asked: pd.DataFrame) -> pd.DataFrame:
        queries, own = scaled(unpack(asked["vector"].tolist())), asked["vec_id"].to_numpy()
        distance, rows = tree.search(unit(queries), own, k, factor)
        at, place = np.nonzero(np.isfinite(distance))
        found = rows[at, place]
        one, other = queries[at], vectors[found]
        score = (one * other).sum(axis=1) / np.sqrt((one * one).sum(axis=1)) / np.sqrt((other * other).sum(axis=1))
        return pd.DataFrame({"query_id": own[at], "vec_id": tree.ids[found], "score": score})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, points, tree, vectors = None, [], None, None
        for batch in batches:
            for number, rows in batch.groupby("shard"):
                if number != shard:
                    shard, points, tree = number, [], None
                asked = rows[rows["is_query"]]
                if len(asked) < len(rows):
                    points.append(rows[~rows["is_query"]])
                if points and len(asked):
                    held = pd.concat(points).sort_values("vec_id")
                    vectors, points = scaled(unpack(held["vector"].tolist())), []
                    tree = VantageTree(unit(vectors), held["vec_id"].to_numpy())
                if tree:
                    for start in range(0, len(asked), QUERIES):
                        yield search(tree, vectors, asked[start:start + QUERIES])
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = 1.0,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest ``vectors`` to each of the ``queries`` by cosine.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the
    cosine), nearest first and ties to the smaller id. A query never finds the
    row with its own id. With ``factor`` one, the default, nothing nearer is
    missed; smaller factors search less. Vectors that cannot be used (see
    ``usable_vectors``) take no part, nor do rows without an id; of repeated
    ids one row counts. Other columns are ignored. All vectors have one length.

    Vectors are dealt to shards by their id and stay there. Only the queries
    are copied, once to each shard.
    """
    points = keep(usable_vectors(vectors, id_col, vector_col).filter("vec_id is not null").dropDuplicates(["vec_id"]),
                  "vantage-points")
    asked = usable_vectors(queries, id_col, vector_col).filter("vec_id is not null").dropDuplicates(["vec_id"])
    shards = -(-points.count() // SHARD) or 1
    own = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    rows = points.select(own.alias("shard"), F.lit(False).alias("is_query"), "vec_id", "vector").union(
        asked.select(every.alias("shard"), F.lit(True).alias("is_query"), "vec_id", "vector"))
    found = rows.repartition("shard").sortWithinPartitions("shard", "is_query").mapInPandas(
        _search_shards(k, factor), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
