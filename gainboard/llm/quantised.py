"""Near-duplicate embeddings with inverted lists and product quantisation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gainboard.llm.components import connected_components, pair_blocks
from gainboard.llm.storage import keep
from gainboard.llm.vectors import unit, unpack, usable_vectors

# Vectors that the lists and codes are fitted on, at most.
SAMPLE = 20_000
SUBSPACES, CODES = 8, 256
# Classes per list on average, and lists at most.
LIST_SIZE, MOST_LISTS = 256, 4096
CELL = 2048
CELL_KEY = ["key", "cell_a", "cell_b"]


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    norms = np.sum(centres * centres, axis=1)
    return np.concatenate([(norms - 2 * points[i:i + CELL] @ centres.T).argmin(axis=1) for i in range(0, len(points), CELL)])


def fit_centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """K-means centres, started from evenly spaced points; empty ones keep their place."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        home = _nearest(points, centres)
        sizes = np.bincount(home, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, home, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass(frozen=True)
class Quantiser:
    """Centres of the lists, and a codebook per subspace for what is left of a vector after its centre."""
    centres: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, points: np.ndarray, lists: int) -> Quantiser:
        centres = fit_centres(points, lists)
        left = points - centres[_nearest(points, centres)]
        return cls(centres, [fit_centres(part, CODES) for part in np.array_split(left, SUBSPACES, axis=1)])

    def encode(self, points: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals, and how far the decoded vectors are from the real ones."""
        parts = np.array_split(points - self.centres[home], SUBSPACES, axis=1)
        codes = np.stack([_nearest(part, book) for part, book in zip(parts, self.books)], axis=1).astype(np.uint8)
        error = sum(((part - book[code]) ** 2).sum(axis=1) for part, book, code in zip(parts, self.books, codes.T))
        return codes, np.sqrt(error)

    def probes(self, points: np.ndarray, home: np.ndarray, radius: float, most: int | None) -> np.ndarray:
        """Which lists can hold a vector within ``radius`` of each point, as a matrix of booleans.

        Such a vector lies on its own centre's side of the plane half way to
        the point's centre, so the point is at most ``radius`` from that plane.
        Of these lists only the ``most`` nearest ones are taken.
        """
        norms = np.sum(self.centres ** 2, axis=1)
        distance = norms - 2 * points @ self.centres.T
        between = norms[home][:, None] + norms - 2 * self.centres[home] @ self.centres.T
        reached = distance - distance[np.arange(len(points)), home][:, None] <= 2 * np.sqrt(np.maximum(between, 0)) * radius + 1e-9
        if most and most < len(norms):
            reached &= distance <= np.partition(distance, most - 1, axis=1)[:, most - 1:most]
        return reached

    def tables(self, point: np.ndarray, home: int) -> list[np.ndarray]:
        """Squared distances from a point to every code of a list, by subspace."""
        return [((book - part) ** 2).sum(axis=1)
                for part, book in zip(np.array_split(point - self.centres[home], SUBSPACES), self.books)]


def _listed(quantiser: Quantiser, radius: float, probes: int | None):
    """Every vector in its own list with its code, and as a visitor in the lists that it probes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.slice(start, 2048)
                points = unit(unpack(part.column("vector").to_pylist()))
                home = _nearest(points, quantiser.centres)
                codes, error = quantiser.encode(points, home)
                probed = quantiser.probes(points, home, radius, probes)
                probed[np.arange(len(home)), home] = True
                row, where = np.nonzero(probed)
                labels = part.column("label").to_numpy().astype(np.int64)
                packed = pa.array([code.tobytes() for code in codes], pa.binary())
                take = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([
                    pa.array(labels[row] * len(quantiser.centres) + where), pa.array(where), take.column("vec_id"),
                    take.column("n"), pa.array(where == home[row]), take.column("vector"), packed.take(pa.array(row)),
                    pa.array(error[row])], ["key", "list", "vec_id", "n", "at_home", "vector", "code", "error"])
    return run


def _links_in_cell(quantiser: Quantiser, similarity: float):
    """Links found in a cell: how many each vector has, and one path between all that are linked."""
    radius = np.sqrt(2 - 2 * similarity)

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        vectors = unit(unpack(cell["vector"].tolist()))
        ids, copies, home, block, error = (cell[c].to_numpy() for c in ("vec_id", "n", "at_home", "block", "error"))
        codes = np.frombuffer(b"".join(cell["code"]), np.uint8).reshape(-1, SUBSPACES)
        one_block, where = cell["cell_a"].iloc[0] == cell["cell_b"].iloc[0], cell["list"].iloc[0]
        links, low = np.zeros(len(cell), np.int64), np.arange(len(cell))
        found = []
        for i in range(len(cell)):
            # A pair is looked for in the list of the larger id.
            others = np.flatnonzero(home & (ids > ids[i]) & (one_block | (block != block[i])))
            if not len(others):
                continue
            near = sum(table[code] for table, code in zip(quantiser.tables(vectors[i], where), codes[others].T))
            others = others[np.sqrt(near) <= radius + error[others] + 1e-9]
            others = others[(vectors[others] * vectors[i]).sum(axis=1) >= similarity]
            links[i] += copies[others].sum()
            links[others] += copies[i]
            if len(others):
                found.append((np.full(len(others), i), others))
        if found:
            a, b = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
            while True:
                least = np.minimum(low[a], low[b])
                if (least == low[a]).all() and (least == low[b]).all():
                    break
                np.minimum.at(low, a, least)
                np.minimum.at(low, b, least)
        linked = links > 0
        return pd.DataFrame({"a": ids[linked], "b": ids[low[linked]], "n_links": links[linked]})
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str | None = "label", similarity: float = 0.98, probes: int | None = 4) -> DataFrame:
    """Groups of vectors with equal labels that are linked by a cosine of ``similarity`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether that is the row's own). Rows without a
    label or with an unusable vector (see ``usable_vectors``) link with
    nothing. Other columns are ignored. Vectors have one length.

    Equal vectors are one class from the start. The lists and codes are fitted
    on at most ``SAMPLE`` classes taken by hash, and every class is indexed. The
    number of lists grows with the table, so a list keeps its size up to about
    a million classes. A vector is looked for in the ``probes`` nearest lists
    that can hold a link; table distances leave out what the known coding error
    rules out, and exact cosines decide. Links to vectors in farther lists are
    lost; with ``probes`` None all lists that can hold one are taken and none is.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"))
    usable = keep(usable_vectors(vectors, id_col, vector_col, label_col).filter(
        "label is not null and vec_id is not null"), "quantised-vectors")
    classes = keep(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("n")),
                   "quantised-classes")
    sample = classes.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    none = F.lit(0).cast("long")
    if sample.empty:
        return rows.select("vec_id", none.alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    lists = int(np.clip(classes.count() / LIST_SIZE, 1, MOST_LISTS))
    quantiser = Quantiser.fit(unit(unpack(sample["vector"].tolist())), lists)
    listed = classes.mapInArrow(
        _listed(quantiser, np.sqrt(2 - 2 * similarity), probes), "key long, list long, vec_id long, n long, "
        "at_home boolean, vector binary, code binary, error double")
    found = keep(pair_blocks(keep(listed, "quantised-lists"), "key", "vec_id", CELL).groupBy(*CELL_KEY).applyInPandas(
        _links_in_cell(quantiser, similarity), "a long, b long, n_links long"), "quantised-links")

    groups = connected_components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("n_links").alias("links"))
    classes = classes.withColumnRenamed("vec_id", "first").join(links, F.col("first") == F.col("a"), "left").join(
        groups, F.col("first") == F.col("node"), "left").select(
        "label", "vector", (F.coalesce("links", none) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    answers = usable.join(classes, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    answers = answers.dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "_id")
    out = rows.join(answers, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id", F.coalesce("n_links", none).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
