"""Whitening against a plain eigendecomposition, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from gainboard.llm import queries, whitening


def test_whitening_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 7)
    monkeypatch.setattr(whitening, "BLOCKS_PER_SUM", 3)
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(300, 12)) * np.arange(1, 13) * 50).astype(int) + 100_000
    x[40:90] = x[40]
    rows = [(i % 290, v.tolist(), "v", 5) for i, v in enumerate(x)]
    rows += [(900, None, "v", 5), (901, [None] * 12, "v", 5), (902, [], "v", 5)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<long>, vector string, row int").repartition(5)
    got = queries.component_scores(frame).toPandas()

    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    expected = centred @ axes[:, :8] / np.sqrt(variances[:8])
    assert len(got) == 8 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for k in range(8):
        part = got[got.component == k + 1]
        want = sorted(zip((i % 290 for i in range(n)), ((n * x - total) ** 2).sum(axis=1).tolist(), expected[:, k].round(9)))
        for sign in (1, -1):
            mine = sorted(zip(part.vec_id, part.deviation, (sign * part.whitened).round(9)))
            if np.allclose([m[2] for m in mine], [w[2] for w in want], atol=1e-8):
                break
        assert [m[:2] for m in mine] == [w[:2] for w in want]
        assert np.allclose([m[2] for m in mine], [w[2] for w in want], atol=1e-8)
        assert part.explained.iloc[0] == pytest.approx(variances[k] / variances.sum())


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[float("nan"), 1.0], [float("inf"), 0.0]]])
def test_nothing_to_whiten(spark, vectors):
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert queries.component_scores(frame).count() == 0


def test_components_without_variance_are_left_out(spark):
    frame = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0]) for i in range(9)], "vec_id long, embedding array<double>")
    rows, fit = whitening.whiten(frame)
    assert len(fit.variances) == 1 and fit.explained == pytest.approx([1.0])
    assert np.var([r.whitened[0] for r in rows.collect()]) == pytest.approx(1.0)
