"""Vector search, vector duplicates and URL verdicts on small made-up rows with odd ones among them."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gainboard.llm import hosts, quantised, vantage

SCHEMA = "vec_id long, embedding array<float>, label int, n long"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * 0.08).tolist() for i in range(500)]
    vectors += [vectors[3]] * 30 + [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    return [(i, v, None if i % 50 == 7 else i % 12 % 5, 1) for i, v in enumerate(vectors)]


def cosines(rows):
    good = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])]
    matrix = np.array([r[1] for r in good], np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return [r[0] for r in good], [r[2] for r in good], matrix @ matrix.T


@pytest.mark.parametrize(("shard", "batch"), [(8192, "10000"), (90, "7")])
def test_neighbours_match_brute_force(spark, rows, shard, batch, monkeypatch):
    """Also with points and queries of a shard that come in many batches."""
    monkeypatch.setattr(vantage, "SHARD", shard)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch)
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = vantage.nearest_neighbours(vectors, vectors.filter("vec_id % 25 = 0")).orderBy("query_id", "rank").collect()
    spark.conf.set(setting, before)
    ids, _, cosine = cosines(rows)
    expected = []
    for at in (i for i, v in enumerate(ids) if v % 25 == 0):
        others = sorted((-round(cosine[at, j], 12), ids[j]) for j in range(len(ids)) if j != at)[:5]
        expected += [(ids[at], rank, other) for rank, (_, other) in enumerate(others, 1)]
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == expected


def test_neighbours_of_very_large_and_small_numbers(spark):
    data = [(1, [3e200, 4e200]), (2, [4e-200, 3e-200]), (3, [0.0, 1e-310])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    got = vantage.nearest_neighbours(vectors, vectors.filter("vec_id = 1")).orderBy("rank").collect()
    assert [(r.vec_id, pytest.approx(r.score)) for r in got] == [(2, 0.96), (3, 0.8)]


@pytest.mark.parametrize("cell", [2048, 16])
def test_vector_links_match_brute_force(spark, rows, cell, monkeypatch):
    monkeypatch.setattr(quantised, "CELL", cell)
    monkeypatch.setattr(quantised, "LIST_SIZE", 20)
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r.vec_id: r for r in quantised.near_duplicate_vectors(frame, probes=None).collect()}
    ids, labels, cosine = cosines(rows)
    linked = {i: [ids[b] for b in range(len(ids)) if b != a and labels[a] is not None and labels[a] == labels[b]
                  and cosine[a, b] >= 0.98] for a, i in enumerate(ids)}
    assert sum(map(len, linked.values())) > 1000
    assert {i: r.n_links for i, r in got.items()} == {r[0]: len(linked.get(r[0], [])) for r in rows}
    for i, row in got.items():
        reached, new = {i}, [i]
        while new:
            new = [x for x in {y for n in new for y in linked.get(n, [])} if x not in reached]
            reached.update(new)
        assert row.component_id == min(reached) and row.kept == (i == min(reached))


def test_few_lists_find_most_links(spark, rows, monkeypatch):
    monkeypatch.setattr(quantised, "LIST_SIZE", 20)
    frame = spark.createDataFrame(rows, SCHEMA)
    every, few = (sum(r.n_links for r in quantised.near_duplicate_vectors(frame, probes=n).collect()) for n in (None, 4))
    assert 0.9 * every <= few <= every


def test_empty_vector_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vantage.nearest_neighbours(none, none).count() == 0
    assert quantised.near_duplicate_vectors(none).count() == 0


def test_urls(spark):
    urls = {1: ("HTTPS://WWW.Example.ORG/es/a?b#c", "www.example.org", "/es/a", "example.org/es/", "block"),
            2: ("http://a.org/x", "a.org", "/x", "org/", "allow"), 3: ("http://a.org", "a.org", "", None, None),
            4: ("http://b.com/de/1", "b.com", "/de/1", "com/de/", "block"), 5: (None, "", "", None, "allow"),
            6: ("no scheme", "", "", None, "allow"), 7: ("http://b.com/en", "b.com", "/en", None, "block"),
            8: ("http://xexample.org/es/", "xexample.org", "/es/", "org/", "allow"),
            9: ("http://fan.net/", "fan.net", "/", None, "block"), 10: ("http://far.net/", "far.net", "/", None, "allow")}
    # A page that links to a host with blocked pages.
    html = {9: "<a href='http://b.com/x'>b</a>"}
    pages = spark.createDataFrame([(i, u[0], html.get(i), "x") for i, u in urls.items()], "page_id long, url string, html string, host string")
    for row in hosts.judge_urls(pages).collect():
        _, host, path, rule, verdict = urls[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert verdict in (None, row.verdict), row
    assert hosts.judge_urls(pages.limit(0)).count() == 0


def test_ranks_settle_on_long_chains_and_cycles(spark):
    """Against the solved equations: a chain of 23 hosts, with a cycle that holds its rank for long."""
    links = [(i, i + 1, 1.0) for i in range(22)] + [(30, 31, 1.0), (31, 30, 0.5), (31, 5, 0.5)]
    edges = spark.createDataFrame([(f"h{a}", f"h{b}", share) for a, b, share in links], "src string, dst string, share double")
    seeds = spark.createDataFrame([("h0", 1.0), ("h30", 1000.0)], "host string, weight double")
    flow, weight = np.zeros((32, 32)), np.zeros(32)
    for a, b, share in links:
        flow[b, a] = 0.85 * share
    weight[[0, 30]] = 0.15, 150
    expected = np.linalg.solve(np.eye(32) - flow, weight)
    got = {r.host: r["rank"] for r in hosts.personalised_rank(edges, seeds).collect()}
    assert got == pytest.approx({f"h{i}": x for i, x in enumerate(expected) if x}, rel=1e-5)


def test_scores_match_solved_equations(spark):
    """Trust along the links from allowed pages, distrust against them from blocked pages."""
    names = ["good.org", "b.com", "one.net", "two.net", "three.net"]
    links = {0: [2, 3, 3], 1: [4], 2: [1, 3], 3: [1, 4], 4: [0, 2]}
    rows = [(i, f"http://{names[i]}/de/", "".join(f"<a href='http://{names[j]}/'>" for j in to)) for i, to in links.items()]
    got = {r.page_id: r for r in hosts.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    share = np.zeros((5, 5))
    for i, to in links.items():
        for j in to:
            share[i, j] += 1 / len(to)
    back = (share / share.sum(axis=0)).T

    def spread(flow: np.ndarray, seed: int) -> np.ndarray:
        return np.linalg.solve(np.eye(5) - 0.85 * flow.T, 0.15 * np.eye(5)[seed])

    trust, distrust = spread(share, 0), spread(back, 1)
    score = (trust - distrust) / (trust + distrust)
    assert {i: r.score for i, r in got.items()} == pytest.approx(dict(enumerate(score)), abs=1e-4)
    assert {i: r.verdict for i, r in got.items() if i > 1} == {i: "block" if score[i] < -1 / 3 else "allow" for i in (2, 3, 4)}


def test_distrust_reaches_far_hosts(spark):
    """Each host links to the next one, and the last of them to a host with blocked pages."""
    names = [f"far{i}.net" for i in range(14)] + ["b.com"]
    rows = [(i, f"http://{name}/{'de/' if name == 'b.com' else ''}", f"<a href='http://{after}/'>")
            for i, (name, after) in enumerate(zip(names, names[1:] + ["b.com"]))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.verdict for r in hosts.judge_urls(pages).collect()} == {"block"}


def test_links_without_a_scheme_are_edges(spark):
    html = "<a href='//B.com/x'>b</a> <a href=//c.com?u=http://d.com/>c</a> <a href='HTTP://b.com'>b</a> <a href='/e.com//f.com'>e</a>"
    edges = hosts.host_edges(spark.createDataFrame([("a.com", html)], "host string, html string")).collect()
    assert {(r.src, r.dst): r.share for r in edges} == pytest.approx({("a.com", "b.com"): 2 / 3, ("a.com", "c.com"): 1 / 3})
