"""The series operators against a plain sequential computation, for ordinary and for heavy series."""

from __future__ import annotations

import random

import pytest

from gainboard.operators import series as operators
from gainboard.operators.series import later_min, latest_rows, series_latest, series_steps
from tests import builders as b


@pytest.fixture(autouse=True, params=[0, 25, 1_000_000], ids=["all heavy", "some heavy", "none heavy"])
def heavy_rows(request, monkeypatch):
    monkeypatch.setattr(operators, "HEAVY_ROWS", request.param)


def _random_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # NULL keys form series of their own, apart from 0 and the empty name.
        player = rng.choice([1, 2, 3, 0, None])
        boss = rng.choice(["Stone Giant", "Cave Wyrm", "", None])
        reading = None if rng.random() < 0.15 else rng.randint(-1, 60)
        when = None if rng.random() < 0.03 else b.day(rng.randint(1, 5), rng.choice([0, 6, 12, 18]))
        rows.append((rng.randint(1, 10**9) if rng.random() < 0.2 else 10_000 + i, player, boss, reading, when))
    # ids must stay unique
    seen, unique = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            unique.append(r)
    return unique


def _expected(rows):
    series = {}
    for r in rows:
        series.setdefault((r[1], r[2]), []).append(r)
    out = {}
    for key, rs in series.items():
        rs.sort(key=lambda r: (r[4] is None, r[4] or b.day(1), r[0]))
        total, prev = 0, None
        for j, r in enumerate(rs):
            delta = 0 if j == 0 or r[3] is None or prev is None else r[3] - prev
            total += delta
            out[r[0]] = (delta, total, prev if j else None)
            prev = r[3]
    return out, series


@pytest.mark.parametrize("seed,unit", [(1, "day"), (2, "hour"), (3, "day"), (4, "hour")])
def test_steps_match_sequential(spark, seed, unit):
    rows = _random_rows(seed)
    expected, _ = _expected(rows)
    df = b.bossing(spark, rows)
    got = series_steps(df, ["player_id", "boss_name"], ["kills"], chunk_unit=unit).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["delta_kills"], r["cumulative_kills"], r["previous_kills"]) == expected[r["id"]], r


@pytest.mark.parametrize("seed,unit", [(5, "day"), (6, "hour")])
def test_latest_matches_sequential(spark, seed, unit):
    rows = _random_rows(seed)
    expected, series = _expected(rows)
    df = b.bossing(spark, rows)
    got = series_latest(df, ["player_id", "boss_name"], ["kills"], ["id"], chunk_unit=unit).collect()
    assert len(got) == len(series)
    for r in got:
        rs = sorted(series[(r["player_id"], r["boss_name"])], key=lambda x: (x[4] is None, x[4] or b.day(1), x[0]))
        last = rs[-1]
        assert r["id"] == last[0] and r["kills"] == last[3]
        assert (r["delta_kills"], r["cumulative_kills"]) == expected[last[0]][:2]
    picked = latest_rows(df, ["player_id", "boss_name"], ["id"]).collect()
    assert {(r["player_id"], r["boss_name"]): r["id"] for r in picked} == \
           {(x["player_id"], x["boss_name"]): x["id"] for x in got}


def test_later_min_matches_pairs(spark):
    rows = _random_rows(7, 200)
    df = b.bossing(spark, rows)
    got = {r["id"]: r["later_min_id"] for r in later_min(df, ["player_id", "boss_name"], "id", "hour").collect()}
    for r in rows:
        if r[4] is None:
            assert r[0] not in got
            continue
        later = [s[0] for s in rows if (s[1], s[2]) == (r[1], r[2]) and s[4] is not None and s[4] > r[4]]
        assert got[r[0]] == (min(later) if later else None)


def test_input_order_and_partitions_change_nothing(spark):
    rows = _random_rows(8)
    a = b.bossing(spark, rows)
    shuffled = b.bossing(spark, list(reversed(rows))).repartition(7)
    keys, measures = ["player_id", "boss_name"], ["kills", "ehb"]
    left = sorted(series_steps(a, keys, measures).collect())
    right = sorted(series_steps(shuffled, keys, measures).collect())
    assert left == right


def test_steps_with_a_boolean_key(spark):
    # Keys of other types fall back to text stand-ins; NULL stays a series apart from false.
    rows = [(1, True, 5, b.day(1)), (2, None, 7, b.day(1)), (3, False, 2, b.day(1)),
            (4, True, 9, b.day(2)), (5, None, 8, b.day(3)), (6, False, None, b.day(2)),
            (7, False, 6, b.day(4)), (8, None, 11, None)]
    df = spark.createDataFrame(rows, "id bigint, flag boolean, kills bigint, created_date timestamp")
    got = {r["id"]: (r["delta_kills"], r["cumulative_kills"], r["previous_kills"])
           for r in series_steps(df, ["flag"], ["kills"]).collect()}
    series = {}
    for r in rows:
        series.setdefault(r[1], []).append(r)
    want = {}
    for rs in series.values():
        rs.sort(key=lambda r: (r[3] is None, r[3] or b.day(1), r[0]))
        total, prev = 0, None
        for j, r in enumerate(rs):
            delta = 0 if j == 0 or r[2] is None or prev is None else r[2] - prev
            total += delta
            want[r[0]] = (delta, total, prev if j else None)
            prev = r[2]
    assert got == want
