"""Renamed players are found by the counters that they carry over."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from gainboard.operators.linkage import counter_profiles, link_names

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_names_continue_each_other(spark):
    """Made-up players: the even ones change their name, some others stop before new players start."""
    rng = random.Random(6)
    rows = []
    for player in range(60):
        level = {f"Skill {i}": rng.lognormvariate(13, 1.5) for i in range(12)}
        for turn in range(8):
            name = player * 10 + (1 if player % 2 == 0 and turn >= 4 else 0)
            at = START + timedelta(days=turn + (20 if player % 3 == 1 else 0), seconds=player)
            for skill in level:
                level[skill] *= 1 + rng.random() * 0.04
                reading = rng.choice((None, -1)) if rng.random() < 0.02 else int(level[skill])
                rows.append((name, "skill", skill, reading, at))
    rows.append((999, "skill", "Skill 1", None, START))
    frame = spark.createDataFrame(rows, "name long, family string, metric string, reading long, created_date timestamp")
    links = link_names(counter_profiles(frame, "name").persist()).collect()
    right = {(r.old, r.new) for r in links if r.new == r.old + 1}
    assert len(links) == len(right) and len(right) >= 27
    assert link_names(counter_profiles(frame.limit(0), "name")).count() == 0


def test_names_with_the_same_counters(spark):
    """Made-up names with the counters of few players: every pair compared one by one gives the same links."""
    rng = random.Random(3)
    skills = [f"Skill {i}" for i in range(10)]
    base = [rng.lognormvariate(13, 1.5) for _ in skills]
    kinds = [[int(b * (1 + 0.01 * kind)) for b in base] for kind in range(12)]
    linked = 0
    for _ in range(3):
        names = {}
        for name in range(16):
            started = rng.randrange(12)
            first = rng.randrange(len(kinds) - 1)
            names[name] = (started, started + rng.randrange(1, 4), first, rng.randrange(first, len(kinds)))
        rows = [(name, "skill", skill, kinds[kind][i], START + timedelta(days=day))
                for name, (started, ended, first, last) in names.items()
                for day, kind in ((started, first), (ended, last)) for i, skill in enumerate(skills)]
        apart = {(o, n): abs(names[n][2] - names[o][3]) + 1000 * (names[n][2] < names[o][3])
                 for o in names for n in names if names[o][1] < names[n][0]}
        apart = {pair: far for pair, far in apart.items() if far < 1000}
        nearest = [(o, n) for (o, n), far in apart.items() if far == min(
            f for (a, b), f in apart.items() if a == o) and far == min(f for (a, b), f in apart.items() if b == n)]
        expected = {(o, n) for o, n in nearest if sum(a == o for a, _ in nearest) == 1 == sum(b == n for _, b in nearest)}
        frame = spark.createDataFrame(rows, "name long, family string, metric string, reading long, created_date timestamp")
        assert {(r.old, r.new) for r in link_names(counter_profiles(frame, "name").persist()).collect()} == expected
        linked += len(expected)
    assert linked > 3


def test_many_names_with_the_same_counters(spark):
    """Made-up names: 6,000 stop and 6,000 start with the same counters, which would make 36 million pairs."""
    names = spark.range(12_002).selectExpr("id AS name", "id % 2 AS late", "id >= 12000 AS other")
    rows = names.selectExpr("name", "'skill' AS family", "late", "other", "explode(sequence(1, 12)) AS n").selectExpr(
        "name", "family", "concat('Skill ', n) AS metric", "IF(other, 13 - n, n) * 1000 * n * n + late AS reading",
        "timestamp_seconds(1772323200 + late * 86400) AS created_date")
    assert [(r.old, r.new) for r in link_names(counter_profiles(rows, "name").persist()).collect()] == [(12_000, 12_001)]
