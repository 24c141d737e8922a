"""The day-by-day score timeline against a brute-force replay of the history."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gainboard.operators.gains import all_family_rows
from gainboard.operators.players import attach_players
from gainboard.operators.series import series_period_gains
from gainboard.operators.timeline import daily_account_totals, daily_family_hours, score_timeline
from gainboard.plans.analytics import player_timeline
from gainboard.plans.reports import efficiency_report
from gainboard.schemas import FAMILIES
from tests import builders as b

PLAYERS = [(1, "Ash", "Red"), (2, "Birch", None), (3, "Cedar", "Blue")]
BOSSING = [
    (1, 1, "Stone Giant", 10, b.day(1, 5)), (2, 1, "Stone Giant", 14, b.day(1, 9)),
    (3, 1, "Stone Giant", None, b.day(2, 1)), (4, 1, "Stone Giant", 20, b.day(3, 23, 59, 59)),
    (5, 1, "Wintertodt", 5, b.day(1, 6)), (6, 1, "Wintertodt", 50, b.day(3, 2)),
    (7, 1, "Cave Wyrm", 1, b.day(2, 3)), (8, 1, "Cave Wyrm", 4, b.day(4, 0)),
    (9, 1, "Stone Giant", 40, None),
    (10, 2, "Wintertodt", 1, b.day(2, 4)), (11, 2, "Wintertodt", 8, b.day(5, 4)),
    (12, 3, "Stone Giant", 3, b.day(1, 1)), (13, 3, "Stone Giant", 9, b.day(1, 1)),
    (14, 3, "Sea Serpent", 2, b.day(4, 1)), (15, 3, "Sea Serpent", 6, b.day(5, 1)),
    (16, 99, "Stone Giant", 1, b.day(1, 1)),
]
SKILLING = [
    (1, 1, "Mining", 1000, b.day(1, 2)), (2, 1, "Mining", 1600, b.day(2, 2)),
    (3, 1, "Overall", 5000, b.day(2, 2)), (4, 1, "Fishing", 200, b.day(5, 2)),
    (5, 3, "Mining", 10, b.day(2, 7)), (6, 3, "Mining", 10, b.day(3, 7)),
    (7, 3, None, 99, b.day(3, 8)),
]
CLUES = [(1, 2, "Beginner", 1, b.day(1, 1)), (2, 2, "Beginner", 3, b.day(3, 1)),
         (3, 2, "Hard", 2, b.day(6, 1)), (4, 2, "Hard", 5, b.day(6, 2))]
STATS = [(1, 1, 1.5, 2.5, b.day(1, 3)), (2, 1, 2.0, None, b.day(1, 4)), (3, 1, 9.0, 9.0, None),
         (4, 3, 0.5, 0.25, b.day(4, 0))]
# Sea Serpent has a zero rate and Fishing none: both leave the score unknown.
RATES = [("boss", "Stone Giant", 4.0), ("boss", "Cave Wyrm", 2.0), ("boss", "Sea Serpent", 0.0),
         ("skill", "Mining", 100.0), ("clue", "Hard", 0.5)]


def _brute(tables, players, rates):
    """Scores and totals per (rsn, day), replaying the history cut at each day's end."""
    names = {i: (rsn, team) for i, rsn, team in players}
    rate = {(f, m): r for f, m, r in rates}
    rows = []  # (rsn, team, family, metric, reading, time, id)
    for family, table in tables.items():
        for i, pid, metric, reading, t in table:
            if pid in names and metric is not None:
                rows.append((*names[pid], family, metric, reading, t, i))
    stats = [(*names[pid], (ehb, ehp, None), t, i) for i, pid, ehb, ehp, t in STATS if pid in names]
    days = {}
    for rsn, team, *_, t, _i in rows + [(s[0], s[1], None, None, None, s[3], s[4]) for s in stats]:
        if t is not None:
            days.setdefault(rsn, set()).add(t.date())
    out = {}
    for rsn, ds in days.items():
        for d in sorted(ds):
            end = dt.datetime.combine(d, dt.time.max)
            kept = [r for r in rows if r[0] == rsn and r[5] is not None and r[5] <= end]
            scores = {}
            for fam in FAMILIES:
                series = {}
                for r in kept:
                    if r[2] == fam.name:
                        series.setdefault(r[3], []).append(r)
                if not series:
                    scores[fam.score] = None
                    continue
                counted = [m for m in series if not any(x in m for x in fam.excluded)]
                total, unknown = 0.0, False
                for m in counted:
                    ordered = sorted(series[m], key=lambda r: (r[5], r[6]))
                    gain = sum(b_[4] - a[4] for a, b_ in zip(ordered, ordered[1:])
                               if a[4] is not None and b_[4] is not None)
                    r = rate.get((fam.name, m))
                    if not r:
                        unknown = True
                    else:
                        total += gain / r
                scores[fam.score] = 0.0 if not counted else (None if unknown else total)
            seen = [s for s in stats if s[0] == rsn and s[3] is not None and s[3] <= end]
            acct = max(seen, key=lambda s: (s[3], s[4]))[2] if seen else (None, None, None)
            out[(rsn, d)] = (scores["ehp"], scores["ehb"], scores["ehc"], *acct)
    return out


def _close(a, b_):
    if a is None or b_ is None:
        return a is None and b_ is None
    return math.isclose(a, b_, rel_tol=1e-9, abs_tol=1e-12)


def test_timeline_matches_brute_force(spark):
    players = b.players(spark, PLAYERS)
    facts = {"bossing": b.bossing(spark, BOSSING), "skilling": b.skilling(spark, SKILLING),
             "clues": b.clues(spark, CLUES)}
    joined = attach_players(all_family_rows(facts).filter(F.col("metric").isNotNull()), players)
    periods = series_period_gains(joined, ["rsn", "family", "metric"], ["reading"],
                                  ["team", "created_date", "id"])
    hours = daily_family_hours(periods, b.rates(spark, RATES))
    totals = daily_account_totals(attach_players(b.stats(spark, STATS), players))
    got = {(r["rsn"], r["day"]): r for r in score_timeline(hours, totals).collect()}
    want = _brute({"boss": BOSSING, "skill": SKILLING, "clue": CLUES}, PLAYERS, RATES)
    assert set(got) == set(want)
    teams = {rsn: team for _, rsn, team in PLAYERS}
    for key, expected in want.items():
        row = got[key]
        assert row["team"] == teams[key[0]]
        actual = (row["ehp"], row["ehb"], row["ehc"], row["account_ehb"], row["account_ehp"], row["account_ehc"])
        assert all(_close(a, e) for a, e in zip(actual, expected)), (key, actual, expected)


def test_last_day_equals_the_efficiency_report(spark, sf001):
    timeline = player_timeline(spark, sf001)
    last = (timeline.groupBy("rsn").agg(F.max_by(F.struct("team", "ehp", "ehb", "ehc"), "day").alias("r"))
                    .select("rsn", "r.*"))
    untimed = (spark.read.parquet(f"{sf001}/bossing.parquet").filter(F.col("created_date").isNull()).count()
               + spark.read.parquet(f"{sf001}/skilling.parquet").filter(F.col("created_date").isNull()).count()
               + spark.read.parquet(f"{sf001}/clues.parquet").filter(F.col("created_date").isNull()).count())
    if untimed:
        pytest.skip("rows without a store time count only in the full report")
    report = {(r["rsn"], r["team"]): r for r in efficiency_report(spark, sf001).collect()}
    rows = last.collect()
    assert rows
    for r in rows:
        rep = report[(r["rsn"], r["team"])]
        for c in ("ehp", "ehb", "ehc"):
            assert _close(r[c], rep[c]), (r["rsn"], c, r[c], rep[c])
