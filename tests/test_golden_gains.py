"""Hand-worked gains, report layout and scores on a tiny invented history."""

from __future__ import annotations

from pyspark.sql import functions as F

from gainboard.operators.reshape import metric_order, metric_order_from_keys, ordered_metrics
from gainboard.operators.players import attach_players
from gainboard.operators.scoring import rate_weighted_sum
from gainboard.plans.reports import (BOSSING_REPORT, build_wide_report, family_latest, gains_from_latest,
                                     spec_latest)
from tests import builders as b


def _golden(spark):
    return b.players(spark, b.GOLDEN_PLAYERS), b.bossing(spark, b.GOLDEN_BOSSING)


def test_series_gains(spark):
    players, bossing = _golden(spark)
    latest = spec_latest(family_latest({"bossing": bossing}, players, [BOSSING_REPORT.family]), BOSSING_REPORT)
    got = {(r["rsn"], r["boss_name"]): (r["kills"], r["delta_kills"], r["cumulative_kills"])
           for r in latest.collect()}
    assert got == {
        ("Ash", "Stone Giant"): (20, 6, 10),
        ("Ash", "Wintertodt"): (50, 0, 45),
        ("Ash", "Guardians Of The Rift"): (None, 0, 3),
        ("Birch", "Stone Giant"): (18, 3, 3),
        ("Birch", "Cave Wyrm"): (7, -2, -2),
        ("Cedar", "Stone Giant"): (4, 0, 0),
        ("Cedar", "Cave Wyrm"): (8, 5, 7),
    }


def test_metric_order_is_first_appearance(spark):
    players, bossing = _golden(spark)
    expected = ["Cave Wyrm", "Stone Giant", "Guardians Of The Rift", "Wintertodt"]
    joined = attach_players(bossing, players)
    assert ordered_metrics(metric_order(joined, "boss_name")) == expected
    latest = spec_latest(family_latest({"bossing": bossing}, players, [BOSSING_REPORT.family]), BOSSING_REPORT)
    assert ordered_metrics(metric_order_from_keys(latest, "boss_name")) == expected


def test_wide_report_layout(spark):
    players, bossing = _golden(spark)
    latest = spec_latest(family_latest({"bossing": bossing}, players, [BOSSING_REPORT.family]), BOSSING_REPORT)
    report = build_wide_report(latest, BOSSING_REPORT)
    rows = report.collect()
    assert [r["rsn"] for r in rows] == ["Ash", "Birch", "Cedar"]
    ash = rows[0]["cells"]
    assert [c["boss_name"] for c in ash] == ["Cave Wyrm", "Stone Giant", "Guardians Of The Rift", "Wintertodt"]
    assert ash[0]["kills"] is None and ash[0]["created_date"] is None
    assert ash[1]["kills"] == 20 and ash[1]["created_date"] == "2024-01-03 00:00:00"
    flat = build_wide_report(latest, BOSSING_REPORT, flat=True)
    assert len(flat.columns) == 30
    assert flat.columns[:3] == ["rsn", "team", "kills_Cave Wyrm"]


def _scores(spark, rates):
    players, bossing = _golden(spark)
    latest = family_latest({"bossing": bossing}, players, [BOSSING_REPORT.family])
    scores = rate_weighted_sum(gains_from_latest(latest), b.rates(spark, rates))
    return {r["rsn"]: r["score"] for r in scores.collect()}


def test_boss_scores(spark):
    assert _scores(spark, b.GOLDEN_RATES) == {"Ash": 2.5, "Birch": -0.25, "Cedar": 3.5}


def test_missing_or_zero_rate_makes_score_null(spark):
    expected = {"Ash": 2.5, "Birch": None, "Cedar": None}
    assert _scores(spark, [("boss", "Stone Giant", 4.0)]) == expected
    assert _scores(spark, [("boss", "Stone Giant", 4.0), ("boss", "Cave Wyrm", 0.0)]) == expected


def test_only_excluded_metrics_score_zero(spark):
    players = b.players(spark, [(1, "Ash", "Red")])
    bossing = b.bossing(spark, [(1, 1, "Wintertodt", 5, b.day(1)), (2, 1, "Wintertodt", 9, b.day(2))])
    latest = family_latest({"bossing": bossing}, players, [BOSSING_REPORT.family])
    scores = rate_weighted_sum(gains_from_latest(latest), b.rates(spark, b.GOLDEN_RATES)).collect()
    assert [(r["rsn"], r["score"]) for r in scores] == [("Ash", 0.0)]


def test_null_team_is_its_own_row(spark):
    players, bossing = _golden(spark)
    latest = spec_latest(family_latest({"bossing": bossing}, players, [BOSSING_REPORT.family]), BOSSING_REPORT)
    report = build_wide_report(latest, BOSSING_REPORT)
    assert report.filter(F.col("team").isNull()).count() == 1
