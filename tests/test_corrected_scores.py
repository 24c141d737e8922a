"""Scores without the effect of bad readings, on series where it can be worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from gainboard.plans import reports
from gainboard.schemas import BOSSING, CLUES, PLAYERS, RATES, SKILLING

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("readings,official,corrected", [
    ([10, None, 15, 18], 3, 8), ([-1, 5, 9], 10, 4), ([10, 20, 3], -7, 10), ([None, -1], 0, 0), ([4], 0, 0)])
def test_gain_of_usable_readings(spark, scratch_dir, readings, official, corrected):
    rows = [(i, 1, "Tree", reading, 0.0, 1, START, START + timedelta(days=i)) for i, reading in enumerate(readings)]
    tables = {"players": ([(1, "Ann", None, "MAIN", START, START)], PLAYERS), "bossing": (rows, BOSSING),
              "skilling": ([], SKILLING), "clues": ([], CLUES), "rates": ([("boss", "Tree", 1.0)], RATES)}
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    row = reports.corrected_scores(spark, scratch_dir).first()
    assert (row.rsn, row.team, row.ehb, row.corrected_ehb, row.corrected_ehp) == ("Ann", None, official, corrected, None)


def test_official_scores_are_those_of_the_report(spark, sf001):
    both = reports.corrected_scores(spark, sf001)
    assert sorted(map(repr, both.select("rsn", "team", "ehb", "ehp", "ehc").collect())) == \
        sorted(map(repr, reports.efficiency_report(spark, sf001).select("rsn", "team", "ehb", "ehp", "ehc").collect()))
    for score in ("ehb", "ehp", "ehc"):
        assert both.filter(f"({score} is null) != (corrected_{score} is null)").isEmpty()
