"""Physical plans: built-in operators only, no cross products, pushed filters."""

from __future__ import annotations

import re

import pytest

from gainboard.plans import documents, jobs, reports
from gainboard.sources.store import Store
from gainboard.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(reports.series_gains_clues(spark, sf0001))
    scan = [line for line in plan.splitlines() if "clues.parquet" in line][0]
    assert "snapshot_date" not in scan and "rank" not in scan


def test_published_reports_gather_players_in_place(spark, sf0001):
    """The latest rows lie together by player, so each wide report moves only its finished rows, to sort them."""
    built, latest = jobs.build_reports(Store(spark, sf0001), read_table(spark, sf0001, "rates"))
    try:
        for spec in reports.WIDE_REPORTS:
            own = _plan(built[spec.name]).split("InMemoryRelation")[0]
            assert own.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in own, spec.name
    finally:
        latest.unpersist()


def test_bodies_are_not_shuffled(spark, sf001):
    """Repeated documents are found without moving their bodies, parsed or not."""
    rows = documents.flatten_skills(spark, sf001)
    plan = spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "formatted")
    moved = re.findall(r"\) (?:Exchange|BroadcastExchange)\nInput \[\d+\]: \[(.*?)\]\n", plan)
    assert moved and not any("payload" in columns or "doc#" in columns for columns in moved)


def test_only_latest_rows_meet_the_players(spark, sf0001):
    """Series are built by player id, so that the join with the names reads one row per series."""
    plan = _plan(reports.series_gains_bossing(spark, sf0001))
    assert plan.index("Join") < plan.index("Window")
