"""Membership spans and gains by team at the time, on made-up rosters and against reference SQL."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from gainboard.operators.membership import attach_memberships, membership_spans
from gainboard.plans import analytics
from gainboard.plans.reference_sql import reference_sql
from gainboard.schemas import BOSSING, CLUES, PLAYERS, ROSTER_DOCS, SKILLING
from tests.compare import assert_same, save_table


def day(n, hour=0):
    return datetime(2026, 3, n, hour, tzinfo=timezone.utc)


def entries(*listed):
    return [{"participation": {"player": {"display_name": name, "build": "MAIN"}, "data": {"team_name": team}}}
            for name, team in listed]


@pytest.fixture(scope="module")
def rosters(spark):
    """Ann changes team, Bob leaves and returns, a fetch fails, and everyone has left in the end."""
    lists = [(1, day(1), 7, entries(("Ann", "Red"), ("Bob", None), ("Ann", "Blue"), (None, "Red"))),
             (2, day(2), 7, None),
             (3, day(3), 7, entries(("Ann", "Red"))),
             (4, day(4), 7, entries(("Ann", "Blue"), ("Bob", None))),
             (5, day(5), 7, []),
             (6, day(2), 8, entries(("Ann", "Green")))]
    return spark.createDataFrame(lists, ROSTER_DOCS)


def test_spans(rosters):
    got = {(r.competition_id, r.rsn, r.first_doc_id): (r.team, r.last_doc_id, r.n_fetches, r.left_at and r.left_at.day)
           for r in membership_spans(rosters).collect()}
    assert got == {(7, "Ann", 1): ("Red", 3, 2, 4), (7, "Ann", 4): ("Blue", 4, 1, 5), (7, "Bob", 1): (None, 1, 1, 3),
                   (7, "Bob", 4): (None, 4, 1, 5), (8, "Ann", 6): ("Green", 6, 1, None)}


def test_gains_follow_the_team(spark, rosters):
    """Each of Ann's gains counts for the team of that day, and nothing before the first list."""
    times = [(datetime(2026, 2, 1, tzinfo=timezone.utc), 0), (day(1, 5), 10), (day(3, 5), 30), (day(4, 5), 70), (day(6), 150)]
    rows = [(i, 1, "Tree", reading, 0.0, 1, at, at) for i, (at, reading) in enumerate(times)]
    facts = {"bossing": spark.createDataFrame(rows, BOSSING), "skilling": spark.createDataFrame([], SKILLING),
             "clues": spark.createDataFrame([], CLUES)}
    players = spark.createDataFrame([(1, "Ann", "Old", "MAIN", day(1), day(1))], PLAYERS)
    got = analytics.gains_by_team_at_the_time(facts, players, rosters).collect()
    assert {(r.competition_id, r.team): r.gain for r in got} == {(7, "Red"): 30, (7, "Blue"): 40, (8, "Green"): 140}
    assert attach_memberships(spark.createDataFrame([], "rsn string, created_date timestamp"), membership_spans(rosters)).count() == 0


def test_team_gains_match_reference_sql(spark, sf0001, scratch_dir, monkeypatch):
    stores = []
    original = analytics.working_store
    monkeypatch.setattr(analytics, "working_store", lambda *args: stores.append(original(*args)) or stores[-1])
    got = analytics.team_gains_at_the_time(spark, sf0001)
    for name in ("players", "skilling", "bossing", "clues"):
        save_table(stores[0].read(name), scratch_dir, name)
    os.symlink(f"{sf0001}/roster_docs.parquet", f"{scratch_dir}/roster_docs.parquet")
    assert_same(got, scratch_dir, reference_sql("team_gains_at_the_time"))
