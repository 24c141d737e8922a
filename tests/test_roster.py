"""Roster loading: first occurrence wins, insert-only, ids in arrival order."""

from __future__ import annotations

from gainboard.operators.roster import dedupe_roster, flatten_roster, register_new_players
from gainboard.plans.jobs import load_roster_batch
from gainboard.sources.store import Store
from tests import builders as b


def _docs(spark):
    return b.roster_docs(spark, [
        (10, b.day(3, 8, 0, 0), 7, [("Ash", "MAIN", "Blue"), ("Birch", "IRON", "Blue"),
                                    ("Birch", "MAIN", "Red"), ("ash", "MAIN", "Red"), (None, "MAIN", "Red")]),
        (11, b.day(4), 7, None),
        (12, b.day(5, 1, 2, 3), 7, [("Elm", None, None), ("Birch", "MAIN", "Green")]),
    ])


def test_flatten_keeps_every_entry(spark):
    flat = flatten_roster(_docs(spark)).collect()
    assert [(r["doc_id"], r["pos"], r["rsn"]) for r in flat] == [
        (10, 0, "Ash"), (10, 1, "Birch"), (10, 2, "Birch"), (10, 3, "ash"), (10, 4, None),
        (12, 0, "Elm"), (12, 1, "Birch")]


def test_first_occurrence_wins(spark):
    got = {r["rsn"]: (r["team"], r["build"], r["doc_id"], r["pos"])
           for r in dedupe_roster(flatten_roster(_docs(spark))).collect()}
    assert got == {"Ash": ("Blue", "MAIN", 10, 0), "Birch": ("Blue", "IRON", 10, 1),
                   "ash": ("Red", "MAIN", 10, 3), "Elm": (None, None, 12, 0)}


def test_new_players_numbered_after_stored_ones(spark):
    players = b.players(spark, [(1, "Ash", "Red")])
    new = register_new_players(dedupe_roster(flatten_roster(_docs(spark))), players)
    got = [(r["id"], r["rsn"], r["team"], r["created_date"]) for r in new.orderBy("id").collect()]
    assert got == [(2, "Birch", "Blue", b.day(3, 8)), (3, "ash", "Red", b.day(3, 8)),
                   (4, "Elm", None, b.day(5, 1, 2, 3))]


def test_empty_players_start_at_one(spark):
    empty = b.players(spark, [])
    new = register_new_players(dedupe_roster(flatten_roster(_docs(spark))), empty)
    assert sorted(r["id"] for r in new.collect()) == [1, 2, 3, 4]


def test_load_twice_adds_nothing(spark, scratch_dir):
    store = Store(spark, scratch_dir)
    store.write_batch("players", b.players(spark, [(1, "Ash", "Red")]), "base")
    first = load_roster_batch(store, _docs(spark), "r1")
    assert first.count() == 3
    second = load_roster_batch(store, _docs(spark), "r2")
    assert second.count() == 0
    players = {r["rsn"]: (r["id"], r["team"]) for r in store.read("players").collect()}
    assert players == {"Ash": (1, "Red"), "Birch": (2, "Blue"), "ash": (3, "Red"), "Elm": (4, None)}
    assert store.read("roster_rejects").count() == 1


def test_replayed_batch_adds_nothing(spark, scratch_dir):
    store = Store(spark, scratch_dir)
    store.write_batch("players", b.players(spark, [(1, "Ash", "Red")]), "base")
    load_roster_batch(store, _docs(spark), "r1")
    load_roster_batch(store, _docs(spark), "r1")
    assert store.read("players").count() == 4
