"""Snapshot documents: validation, routing and labels on made-up bodies."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from gainboard.functions.labels import metric_label
from gainboard.operators import ingest as ops
from gainboard.operators.players import resolve_player_ids
from gainboard.plans import documents as jobs
from gainboard.sources.documents import (distinct_documents, parse_snapshot_documents, read_snapshot_documents,
                                         snapshot_envelopes, split_failed_documents, stamped,
                                         )
from tests import builders as b


def _docs(spark):
    truncated = json.dumps(b.ASH_BODY)[:120]
    return b.snapshot_docs(spark, [
        b.snapshot_doc(1, "Ash", b.ASH_BODY),
        b.snapshot_doc(1, "Ash", b.ASH_BODY),                       # redelivered copy
        b.snapshot_doc(2, "Ash", truncated),                        # cut-off text
        b.snapshot_doc(3, "Ash", {"error": "Failed to load player details.", "status": 500}),
        b.snapshot_doc(4, "Ash", {"player": {"ehb": 1.0}, "latest_snapshot": None}),
        b.snapshot_doc(5, "Ash", None),
        b.snapshot_doc(6, "Nobody", b.ASH_BODY),                    # name not stored
        b.snapshot_doc(7, "Ash", {"player": {"ehb": 1.0}, "latest_snapshot": "soon"}),
    ])


def _usable(spark):
    parsed = parse_snapshot_documents(distinct_documents(_docs(spark)))
    valid, rejected = split_failed_documents(parsed)
    players = b.players(spark, [(1, "Ash", "Red")])
    return stamped(resolve_player_ids(valid, players)), rejected


def test_quarantine_reasons(spark):
    _, rejected = _usable(spark)
    got = {r["doc_id"]: r["reason"] for r in rejected.collect()}
    assert got == {2: "malformed", 3: "no_snapshot", 4: "no_snapshot", 5: "null_payload", 7: "no_snapshot"}


def test_envelopes_count_each_document_once(spark):
    env = snapshot_envelopes(parse_snapshot_documents(distinct_documents(_docs(spark))))
    rows = {r["doc_id"]: r for r in env.collect()}
    assert len(rows) == 7
    assert (rows[1]["ehb"], rows[1]["n_skills"], rows[1]["n_bosses"], rows[1]["n_activities"]) == (1.5, 1, 1, 3)
    assert rows[2]["ehb"] is None and rows[2]["created_at"] is None
    assert rows[5]["n_skills"] is None


def test_routing_into_tables(spark):
    usable, _ = _usable(spark)
    assert [r["doc_id"] for r in usable.collect()] == [1]
    skills = [(r["skill_name"], r["exp"], r["ehp"], r["rank"]) for r in ops.flatten_skills(usable).collect()]
    assert skills == [("Mining", 3000000000, 2.5, 11)]
    bosses = sorted((r["boss_name"], r["kills"], r["ehb"], r["rank"])
                    for r in ops.union_boss_sources(usable).collect())
    assert bosses == [("Guardians Of The Rift", 6, 0.0, 44), ("Stone Giant", 14, 1.5, 22)]
    clues = [(r["clue_type"], r["clue_completions"], r["rank"]) for r in ops.route_clue_activities(usable).collect()]
    assert clues == [("Clue Scrolls Easy", 7, 33)]
    totals = ops.extract_player_totals(usable).collect()
    assert [(r["ehb"], r["ehp"], r["ehc"]) for r in totals] == [(1.5, 8.25, None)]
    lost = [(r["label"], r["n_entries"]) for r in ops.unrouted_activities(usable).collect()]
    assert lost == [("Arena Points", 1)]


def test_stored_times(spark):
    usable, _ = _usable(spark)
    row = ops.flatten_skills(usable).first()
    assert row["snapshot_date"] == b.day(1, 23)
    assert row["created_date"] == b.day(2)


def test_row_ids_are_stable_and_distinct(spark):
    usable, _ = _usable(spark)
    ids = [r["id"] for r in ops.union_boss_sources(usable).collect()]
    assert len(set(ids)) == len(ids)
    again = [r["id"] for r in ops.union_boss_sources(usable).collect()]
    assert sorted(ids) == sorted(again)


def test_labels(spark):
    slugs = ["the_3rd_warden", "tz-vek_x", "clue_scrolls_all", "guardians_of_the_rift", "storm_roc", None]
    df = spark.createDataFrame([(s,) for s in slugs], "slug string")
    got = [r["label"] for r in df.select(metric_label("slug").alias("label")).collect()]
    assert got == ["The 3Rd Warden", "Tz-Vek X", "Clue Scrolls All", "Guardians Of The Rift", "Storm Roc", None]


def test_clue_and_guardian_tests_are_independent(spark):
    body = {"latest_snapshot": {"created_at": "2024-01-01T00:00:00Z", "data": {"activities": {
        "clue_guardian_trials": {"metric": "clue_guardian_trials", "score": 3, "rank": 1},
        "clue_scrolls_hard": {"metric": "clue_scrolls_hard", "score": 2, "rank": 2}}}}}
    docs = b.snapshot_docs(spark, [b.snapshot_doc(9, "Ash", body)])
    valid, _ = split_failed_documents(parse_snapshot_documents(docs))
    usable = stamped(resolve_player_ids(valid, b.players(spark, [(1, "Ash", "Red")])))
    assert sorted(r["clue_type"] for r in ops.route_clue_activities(usable).collect()) == \
        ["Clue Guardian Trials", "Clue Scrolls Hard"]
    assert [r["boss_name"] for r in ops.route_guardian_activities(usable).collect()] == ["Clue Guardian Trials"]


def test_largest_id_wins_for_a_repeated_name(spark):
    docs = b.snapshot_docs(spark, [b.snapshot_doc(1, "Ash", b.ASH_BODY)])
    valid, _ = split_failed_documents(parse_snapshot_documents(docs))
    players = b.players(spark, [(1, "Ash", "Red"), (5, "Ash", "Blue"), (6, "ash", "Blue")])
    assert [r["player_id"] for r in resolve_player_ids(valid, players).collect()] == [5]


def test_no_python_in_ingest_plan(spark):
    usable, _ = _usable(spark)
    plan = ops.union_boss_sources(usable).select(F.col("boss_name"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_document_jobs_count_redelivered_copies_once(spark, scratch_dir):
    tables = {"snapshot_docs": _docs(spark), "players": b.players(spark, [(1, "Ash", "Red")]),
              "roster_docs": b.roster_docs(spark, [(1, b.day(1), 5, [("Nobody", "MAIN", "Red")])])}
    for name, table in tables.items():
        table.write.parquet(f"{scratch_dir}/{name}.parquet")

    def rows(job, *columns):
        return sorted(tuple(r) for r in job(spark, scratch_dir).select(*columns).collect())

    assert rows(read_snapshot_documents, "doc_id") == [(n,) for n in range(1, 8)]
    assert rows(jobs.document_lag, "doc_id", "rsn", "lag_seconds") == [(1, "Ash", 3600.0), (6, "Nobody", 3600.0)]
    assert rows(jobs.resolve_player_ids, "doc_id", "rsn", "player_id") == [(1, "Ash", 1)]
    assert rows(jobs.unregistered_snapshot_names, "rsn", "n_documents", "in_roster") == [("Nobody", 1, True)]
    assert rows(jobs.metric_labels, "slug", "label", "n_documents") == [
        ("arena_points", "Arena Points", 2), ("clue_scrolls_easy", "Clue Scrolls Easy", 2),
        ("guardians_of_the_rift", "Guardians Of The Rift", 2), ("mining", "Mining", 2), ("stone_giant", "Stone Giant", 2)]
