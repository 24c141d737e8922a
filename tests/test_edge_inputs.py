"""Inputs at the edges: broken or doubled bodies, very long metric maps, odd text, other time zones."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from gainboard.functions.labels import simple_lower
from gainboard.operators import ingest
from gainboard.operators.scoring import competition_rank
from gainboard.plans.analytics import player_timeline
from gainboard.sources.documents import parse_snapshot_documents
from gainboard.sources.store import publish_report, read_report

BODY = '{"player": {"ehb": 1.0}, "latest_snapshot": {"created_at": "2026-03-01T00:00:00Z", "data": {}}}'


@pytest.mark.parametrize("payload,reason", [
    # Corrupted on purpose.
    (BODY, None), (f" {BODY}\n", None), (BODY + " stray", "malformed"), (BODY + BODY, "malformed"), (BODY + "}", "malformed"),
    (BODY + "]", "malformed"), (BODY + "," + BODY, "malformed"), (BODY.replace('"', "'"), "malformed"), (BODY[:-5], "malformed"),
    (BODY.replace("2026-03-01T00:00:00Z", "soon"), None), (None, "null_payload"), ("{}", "no_snapshot"),
])
def test_bodies_are_judged_strictly(spark, payload, reason):
    docs = spark.createDataFrame([(1, payload)], "doc_id long, payload string")
    assert parse_snapshot_documents(docs).first()["reason"] == reason


def test_repeated_names_in_a_body_are_valid(spark):
    body = BODY.replace("{", '{"note": 1, "note": 2, ', 1)
    assert parse_snapshot_documents(spark.createDataFrame([(1, body)], "doc_id long, payload string")).first().reason is None


def test_long_maps_and_large_ids_load(spark):
    skills = {f"m{i}": {"metric": f"m{i}", "experience": i, "ehp": 0.0, "rank": 1} for i in range(5000)}
    body = json.loads(BODY)
    body["latest_snapshot"]["data"] = {"skills": skills}
    docs = spark.createDataFrame([(1, json.dumps(body)), (2**63 - 1, json.dumps(body))], "doc_id long, payload string")
    parsed = parse_snapshot_documents(docs).withColumns({
        "player_id": F.lit(1), "snapshot_date": F.col("created_at"), "created_date": F.col("created_at")})
    rows = ingest.flatten_skills(parsed)
    assert rows.select("id").distinct().count() == rows.count() == 10_000
    assert sorted(r.id for r in rows.collect()) == sorted(r.id for r in rows.collect())
    assert ingest.extract_player_totals(parsed).select("id").distinct().count() == 2


def test_text_export_reads_back_unchanged(spark, scratch_dir):
    values = ["  Gold", "Teal ", 'say "hi"', "back\\slash", "two\nlines", "", None, "a,b", "é"]
    report = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, text string")
    publish_report(report, scratch_dir, "r", fmt="csv")
    back = read_report(spark, scratch_dir, "r", fmt="csv", schema=report.schema)
    assert {r.n: r.text for r in back.collect()} == dict(enumerate(values))


def test_simple_case_mapping(spark):
    names = spark.createDataFrame([("ΑΣ",), ("İx",), ("Team 7",), ("",), (None,)], "n string")
    assert [r[0] for r in names.select(simple_lower("n")).collect()] == ["ασ", "ix", "team 7", "", None]


def test_tied_scores_share_a_rank(spark):
    scores = [("a", 5.0)] * 50 + [("a", 7.0), ("a", None), ("b", 1.0), ("b", 2.0), ("b", 2.0)]
    got = competition_rank(spark.createDataFrame(scores, "family string, score double")).collect()
    assert {(r.family, r.score, r["rank"]) for r in got} == {
        ("a", 5.0, 2), ("a", 7.0, 1), ("a", None, None), ("b", 1.0, 3), ("b", 2.0, 1)}
    assert len(got) == len(scores)


def test_timeline_has_utc_days_in_any_time_zone(spark, sf0001):
    def days():
        return sorted((r.rsn, str(r.day)) for r in player_timeline(spark, sf0001).collect())
    utc = days()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert days() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
