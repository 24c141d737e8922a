"""Store jobs over a small data folder: creation, ingest, reports, exports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gainboard.plans.jobs import (ensure_store_tables, export_report_files, ingest_batch, publish_reports,
                                  run_ingest, run_roster_load)
from gainboard.refresh import main, refresh_results
from gainboard.schemas import STORED_TABLES
from gainboard.sources.documents import load_snapshot_documents
from gainboard.sources.store import Store, publish_report, read_report, report_path
from gainboard.sources.tables import read_table, table_path


def test_ensure_creates_only_missing_tables(spark, sf0001, scratch_dir):
    store = Store(spark, scratch_dir)
    store.write_batch("players", read_table(spark, sf0001, "players"), "base")
    before = store.read("players").count()
    summary = {r["table_name"]: (r["column_names"], r["n_rows"]) for r in ensure_store_tables(store).collect()}
    assert set(summary) == set(STORED_TABLES)
    assert summary["players"][1] == before
    assert summary["bossing"] == (",".join(STORED_TABLES["bossing"].fieldNames()), 0)
    again = {r["table_name"]: r["n_rows"] for r in ensure_store_tables(store).collect()}
    assert again == {k: v[1] for k, v in summary.items()}


def test_ingest_twice_adds_nothing(spark, sf0001, scratch_dir):
    store = Store(spark, scratch_dir, base=sf0001)
    docs = table_path(sf0001, "snapshot_docs")
    first = {r["table_name"]: r["n_rows"] for r in run_ingest(store, docs).collect()}
    assert first["skilling"] > 0 and first["stats"] > 0
    second = {r["table_name"]: r["n_rows"] for r in run_ingest(store, docs).collect()}
    assert set(second.values()) == {0}
    base = read_table(spark, sf0001, "stats").count()
    assert store.read("stats").count() == base + first["stats"]


@pytest.mark.parametrize("table", ["skilling", "clues", "quarantine", "ingested_docs"])
def test_ingest_stopped_before_a_table_is_made_good_by_the_next_run(spark, sf0001, scratch_dir, monkeypatch, table):
    docs = load_snapshot_documents(spark, table_path(sf0001, "snapshot_docs"))
    clean = Store(spark, os.path.join(scratch_dir, "clean"), base=sf0001)
    expected = ingest_batch(clean, docs)
    store = Store(spark, os.path.join(scratch_dir, "store"), base=sf0001)
    write = Store.write_batch

    def stop_at_table(self, name, rows, batch_id):
        if name == table:
            raise OSError("stopped")
        write(self, name, rows, batch_id)

    store.ensure(STORED_TABLES)
    with monkeypatch.context() as patched:
        patched.setattr(Store, "write_batch", stop_at_table)
        with pytest.raises(OSError):
            ingest_batch(store, docs)
    assert store.read("skilling").count() == read_table(spark, sf0001, "skilling").count()
    assert ingest_batch(store, docs) == expected
    assert set(ingest_batch(store, docs).values()) == {0}
    for name in ("skilling", "clues"):
        assert sorted(store.read(name).select("id").collect()) == sorted(clean.read(name).select("id").collect())


def test_earlier_report_stays_readable_and_failed_write_keeps_it(spark, scratch_dir):
    publish_report(spark.range(3), scratch_dir, "r")
    first = read_report(spark, scratch_dir, "r")
    publish_report(spark.range(5), scratch_dir, "r")
    assert (first.count(), read_report(spark, scratch_dir, "r").count()) == (3, 5)
    with pytest.raises(Exception, match="broken row"):
        publish_report(spark.range(9).select(F.raise_error(F.lit("broken row")).cast("long").alias("id")), scratch_dir, "r")
    assert read_report(spark, scratch_dir, "r").count() == 5


def test_refresh_command_leaves_the_same_store_when_run_again(spark, sf0001, scratch_dir):
    store, reports = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "reports")
    args = ["--rosters", table_path(sf0001, "roster_docs"), "--snapshots", table_path(sf0001, "snapshot_docs"),
            "--store", store, "--rates", table_path(sf0001, "rates"), "--reports", reports, "--history", sf0001]
    main(args)
    first = sorted(refresh_results(spark, store, reports).collect())
    main(args)
    assert sorted(refresh_results(spark, store, reports).collect()) == first
    assert len(first) == 11 and all(r["n_rows"] > 0 for r in first)


def test_refresh_is_repeatable(spark, sf0001, scratch_dir):
    store = Store(spark, os.path.join(scratch_dir, "store"), base=sf0001)
    rates = read_table(spark, sf0001, "rates")
    out = os.path.join(scratch_dir, "reports")
    run_roster_load(store, table_path(sf0001, "roster_docs"))
    run_ingest(store, table_path(sf0001, "snapshot_docs"))
    first = publish_reports(store, rates, out)
    run_roster_load(store, table_path(sf0001, "roster_docs"))
    run_ingest(store, table_path(sf0001, "snapshot_docs"))
    assert publish_reports(store, rates, out) == first
    assert set(first) == {"stats_report", "skilling_report", "bossing_report", "clues_report",
                          "event_skills_report", "efficiency_report"}


def test_export_writes_headers_and_replaces(spark, sf0001, scratch_dir):
    rates = read_table(spark, sf0001, "rates")
    out = os.path.join(scratch_dir, "export")
    first = {r["report_name"]: (r["n_rows"], r["n_columns"])
             for r in export_report_files(Store(spark, sf0001), rates, out).collect()}
    assert first["stats_report"][1] == 12 and first["efficiency_report"][1] == 5
    again = {r["report_name"]: (r["n_rows"], r["n_columns"])
             for r in export_report_files(Store(spark, sf0001), rates, out).collect()}
    assert again == first
    back = spark.read.option("header", "true").csv(report_path(spark, out, "stats_report"))
    assert back.columns[:3] == ["rsn", "team", "ehb"]
