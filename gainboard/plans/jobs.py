"""The store jobs: create tables, load rosters, ingest snapshots, publish.

``load_roster`` and ``ingest_snapshots`` write one batch each to the store
(see ``sources.store``).  Both are safe to repeat: a roster load skips names
already stored, and ingest skips documents already recorded in the store's
ingest ledger, so a second run over the same documents adds nothing.  The
ledger and the rows of a batch become visible together, so a job stopped
half-way leaves its documents to the next run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.timefmt import utc_day
from gainboard.operators.gains import all_family_rows
from gainboard.operators.ingest import FACT_BUILDERS
from gainboard.operators.players import resolve_player_ids
from gainboard.operators.roster import dedupe_roster, flatten_roster, register_new_players
from gainboard.operators.summary import SERIES, gains_of, merge_summaries, summarise_series
from gainboard.plans.common import reports_dir
from gainboard.plans.reports import (BOSSING_REPORT, CLUES_REPORT, EVENT_SKILLS_REPORT, SKILLING_REPORT,
                                     build_stats_report, build_wide_report, efficiency_from_latest,
                                     family_latest, spec_latest)
from gainboard.schemas import FAMILIES, SNAPSHOT_DOCS, STORED_TABLES
from gainboard.session import fresh_folder
from gainboard.sources.documents import (load_roster_documents, single_deliveries,
                                         load_snapshot_documents, parse_snapshot_documents,
                                         split_failed_documents, stamped)
from gainboard.sources.store import (GAIN_SUMMARIES, INGESTED, QUARANTINE, ROSTER_REJECTS, WAITING, Store,
                                     publish_report, read_report)
from gainboard.sources.tables import read_table, table_path

REPORT_NAMES = ("stats_report", "skilling_report", "bossing_report", "clues_report",
                "event_skills_report", "efficiency_report")
INGEST_TARGETS = ("skilling", "bossing", "clues", "stats")


# Players named in a filter on the stored history at most; beyond that a join picks their rows.
MOST_LISTED = 1000

log = logging.getLogger(__name__)


# ----------------------------------------------------------------------------
# Tables

def table_summary(store: Store, names: Sequence[str] = tuple(STORED_TABLES)) -> DataFrame:
    """(table_name, column_names, n_rows) of each table in the store."""
    parts = []
    for name in names:
        df = store.read(name)
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(",".join(df.columns)).alias("column_names"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ensure_store_tables(store: Store) -> DataFrame:
    """Create the missing stored tables; existing tables and rows stay as they are."""
    store.ensure(STORED_TABLES)
    return table_summary(store)


# ----------------------------------------------------------------------------
# Roster load

def load_roster_batch(store: Store, roster_docs: DataFrame, kind: str = "roster",
                      competition_id: int | None = None) -> DataFrame:
    """Register unknown names of ``roster_docs`` as new players (one batch).

    Returns the rows appended.  Documents without participations are kept
    aside in the store's roster rejects.
    """
    docs = roster_docs
    if competition_id is not None:
        docs = docs.filter(F.col("competition_id") == F.lit(competition_id))
    store.ensure(["players"])
    known = store.read(ROSTER_REJECTS).select("doc_id")
    rejected = (docs.filter(F.col("participations").isNull())
                    .select("doc_id", "fetched_at", "competition_id")
                    .join(known, "doc_id", "left_anti"))
    new = register_new_players(dedupe_roster(flatten_roster(docs)), store.read("players"))
    with store.batch(kind) as batch_id:
        store.write_batch(ROSTER_REJECTS, rejected, batch_id)
        store.write_batch("players", new, batch_id)
    return store.batch_rows("players", batch_id)


def run_roster_load(store: Store, roster_path: str, competition_id: int | None = None) -> DataFrame:
    """The roster job: logs the number of players and returns their table after the load."""
    load_roster_batch(store, load_roster_documents(store.spark, roster_path), competition_id=competition_id)
    players = store.read("players")
    log.info("%d players stored", players.count())
    return players


# ----------------------------------------------------------------------------
# Snapshot ingest

def due_documents(store: Store, players: DataFrame) -> DataFrame:
    """Waiting documents whose name has been registered since; each one once."""
    ingested = store.read(INGESTED).filter(F.col("outcome") == "ingested").select("doc_id")
    due = store.read(WAITING).join(players.select("rsn"), "rsn", "left_semi").join(ingested, "doc_id", "left_anti")
    return due.select(*SNAPSHOT_DOCS.fieldNames())


def ingest_batch(store: Store, snapshot_docs: DataFrame, kind: str = "ingest", park: bool = False,
                 with_gains: bool = False, by_day: bool = False) -> dict[str, int]:
    """Ingest landed documents as one batch; returns rows appended per target.

    Documents recorded by earlier batches are skipped; only the ledger entries
    within the batch's range of document ids are read to find them.  Usable documents of
    stored names become fact rows; unusable ones go to the quarantine with
    their reason; documents of names not stored yet are left for a later run,
    or with ``park`` wait in the store.  Documents that waited for a name
    registered since come in with any batch.  ``with_gains`` also brings the
    summaries of the touched series up to date.  ``by_day`` files the fact rows
    as one batch per UTC day, for documents of many days at once.
    The parsed documents are persisted once and feed all table writes.
    """
    store.ensure(STORED_TABLES)
    players = store.read("players")
    ids = snapshot_docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    seen = store.read(INGESTED).select("doc_id").filter(F.col("doc_id").between(ids["low"], ids["high"]))
    fresh = single_deliveries(snapshot_docs).join(seen, "doc_id", "left_anti")
    if store.owns(WAITING):
        fresh = fresh.select(*SNAPSHOT_DOCS.fieldNames()).unionByName(due_documents(store, players))
    parsed = parse_snapshot_documents(fresh).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, rejected = split_failed_documents(parsed)
        usable = stamped(resolve_player_ids(valid, players))
        rejected = rejected.select("doc_id", "rsn", "fetched_at", "reason", "payload")
        ledger = (usable.select("doc_id", F.lit("ingested").alias("outcome"), "rsn")
                        .unionByName(rejected.select("doc_id", F.col("reason").alias("outcome"), "rsn")))
        facts = {name: FACT_BUILDERS[name](usable) for name in INGEST_TARGETS}
        if with_gains:
            start_gains(store)
        parts = {"part": utc_day("created_date").cast("string")} if by_day else {}
        with store.batch(kind) as batch_id:
            for name, rows in facts.items():
                store.write_batch(name, rows, batch_id, **parts)
            store.write_batch(QUARANTINE, rejected, batch_id)
            if park:
                unknown = valid.join(players.select("rsn"), "rsn", "left_anti")
                store.write_batch(WAITING, unknown, batch_id)
                ledger = ledger.unionByName(unknown.select("doc_id", F.lit("waiting").alias("outcome"), "rsn"))
            if with_gains:
                store.write_batch(GAIN_SUMMARIES, updated_summaries(store, facts), batch_id)
            # Last, since Spark refreshes persisted rows that depend on a table written to.
            store.write_batch(INGESTED, ledger, batch_id)
    finally:
        parsed.unpersist()
    return {name: store.batch_rows(name, batch_id).count() for name in (*INGEST_TARGETS, QUARANTINE)}


# ----------------------------------------------------------------------------
# Gains kept up to date

def stored_facts(store: Store) -> dict[str, DataFrame]:
    return {family.table: store.read(family.table) for family in FAMILIES}


def start_gains(store: Store) -> None:
    """Summarise the whole stored history, unless the store keeps summaries already."""
    if not store.owns(GAIN_SUMMARIES):
        with store.batch("gains") as batch_id:
            store.write_batch(GAIN_SUMMARIES, summarise_series(all_family_rows(stored_facts(store))), batch_id)


def current_summaries(store: Store) -> DataFrame:
    """The newest summary of each series: rows are only ever added, so it is the one that counts most."""
    newest = F.max_by("stretches", "n_rows").alias("stretches")
    return store.read(GAIN_SUMMARIES).groupBy(*SERIES).agg(F.max("n_rows").alias("n_rows"), newest)


def updated_summaries(store: Store, facts: dict[str, DataFrame]) -> DataFrame:
    """New summaries of the series that ``facts``, rows about to be stored, belong to.

    The history is read only for series where a late row or a late gap falls
    between rows of the other kind, and of their players alone.
    """
    new_rows = all_family_rows(facts)
    merged = merge_summaries(current_summaries(store), summarise_series(new_rows)).persist(StorageLevel.MEMORY_AND_DISK)
    unclear = merged.filter("unclear").select(*SERIES)
    clear = merged.filter("not unclear").drop("unclear")
    players = [row["player_id"] for row in unclear.select("player_id").distinct().limit(MOST_LISTED + 1).collect()]
    if not players:
        return clear
    rows = all_family_rows(stored_facts(store)).unionByName(new_rows)
    if len(players) <= MOST_LISTED:
        rows = rows.filter(F.col("player_id").isin(players))
    return clear.unionByName(summarise_series(rows.join(unclear, list(SERIES), "left_semi")))


def counts_frame(spark: SparkSession, counts: dict[str, int], key: str = "table_name") -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], f"{key} string, n_rows bigint")


def run_ingest(store: Store, docs_path: str) -> DataFrame:
    """The snapshot job: (table_name, n_rows) appended, quarantine included."""
    counts = ingest_batch(store, load_snapshot_documents(store.spark, docs_path))
    return counts_frame(store.spark, counts)


# ----------------------------------------------------------------------------
# Reports

def build_reports(store: Store, rates: DataFrame,
                  flat: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    """The six published reports over the stored history.

    The latest row of every skill, boss and clue series is computed once, in
    one pass, and shared by the four wide reports and the efficiency scores;
    it is returned persisted so the caller can release it after writing.  A
    player's rows are kept together, since every report gathers them.
    """
    t = {n: store.read(n) for n in STORED_TABLES}
    players = t["players"]
    latest = family_latest(t, players).repartition("rsn", "team").persist(StorageLevel.MEMORY_AND_DISK)
    out = {"stats_report": build_stats_report(t["stats"], players)}
    for spec in (SKILLING_REPORT, BOSSING_REPORT, CLUES_REPORT, EVENT_SKILLS_REPORT):
        out[spec.name] = build_wide_report(spec_latest(latest, spec), spec, flat=flat)
    out["efficiency_report"] = efficiency_from_latest(latest, rates)
    return out, latest


def publish_reports(store: Store, rates: DataFrame, out_dir: str) -> dict[str, int]:
    """Write a new version of every report in ``out_dir``; returns data rows per report."""
    counts = {}
    built, latest = build_reports(store, rates)
    try:
        for name, report in built.items():
            publish_report(report, out_dir, name)
            counts[name] = read_report(store.spark, out_dir, name).count()
    finally:
        latest.unpersist()
    return counts


def export_report_files(store: Store, rates: DataFrame, out_dir: str) -> DataFrame:
    """Write each report as delimited text with a header, replacing old output.

    Wide reports are written flat (``<field>_<metric>`` columns), the layout
    a spreadsheet user reads.  Returns (report_name, n_rows, n_columns) as
    read back from the files.
    """
    spark = store.spark
    rows = []
    built, latest = build_reports(store, rates, flat=True)
    try:
        for name, report in built.items():
            publish_report(report, out_dir, name, fmt="csv")
            back = read_report(spark, out_dir, name, fmt="csv")
            rows.append((name, back.count(), len(back.columns)))
    finally:
        latest.unpersist()
    return spark.createDataFrame(rows, "report_name string, n_rows bigint, n_columns bigint")


def run_refresh_all(store: Store, roster_path: str, docs_path: str, rates: DataFrame,
                    out_dir: str) -> DataFrame:
    """Roster load, then snapshot ingest, then every report, on one session."""
    run_roster_load(store, roster_path)
    run_ingest(store, docs_path)
    counts = publish_reports(store, rates, out_dir)
    return counts_frame(store.spark, counts, key="report_name")


# ----------------------------------------------------------------------------
# Named jobs over a folder of tables.  Writes go to a fresh store layered
# over the folder, which stays untouched.

def working_store(spark: SparkSession, data_dir: str, purpose: str = "store") -> Store:
    return Store(spark, fresh_folder(spark, purpose), base=data_dir)


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_store_tables(working_store(spark, data_dir))


def load_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_roster_load(working_store(spark, data_dir), table_path(data_dir, "roster_docs"))


def roster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    players = load_roster(spark, data_dir)
    return players.agg(F.count(F.lit(1)).alias("n_players"))


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ingest(working_store(spark, data_dir), table_path(data_dir, "snapshot_docs"))


def incremental_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """All gains after landed documents came in week by week, from summaries that each batch updates."""
    store = working_store(spark, data_dir, "gains-store")
    docs = load_snapshot_documents(spark, table_path(data_dir, "snapshot_docs"))
    start_gains(store)
    week = F.date_trunc("week", "fetched_at")
    for row in docs.select(week.alias("week")).distinct().orderBy("week").collect():
        ingest_batch(store, docs.filter(week == F.lit(row["week"])), with_gains=True)
    return gains_of(current_summaries(store))


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    store = working_store(spark, data_dir)
    return run_refresh_all(store, table_path(data_dir, "roster_docs"), table_path(data_dir, "snapshot_docs"),
                           read_table(spark, data_dir, "rates"), f"{store.root}/reports")


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    out = reports_dir(spark, data_dir) + "/export"
    return export_report_files(Store(spark, data_dir), read_table(spark, data_dir, "rates"), out)
