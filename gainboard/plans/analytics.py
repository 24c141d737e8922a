"""Competition analytics: team standings, leaders, progress and distributions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gainboard.functions.timefmt import utc_day
from gainboard.operators.gains import all_family_rows, series_gains
from gainboard.operators.membership import attach_memberships, membership_spans
from gainboard.operators.players import attach_players
from gainboard.operators.reshape import order_report
from gainboard.operators.series import latest_rows, series_period_gains, series_steps
from gainboard.operators.timeline import daily_account_totals, daily_family_hours, score_timeline
from gainboard.operators.topk import top_k_per_group
from gainboard.plans.common import tables
from gainboard.plans.jobs import ingest_batch, load_roster_batch, working_store
from gainboard.sources.documents import load_roster_documents, load_snapshot_documents
from gainboard.sources.tables import table_path

SERIES = ["player_id", "family", "metric"]
WINDOW_FROM = datetime(2026, 3, 16, tzinfo=timezone.utc)
WINDOW_TO = datetime(2026, 4, 20, tzinfo=timezone.utc)
AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)
QUANTILE_ACCURACY = 10_000   # relative rank error 1/10000
DISTINCT_RSD = 0.01          # relative standard deviation of distinct counts


def _facts(spark: SparkSession, data_dir: str, *extra: str) -> dict[str, DataFrame]:
    return tables(spark, data_dir, "skilling", "bossing", "clues", *extra)


def _gains(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _facts(spark, data_dir, "players")
    return series_gains(all_family_rows(t), t["players"])


def _ts(value: datetime) -> F.Column:
    return F.lit(value.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f+00:00")).cast("timestamp")


def team_metric_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gains(spark, data_dir).groupBy("team", "family", "metric").agg(
        F.count(F.lit(1)).alias("n_players"), F.sum("gain").cast("bigint").alias("total_gain"))


def top_gainers_per_metric(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    gains = _gains(spark, data_dir)
    order = [F.col("gain").desc(), F.col("rsn").asc()]
    top = top_k_per_group(gains, ["family", "metric"], order, k, salt_on="rsn")
    return top.select("family", "metric", "position", "rsn", "team", F.col("gain").cast("bigint"))


def daily_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = series_steps(all_family_rows(_facts(spark, data_dir)), SERIES, ["reading"])
    return steps.groupBy(*SERIES, utc_day("created_date").alias("day")).agg(
        F.sum("delta_reading").cast("bigint").alias("gain"), F.count(F.lit(1)).alias("n_rows"))


def window_gains(spark: SparkSession, data_dir: str, from_ts: datetime = WINDOW_FROM,
                 to_ts: datetime = WINDOW_TO) -> DataFrame:
    """Gain per player and metric from rows stored in [from_ts, to_ts)."""
    t = _facts(spark, data_dir, "players")
    # A change looks back only, so rows stored later are not even read.
    rows = all_family_rows(t).filter(F.col("created_date") < _ts(to_ts))
    steps = series_steps(attach_players(rows, t["players"]), SERIES, ["reading"])
    inside = steps.filter(F.col("created_date") >= _ts(from_ts))
    return inside.groupBy("rsn", "team", "family", "metric").agg(
        F.sum("delta_reading").cast("bigint").alias("gain"))


def as_of_readings(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Each series' reading as it stood at ``as_of`` (later rows ignored)."""
    rows = all_family_rows(_facts(spark, data_dir)).filter(F.col("created_date") <= _ts(as_of))
    latest = latest_rows(rows, SERIES, ["id", "reading", "created_date"])
    return latest.select(*SERIES, "id", "reading", "created_date")


def approx_gain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    q = F.percentile_approx("gain", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = _gains(spark, data_dir).groupBy("family", "metric").agg(q.alias("_q"))
    return out.select("family", "metric", *[F.col("_q")[i].cast("bigint").alias(n)
                                            for i, n in enumerate(("p50", "p90", "p99"))])


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    active = F.approx_count_distinct(F.when(F.col("gain") > 0, F.col("rsn")), DISTINCT_RSD)
    return _gains(spark, data_dir).groupBy("family", "metric").agg(active.alias("active_players"))


def gains_by_team_at_the_time(facts: dict[str, DataFrame], players: DataFrame, rosters: DataFrame) -> DataFrame:
    """Gains per competition, team and metric, each credited to the team its player was on when it was stored.

    A row counts in every competition whose latest list at that time holds its
    player. Rows without a store time or a metric count nowhere.
    """
    rows = all_family_rows(facts).filter(F.col("metric").isNotNull()).select("id", *SERIES, "reading", "created_date")
    steps = series_steps(rows, SERIES, ["reading"]).select(*SERIES, "created_date", "delta_reading")
    named = steps.join(players.select(F.col("id").alias("player_id"), "rsn"), "player_id")
    return attach_memberships(named, membership_spans(rosters)).groupBy("competition_id", "team", "family", "metric").agg(
        F.countDistinct("player_id").alias("n_players"), F.sum("delta_reading").cast("bigint").alias("gain"))


def team_gains_at_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team gains over the stored history and all landed documents, as teams were made up at each moment."""
    store = working_store(spark, data_dir, "team-gains")
    rosters = load_roster_documents(spark, table_path(data_dir, "roster_docs"))
    load_roster_batch(store, rosters)
    ingest_batch(store, load_snapshot_documents(spark, table_path(data_dir, "snapshot_docs")))
    facts = {name: store.read(name) for name in ("skilling", "bossing", "clues")}
    return gains_by_team_at_the_time(facts, store.read("players"), rosters)


def player_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and UTC day with stored rows: the efficiency scores (ehp,
    ehb, ehc) and the account totals as they stood at the end of that day,
    the series behind progress charts.  Series are keyed by name, as in the
    reports; rows without a store time belong to no day.
    """
    t = _facts(spark, data_dir, "players", "stats", "rates")
    joined = attach_players(all_family_rows(t).filter(F.col("metric").isNotNull()), t["players"])
    periods = series_period_gains(joined, ["rsn", "family", "metric"], ["reading"],
                                  ["team", "created_date", "id"])
    hours = daily_family_hours(periods, t["rates"])
    totals = daily_account_totals(attach_players(t["stats"], t["players"]))
    return order_report(score_timeline(hours, totals), ["rsn", "day"])


def player_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is still playing: each registered player's last snapshot, last rise
    of any reading, days (UTC) with a rise and longest run of such days.

    Rows without a store time do not count.  Players without rows or rises
    have NULL times and counts of 0.
    """
    t = _facts(spark, data_dir, "players")
    rows = all_family_rows(t).filter(F.col("created_date").isNotNull()).select(
        "id", *SERIES, "reading", "created_date")
    steps = series_steps(rows, SERIES, ["reading"])
    rise = F.col("reading") > F.col("previous_reading")
    days = steps.groupBy("player_id", utc_day("created_date").alias("day")).agg(
        F.max("created_date").alias("stored_at"), F.max(F.when(rise, F.col("created_date"))).alias("gain_at"))
    # Days in unbroken succession keep the same distance to their number among the active days.
    by_day = Window.partitionBy("player_id", F.col("gain_at").isNull()).orderBy("day")
    runs = days.withColumn("run", F.date_sub("day", F.row_number().over(by_day))).groupBy(
        "player_id", "run").agg(F.max("stored_at").alias("stored_at"), F.max("gain_at").alias("gain_at"),
                                F.count("gain_at").alias("active"))
    activity = runs.groupBy(F.col("player_id").alias("id")).agg(
        F.max("stored_at").alias("last_stored_at"), F.max("gain_at").alias("last_gain_at"),
        F.sum("active").alias("active_days"), F.max("active").alias("longest_streak"))
    none = F.lit(0).cast("bigint")
    return t["players"].join(activity, "id", "left").select(
        F.col("id").alias("player_id"), "rsn", "team", "last_stored_at", "last_gain_at",
        F.coalesce("active_days", none).alias("active_days"), F.coalesce("longest_streak", none).alias("longest_streak"))
