"""The published reports: account totals, wide metric reports and scores.

Each wide report has one row per (rsn, team) and a ``cells`` array with one
entry per metric present, in the order metrics first appear in the joined
history sorted by team (NULL last), rsn, metric, store time and id.  Every
entry holds the player's latest reading of that metric, its last change and
its gain since the first snapshot (NULL values where the player lacks it).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.timefmt import utc_text
from gainboard.operators.gains import all_family_rows, latest_by_name, series_gains
from gainboard.operators.players import attach_players
from gainboard.operators.reshape import (filter_metrics, metric_order, metric_order_from_keys, ordered_metrics,
                                         order_report, pivot_metrics, select_report_columns)
from gainboard.operators.scoring import (competition_rank, efficiency_terms as _terms, rate_weighted_sum,
                                         score_of, side_by_side, attach_rates)
from gainboard.operators.series import series_latest
from gainboard.plans.common import publish_and_read, reports_dir, tables
from gainboard.schemas import BOSS, CLUE, EVENT_SKILLS, FAMILIES, SKILL, Family


@dataclass(frozen=True)
class WideSpec:
    """How one wide report is built from a fact table."""

    name: str
    family: Family
    measures: tuple[str, ...]
    fields: tuple[str, ...]          # cell fields after the metric name
    only: tuple[str, ...] | None = None  # case-insensitive allow-list of metrics


def _triple(m: str) -> tuple[str, ...]:
    return (m, f"delta_{m}", f"cumulative_{m}")


SKILLING_REPORT = WideSpec("skilling_report", SKILL, ("exp", "ehp"),
                           (*_triple("exp"), *_triple("ehp"), "created_date"))
BOSSING_REPORT = WideSpec("bossing_report", BOSS, ("kills", "ehb"),
                          (*_triple("kills"), *_triple("ehb"), "created_date"))
CLUES_REPORT = WideSpec("clues_report", CLUE, ("clue_completions",),
                        (*_triple("clue_completions"), "created_date"))
EVENT_SKILLS_REPORT = WideSpec("event_skills_report", SKILL, ("exp",),
                               ("cumulative_exp", "created_date"), EVENT_SKILLS)
WIDE_REPORTS = (SKILLING_REPORT, BOSSING_REPORT, CLUES_REPORT, EVENT_SKILLS_REPORT)
STATS_MEASURES = ("ehb", "ehp", "ehc")


def family_latest(facts: dict[str, DataFrame], players: DataFrame,
                  families: Sequence[Family] = FAMILIES) -> DataFrame:
    """Latest row of every (rsn, family, metric) series, all families in one pass.

    Columns: rsn, family, metric, team, created_date, then ``reading`` and
    ``hours`` each with ``delta_`` and ``cumulative_``, and ``first_key``
    (where the series' metric first appears in report order).
    """
    return latest_by_name(all_family_rows(facts, families), players, ["reading", "hours"], with_first_key=True)


def spec_latest(latest: DataFrame, spec: WideSpec, skills: Sequence[str] | None = None) -> DataFrame:
    """The long latest rows of one report, with the report's column names."""
    fam = spec.family
    rows = latest.filter(F.col("family") == F.lit(fam.name))
    only = skills if skills is not None else spec.only
    if only is not None:
        rows = filter_metrics(rows, "metric", only)
    names = {"reading": fam.reading, "hours": fam.hours}
    cols = [F.col("rsn"), F.col("team"), F.col("metric").alias(fam.metric), F.col("created_date"),
            F.col("first_key")]
    for source, target in names.items():
        if target in spec.measures:
            cols += [F.col(source).alias(target), F.col(f"delta_{source}").alias(f"delta_{target}"),
                     F.col(f"cumulative_{source}").alias(f"cumulative_{target}")]
    return rows.select(*cols)


def build_wide_report(latest: DataFrame, spec: WideSpec, metrics: Sequence[str] | None = None,
                      flat: bool = False) -> DataFrame:
    """A wide report from the report's long latest rows (see ``spec_latest``).

    ``metrics`` fixes the cell order; by default it is discovered from the
    data (first appearance in report order), which runs one small job.
    """
    metric = spec.family.metric
    if metrics is None:
        metrics = ordered_metrics(metric_order_from_keys(latest, metric))
    shown = latest.withColumn("created_date", utc_text("created_date"))
    build = select_report_columns if flat else pivot_metrics
    return build(shown, metric, spec.fields, metrics)


def build_stats_report(stats: DataFrame, players: DataFrame) -> DataFrame:
    """Latest account totals per player with last change and gain (12 columns)."""
    joined = attach_players(stats, players)
    latest = series_latest(joined, ["rsn"], list(STATS_MEASURES), ["team", "created_date"])
    cols = ["rsn", "team", *[c for m in STATS_MEASURES for c in _triple(m)]]
    out = latest.select(*cols, utc_text("created_date").alias("created_date"))
    return order_report(out, ["team", "rsn"])


def build_series_gains(facts: DataFrame, players: DataFrame, spec: WideSpec) -> DataFrame:
    """Long form of a wide report: the latest row of every (rsn, metric) series."""
    latest = spec_latest(family_latest({spec.family.table: facts}, players, [spec.family]), spec)
    metric = spec.family.metric
    cols = ["rsn", "team", metric, *[c for m in spec.measures for c in _triple(m)], "created_date"]
    return latest.select(*cols)


def gains_from_latest(latest: DataFrame) -> DataFrame:
    """(rsn, team, family, metric, gain) from the long latest rows."""
    return latest.select("rsn", "team", "family", "metric", F.col("cumulative_reading").alias("gain"))


def build_scores(facts: dict[str, DataFrame], players: DataFrame, rates: DataFrame,
                 families: Sequence[Family] = FAMILIES, exclusions=None) -> DataFrame:
    """(rsn, team, family, score) for the given families in one pass."""
    gains = series_gains(all_family_rows(facts, families), players)
    return rate_weighted_sum(gains, rates, exclusions)


def efficiency_from_latest(latest: DataFrame, rates: DataFrame, exclusions=None) -> DataFrame:
    """The three scores side by side, one row per (rsn, team)."""
    scores = rate_weighted_sum(gains_from_latest(latest), rates, exclusions)
    return order_report(side_by_side(scores), ["team", "rsn"])


def build_efficiency_report(facts: dict[str, DataFrame], players: DataFrame,
                            rates: DataFrame, exclusions=None) -> DataFrame:
    scores = build_scores(facts, players, rates, FAMILIES, exclusions)
    return order_report(side_by_side(scores), ["team", "rsn"])


# ----------------------------------------------------------------------------
# Named jobs over a folder of tables.

def _wide(spark: SparkSession, data_dir: str, spec: WideSpec) -> DataFrame:
    t = tables(spark, data_dir, spec.family.table, "players")
    latest = family_latest({spec.family.table: t[spec.family.table]}, t["players"], [spec.family])
    rows = spec_latest(latest, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = publish_and_read(spark, build_wide_report(rows, spec), reports_dir(spark, data_dir), spec.name)
    finally:
        rows.unpersist()
    return order_report(out, ["rsn", "team"])


def skilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wide(spark, data_dir, SKILLING_REPORT)


def bossing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wide(spark, data_dir, BOSSING_REPORT)


def clues_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wide(spark, data_dir, CLUES_REPORT)


def event_skills_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wide(spark, data_dir, EVENT_SKILLS_REPORT)


def basic_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "stats", "players")
    report = build_stats_report(t["stats"], t["players"])
    out = publish_and_read(spark, report, reports_dir(spark, data_dir), "stats_report")
    return order_report(out, ["team", "rsn"])


def _series(spark: SparkSession, data_dir: str, spec: WideSpec) -> DataFrame:
    t = tables(spark, data_dir, spec.family.table, "players")
    return build_series_gains(t[spec.family.table], t["players"], spec)


def series_gains_skilling(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir, SKILLING_REPORT)


def series_gains_bossing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir, BOSSING_REPORT)


def series_gains_clues(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir, CLUES_REPORT)


def _family_score(spark: SparkSession, data_dir: str, family: Family) -> DataFrame:
    t = tables(spark, data_dir, family.table, "players", "rates")
    scores = build_scores({family.table: t[family.table]}, t["players"], t["rates"], [family])
    return score_of(scores, family)


def boss_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_score(spark, data_dir, BOSS)


def skill_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_score(spark, data_dir, SKILL)


def clue_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_score(spark, data_dir, CLUE)


def _all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return tables(spark, data_dir, "skilling", "bossing", "clues", "players", "rates")


def efficiency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _all(spark, data_dir)
    report = build_efficiency_report(t, t["players"], t["rates"])
    out = publish_and_read(spark, report, reports_dir(spark, data_dir), "efficiency_report")
    return order_report(out, ["team", "rsn"])


def corrected_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The efficiency scores beside those without the effect of missing, unranked and falling readings.

    There a series gains its highest usable reading less its first usable one;
    a reading is usable unless it is missing or negative.
    """
    t = _all(spark, data_dir)
    official = side_by_side(build_scores(t, t["players"], t["rates"]))
    rows = attach_players(all_family_rows(t).filter(F.col("metric").isNotNull()), t["players"])
    usable = F.when(F.col("reading") >= 0, F.col("reading"))
    place = F.struct(F.col("created_date").isNull(), "created_date", "id")
    gains = rows.groupBy("rsn", "team", "family", "metric").agg(
        F.coalesce(F.max(usable) - F.min_by(usable, F.when(usable.isNotNull(), place)), F.lit(0)).alias("gain"))
    corrected = side_by_side(rate_weighted_sum(gains, t["rates"])).select(
        F.col("rsn").alias("_rsn"), F.col("team").alias("_team"), *[F.col(s).alias(f"corrected_{s}") for s in ("ehb", "ehp", "ehc")])
    same = (F.col("rsn") == F.col("_rsn")) & F.col("team").eqNullSafe(F.col("_team"))
    return official.join(corrected, same).drop("_rsn", "_team")


def efficiency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _all(spark, data_dir)
    scores = build_scores(t, t["players"], t["rates"])
    return competition_rank(scores).select("rsn", "team", "family", "score", "rank")


def efficiency_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _all(spark, data_dir)
    gains = series_gains(all_family_rows(t), t["players"])
    return _terms(gains, t["rates"])


def _metrics_by_player(t: dict[str, DataFrame]) -> DataFrame:
    """Which metrics each player has rows in; only distinct pairs meet the players."""
    pairs = all_family_rows(t).select("player_id", "family", "metric").distinct()
    return attach_players(pairs, t["players"])


def unrated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored metrics without a usable rate, and how many players they affect."""
    t = _all(spark, data_dir)
    played = _metrics_by_player(t).filter(F.col("metric").isNotNull()).withColumn("gain", F.lit(0))
    rated = attach_rates(played, t["rates"]).filter(~F.col("excluded"))
    problem = (F.when(~F.col("rate_known"), F.lit("missing"))
                .when(F.col("rate").isNull(), F.lit("null"))
                .when(F.col("rate") == 0, F.lit("zero")))
    return (rated.withColumn("problem", problem).filter(F.col("problem").isNotNull())
                 .groupBy("family", "metric", "problem")
                 .agg(F.countDistinct("rsn").alias("n_players")))


def metric_order_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column order of the skill, boss and clue reports."""
    t = tables(spark, data_dir, "skilling", "bossing", "clues", "players")
    joined = _metrics_by_player(t)
    parts = [metric_order(joined.filter(F.col("family") == F.lit(f.name)), "metric")
             .withColumn("family", F.lit(f.name)) for f in FAMILIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("family", "metric", "position")


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team leaderboard: summed efficiency scores per team.

    Per team (exact text, NULL team a group of its own): players with any
    scored family, the sums of ehb, ehp and ehc over players whose score is
    known, how many (player, family) scores are NULL for want of a rate, the
    total hours and the team's rank on that total.
    """
    t = _all(spark, data_dir)
    scores = build_scores(t, t["players"], t["rates"])
    fam = {f.name: f.score for f in FAMILIES}
    per_team = scores.groupBy("team").agg(
        F.countDistinct("rsn").alias("n_players"),
        *[F.sum(F.when(F.col("family") == F.lit(name), F.col("score"))).alias(score)
          for name, score in fam.items()],
        F.count_if(F.col("score").isNull()).alias("n_unscored"))
    total = sum((F.coalesce(F.col(s), F.lit(0.0)) for s in fam.values()), F.lit(0.0))
    per_team = per_team.withColumn("total_hours", total).withColumn("_all", F.lit("teams"))
    ranked = competition_rank(per_team, group="_all", value="total_hours")
    return ranked.select("team", "n_players", "ehp", "ehb", "ehc", "n_unscored", "total_hours", "rank")
