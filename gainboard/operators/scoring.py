"""Efficiency scores: gains divided by hand-kept hourly rates.

A series counts unless its metric contains an excluded fragment.  The score
of a player in a family is the sum of gain / rate over counted series; it is
NULL when any counted series lacks a non-zero rate, and 0.0 when nothing
counts.  Rates are a small fixed table, so Spark broadcasts them by size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gainboard.session import shared_root
from gainboard.functions.labels import contains_any
from gainboard.schemas import FAMILIES, Family

# Value ranges used to rank scores without one global sort task.
RANK_BUCKETS = 200


def usable_rates(rates: DataFrame) -> DataFrame:
    """One rate per (family, metric); repeated rows are identical copies."""
    return rates.dropDuplicates(["family", "metric"])


def excluded_flag(families: Sequence[Family] = FAMILIES,
                  exclusions: Mapping[str, Sequence[str]] | None = None):
    """Column: whether the row's metric is left out of its family's score."""
    expr = F.lit(False)
    for f in families:
        fragments = (exclusions or {}).get(f.name, f.excluded)
        expr = F.when(F.col("family") == F.lit(f.name), F.coalesce(contains_any("metric", fragments), F.lit(False))).otherwise(expr)
    return expr


def attach_rates(gains: DataFrame, rates: DataFrame,
                 families: Sequence[Family] = FAMILIES,
                 exclusions: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Gains with ``excluded``, ``rate`` and ``hours`` (NULL without a usable rate)."""
    known = usable_rates(rates).withColumn("rate_known", F.lit(True))
    joined = (gains.join(known, ["family", "metric"], "left")
                   .withColumn("rate_known", F.coalesce(F.col("rate_known"), F.lit(False))))
    hours = F.when(F.col("rate").isNotNull() & (F.col("rate") != 0), F.col("gain") / F.col("rate"))
    return (joined.withColumn("excluded", excluded_flag(families, exclusions))
                  .withColumn("hours", hours))


def efficiency_terms(gains: DataFrame, rates: DataFrame,
                     exclusions: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Each counted series with its gain, rate and the hours it is worth."""
    rated = attach_rates(gains, rates, FAMILIES, exclusions)
    return rated.filter(~F.col("excluded")).select(
        "rsn", "team", "family", "metric", F.col("gain").cast("bigint").alias("gain"), "rate", "hours")


def rate_weighted_sum(gains: DataFrame, rates: DataFrame,
                      exclusions: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """(rsn, team, family, score) for every player with rows in the family."""
    rated = attach_rates(gains, rates, FAMILIES, exclusions)
    counted = ~F.col("excluded")
    n_counted = F.count(F.when(counted, F.lit(1)))
    n_unrated = F.count(F.when(counted & F.col("hours").isNull(), F.lit(1)))
    total = F.sum(F.when(counted, F.col("hours")))
    score = (F.when(n_counted == 0, F.lit(0.0))
              .when(n_unrated > 0, F.lit(None).cast("double"))
              .otherwise(total))
    return rated.groupBy("rsn", "team", "family").agg(score.alias("score"))


def score_of(scores: DataFrame, family: Family) -> DataFrame:
    return (scores.filter(F.col("family") == F.lit(family.name))
                  .select("rsn", "team", F.col("score").alias(family.score)))


def side_by_side(scores: DataFrame) -> DataFrame:
    """One row per (rsn, team) with ehb, ehp and ehc.

    A grouped pivot over the three families (not joins), so a NULL team
    is kept as a group of its own.
    """
    cols = {f.name: f.score for f in FAMILIES}
    pick = [F.max(F.when(F.col("family") == F.lit(name), F.col("score"))).alias(score)
            for name, score in (("boss", cols["boss"]), ("skill", cols["skill"]), ("clue", cols["clue"]))]
    return scores.groupBy("rsn", "team").agg(*pick)


def competition_rank(scores: DataFrame, group: str = "family", value: str = "score",
                    buckets: int = RANK_BUCKETS) -> DataFrame:
    """Competition rank (1 + number of strictly greater values) per group.

    Equal values share a rank and the next rank skips; NULL values get NULL.
    To avoid one task sorting a whole group, values are cut into ranges by
    approximate quantiles; ranges are counted, their counts summed from the
    top, and distinct values are ranked only inside their own range.
    """
    probs = [i / buckets for i in range(1, buckets)]
    # The scores feed three branches; cut the lineage once instead of
    # recomputing them (written to the session's checkpoint folder).
    shared_root(scores.sparkSession)
    scores = scores.checkpoint(eager=True)
    scored = scores.filter(F.col(value).isNotNull())
    # Many rows may share one value, so ranks are worked out per distinct value.
    values = scored.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    cuts = values.groupBy(group).agg(
        F.array_distinct(F.percentile_approx(value, probs, 10 * buckets)).alias("_cuts"))
    bucketed = values.join(cuts, group, "inner").withColumn(
        "_bucket", F.size(F.filter(F.col("_cuts"), lambda c: c > F.col(value)))).drop("_cuts")
    counts = bucketed.groupBy(group, "_bucket").agg(F.sum("_n").alias("_n"))
    before = Window.unboundedPreceding, -1
    above = Window.partitionBy(group).orderBy("_bucket").rowsBetween(*before)
    offsets = counts.select(group, "_bucket", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"))
    inner = Window.partitionBy(group, "_bucket").orderBy(F.col(value).desc()).rowsBetween(*before)
    ranks = bucketed.withColumn("_higher", F.coalesce(F.sum("_n").over(inner), F.lit(0))).join(
        offsets, [group, "_bucket"], "inner")
    ranks = ranks.select(group, value, (F.col("_above") + F.col("_higher") + 1).cast("bigint").alias("rank"))
    ranked = scored.join(ranks, [group, value], "inner").select(*scored.columns, "rank")
    unranked = scores.filter(F.col(value).isNull()).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(unranked)
