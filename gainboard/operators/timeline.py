"""Progress over time: efficiency scores and account totals at each day's end.

A family score is the sum of gain / rate over a player's counted series, and
a series' gain is the sum of its per-day gains, so the score at the end of a
day is the running sum, over the player's days, of the hours gained each
day.  The rules of the end-of-history score hold day by day:

* a family in which the player has no rows yet has no score (NULL);
* a family whose counted series include one without a usable rate is NULL
  from the day that series starts;
* a family whose rows are all excluded from scoring scores 0.0.

Per-row work happens in the chunked series operator (skew-proof); what is
left has one row per player and day, so the running window over one
player's days stays small even for a player who holds many rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gainboard.functions.timefmt import utc_day
from gainboard.operators.scoring import attach_rates
from gainboard.schemas import FAMILIES

ACCOUNT_TOTALS = ("ehb", "ehp", "ehc")


def _team_key(kind: F.Column) -> F.Column:
    """Orders rows of one day: the latest stored row names the day's team
    (ties on store time and id go to the larger kind, then team)."""
    return F.struct(F.col("created_date"), F.col("id"), kind.alias("kind"), F.col("team"))


def daily_family_hours(period_gains: DataFrame, rates: DataFrame,
                       exclusions: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Per (rsn, day, family): hours gained, series opened without a usable
    rate, and the key of the day's last row.

    ``period_gains`` comes from ``series_period_gains`` over
    (rsn, family, metric) with ``reading`` and the latest team, store time
    and id.  The period of rows without a store time belongs to no day.
    """
    gains = (period_gains.filter(F.col("period").isNotNull())
                         .withColumnRenamed("gain_reading", "gain"))
    rated = attach_rates(gains, rates, FAMILIES, exclusions)
    counted = ~F.col("excluded")
    return rated.groupBy("rsn", utc_day("period").alias("day"), "family").agg(
        F.sum(F.when(counted, F.col("hours"))).alias("hours"),
        F.count_if(counted & F.col("hours").isNull() & F.col("opens")).alias("unrated_new"),
        F.max(_team_key(F.col("family"))).alias("team_key"))


def daily_account_totals(stats: DataFrame) -> DataFrame:
    """Per (rsn, day): the account totals of the day's last stats row."""
    timed = stats.filter(F.col("created_date").isNotNull())
    order = F.struct(F.col("created_date"), F.col("id"))
    return timed.groupBy("rsn", utc_day("created_date").alias("day")).agg(
        F.max_by(F.struct(*[F.col(c) for c in ACCOUNT_TOTALS]), order).alias("totals"),
        F.max(_team_key(F.lit("stats"))).alias("team_key"))


def score_timeline(family_hours: DataFrame, account_totals: DataFrame) -> DataFrame:
    """One row per (rsn, day) with any stored row: team, the three efficiency
    scores and the account totals as they stood at the end of that day."""
    fam = family_hours.withColumn("totals", F.lit(None).cast(account_totals.schema["totals"].dataType))
    acct = account_totals.select("rsn", "day", F.lit("stats").alias("family"),
                                 F.lit(None).cast("double").alias("hours"),
                                 F.lit(0).cast("bigint").alias("unrated_new"), "team_key", "totals")
    both = fam.unionByName(acct)
    per_day = []
    for f in FAMILIES:
        is_f = F.col("family") == F.lit(f.name)
        per_day += [F.sum(F.when(is_f, F.col("hours"))).alias(f"_h_{f.score}"),
                    F.sum(F.when(is_f, F.col("unrated_new"))).alias(f"_u_{f.score}"),
                    F.count_if(is_f).alias(f"_p_{f.score}")]
    days = both.groupBy("rsn", "day").agg(
        *per_day, F.max("team_key").alias("team_key"), F.max("totals").alias("totals"))
    w = Window.partitionBy("rsn").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.col("rsn"), F.col("team_key.team").alias("team"), F.col("day")]
    for f in FAMILIES:
        seen = F.sum(f"_p_{f.score}").over(w)
        unrated = F.sum(f"_u_{f.score}").over(w)
        hours = F.coalesce(F.sum(f"_h_{f.score}").over(w), F.lit(0.0))
        cols.append(F.when(seen == 0, F.lit(None).cast("double"))
                     .when(unrated > 0, F.lit(None).cast("double"))
                     .otherwise(hours).alias(f.score))
    totals = F.last("totals", ignorenulls=True).over(w)
    cols += [totals[c].alias(f"account_{c}") for c in ACCOUNT_TOTALS]
    return days.select(*cols)
