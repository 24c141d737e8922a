"""Daily summaries of gains that answer for any range of days without the history.

A summary is one small row per family, metric and day: a sketch of how the
day's gains are spread, and one of the players who gained. Sketches of several
days merge into that of the whole range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sizes of the sketches: ranks are right within about 0.3%, numbers of players within about 1%.
SPREAD_SIZE, PLAYERS_LOG_SIZE = 1000, 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarise_days(daily: DataFrame) -> DataFrame:
    """One row per family, metric and day of ``daily`` gains per player."""
    counted = daily.filter(F.col("metric").isNotNull() & F.col("day").isNotNull())
    return counted.groupBy("family", "metric", "day").agg(
        F.kll_sketch_agg_bigint("gain", F.lit(SPREAD_SIZE)).alias("gains"),
        F.hll_sketch_agg(F.when(F.col("gain") > 0, F.col("player_id")), F.lit(PLAYERS_LOG_SIZE)).alias("players"))


def weeks_of(summaries: DataFrame) -> DataFrame:
    """Every week, from Monday to Sunday, with gains."""
    monday = F.date_trunc("week", "day").cast("date")
    return summaries.select(monday.alias("from_day")).distinct().withColumn("to_day", F.date_add("from_day", 6))


def gains_between(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Players who gained, and quantiles of the gains per player and day, for each range of days (both included)."""
    days = ranges.select("from_day", "to_day", F.explode(F.sequence("from_day", "to_day")).alias("day")).distinct()
    merged = summaries.join(days, "day").groupBy("from_day", "to_day", "family", "metric").agg(
        F.kll_merge_agg_bigint("gains", F.lit(SPREAD_SIZE)).alias("gains"), F.hll_union_agg("players").alias("players"))
    return merged.select("from_day", "to_day", "family", "metric", F.hll_sketch_estimate("players").alias("active_players"),
                         *[F.kll_sketch_get_quantile_bigint("gains", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
