"""Gains at regular times, estimated between snapshots taken at irregular ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gainboard.functions.timefmt import SECONDS_PER_DAY
from gainboard.operators.series import series_steps

MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def gains_at_midnights(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each series' gain at every midnight (UTC) from its first row to the last row of all.

    Between two rows the gain runs in a straight line, and after the last one
    it stays. Of rows with one store time the last one counts. Adds
    ``midnight`` and ``gain`` to the keys.
    """
    at = F.unix_micros("created_date")
    steps = series_steps(rows, keys, ["reading"])
    # Later rows of one moment have the larger id.
    points = steps.groupBy(*keys, at.alias("at")).agg(F.max_by("cumulative_reading", "id").alias("gain"))
    last = rows.agg(F.max(at)).first()[0] or 0
    in_order = Window.partitionBy(*keys).orderBy("at")
    lines = points.select("*", F.lead("at").over(in_order).alias("next_at"), F.lead("gain").over(in_order).alias("next_gain"))
    first_day = F.ceil(F.col("at") / MICROS_PER_DAY)
    # The next row's own midnight belongs to the next line.
    last_day = F.when(F.col("next_at").isNull(), F.floor(F.lit(last) / MICROS_PER_DAY)).otherwise(
        F.ceil(F.col("next_at") / MICROS_PER_DAY) - 1)
    lines = lines.withColumns({"_from": first_day, "_to": last_day}).filter("_from <= _to")
    lines = lines.withColumn("_day", F.explode(F.sequence("_from", "_to"))).withColumn("_midnight", F.col("_day") * MICROS_PER_DAY)
    passed = (F.col("_midnight") - F.col("at")) / (F.col("next_at") - F.col("at"))
    gain = F.col("gain") + F.coalesce((F.col("next_gain") - F.col("gain")) * passed, F.lit(0.0))
    return lines.select(*keys, F.timestamp_micros("_midnight").alias("midnight"), gain.alias("gain"))
