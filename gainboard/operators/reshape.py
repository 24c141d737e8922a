"""Report layout: metric order, wide cells and report ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gainboard.functions.labels import matches_any_ci


def metric_first_rows(joined: DataFrame, metric: str) -> DataFrame:
    """Per metric, the sort key of its first row in report order.

    Report order is team (NULL last), rsn, metric, store time, id.  Rows of
    different metrics only tie on (team, rsn), where the metric name decides,
    so the first row of a metric is fixed by its smallest (team, rsn).
    """
    key = F.struct(F.col("team").isNull().alias("no_team"), F.col("team"), F.col("rsn"))
    return (joined.filter(F.col(metric).isNotNull())
                  .groupBy(F.col(metric).alias("metric"))
                  .agg(F.min(key).alias("first_key")))


def metric_order(joined: DataFrame, metric: str) -> DataFrame:
    """(metric, position): metrics numbered by first appearance in report order.

    The input has one row per metric after the aggregate, so the numbering
    window sees at most the metric catalogue.
    """
    firsts = metric_first_rows(joined, metric)
    w = Window.orderBy(F.col("first_key"), F.col("metric"))
    return firsts.select("metric", F.row_number().over(w).cast("int").alias("position"))


def metric_order_from_keys(latest: DataFrame, metric: str) -> DataFrame:
    """(metric, position) from per-series ``first_key`` values (see series_latest)."""
    firsts = latest.groupBy(F.col(metric).alias("metric")).agg(F.min("first_key").alias("first_key"))
    w = Window.orderBy(F.col("first_key"), F.col("metric"))
    return firsts.select("metric", F.row_number().over(w).cast("int").alias("position"))


def ordered_metrics(order: DataFrame) -> list[str]:
    """The metric list of a wide report, in column order: one name per metric of the game."""
    return [r["metric"] for r in order.orderBy("position").collect()]


def pivot_metrics(latest: DataFrame, metric: str, fields: Sequence[str], metrics: Sequence[str],
                  row_keys: Sequence[str] = ("rsn", "team")) -> DataFrame:
    """One row per player with ``cells``: one struct per metric, in order.

    ``latest`` holds one row per (player, metric).  Each player's entries are
    gathered into a map (bounded by the number of metrics) and read out in
    the report's metric order; a metric the player lacks gives a struct whose
    values are NULL.
    """
    entries = F.map_from_entries(F.collect_list(
        F.struct(F.col(metric), F.struct(*[F.col(f) for f in fields]))))
    # Sorted before the cells are laid out, since a sort works its input out twice.
    grouped = order_report(latest.groupBy(*row_keys).agg(entries.alias("_cells")), row_keys)
    names = F.array(*[F.lit(m) for m in metrics]) if metrics else F.array().cast("array<string>")
    # Each metric is looked up once, not once for every field.
    found = F.transform(names, lambda m: F.struct(m.alias("name"), F.element_at(F.col("_cells"), m).alias("cell")))
    cells = F.transform(found, lambda x: F.struct(x["name"].alias(metric), *[x["cell"][f].alias(f) for f in fields]))
    return grouped.select(*row_keys, cells.alias("cells"))


def select_report_columns(latest: DataFrame, metric: str, fields: Sequence[str],
                          metrics: Sequence[str], row_keys: Sequence[str] = ("rsn", "team")) -> DataFrame:
    """The flat layout of a wide report: ``<field>_<metric>`` columns.

    Used for delimited-text exports, which cannot hold nested cells.
    """
    cells = pivot_metrics(latest, metric, fields, metrics, row_keys)
    cols = [F.col(k) for k in row_keys]
    for i, m in enumerate(metrics):
        for f in fields:
            cols.append(F.col("cells")[i][f].alias(pivot_column_name(f, m)))
    return cells.select(*cols)


def order_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a report for output: each key ascending, NULLs last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def pivot_column_name(measure: str, metric: str) -> str:
    """Flat column name of one report cell: ``<measure>_<metric>``, trimmed."""
    return f"{measure}_{metric}".strip()


def filter_metrics(rows: DataFrame, metric: str, names: Sequence[str]) -> DataFrame:
    """Rows whose metric equals one of ``names`` ignoring case (stored spelling kept)."""
    return rows.filter(matches_any_ci(metric, names))

