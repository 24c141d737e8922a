"""Snapshot series: change since the previous snapshot, running gain, latest row.

A *series* is one player's history of one metric, ordered by store time
(NULL last) and then id.  For a reading ``m``:

* ``delta_m``  = ``m`` minus the previous reading; 0 on the first row and
  whenever either reading is NULL (so 10, NULL, 15, 18 gains 3).
* ``cumulative_m`` = running sum of ``delta_m``.
* the latest row is the last one in series order, even when its reading is
  NULL.

Ordinary series take one window over rows shuffled once by series.

Skew.  One player may hold a large share of all rows, so a series of more than
``HEAVY_ROWS`` rows is never handled by one task as a whole.  If there are any,
their rows are first split into *chunks* (series plus UTC day of the store
time); other series are one chunk each.  Deltas and running sums are computed
inside each chunk; a small per-chunk summary (first row, last row, chunk sum)
then carries the missing link -- the delta between the last row of one chunk
and the first row of the next -- and the gain of all earlier chunks.
Series-level results come straight from that summary without touching the
rows again; row-level results join the summary back on the chunk key, which
the rows are already partitioned by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gainboard.session import shared_root

CHUNK = "_chunk"
# Sentinel chunk for rows without a store time: sorts after every real day,
# matching the NULL-last series order, and keeps the chunk key non-NULL.
NULL_CHUNK_SECONDS = 253_402_214_400
# Chunks are UTC days or hours, whatever the session's time zone.
CHUNK_SECONDS = {"day": 86_400, "hour": 3_600}
# Rows above which a series is cut into chunks.
HEAVY_ROWS = 1_000_000


def _heavy_series(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Hashes of the keys of heavy series, or None if there are none.

    There is at most one for every ``HEAVY_ROWS`` rows.  Rows are first counted
    by the first key alone, which is cheap and mostly settles it.
    """
    if rows.groupBy(keys[0]).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > HEAVY_ROWS).isEmpty():
        return None
    heavy = rows.groupBy(F.xxhash64(*keys).alias("_heavy")).agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") > HEAVY_ROWS).select("_heavy")
    return None if heavy.isEmpty() else heavy


def _chunked(rows: DataFrame, keys: Sequence[str], heavy: DataFrame, chunk_unit: str) -> DataFrame:
    """Rows with their chunk; all rows of a series that isn't heavy fall into one."""
    marked = rows.withColumn("_key", F.xxhash64(*keys)).join(F.broadcast(heavy), F.col("_key") == F.col("_heavy"), "left")
    whole = F.timestamp_seconds(F.lit(0))
    chunk = F.when(F.col("_heavy").isNotNull(), F.col(CHUNK)).otherwise(whole)
    return _with_chunk(marked, chunk_unit).withColumn(CHUNK, chunk).drop("_key", "_heavy")


def in_chunks(rows: DataFrame, keys: Sequence[str], chunk_unit: str = "day") -> DataFrame:
    """Rows with the chunk of their series that one task may handle: all of it, unless it is heavy."""
    if (heavy := _heavy_series(rows, keys)) is None:
        return rows.withColumn(CHUNK, F.timestamp_seconds(F.lit(0)))
    return _chunked(rows, keys, heavy, chunk_unit)


def _whole_steps(rows: DataFrame, keys: Sequence[str], measures: Sequence[str], carry: Sequence[str] = (),
                 with_first_key: bool = False) -> DataFrame:
    """``series_steps`` with one task per series, and optionally the series' ``first_key`` so far.

    The hash in front of the keys changes no series; it lets the sort compare
    numbers where it would compare several texts.
    """
    w = Window.partitionBy("_series", *keys).orderBy(F.col("created_date").asc_nulls_last(), F.col("id"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tracked = list(dict.fromkeys([*measures, *carry]))
    before = rows.withColumn("_series", F.xxhash64(*keys)).select("*", *[F.lag(c).over(w).alias(f"previous_{c}") for c in tracked],
                         F.lead(F.lit(True)).over(w).isNull().alias("closes_series"))
    deltas = before.select("*", *[F.coalesce(F.col(m) - F.col(f"previous_{m}"), F.lit(0)).alias(f"delta_{m}") for m in measures])
    sums = deltas.select("*", *[F.sum(f"delta_{m}").over(running).alias(f"cumulative_{m}") for m in measures],
                         *([F.min(first_key()).over(running).alias("first_key")] if with_first_key else []))
    return sums.select(*rows.columns, *[f"{kind}_{m}" for m in measures for kind in ("delta", "cumulative")],
                       *[f"previous_{c}" for c in tracked], "closes_series", *(["first_key"] if with_first_key else []))


def _with_chunk(rows: DataFrame, chunk_unit: str) -> DataFrame:
    seconds = F.unix_seconds("created_date")
    start = seconds - F.pmod(seconds, F.lit(CHUNK_SECONDS[chunk_unit]))
    return rows.withColumn(CHUNK, F.timestamp_seconds(F.coalesce(start, F.lit(NULL_CHUNK_SECONDS))))


def _stand_in_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Non-NULL stand-ins for the series keys: each key's value (a typed
    default when NULL) and a NULL flag.

    A NULL key still forms a series of its own, yet windows and joins can
    use plain equality on the stand-ins, so a join back to the rows keeps the
    partitioning the rows' window already has instead of shuffling them again.
    """
    cols, names = [], []
    for i, k in enumerate(keys):
        dtype = rows.schema[k].dataType
        if isinstance(dtype, T.StringType):
            value = F.coalesce(F.col(k), F.lit(""))
        elif isinstance(dtype, T.NumericType):
            value = F.coalesce(F.col(k), F.lit(0).cast(dtype))
        else:
            value = F.coalesce(F.col(k).cast("string"), F.lit(""))
        cols += [value.alias(f"_kv{i}"), F.col(k).isNull().alias(f"_kn{i}")]
        names += [f"_kv{i}", f"_kn{i}"]
    return rows.select("*", *cols), names


def _chunk_local(rows: DataFrame, keys: Sequence[str], measures: Sequence[str],
                 carry: Sequence[str], head_cols: Sequence[str] = (),
                 with_first_key: bool = False) -> DataFrame:
    """Per-row deltas and running sums inside each chunk.

    Also marks the last row of each chunk and carries, on every row, the
    running values the chunk summary needs at that last row: the row count,
    the chunk's first values of ``head_cols`` and (optionally) the smallest
    report-order key so far.  All frames are running frames over the one
    sort the window already does, so no row is buffered or sorted again.
    """
    w = Window.partitionBy(*keys, CHUNK).orderBy(F.col("created_date").asc_nulls_last(), F.col("id"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tracked = list(dict.fromkeys([*measures, *carry]))
    position = F.row_number().over(w)
    out = rows.select("*", position.alias("_pos"),
                      F.lead(F.lit(True)).over(w).isNull().alias("_last_in_chunk"),
                      *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked])
    out = out.withColumn("_first", F.col("_pos") == 1)
    local_delta = {m: F.when(F.col("_first"), F.lit(0))
                       .otherwise(F.coalesce(F.col(m) - F.col(f"_prev_{m}"), F.lit(0))) for m in measures}
    out = out.select("*", *[d.alias(f"_ld_{m}") for m, d in local_delta.items()])
    extra = [F.sum(f"_ld_{m}").over(running).alias(f"_lc_{m}") for m in measures]
    if head_cols:
        extra.append(F.struct(*[F.first(c).over(running).alias(c) for c in head_cols]).alias("_head"))
    if with_first_key:
        extra.append(F.min(first_key()).over(running).alias("_fk"))
    if extra:
        out = out.select("*", *extra)
    return out


def first_key() -> Column:
    """Report-order key of a joined row: team (NULL last), then rsn."""
    return F.struct(F.col("team").isNull().alias("no_team"), F.col("team"), F.col("rsn"))


def _chunk_summary(local: DataFrame, keys: Sequence[str], measures: Sequence[str],
                   carry: Sequence[str], latest_cols: Sequence[str], with_first_key: bool) -> DataFrame:
    """One row per chunk, with the boundary delta and the gain of earlier chunks.

    The summary is the chunk's last row (see ``_chunk_local``): its running
    sums are the chunk sums, its position the row count.
    """
    tracked = list(dict.fromkeys([*measures, *carry]))
    last_cols = list(dict.fromkeys([*tracked, *latest_cols]))
    summary = local.filter(F.col("_last_in_chunk")).select(
        *keys, CHUNK, *(["_head"] if "_head" in local.columns else []),
        F.struct(*[F.col(c) for c in last_cols],
                 *[F.col(f"_ld_{m}").alias(f"_ld_{m}") for m in measures]).alias("_tail"),
        F.col("_pos").alias("_n"),
        *[F.col(f"_lc_{m}").alias(f"_ls_{m}") for m in measures],
        *(["_fk"] if with_first_key else []))
    ws = Window.partitionBy(*keys).orderBy(CHUNK)
    summary = summary.select("*", F.lag("_tail").over(ws).alias("_prev_tail"),
                             F.lead(F.lit(True)).over(ws).isNull().alias("_last_chunk"))
    boundary = {m: F.when(F.col("_prev_tail").isNull(), F.lit(0))
                    .otherwise(F.coalesce(F.col(f"_head.{m}") - F.col(f"_prev_tail.{m}"), F.lit(0)))
                for m in measures}
    summary = summary.select("*", *[b.alias(f"_bd_{m}") for m, b in boundary.items()])
    summary = summary.select("*", *[(F.col(f"_bd_{m}") + F.col(f"_ls_{m}")).alias(f"_ct_{m}") for m in measures])
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    if measures:
        summary = summary.select("*", *[F.coalesce(F.sum(f"_ct_{m}").over(before), F.lit(0)).alias(f"_off_{m}")
                                        for m in measures])
    return summary


def series_steps(rows: DataFrame, keys: Sequence[str], measures: Sequence[str],
                 carry: Sequence[str] = (), chunk_unit: str = "day") -> DataFrame:
    """Every row with ``delta_<m>`` and ``cumulative_<m>`` for each measure.

    ``carry`` names further columns whose previous-row value is wanted; they
    come back as ``previous_<c>`` (as do the measures themselves), and
    ``closes_series`` marks the last row of each series.  NULL keys form their
    own series.
    """
    if (heavy := _heavy_series(rows, keys)) is None:
        return _whole_steps(rows, keys, measures, carry)
    out_cols = [F.col(c) for c in rows.columns]
    rows, stand_in = _stand_in_keys(_chunked(rows, keys, heavy, chunk_unit), keys)
    tracked = list(dict.fromkeys([*measures, *carry]))
    local = _chunk_local(rows, stand_in, measures, carry, head_cols=tracked)
    # The summary also carries the original keys: when the caller keeps only
    # the columns the steps need, both branches of ``local`` then read the
    # same columns and Spark runs the rows' shuffle once for both.
    summary = _chunk_summary(local, stand_in, measures, carry, keys, False).select(
        *stand_in, CHUNK, "_prev_tail", "_last_chunk", *[F.col(f"_bd_{m}") for m in measures],
        *[F.col(f"_off_{m}") for m in measures])
    # Joined on exactly the keys the rows' window is partitioned by: only the
    # per-chunk summary moves.
    joined = local.join(summary, [*stand_in, CHUNK], "inner")
    for m in measures:
        out_cols.append(F.when(F.col("_first"), F.col(f"_bd_{m}")).otherwise(F.col(f"_ld_{m}"))
                        .alias(f"delta_{m}"))
        out_cols.append((F.col(f"_off_{m}") + F.col(f"_bd_{m}") + F.col(f"_lc_{m}")).alias(f"cumulative_{m}"))
    for c in tracked:
        out_cols.append(F.when(F.col("_first"), F.col(f"_prev_tail.{c}")).otherwise(F.col(f"_prev_{c}"))
                        .alias(f"previous_{c}"))
    out_cols.append((F.col("_last_in_chunk") & F.col("_last_chunk")).alias("closes_series"))
    return joined.select(*out_cols)


def series_latest(rows: DataFrame, keys: Sequence[str], measures: Sequence[str],
                  latest_cols: Sequence[str] = (), chunk_unit: str = "day",
                  with_first_key: bool = False) -> DataFrame:
    """One row per series: its latest row with the last change and total gain.

    Returns ``keys``, then ``latest_cols`` and each measure taken from the
    latest row, ``delta_<m>`` (its change from the row before) and
    ``cumulative_<m>`` (the gain since the first row).  With
    ``with_first_key`` it also returns ``first_key``: the smallest
    (team NULL last, team, rsn) over the series' rows, which fixes where
    its metric first appears in report order.
    """
    if (heavy := _heavy_series(rows, keys)) is None:
        steps = _whole_steps(rows, keys, measures, with_first_key=with_first_key).filter("closes_series")
        return steps.select(*keys, *[c for c in latest_cols if c not in measures],
                            *[c for m in measures for c in (m, f"delta_{m}", f"cumulative_{m}")],
                            *(["first_key"] if with_first_key else []))
    rows = _chunked(rows, keys, heavy, chunk_unit)
    local = _chunk_local(rows, keys, measures, (), head_cols=measures, with_first_key=with_first_key)
    summary = _chunk_summary(local, keys, measures, (), latest_cols, with_first_key)
    # The series' latest row sits in its last chunk; the gain of the whole
    # series is the earlier chunks' gain plus the last chunk's own.
    ws = Window.partitionBy(*keys).orderBy(CHUNK)
    running = ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if with_first_key:
        summary = summary.select("*", F.min("_fk").over(running).alias("first_key"))
    series = summary.filter(F.col("_last_chunk"))
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_tail.{c}").alias(c) for c in latest_cols if c not in measures]
    for m in measures:
        cols.append(F.col(f"_tail.{m}").alias(m))
        cols.append(F.when(F.col("_n") > 1, F.col(f"_tail._ld_{m}"))
                    .otherwise(F.col(f"_bd_{m}")).alias(f"delta_{m}"))
        cols.append((F.col(f"_off_{m}") + F.col(f"_ct_{m}")).alias(f"cumulative_{m}"))
    if with_first_key:
        cols.append(F.col("first_key"))
    return series.select(*cols)


def series_period_gains(rows: DataFrame, keys: Sequence[str], measures: Sequence[str],
                        latest_cols: Sequence[str] = (), chunk_unit: str = "day") -> DataFrame:
    """One row per series and period (UTC day by default) in which it has rows.

    Returns ``keys``, ``period`` (the period's start; NULL for the rows
    without a store time, which come after every period), ``opens`` (the
    series starts in this period), ``gain_<m>`` (the change over the period,
    counted from the last reading before it, so the gains of a series add up
    to its cumulative gain) and ``latest_cols`` taken from the period's last
    row.  Built from the chunk summary alone: rows are never joined back.
    """
    rows = _with_chunk(rows, chunk_unit)
    local = _chunk_local(rows, keys, measures, (), head_cols=measures)
    summary = _chunk_summary(local, keys, measures, (), latest_cols, False)
    sentinel = F.timestamp_seconds(F.lit(NULL_CHUNK_SECONDS))
    cols = [*[F.col(k) for k in keys],
            F.when(F.col(CHUNK) != sentinel, F.col(CHUNK)).alias("period"),
            F.col("_prev_tail").isNull().alias("opens"),
            *[F.col(f"_ct_{m}").alias(f"gain_{m}") for m in measures],
            *[F.col(f"_tail.{c}").alias(c) for c in latest_cols if c not in measures]]
    return summary.select(*cols)


def latest_rows(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The last row of each series (greatest store time, NULL last, then id).

    A plain aggregate: map-side partial aggregation keeps hot series cheap.
    """
    # NULL store time sorts last in the series, so it wins the latest row.
    order = F.struct(F.col("created_date").isNull().alias("_no_time"), F.col("created_date"), F.col("id"))
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in columns if c not in keys])


def later_min(rows: DataFrame, keys: Sequence[str], value: str = "id",
              chunk_unit: str = "day") -> DataFrame:
    """Each row with ``later_min_<value>``: the smallest value among rows of its
    series stored strictly later (NULL when none).  Rows without a store time
    are never compared and are left out.

    Chunked by day like the other series operators: inside a chunk a range
    frame over the store time (latest first) gives the minimum over strictly
    later rows; the chunk minima, one row per chunk, give the minimum over
    later chunks with a small window, joined back on the chunk key the rows
    are already partitioned by.
    """
    timed = rows.filter(F.col("created_date").isNotNull())
    # Rows carry their store time as micros only (turned back on output), so
    # the rows and the chunk branch read the same columns and share a shuffle.
    out_cols = [F.timestamp_micros("_t").alias(c) if c == "created_date" else F.col(c) for c in timed.columns]
    chunked, stand_in = _stand_in_keys(_with_chunk(timed, chunk_unit), keys)
    chunked = chunked.withColumn("_t", F.unix_micros("created_date")).drop("created_date")
    in_chunk = Window.partitionBy(*stand_in, CHUNK).orderBy(F.col("_t").desc())
    later_in_chunk = in_chunk.rangeBetween(Window.unboundedPreceding, -1)
    whole_chunk = Window.partitionBy(*stand_in, CHUNK)
    local = chunked.select("*", F.min(value).over(later_in_chunk).alias("_in_chunk"),
                           F.min(value).over(whole_chunk).alias("_cm"),
                           (F.row_number().over(in_chunk) == 1).alias("_chunk_row"))
    # Partitioned by the original keys (a window groups NULL keys as one), so
    # the chunk branch also reads them.
    later_chunks = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = local.filter(F.col("_chunk_row")).select(
        *stand_in, CHUNK, F.min("_cm").over(later_chunks).alias("_later_chunks"))
    out = local.join(chunks, [*stand_in, CHUNK], "inner")
    return out.select(*out_cols, F.least("_in_chunk", "_later_chunks").alias(f"later_min_{value}"))


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` without pulling them into one task.

    The sort is range-partitioned; the sorted result is checkpointed (to the
    session's checkpoint folder) so that partition boundaries stay fixed, and
    each row's position is the count of rows in earlier partitions plus its
    index inside its own partition.
    """
    shared_root(df.sparkSession)
    sorted_rows = df.orderBy(*order).checkpoint(eager=True)
    mono = F.monotonically_increasing_id()
    tagged = sorted_rows.withColumn("_mono", mono).withColumn("_part", F.shiftright("_mono", 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = F.col("_mono") - F.shiftleft(F.col("_part"), 33)
    return (tagged.join(F.broadcast(offsets), "_part", "inner")
                  .withColumn(name, (F.col("_before") + local + 1).cast("bigint"))
                  .drop("_mono", "_part", "_before"))
