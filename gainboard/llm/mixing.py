"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from gainboard.llm.storage import keep

BLANK = r"\x20\x09-\x0D"
# Size levels per doubling of a document's size.
LEVELS = 8
# Documents of one source and level are numbered in this many groups, so that
# a source or a size holding much of the table is spread over tasks.
GROUPS = 256


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL.

    Each word shrinks to one character together with the blanks around it, so
    no list of words is built.
    """
    shrunk = F.regexp_replace(text, f"[{BLANK}]*+[^{BLANK}]++[{BLANK}]*+", "w")
    return F.when(text.rlike(f"[^{BLANK}]"), F.length(shrunk)).otherwise(0).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Target size per source, from one row per source (``source``, ``source_size``).

    Sources in code point order, NULL last, take ``weights`` in turn and share
    the size of all sources by weight. A target stops at ``most_repeats``
    times its source's size and the others share the excess. The windows are
    over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = totals.select("source", "source_size", (F.col("source_size") * float(most_repeats)).alias("_cap"),
                            F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("_weight"))
    # Sources in the order in which they fill up as the shared level rises.
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    so_far = filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    unfilled = total - F.sum("_cap").over(so_far) + F.col("_cap")
    levels = weighed.select("*", (unfilled / F.sum("_weight").over(onward)).alias("_level"))
    # The first source that does not fill up sets the level for all after it.
    open_level = F.when(F.col("_level") * F.col("_weight") < F.col("_cap"), F.col("_level"))
    return levels.select("source", "source_size", F.coalesce(
        F.first(open_level, ignorenulls=True).over(so_far) * F.col("_weight"), F.col("_cap")).alias("target"))


def level_rates(levels: DataFrame, targets: DataFrame, most_repeats: float, seed: int) -> DataFrame:
    """Expected copies per document for every source and size level.

    ``levels`` has ``source``, ``level``, ``n`` documents and their ``words``.
    From the largest level down, the rate is what is left of the target over
    the words left, so that smaller documents make up for what rounding did to
    larger ones. ``start`` is the running sum of expected copies before the
    level, with the source's random offset. A source has a few levels per
    doubling of size, so one row holds them all.
    """
    listed = levels.groupBy("source").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("level")).alias("down"), "n", "words"))).alias("levels"))
    listed = listed.join(targets, listed["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**30)) / 2.0**30

    def step(done: Column, level: Column) -> Column:
        rate = F.when(done["size"] > 0, F.least(F.greatest(done["target"] / done["size"], F.lit(0.0)),
                                                F.lit(float(most_repeats)))).otherwise(0.0)
        end = done["end"] + level["n"] * rate
        copies = F.floor(end) - F.floor(done["end"])
        return F.struct((done["target"] - copies * level["words"] / level["n"]).alias("target"),
                        (done["size"] - level["words"]).alias("size"), end.alias("end"),
                        F.concat(done["rates"], F.array(F.struct(
                            (-level["down"]).alias("level"), done["end"].alias("start"), rate.alias("rate")))).alias("rates"))

    none = F.array().cast("array<struct<level: int, start: double, rate: double>>")
    rates = F.aggregate("levels", F.struct(F.col("target"), F.col("source_size").alias("size"), offset.alias("end"),
                                           none.alias("rates")), step, lambda done: done["rates"])
    return listed.select("source", "source_size", "target", F.inline(rates))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (1, 2, 3), most_repeats: float = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (see ``source_targets``), ``copies`` and
    ``taken`` (copies times size). Each document has an expected number of
    copies, about target over source size (see ``level_rates``). Their running
    sum within the source, started at one random offset, emits a copy at each
    whole number it crosses, so a document gets its expected number rounded up
    or down, and at most ``most_repeats``.

    A NULL source is a source of its own. NULL and blank texts have size 0.
    Repeated rows count each for themselves. Other columns are ignored.
    """
    size = word_count(F.col(text_col))
    sized = keep(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"))
                 .withColumn("level", F.when(F.col("size") > 0, F.floor(F.log2("size") * LEVELS)).otherwise(-1).cast("int"))
                 .withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)).cast("int")), "mix-sizes")
    groups = sized.groupBy("source", "level", "group").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    levels = groups.groupBy("source", "level").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    targets = source_targets(levels.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_repeats)
    rates = level_rates(levels, targets, most_repeats, seed)

    # A document's place in its level: the groups before its own, then its place there.
    earlier = Window.partitionBy("source", "level").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("source", "level", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    groups = groups.join(rates, groups["source"].eqNullSafe(rates["source"]) & (groups["level"] == rates["level"])).drop(
        rates["source"], rates["level"])
    placed = sized.withColumn("place", F.row_number().over(
        Window.partitionBy("source", "level", "group").orderBy("doc_id", "size")))
    placed = placed.join(groups, placed["source"].eqNullSafe(groups["source"]) & (placed["level"] == groups["level"])
                         & (placed["group"] == groups["group"])).drop(groups["source"])

    place = F.col("before") + F.col("place")
    copies = F.floor(F.col("start") + place * F.col("rate")) - F.floor(F.col("start") + (place - 1) * F.col("rate"))
    return placed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).alias("taken"))
