"""Finding players who changed their name by the counters they carried over.

A renamed player starts again as a new name whose first readings continue the
old name's last ones: every counter is a little higher or unchanged, while two
different players differ widely in most of them.
"""

from __future__ import annotations

from math import ceil, log
from zlib import crc32

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gainboard.schemas import BOSS, SKILL
from gainboard.session import fresh_folder

# Width of a level on the logarithmic scale of readings. Each counter more in a
# block divides the names that share it by chance by about LIKELY_LEVELS.
LEVEL_WIDTH, LIKELY_LEVELS = 1.5, 4
# In how many orders counters are lined up for blocks: more find names that moved further.
ORDERS = 4
# Mean difference of logarithms between readings up to which two names may be one player.
MOST_APART = 1.0


def counter_profiles(rows: DataFrame, name: str) -> DataFrame:
    """First and last known reading of every counter per name, and when the name was seen first and last.

    Missing and unranked readings say nothing and are left out.
    """
    known = rows.filter((F.col("reading") >= 0) & F.col("metric").isNotNull() & F.col("created_date").isNotNull())
    ends = known.groupBy(name, "family", "metric").agg(
        F.min_by("reading", "created_date").alias("first"), F.max_by("reading", "created_date").alias("last"),
        F.min("created_date").alias("from"), F.max("created_date").alias("to"))

    def counters(end: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "family", "metric"), end))).alias(f"{end}_counters")
    return ends.groupBy(F.col(name).alias("name")).agg(
        F.min("from").alias("started_at"), F.max("to").alias("ended_at"), counters("first"), counters("last"))


def _with_levels(profiles: DataFrame, counters: str, metrics: list[str]) -> DataFrame:
    """Names with the logarithms of their ``counters`` in the order of ``metrics``, and a hash of these as ``kind``."""
    levels = F.transform(F.array(*[F.lit(m) for m in metrics]).cast("array<string>"),
                         lambda m: F.log1p(F.element_at(counters, m)).cast("float"))
    return profiles.select("name", "started_at", "ended_at", levels.alias("levels"),
                           F.xxhash64(F.array_sort(F.map_entries(counters))).alias("kind"))


def _blocks(kinds: DataFrame, metrics: list[str], size: int) -> DataFrame:
    """``kinds`` with a row per ``block``: a hash of the levels of ``size`` counters in a row, from each counter on.

    Levels count from the middle one of the skills, which takes out most of
    what a player gained in all counters between two snapshots.
    """
    places = {f: [i for i, m in enumerate(metrics) if m.startswith(f"{f}:")] for f in (SKILL.name, BOSS.name)}

    def picked(order: list[int]) -> Column:
        """(place, level) of the counters above zero."""
        found = F.transform(F.array(*[F.lit(i) for i in order]).cast("array<int>"),
                            lambda i: F.struct(i.alias("place"), F.get("levels", i).alias("level")))
        return F.filter(found, lambda e: e["level"] > 0)
    skills = F.array_sort(F.transform(picked(places[SKILL.name]), lambda e: e["level"]))
    kinds = kinds.withColumn("_skills", skills).withColumn(
        "_middle", F.coalesce(F.get("_skills", F.floor(F.size("_skills") / 2).cast("int")), F.lit(0)))
    middle = F.col("_middle")

    def leveled(turn: int) -> Column:
        order = sorted((i for found in places.values() for i in found), key=lambda i: crc32(f"{turn} {metrics[i]}".encode()))
        return F.transform(picked(order), lambda e: F.struct(
            e["place"], F.floor((e["level"] - middle) / LEVEL_WIDTH + turn / ORDERS).alias("level")))

    def hashes(turn: int) -> Column:
        starts = F.when(F.size(f"_row{turn}") >= size, F.sequence(F.lit(1), F.greatest(F.size(f"_row{turn}"), F.lit(1))))
        found = F.transform(starts, lambda i: F.xxhash64(F.lit(turn), F.slice(f"_ring{turn}", i, size)))
        return F.coalesce(found, F.array().cast("array<bigint>"))
    turns = range(ORDERS)
    kinds = kinds.withColumns({f"_row{turn}": leveled(turn) for turn in turns})
    kinds = kinds.withColumns({f"_ring{turn}": F.concat(f"_row{turn}", F.slice(f"_row{turn}", 1, size - 1)) for turn in turns})
    blocks = [hashes(turn) for turn in turns]
    return kinds.select("kind", "at", F.explode(F.array_distinct(F.concat(*blocks))).alias("block"))


def _apart() -> Column:
    """Mean difference of the levels known on both sides; falling ones speak against a pair more than rising ones."""
    steps = F.filter(F.zip_with("before", "after", lambda a, b: F.abs(b - a) + F.when(b < a, 2).otherwise(0)), lambda s: s.isNotNull())
    return F.aggregate(steps, F.lit(0.0), lambda total, s: total + s) / F.nullif(F.size(steps), F.lit(0))


def link_names(profiles: DataFrame) -> DataFrame:
    """Pairs of an ``old`` and a ``new`` name that belong to one player, each name at most once per side.

    Names are compared only if some counters in a row stand at the same levels.
    Blocks take more counters as names grow in number, so that they stay small.
    Names with the same counters are one *kind* and are compared once. A pair
    is taken if each is the other's nearest, and no other name is as near.
    Profiles are read several times: pass a stored or persisted table.
    """
    spark = profiles.sparkSession
    # One name per metric of the game.
    metrics = sorted(r[0] for r in profiles.select(F.explode(F.map_keys("last_counters"))).distinct().collect())
    old = _with_levels(profiles, "last_counters", metrics).select("kind", "levels", F.col("name").alias("old"), F.col("ended_at").alias("at"))
    new = _with_levels(profiles, "first_counters", metrics).select("kind", "levels", F.col("name").alias("new"), F.col("started_at").alias("at"))
    old_kinds = old.groupBy("kind").agg(F.min("at").alias("at"), F.first("levels").alias("levels"))
    new_kinds = new.groupBy("kind").agg(F.max("at").alias("at"), F.first("levels").alias("levels"))
    size = max(2, ceil(log(max(profiles.count(), 2)) / log(LIKELY_LEVELS)))
    ends = _blocks(old_kinds, metrics, size).select("block", F.col("kind").alias("old_kind"), F.col("at").alias("ended_at"))
    starts = _blocks(new_kinds, metrics, size).select("block", F.col("kind").alias("new_kind"), F.col("at").alias("started_at"))
    pairs = ends.join(starts, "block").filter("ended_at < started_at").select("old_kind", "new_kind", "ended_at", "started_at").distinct()
    pairs = pairs.join(old_kinds.select(F.col("kind").alias("old_kind"), F.col("levels").alias("before")), "old_kind").join(
        new_kinds.select(F.col("kind").alias("new_kind"), F.col("levels").alias("after")), "new_kind")
    path = fresh_folder(spark, "near-names")
    pairs.withColumn("apart", _apart()).filter(F.col("apart") <= MOST_APART).drop("before", "after").write.parquet(path)
    near = spark.read.parquet(path)

    def foremost(names: DataFrame, side: str, in_time: Column, order: Column) -> DataFrame:
        """How near the nearest is to each name; of names that have this in common, the two that most others can meet.

        Whoever is near to a third one is as near to these two, so it can't be told whose it is.
        """
        met = names.select(side, "at", F.col("kind").alias(f"{side}_kind")).join(near, f"{side}_kind").filter(in_time)
        best = met.groupBy(f"{side}_kind", side, "at").agg(F.min("apart").alias("apart"))
        turn = F.row_number().over(Window.partitionBy(f"{side}_kind", "apart").orderBy(order, side))
        return best.withColumn("_turn", turn).filter("_turn <= 2").select(f"{side}_kind", "apart", side, F.col("at").alias(f"{side}_at"))
    mutual = near.join(foremost(old, "old", F.col("at") < F.col("started_at"), F.col("at")), ["old_kind", "apart"]).join(
        foremost(new, "new", F.col("at") > F.col("ended_at"), F.col("at").desc()), ["new_kind", "apart"]).filter("old_at < new_at")
    # Equally near names can't be told apart, so neither is taken.
    alone = {side: F.count(F.lit(1)).over(Window.partitionBy(side)) for side in ("old", "new")}
    return mutual.withColumns({"_a": alone["old"], "_b": alone["new"]}).filter("_a = 1 and _b = 1").select("old", "new", "apart")
