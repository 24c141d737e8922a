"""From parsed snapshot documents to rows of the four fact tables.

Each usable document whose name resolves to a stored player yields one
skilling row per skills entry, one bossing row per bosses entry and per
activity labelled with 'Guardian', one clues row per activity labelled with
'Clue' (the two tests are independent), and one stats row.  Other activities
go nowhere.

Row ids are derived from the document id and the entry position, so ingest
needs no global counter and no shuffle, and re-deriving a document gives the
same ids: ``doc_id * 4096 + position`` (guardian rows add 2048).  Entries of very
long metric maps and of documents with very large ids would not fit; their ids
are negative and derived from a hash of document, table part and position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainboard.functions.labels import metric_label

ID_STRIDE = 4096
GUARDIAN_OFFSET = 2048
LARGEST_DOC_ID = 2**63 // ID_STRIDE - 1
CLUE_WORD = "Clue"
GUARDIAN_WORD = "Guardian"

SKILLS = "doc.latest_snapshot.data.skills"
BOSSES = "doc.latest_snapshot.data.bosses"
ACTIVITIES = "doc.latest_snapshot.data.activities"
_ENVELOPE = ("doc_id", "player_id", "snapshot_date", "created_date")


def entries(docs: DataFrame, path: str, keep_null_metric: bool = False) -> DataFrame:
    """One row per entry of a metric map, with its position and label."""
    out = docs.select(*_ENVELOPE, F.posexplode(F.map_values(F.col(path))).alias("pos", "e"))
    if not keep_null_metric:
        out = out.filter(F.col("e.metric").isNotNull())
    return out.withColumn("label", metric_label(F.col("e.metric")))


def _row_id(offset: int = 0, pos: Column | None = None) -> Column:
    pos = F.col("pos") if pos is None else pos
    fits = (pos < GUARDIAN_OFFSET) & F.col("doc_id").between(0, LARGEST_DOC_ID)
    hashed = -1 - F.pmod(F.xxhash64("doc_id", F.lit(offset), pos), F.lit(2**63 - 1))
    return F.when(fits, F.col("doc_id") * F.lit(ID_STRIDE) + F.lit(offset) + pos).otherwise(hashed)


def flatten_skills(docs: DataFrame) -> DataFrame:
    return entries(docs, SKILLS).select(
        _row_id().alias("id"), *_ENVELOPE[:2], F.col("label").alias("skill_name"),
        F.col("e.experience").alias("exp"), F.col("e.ehp").alias("ehp"), F.col("e.rank").alias("rank"),
        *_ENVELOPE[2:])


def flatten_bosses(docs: DataFrame) -> DataFrame:
    return entries(docs, BOSSES).select(
        _row_id().alias("id"), *_ENVELOPE[:2], F.col("label").alias("boss_name"),
        F.col("e.kills").alias("kills"), F.col("e.ehb").alias("ehb"), F.col("e.rank").alias("rank"),
        *_ENVELOPE[2:])


def route_guardian_activities(docs: DataFrame) -> DataFrame:
    acts = entries(docs, ACTIVITIES).filter(F.col("label").contains(GUARDIAN_WORD))
    return acts.select(
        _row_id(GUARDIAN_OFFSET).alias("id"), *_ENVELOPE[:2], F.col("label").alias("boss_name"),
        F.col("e.score").alias("kills"), F.lit(0.0).alias("ehb"), F.col("e.rank").alias("rank"),
        *_ENVELOPE[2:])


def route_clue_activities(docs: DataFrame) -> DataFrame:
    acts = entries(docs, ACTIVITIES).filter(F.col("label").contains(CLUE_WORD))
    return acts.select(
        _row_id().alias("id"), *_ENVELOPE[:2], F.col("label").alias("clue_type"),
        F.col("e.score").alias("clue_completions"), F.col("e.rank").alias("rank"), *_ENVELOPE[2:])


def union_boss_sources(docs: DataFrame) -> DataFrame:
    """Boss entries and guardian activities together, as stored in one table."""
    return flatten_bosses(docs).unionByName(route_guardian_activities(docs))


def extract_player_totals(docs: DataFrame) -> DataFrame:
    """One stats row per document; the clue total is never supplied."""
    return docs.select(
        _row_id(pos=F.lit(0)).alias("id"), *_ENVELOPE[:2],
        F.col("doc.player.ehb").alias("ehb"), F.col("doc.player.ehp").alias("ehp"),
        F.lit(None).cast("double").alias("ehc"), *_ENVELOPE[2:])


def unrouted_activities(docs: DataFrame) -> DataFrame:
    """Activities whose label holds neither routing word: they are not stored."""
    acts = entries(docs, ACTIVITIES)
    lost = acts.filter(~F.col("label").contains(CLUE_WORD) & ~F.col("label").contains(GUARDIAN_WORD))
    return lost.groupBy("label").agg(F.count(F.lit(1)).alias("n_entries"),
                                     F.countDistinct("doc_id").alias("n_documents"))


FACT_BUILDERS = {
    "skilling": flatten_skills,
    "bossing": union_boss_sources,
    "clues": route_clue_activities,
    "stats": extract_player_totals,
}
