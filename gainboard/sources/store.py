"""The writable store: append-only tables and replaceable report datasets.

A store is a folder holding one Parquet dataset per table at
``<root>/<name>.parquet``, the same layout as a folder of landed tables.
Every write is a *batch* under its own ``batch_id`` partition, and readers see
only the fixed columns.

A job that writes several tables does so inside ``Store.batch``: its rows
become visible together once the job has finished.  What a stopped job left
behind is never read, so running the job again starts from a clean state.

Every ingest adds a batch, and many small ones make reading slow.  ``compact``
writes all rows of all tables as one batch each to a new folder and then makes
that the current one, in a single step.  Readers that began before keep their
files; the old folder may be removed once they are done.  Like any job that
writes, it must be the only one at that time.

Reports are written to a new folder each time and then named the current one.
Readers of an earlier result keep their files, and a failed write changes
nothing.  Nothing here deletes old versions.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gainboard.schemas import ALL_SCHEMAS, GAIN_SUMMARY, SNAPSHOT_DOCS, STORED_TABLES
from gainboard.sources.tables import read_table, table_path

BATCH = "batch_id"
BASE_BATCH = "base"

# Bookkeeping tables kept next to the stored ones.
INGESTED = "ingested_docs"
QUARANTINE = "quarantine"
ROSTER_REJECTS = "roster_rejects"
BATCHES = "batches"
WAITING = "waiting_docs"
GAIN_SUMMARIES = "gain_summaries"
BOOK_SCHEMAS = {
    INGESTED: T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("outcome", T.StringType()),
                            T.StructField("rsn", T.StringType())]),
    # Usable documents of names that no roster has listed yet.
    WAITING: SNAPSHOT_DOCS,
    GAIN_SUMMARIES: GAIN_SUMMARY,
    QUARANTINE: T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("rsn", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()), T.StructField("reason", T.StringType()),
        T.StructField("payload", T.StringType())]),
    ROSTER_REJECTS: T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
        T.StructField("competition_id", T.LongType())]),
    BATCHES: T.StructType([T.StructField("batch", T.StringType()), T.StructField("finished", T.BooleanType())]),
}


# The list of folders that compactions have written.
COMPACTED = "compactions"
# Between a batch's own id and that of its part.
PART_MARK = "@"


def _whole(batch: Column) -> Column:
    return F.substring_index(batch, PART_MARK, 1)


def _schema(name: str) -> T.StructType:
    return BOOK_SCHEMAS.get(name) or ALL_SCHEMAS[name]


class Store:
    """Tables under one root folder, optionally layered over a base folder.

    With ``base`` set, readers see the base folder's tables (read-only,
    e.g. the history so far) followed by every batch written under
    ``root``; all writes go to ``root``.  Nothing is copied.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None

    def _compacted(self) -> str | None:
        """The folder that the latest compaction wrote, if there was one."""
        try:
            found = self.spark.read.schema("folder string, turn bigint").parquet(f"{self.root}/{COMPACTED}")
        except AnalysisException:
            return None
        return found.agg(F.max_by("folder", "turn")).first()[0]

    def path(self, name: str) -> str:
        return table_path(self._compacted() or self.root, name)

    def _found(self, path: str, name: str) -> bool:
        try:
            self.spark.read.schema(_schema(name)).parquet(path)
        except AnalysisException:
            return False
        return True

    def owns(self, name: str) -> bool:
        """Whether the table has a folder of its own under ``root``."""
        return self._found(self.path(name), name)

    def in_base(self, name: str) -> bool:
        # A compaction takes the base rows along.
        return bool(self.base) and not self._compacted() and self._found(table_path(self.base, name), name)

    def exists(self, name: str) -> bool:
        return self.owns(name) or self.in_base(name)

    def _mark(self, batch_id: str, finished: bool) -> None:
        mark = self.spark.range(0, 1, 1, 1).select(F.lit(batch_id).alias("batch"), F.lit(finished).alias("finished"))
        mark.write.mode("append").parquet(self.path(BATCHES))

    @contextmanager
    def batch(self, kind: str) -> Iterator[str]:
        """A new batch id whose rows, in all tables, show once the block has ended well."""
        batch_id = f"{kind}-{uuid.uuid4().hex[:16]}"
        self._mark(batch_id, False)
        yield batch_id
        self._mark(batch_id, True)

    def unfinished_batches(self) -> list[str]:
        """Ids of batches begun but not finished: running or stopped jobs only."""
        if not self.owns(BATCHES):
            return []
        marks = self.spark.read.schema(BOOK_SCHEMAS[BATCHES]).parquet(self.path(BATCHES))
        begun = marks.groupBy("batch").agg(F.max("finished").alias("finished")).filter(~F.col("finished"))
        return [r["batch"] for r in begun.collect()]

    def read_batches(self, name: str) -> DataFrame:
        """The table with the ``batch_id`` each row was written under.

        Base rows carry the batch id ``base``; a table found nowhere reads
        as empty.  Unfinished batches are left out by partition, unread.
        """
        schema = _schema(name)
        with_batch = T.StructType(schema.fields + [T.StructField(BATCH, T.StringType())])
        parts = []
        if self.in_base(name):
            base = self.spark.read.schema(schema).parquet(table_path(self.base, name))
            parts.append(base.select(*schema.fieldNames(), F.lit(BASE_BATCH).alias(BATCH)))
        if self.owns(name):
            own = self.spark.read.schema(with_batch).parquet(self.path(name))
            # A plain file (no batch folders) counts as the base batch.
            batch = F.coalesce(F.col(BATCH), F.lit(BASE_BATCH))
            if hidden := self.unfinished_batches():
                own = own.filter(F.col(BATCH).isNull() | ~_whole(F.col(BATCH)).isin(hidden))
            parts.append(own.select(*schema.fieldNames(), batch.alias(BATCH)))
        if not parts:
            return self.spark.createDataFrame([], with_batch)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read(self, name: str) -> DataFrame:
        """The table with its fixed columns only."""
        return self.read_batches(name).drop(BATCH)

    def write_batch(self, name: str, rows: DataFrame, batch_id: str, part: Column | None = None) -> None:
        """Write ``rows`` as batch ``batch_id``, replacing that batch if present.

        ``part`` splits it into batches of their own, which still show together.
        """
        schema = _schema(name)
        batch = F.lit(batch_id) if part is None else F.concat_ws(PART_MARK, F.lit(batch_id), part)
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], batch.alias(BATCH))
        (out
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH).parquet(self.path(name)))

    def create(self, name: str) -> None:
        """Create an empty table with the fixed schema (no rows, no batches)."""
        empty = self.spark.createDataFrame([], _schema(name))
        self.write_batch(name, empty, BASE_BATCH)

    def ensure(self, names: Iterable[str] = STORED_TABLES) -> list[str]:
        """Create the missing tables; return the names that were created."""
        created = []
        for name in names:
            if not self.exists(name):
                self.create(name)
                created.append(name)
        return created

    def batch_rows(self, name: str, batch_id: str) -> DataFrame:
        return self.read_batches(name).filter(_whole(F.col(BATCH)) == F.lit(batch_id)).drop(BATCH)

    def batch_counts(self, names: Iterable[str]) -> DataFrame:
        """(table_name, n_batches, n_rows) as a reader finds them."""
        parts = [self.read_batches(name).agg(F.countDistinct(BATCH).alias("n_batches"), F.count(F.lit(1)).alias("n_rows"))
                 .select(F.lit(name).alias("table_name"), "n_batches", "n_rows") for name in names]
        return reduce(DataFrame.unionByName, parts)

    def compact(self) -> bool:
        """Make all batches of every table one; returns whether there was anything to do."""
        names = [name for name in (*STORED_TABLES, *BOOK_SCHEMAS) if name != BATCHES and self.exists(name)]
        if self.batch_counts(names).filter("n_batches > 1").isEmpty():
            return False
        turn = time.time_ns()
        folder = f"{self.root}/compacted-{turn:020d}-{uuid.uuid4().hex[:8]}"
        fresh = Store(self.spark, folder)
        for name in names:
            fresh.write_batch(name, self.read(name), f"compacted-{turn}")
        # From here on, readers and writers use the new folder.
        self.spark.range(0, 1, 1, 1).select(F.lit(folder).alias("folder"), F.lit(turn).alias("turn")).write.mode(
            "append").parquet(f"{self.root}/{COMPACTED}")
        return True

    def seed(self, history: str, names: Iterable[str] = STORED_TABLES) -> None:
        """Copy tables that the store does not hold yet from the folder ``history``."""
        for name in names:
            if not self.owns(name):
                self.write_batch(name, read_table(self.spark, history, name), BASE_BATCH)


# Next to a report's versions: the list of those written in full.
PUBLISHED = "published"

# Delimited text that keeps blanks, quotes, backslashes, line breaks and empty text.
TEXT_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def publish_report(report: DataFrame, out_dir: str, name: str, fmt: str = "parquet",
                   header: bool = True) -> str:
    """Write ``report`` to a new folder below ``<out_dir>/<name>`` and make it the current one."""
    root = f"{out_dir.rstrip('/')}/{name}"
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{version}"
    writer = report.write
    if fmt == "csv":
        writer.options(**TEXT_OPTIONS, header=str(header).lower()).csv(path)
    else:
        writer.format(fmt).save(path)
    current = report.sparkSession.range(0, 1, 1, 1).select(F.lit(version).alias("version"))
    current.write.mode("append").parquet(f"{root}/{PUBLISHED}")
    return path


def report_path(spark: SparkSession, out_dir: str, name: str) -> str:
    """The folder that holds the current version of a report."""
    root = f"{out_dir.rstrip('/')}/{name}"
    versions = spark.read.schema("version string").parquet(f"{root}/{PUBLISHED}")
    return f"{root}/{versions.agg(F.max('version')).first()[0]}"


def read_report(spark: SparkSession, out_dir: str, name: str, fmt: str = "parquet",
                schema: T.StructType | None = None) -> DataFrame:
    path = report_path(spark, out_dir, name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        # NULL is written as nothing and empty text as two quotes.  A null value
        # other than the empty one tells them apart again.
        return reader.options(**TEXT_OPTIONS, nullValue="\\N", header="true", multiLine="true").csv(path)
    return reader.format(fmt).load(path)

