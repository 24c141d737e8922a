"""Secret scans over an incremental ledger of text versions.

Every version of a text is addressed by its hash. The ledger, a folder of
Parquet files, records which rules have seen which version and what they
found, so that a later scan reads only new versions and new rules.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.errors import AnalysisException

from gainboard.llm.storage import free_name, keep


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern and, if ``least`` is set, the fewest characters its ``group`` may have.

    Matches that are too short still use up their text, as any match does.
    """
    kind: str
    pattern: str
    least: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=6, group=2),
    # 20 characters with the prefix; a shorter run holds no longer one.
    Rule("access", r"AKIA[A-Z0-9]{16,}+"),
    Rule("hex", r"[0-9a-f]{24,}+"),
)
# A private key up to its END line. If that is missing, the key goes on through its header fields and long runs of
# its characters, and up to two short lines of them at the end. Line breaks may be written as escapes.
PRIVATE_KEY = (
    r"""-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(?:"""
    r"""(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----|"""
    r"""(?:(?:\\++[nrt]|[\s"',>])*+(?:(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):[^\r\n\\]*+|[A-Za-z0-9+/=]{16,}+))*+"""
    r"""(?:(?:\\++[nr]|[\r\n])++[ \t]*+[A-Za-z0-9+/=]++(?=[ \t"']*+(?:\\++[nr]|[\r\n]|$))){0,2}+)""")
# Kinds that need no keyword before them.
EXTRA_RULES = (
    Rule("pem", PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}+"),
)
RULES = BASE_RULES + EXTRA_RULES

LEDGER_SCHEMA = """version binary, rules array<string>,
    hits array<struct<rule: string, kind: string, matches: array<struct<gap: int, length: int, counts: boolean>>>>"""


def version_of(text: Column) -> Column:
    """The address of a text version: its SHA-256; NULL counts as empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def _pieces(text: Column, rule: Rule) -> Column:
    """The text around and in the matches of a rule, in order: (before, match, sized); the last has no match."""
    pattern = F.lit(rule.pattern)
    return F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"),
                        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("sized"))


def _counts(piece: Column, rule: Rule) -> Column:
    return piece["match"].isNotNull() & (F.length(piece["sized"]) >= rule.least)


def _hits(text: Column, rule: Rule) -> Column:
    """Matches as the number of characters since the last match and their own length."""
    matches = F.transform(F.filter(_pieces(text, rule), lambda p: p["match"].isNotNull()), lambda p: F.struct(
        F.length(p["before"]).alias("gap"), F.length(p["match"]).alias("length"), _counts(p, rule).alias("counts")))
    return F.when(text.rlike(rule.pattern), F.struct(
        F.lit(rule.version).alias("rule"), F.lit(rule.kind).alias("kind"), matches.alias("matches")))


def _marked(text: Column, rule: Rule, mark: str) -> Column:
    """``text`` with the secrets of one rule replaced."""
    return F.array_join(F.transform(_pieces(text, rule), lambda p: F.concat(
        p["before"], F.when(_counts(p, rule), F.lit(mark)).otherwise(F.coalesce(p["match"], F.lit(""))))), "")


def _read_ledger(docs: DataFrame, ledger: str) -> DataFrame:
    spark = docs.sparkSession
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def update_ledger(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text",
                  rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the versions in ``docs`` that some rule has not seen, and add them to ``ledger``.

    One row per version is looked up by id and version, so copies are scanned
    once and texts move only if there are too many new versions to send to
    every task. Returns ``docs`` as (``doc_id``, ``version``).
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    addressed = keep(rows.select("doc_id", version_of(F.col("text")).alias("version")), "secret-versions")
    versions = addressed.groupBy("version").agg(F.min("doc_id").alias("doc_id"))
    seen = _read_ledger(docs, ledger).select("version", F.explode("rules").alias("rule")).groupBy("version").agg(
        F.collect_set("rule").alias("seen"))
    wanted = F.array(*[F.lit(r.version) for r in rules])
    unseen = versions.join(seen, "version", "left").select(
        "version", "doc_id", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
    unseen = unseen.filter(F.size("rules") > 0)
    texts = rows.withColumn("version", version_of(F.col("text")))
    new = texts.join(unseen, (texts["version"] == unseen["version"]) & texts["doc_id"].eqNullSafe(unseen["doc_id"]))
    found = F.array_compact(F.array(*[
        F.when(F.array_contains("rules", r.version), _hits(F.col("text"), r)) for r in rules]))
    new.select(unseen["version"], "rules", found.alias("hits")).write.mode("append").parquet(ledger)
    return addressed


def ledger_findings(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """What ``rules`` found, per version with findings: ``version`` and ``spans``.

    ``spans`` holds (start, rank, kind, end) in code points, end exclusive,
    sorted by start and then by the rules' order.
    """
    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.version), F.lit(i))])
    hits = _read_ledger(docs, ledger).select("version", F.explode("hits").alias("hit")).select(
        "version", "hit.kind", rank[F.col("hit.rule")].alias("rank"), F.posexplode("hit.matches").alias("at", "match"))
    # A version scanned twice, by rerun or as a repeated row, has the same matches twice.
    hits = hits.filter(F.col("rank").isNotNull()).dropDuplicates(["version", "rank", "at"])
    upto = Window.partitionBy("version", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(upto)
    placed = hits.select("version", "match.counts", F.struct(
        (end - F.col("match.length")).alias("start"), "rank", "kind", end.alias("end")).alias("span"))
    return placed.filter("counts").groupBy("version").agg(F.array_sort(F.collect_list("span")).alias("spans"))


def scan_secrets(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text",
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """Secrets in every document: ``doc_id``, ``version`` and ``spans`` (see ``ledger_findings``).

    Returns one row per input row, with an empty array where nothing was
    found. NULL texts are empty; rows without an id keep their findings.
    Other columns are ignored.
    """
    addressed = update_ledger(docs, ledger, id_col, text_col, rules)
    found = ledger_findings(docs, ledger, rules)
    empty = F.array().cast(found.schema["spans"].dataType)
    return addressed.join(found, "version", "left").select("doc_id", "version", F.coalesce("spans", empty).alias("spans"))


def redact_secrets(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text",
                   rules: Sequence[Rule] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``, rule by rule.

    Private keys go first: a mark for a shorter secret within one would hide
    where it begins or ends. All rows and columns stay. Only texts with findings in the ledger are
    rewritten.
    """
    update_ledger(docs, ledger, id_col, text_col, rules)
    version = free_name(docs, "_version")
    found = ledger_findings(docs, ledger, rules).select(F.col("version").alias(version))
    marked = docs.join(found, version_of(docs[text_col]) == found[version], "left")
    # One step per rule: nested, each rule would repeat the work of those before it.
    for rule in sorted(rules, key=lambda r: r.kind != "pem"):
        marked = marked.withColumn(text_col, F.when(
            F.col(version).isNotNull(), _marked(F.col(text_col), rule, mark)).otherwise(F.col(text_col)))
    return marked.select(*docs.columns)
