"""Fixed schemas of the stored tables and landed documents, and metric families."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L, D, S, TS, I = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PLAYERS = _struct(("id", L), ("rsn", S), ("team", S), ("build", S),
                  ("created_date", TS), ("modified_date", TS))
STATS = _struct(("id", L), ("player_id", L), ("ehb", D), ("ehp", D), ("ehc", D),
                ("snapshot_date", TS), ("created_date", TS))
SKILLING = _struct(("id", L), ("player_id", L), ("skill_name", S), ("exp", L), ("ehp", D),
                   ("rank", L), ("snapshot_date", TS), ("created_date", TS))
BOSSING = _struct(("id", L), ("player_id", L), ("boss_name", S), ("kills", L), ("ehb", D),
                  ("rank", L), ("snapshot_date", TS), ("created_date", TS))
CLUES = _struct(("id", L), ("player_id", L), ("clue_type", S), ("clue_completions", L),
                ("rank", L), ("snapshot_date", TS), ("created_date", TS))
RATES = _struct(("family", S), ("metric", S), ("rate", D))

# The five stored tables, in creation order.
STORED_TABLES = {
    "players": PLAYERS,
    "stats": STATS,
    "skilling": SKILLING,
    "bossing": BOSSING,
    "clues": CLUES,
}
FACT_TABLES = ("stats", "skilling", "bossing", "clues")

ROSTER_DOCS = T.StructType([
    T.StructField("doc_id", L), T.StructField("fetched_at", TS), T.StructField("competition_id", L),
    T.StructField("participations", T.ArrayType(_struct(
        ("participation", _struct(
            ("player", _struct(("display_name", S), ("build", S))),
            ("data", _struct(("team_name", S))),
        )),
    ))),
])
SNAPSHOT_DOCS = _struct(("doc_id", L), ("fetched_at", TS), ("rsn", S), ("payload", S))

SKILL_ENTRY = _struct(("metric", S), ("experience", L), ("ehp", D), ("rank", L))
BOSS_ENTRY = _struct(("metric", S), ("kills", L), ("ehb", D), ("rank", L))
ACTIVITY_ENTRY = _struct(("metric", S), ("score", L), ("rank", L))
CORRUPT_FIELD = "_corrupt"
# Read schema of a snapshot document body; fields outside it are ignored.
SNAPSHOT_PAYLOAD = _struct(
    ("player", _struct(("ehb", D), ("ehp", D))),
    ("latest_snapshot", _struct(
        ("created_at", S),
        ("data", _struct(
            ("skills", T.MapType(S, SKILL_ENTRY)),
            ("bosses", T.MapType(S, BOSS_ENTRY)),
            ("activities", T.MapType(S, ACTIVITY_ENTRY)),
        )),
    )),
    (CORRUPT_FIELD, S),
)

# The running summary of a series (see ``operators.summary``).
PLACE = T.StructType([T.StructField("untimed", T.BooleanType()), T.StructField("at", TS), T.StructField("id", L)])
GAIN_SUMMARY = _struct(
    ("player_id", L), ("family", S), ("metric", S), ("n_rows", L),
    ("stretches", T.ArrayType(_struct(("first", PLACE), ("last", PLACE), ("known", T.BooleanType()),
                                      ("opening", L), ("closing", L)))))

ALL_SCHEMAS = dict(STORED_TABLES, rates=RATES, roster_docs=ROSTER_DOCS, snapshot_docs=SNAPSHOT_DOCS)


@dataclass(frozen=True)
class Family:
    """One kind of metric: where it is stored and how it is scored."""

    name: str                 # family label used in long-form outputs
    table: str                # stored table
    metric: str               # metric column
    reading: str              # lifetime counter column
    hours: str | None         # upstream hours column, if any
    excluded: tuple[str, ...]  # case-sensitive fragments never scored
    score: str                # name of the efficiency score


# Metrics left out of scoring by default (case-sensitive substrings).
BOSS_EXCLUDED = ("Tempoross", "Wintertodt", "Zalcano", "Guardians Of The Rift")
SKILL_EXCLUDED = ("Overall", "Hitpoints", "Magic")
CLUE_EXCLUDED = ("All", "Beginner")

SKILL = Family("skill", "skilling", "skill_name", "exp", "ehp", SKILL_EXCLUDED, "ehp")
BOSS = Family("boss", "bossing", "boss_name", "kills", "ehb", BOSS_EXCLUDED, "ehb")
CLUE = Family("clue", "clues", "clue_type", "clue_completions", None, CLUE_EXCLUDED, "ehc")
FAMILIES = (SKILL, BOSS, CLUE)

# Skills of the event report by default (matched case-insensitively).
EVENT_SKILLS = ("firemaking", "agility", "mining", "slayer")
