"""Small hand-made inputs for tests (all names, values and rates are invented)."""

from __future__ import annotations

import datetime as dt
import json

from gainboard.schemas import (BOSSING, CLUES, PLAYERS, RATES, ROSTER_DOCS, SKILLING, SNAPSHOT_DOCS, STATS)

UTC = dt.timezone.utc


def day(n: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    """A store time in January 2024 (UTC, naive as Spark returns it)."""
    return dt.datetime(2024, 1, n, hour, minute, second)


def players(spark, rows):
    full = [(i, rsn, team, "MAIN", day(1), day(1)) for i, rsn, team in rows]
    return spark.createDataFrame(full, PLAYERS)


def bossing(spark, rows):
    """rows: (id, player_id, boss_name, kills, created_date)."""
    full = [(i, p, b, k, None if k is None else k / 4.0, 1, t, t) for i, p, b, k, t in rows]
    return spark.createDataFrame(full, BOSSING)


def skilling(spark, rows):
    full = [(i, p, s, x, None if x is None else x / 128.0, 1, t, t) for i, p, s, x, t in rows]
    return spark.createDataFrame(full, SKILLING)


def clues(spark, rows):
    full = [(i, p, c, n, 1, t, t) for i, p, c, n, t in rows]
    return spark.createDataFrame(full, CLUES)


def stats(spark, rows):
    full = [(i, p, b, h, None, t, t) for i, p, b, h, t in rows]
    return spark.createDataFrame(full, STATS)


def rates(spark, rows):
    return spark.createDataFrame(rows, RATES)


# The golden boss history: one tuple per reading, ids rising left to right.
GOLDEN_PLAYERS = [(1, "Ash", "Red"), (2, "Birch", "Blue"), (3, "Cedar", None), (4, "Dune", "Red")]
GOLDEN_BOSSING = [
    (1, 1, "Stone Giant", 10, day(1)), (2, 1, "Stone Giant", 14, day(2)), (3, 1, "Stone Giant", 20, day(3)),
    (4, 1, "Wintertodt", 5, day(1)), (5, 1, "Wintertodt", 50, day(2)), (6, 1, "Wintertodt", 50, day(3)),
    (7, 1, "Guardians Of The Rift", 3, day(1)), (8, 1, "Guardians Of The Rift", 6, day(2)),
    (9, 1, "Guardians Of The Rift", None, day(3)),
    (10, 2, "Stone Giant", 10, day(1)), (11, 2, "Stone Giant", None, day(2)), (12, 2, "Stone Giant", 15, day(3)),
    (13, 2, "Stone Giant", 18, day(4)),
    (14, 2, "Cave Wyrm", 7, day(2)), (15, 2, "Cave Wyrm", 9, day(1)),
    (16, 3, "Stone Giant", 4, day(1)),
    (17, 3, "Cave Wyrm", 1, day(1)), (18, 3, "Cave Wyrm", 3, day(2)), (19, 3, "Cave Wyrm", 8, day(2)),
    (20, 99, "Stone Giant", 1, day(1)), (21, 99, "Stone Giant", 9, day(2)),
]
GOLDEN_RATES = [("boss", "Stone Giant", 4.0), ("boss", "Cave Wyrm", 2.0)]


def snapshot_doc(doc_id, rsn, body, fetched=None):
    payload = body if isinstance(body, str) or body is None else json.dumps(body)
    return (doc_id, fetched or day(2), rsn, payload)


def snapshot_docs(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_DOCS)


# A made-up player document body in the landed layout.
ASH_BODY = {
    "player": {"ehb": 1.5, "ehp": 8.25, "type": "regular"},
    "latest_snapshot": {"created_at": "2024-01-01T23:00:00Z", "data": {
        "skills": {"mining": {"metric": "mining", "experience": 3000000000, "ehp": 2.5, "rank": 11}},
        "bosses": {"stone_giant": {"metric": "stone_giant", "kills": 14, "ehb": 1.5, "rank": 22}},
        "activities": {
            "clue_scrolls_easy": {"metric": "clue_scrolls_easy", "score": 7, "rank": 33},
            "guardians_of_the_rift": {"metric": "guardians_of_the_rift", "score": 6, "rank": 44},
            "arena_points": {"metric": "arena_points", "score": 9, "rank": 55}}}},
}


def roster_docs(spark, docs):
    """docs: (doc_id, fetched_at, competition_id, [(name, build, team), ...] or None)."""
    rows = []
    for doc_id, fetched, comp, entries in docs:
        parts = None if entries is None else [
            {"participation": {"player": {"display_name": n, "build": b}, "data": {"team_name": t}}}
            for n, b, t in entries]
        rows.append((doc_id, fetched, comp, parts))
    return spark.createDataFrame(rows, ROSTER_DOCS)
