"""Sessions in batches and streams, and gain summaries against exact figures."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from gainboard.operators.profiles import gains_between, summarise_days, weeks_of
from gainboard.operators.sessions import session_times
from gainboard.plans import analytics

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_sessions_end_after_the_gap_in_batch_and_stream(spark, scratch_dir):
    """Times exactly the gap apart belong to two sessions; late files change earlier sessions."""
    hours = [(1, h) for h in (0, 23, 47, 60, 200)] + [(2, 5), (2, 5), (2, 28)]
    moments = spark.createDataFrame([(p, START + timedelta(hours=h)) for p, h in hours], "player_id long, created_date timestamp")

    def spans(frame):
        return sorted((r.player_id, (r.started_at - START.replace(tzinfo=None)).total_seconds() / 3600,
                       (r.ended_at - START.replace(tzinfo=None)).total_seconds() / 3600, len(r.times)) for r in frame.collect())
    batch = spans(session_times(moments))
    assert batch == [(1, 0, 23, 2), (1, 47, 60, 2), (1, 200, 200, 1), (2, 5, 28, 2)]
    for part in (0, 1):
        moments.filter(F.hour("created_date") % 2 == 1 - part).coalesce(1).write.parquet(f"{scratch_dir}/landing/{part}")
    stream = spark.readStream.schema(moments.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/landing/*")
    session_times(stream).writeStream.format("memory").queryName("sessions").outputMode("complete").option(
        "checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert spans(spark.table("sessions")) == batch


def test_summaries_answer_for_ranges(spark, sf001):
    """Numbers of players within 5%, and ranks of quantiles within 1%, of the exact ones."""
    daily = analytics.daily_gains(spark, sf001).persist()
    summaries = summarise_days(daily).persist()
    got = gains_between(summaries, weeks_of(summaries)).collect()
    gains, players = {}, {}
    for r in daily.filter("metric is not null and day is not null").collect():
        week = (r.day - timedelta(days=r.day.weekday()), r.family, r.metric)
        gains.setdefault(week, []).append(r.gain)
        players.setdefault(week, set()).update({r.player_id} if r.gain > 0 else ())
    assert {(r.from_day, r.family, r.metric) for r in got} == set(gains)
    for r in got:
        key = (r.from_day, r.family, r.metric)
        found, n = gains[key], len(gains[key])
        assert r.to_day - r.from_day == timedelta(days=6) and abs(r.active_players - len(players[key])) <= 0.05 * len(players[key])
        for value, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            below, upto = sum(g < value for g in found), sum(g <= value for g in found)
            assert value in found and below - 0.01 * n <= q * n <= upto + 0.01 * n


def test_approximate_figures_are_near_the_exact_ones(spark, sf001):
    gains = {}
    for r in analytics._gains(spark, sf001).collect():
        gains.setdefault((r.family, r.metric), []).append(r.gain)
    for r in analytics.approx_gain_quantiles(spark, sf001).collect():
        found = gains[r.family, r.metric]
        for value, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert sum(g < value for g in found) <= q * len(found) + 1 and sum(g <= value for g in found) >= q * len(found) - 1
    for r in analytics.approx_active_players(spark, sf001).collect():
        exact = sum(g > 0 for g in gains[r.family, r.metric])
        assert abs(r.active_players - exact) <= max(1, 0.05 * exact)
