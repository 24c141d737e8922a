"""Every query with reference SQL returns what the SQL returns."""

from __future__ import annotations

import pytest

from gainboard.plans import analytics, documents, jobs, progress, quality, reports, roster, upkeep
from gainboard.sources import documents as landed
from gainboard.sources.tables import read_table, table_path

QUERIES = {
    "series_gains_bossing": reports.series_gains_bossing,
    "series_gains_skilling": reports.series_gains_skilling,
    "series_gains_clues": reports.series_gains_clues,
    "basic_stats_report": reports.basic_stats_report,
    "bossing_report": reports.bossing_report,
    "skilling_report": reports.skilling_report,
    "clues_report": reports.clues_report,
    "event_skills_report": reports.event_skills_report,
    "boss_efficiency": reports.boss_efficiency,
    "skill_efficiency": reports.skill_efficiency,
    "clue_efficiency": reports.clue_efficiency,
    "efficiency_report": reports.efficiency_report,
    "efficiency_terms": reports.efficiency_terms,
    "efficiency_ranks": reports.efficiency_ranks,
    "unrated_metrics": reports.unrated_metrics,
    "metric_order": reports.metric_order_all,
    "team_metric_gains": analytics.team_metric_gains,
    "top_gainers_per_metric": analytics.top_gainers_per_metric,
    "daily_gains": analytics.daily_gains,
    "window_gains": analytics.window_gains,
    "as_of_readings": analytics.as_of_readings,
    "orphan_facts": quality.orphan_facts,
    "null_readings": quality.null_readings,
    "counter_regressions": quality.counter_regressions,
    "stale_snapshots": quality.stale_snapshots,
    "same_second_ingests": quality.same_second_ingests,
    "first_seen_metrics": quality.first_seen_metrics,
    "late_restored_rows": quality.late_restored_rows,
    "derived_rates": quality.derived_rates,
    "team_roster_size": roster.team_roster_size,
    "players_without_snapshots": roster.players_without_snapshots,
    "read_roster_documents": landed.read_roster_documents,
    "flatten_roster": roster.flatten_roster,
    "dedupe_roster": roster.dedupe_roster,
    "register_new_players": roster.register_new_players,
    "roster_count": jobs.roster_count,
    "latest_roster": roster.latest_roster,
    "roster_membership": roster.roster_membership,
    "roster_growth": roster.roster_growth,
    "roster_team_conflicts": roster.roster_team_conflicts,
    "case_variant_names": roster.case_variant_names,
    "redelivered_documents": documents.redelivered_documents,
    "team_standings": reports.team_standings,
    "player_timeline": analytics.player_timeline,
    "player_activity": analytics.player_activity,
    "play_sessions": progress.play_sessions,
    "team_race": progress.team_race,
    "impossible_gains": quality.impossible_gains,
    "compact_history": upkeep.compact_history,
}


# SQL over a store's tables, compared in the tests of those jobs.
OVER_STORES = {"team_gains_at_the_time"}


def test_compacted_history_gives_the_same_reports(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/compacted"
    upkeep.compact_tables(spark, sf0001, out)
    for name in ("players", "rates"):
        read_table(spark, sf0001, name).write.parquet(table_path(out, name))
    for report in (reports.bossing_report, reports.basic_stats_report, reports.efficiency_report):
        before, after = report(spark, sf0001), report(spark, out)
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    again = upkeep.compact_tables(spark, out, f"{scratch_dir}/again")
    assert again.filter("n_before != n_after").isEmpty()
