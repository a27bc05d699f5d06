"""Reports over the raw history agree with DuckDB oracles at sf0.01."""

import pytest

from pitwall.plans import catalog, insights, jobs, lookups, quality, reports, row_changes, versions
from tests.oracle import assert_same

CASES = [
    (reports.race_results, reports.RACE_RESULTS_SQL),
    (reports.driver_standings, reports.DRIVER_STANDINGS_SQL),
    (reports.constructor_standings, reports.CONSTRUCTOR_STANDINGS_SQL),
    (reports.season_summary, reports.SEASON_SUMMARY_SQL),
    (reports.calculated_race_results, reports.CALCULATED_RACE_RESULTS_SQL),
    (catalog.race_results_views, catalog.RACE_RESULTS_VIEWS_SQL),
    (catalog.season_tables, catalog.SEASON_TABLES_SQL),
    (catalog.gold_driver_wins, catalog.GOLD_DRIVER_WINS_SQL),
    (catalog.silver_drivers, catalog.SILVER_DRIVERS_SQL),
    (catalog.silver_results, catalog.SILVER_RESULTS_SQL),
    (reports.dominant_drivers, reports.DOMINANT_DRIVERS_SQL),
    (reports.dominant_drivers_period, reports.DOMINANT_DRIVERS_PERIOD_SQL),
    (reports.dominant_teams, reports.DOMINANT_TEAMS_SQL),
    (reports.dominant_teams_period, reports.DOMINANT_TEAMS_PERIOD_SQL),
    (reports.dominant_drivers_ranked, reports.DOMINANT_DRIVERS_RANKED_SQL),
    (reports.dominant_teams_ranked, reports.DOMINANT_TEAMS_RANKED_SQL),
    (reports.top_drivers_by_year, reports.TOP_DRIVERS_BY_YEAR_SQL),
    (reports.top_teams_by_year, reports.TOP_TEAMS_BY_YEAR_SQL),
    (insights.fastest_lap_per_race, insights.FASTEST_LAP_PER_RACE_SQL),
    (insights.laps_led, insights.LAPS_LED_SQL),
    (insights.constructor_reliability, insights.CONSTRUCTOR_RELIABILITY_SQL),
    (insights.overtakes_per_circuit, insights.OVERTAKES_PER_CIRCUIT_SQL),
    (insights.pit_stop_strategy, insights.PIT_STOP_STRATEGY_SQL),
    (insights.stint_pace, insights.STINT_PACE_SQL),
    (insights.circuit_lap_records, insights.CIRCUIT_LAP_RECORDS_SQL),
    (insights.position_changes, insights.POSITION_CHANGES_SQL),
    (insights.teammate_head_to_head, insights.TEAMMATE_HEAD_TO_HEAD_SQL),
    (insights.qualifying_best_times, insights.QUALIFYING_BEST_TIMES_SQL),
    (insights.championship_progression, insights.CHAMPIONSHIP_PROGRESSION_SQL),
    (insights.grid_vs_finish, insights.GRID_VS_FINISH_SQL),
    (insights.retirement_rates, insights.RETIREMENT_RATES_SQL),
    (insights.distinct_drivers_per_team, insights.DISTINCT_DRIVERS_PER_TEAM_SQL),
    (insights.top_scorers_with_ties, insights.TOP_SCORERS_WITH_TIES_SQL),
    (insights.driver_career_stats, insights.DRIVER_CAREER_STATS_SQL),
    (row_changes.update_where, row_changes.UPDATE_WHERE_SQL),
    (row_changes.delete_where, row_changes.DELETE_WHERE_SQL),
    (row_changes.merge_upsert, row_changes.MERGE_UPSERT_SQL),
    (row_changes.merge_insert_only, row_changes.MERGE_INSERT_ONLY_SQL),
    (row_changes.dedupe_by_key, row_changes.DEDUPE_BY_KEY_SQL),
    (row_changes.clean_null_markers, row_changes.CLEAN_NULL_MARKERS_SQL),
    (lookups.races_circuits_left, lookups.RACES_CIRCUITS_LEFT_SQL),
    (lookups.circuits_races_full, lookups.CIRCUITS_RACES_FULL_SQL),
    (lookups.drivers_with_results, lookups.DRIVERS_WITH_RESULTS_SQL),
    (lookups.results_without_driver, lookups.RESULTS_WITHOUT_DRIVER_SQL),
    (lookups.races_without_results, lookups.RACES_WITHOUT_RESULTS_SQL),
    (lookups.youngest_by_nationality, lookups.YOUNGEST_BY_NATIONALITY_SQL),
    (lookups.driver_name_parts, lookups.DRIVER_NAME_PARTS_SQL),
    (quality.find_duplicate_keys, quality.FIND_DUPLICATE_KEYS_SQL),
    (quality.drop_inventory, quality.DROP_INVENTORY_SQL),
    (quality.profile_nulls, quality.PROFILE_NULLS_SQL),
    (quality.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    (insights.pit_stop_summary, insights.PIT_STOP_SUMMARY_SQL),
    (versions.as_of_version, versions.AS_OF_VERSION_SQL),
    (versions.as_of_timestamp, versions.AS_OF_TIMESTAMP_SQL),
    (versions.history_start, versions.HISTORY_START_SQL),
    (versions.restore_rows, versions.RESTORE_ROWS_SQL),
    (versions.history_record, versions.HISTORY_RECORD_SQL),
    (versions.history_summary, versions.HISTORY_SUMMARY_SQL),
    (versions.history_expire, versions.HISTORY_EXPIRE_SQL),
    (jobs.upsert_table, jobs.UPSERT_TABLE_SQL),
    (jobs.load_drop, jobs.LOAD_DROP_SQL),
    (jobs.backfill_drops, jobs.BACKFILL_DROPS_SQL),
    (jobs.full_reload, jobs.FULL_RELOAD_SQL),
    (row_changes.drivers_merge_scenario, row_changes.DRIVERS_MERGE_SCENARIO_SQL),
    (row_changes.merge_columns, row_changes.MERGE_COLUMNS_SQL),
    (jobs.overwrite_partitions, jobs.OVERWRITE_PARTITIONS_SQL),
    (jobs.drop_partitions_append, jobs.DROP_PARTITIONS_APPEND_SQL),
    (quality.referential_integrity, quality.REFERENTIAL_INTEGRITY_SQL),
    (quality.late_corrections, quality.LATE_CORRECTIONS_SQL),
    (quality.profile_columns, quality.PROFILE_COLUMNS_SQL),
    (quality.dimension_changes, quality.DIMENSION_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


ODD = CASES[:5] + [c for c in CASES if c[0].__name__ in (
    "referential_integrity", "late_corrections", "dimension_changes", "championship_progression",
    "qualifying_best_times", "position_changes", "dedupe_by_key", "merge_upsert", "youngest_by_nationality",
    "data_quality_report", "pit_stop_summary", "as_of_version")]


@pytest.mark.parametrize("query,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_matches_oracle_on_odd_rows(spark, data_dir, query, sql):
    import os

    odd = os.path.join(data_dir, "odd")
    assert_same(query(spark, odd), odd, sql)
