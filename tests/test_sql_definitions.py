"""Compare each job that has an exact result with its reference SQL, run in DuckDB."""

import pytest

from curbledger.definitions import load_sql_definition
from curbledger.history import queries as history
from curbledger.plans import queries as loads
from curbledger.plans import steps
from curbledger.quality import queries as quality
from curbledger.reports import queries as reports
from curbledger.spatial import queries as spatial
from curbledger.streaming import queries as streaming
from tests.support import assert_matches_sql

JOB_SQL_DEFINITIONS = [
    (loads.ingest_feed_to_raw, "raw_zone"),
    (loads.curate_raw_to_stage, "curated_requests"),
    (loads.weekly_full_refresh, "main_table_from_feed"),
    (loads.ingest_resume_after_stop, "typed_feed"),
    (loads.land_page_responses, "landed_responses"),
    (loads.paged_feed_scan, "feed_positions"),
    (loads.json_files_scan, "json_lines"),
    (loads.curate_usable_rows, "gently_curated_requests"),
    (loads.main_table_range_read, "app_requests_in_range"),
    (loads.load_reconciliation, "reconciled_load"),
    (loads.compact_main_table, "compacted_main_table"),
    (quality.record_width_check, "record_widths"),
    (quality.page_schema_check, "page_columns"),
    (quality.strict_cast_failures, "cast_failures"),
    (quality.page_run_audit, "run_audit"),
    (quality.feed_schema_drift, "field_types"),
    (quality.raw_column_profile, "column_profile"),
    (quality.dropped_rows_report, "losses_by_month"),
    (quality.rule_coverage_report, "rule_coverage"),
    (quality.repeated_request_ids, "repeated_ids"),
    (quality.value_range_checks, "range_checks"),
    (quality.suggest_city_aliases, "alias_suggestions"),
    (history.latest_request_versions, "latest_versions"),
    (history.upsert_daily_updates, "merged_requests"),
    (history.refresh_changed_months, "month_changes"),
    (history.weekly_extract_diff, "extract_diff"),
    (history.status_history, "status_periods"),
    (history.status_transitions, "status_moves"),
    (history.status_as_known_weekly, "weekly_known_statuses"),
    (reports.monthly_channel_summary, "monthly_summary"),
    (reports.dashboard_filter_cube, "filter_cube"),
    (reports.channel_mix_by_year, "channel_mix"),
    (reports.top_types_by_city, "top_types"),
    (reports.place_rollup, "place_levels"),
    (reports.zip_request_rates, "zip_rates"),
    (reports.map_grid_density, "grid_density"),
    (reports.weekday_hour_profile, "weekly_profile"),
    (reports.duration_percentiles_by_type, "duration_percentiles"),
    (reports.dashboard_report, "chart_data"),
    (reports.type_year_over_year, "year_over_year"),
    (reports.daily_volume_spikes, "volume_spikes"),
    (reports.open_backlog_daily, "daily_backlog"),
    (reports.open_case_aging, "open_aging"),
    (reports.closure_survival_curve, "survival_curve"),
    (reports.slow_case_outliers, "slow_cases"),
    (reports.zip_type_concentration, "type_concentration"),
    (reports.approx_frequent_locations, "busiest_locations"),
    (spatial.locate_zip_by_coordinates, "located_zips"),
    (spatial.repeat_location_episodes, "episodes"),
    (spatial.match_duplicates_to_originals, "originals"),
    (spatial.incident_clusters, "incidents"),
    (spatial.hot_spot_regions, "hot_regions"),
    (streaming.stream_feed_to_main, "curated_feed"),
    (streaming.stream_drop_redeliveries, "distinct_versions"),
    (streaming.stream_current_requests, "latest_updates"),
    (streaming.stream_monthly_summary, "summary_of_latest_updates"),
    (streaming.stream_surge_windows, "surge_windows"),
    (streaming.stream_late_updates, "delivery_lateness"),
    (streaming.stream_overdue_requests, "overdue_alerts"),
    (streaming.stream_updates_to_main, "updated_main_table"),
    (steps.json_records_to_table, "feed_fields"),
    (steps.parquet_glob_scan, "both_extracts"),
    (steps.external_table_scan, "curated_requests"),
    (steps.raw_chunked_sink, "extract"),
    (steps.stage_overwrite_sink, "curated_requests"),
    (steps.replace_table_as_select, "main_table"),
    (steps.month_partitioned_table, "partition_sizes"),
    (steps.clustered_table, "cluster_sizes"),
    (steps.drop_required_columns, "feed_fields_without_address"),
    (steps.drop_optional_columns, "kept_feed_fields"),
    (steps.strip_column_prefix, "renamed_feed_fields"),
    (steps.raw_projection, "raw_zone"),
    (steps.drop_incomplete_rows, "complete_requests"),
    (steps.curated_projection, "curated_requests"),
    (steps.cast_timestamps, "feed_times"),
    (steps.cast_coordinates, "feed_coordinates"),
    (steps.month_name, "month_names"),
    (steps.calendar_year, "years"),
    (steps.year_month_key, "month_keys"),
    (steps.city_title_case, "title_cased_cities"),
    (steps.city_alias_replace, "standard_cities"),
    (steps.status_normalize, "folded_statuses"),
    (steps.channel_classify, "channels"),
    (steps.calendar_day_diff, "days_to_status"),
    (steps.closed_case_duration, "case_durations"),
]
parametrize_jobs = pytest.mark.parametrize(
    ("job", "definition"),
    JOB_SQL_DEFINITIONS,
    ids=[job.__name__ for job, _ in JOB_SQL_DEFINITIONS],
)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample_dir, job, definition):
    assert_matches_sql(
        job(spark, sample_dir), load_sql_definition(definition), sample_dir
    )


@parametrize_jobs
def test_matches_sql_on_edge_cases(spark, odd_dir, job, definition):
    assert_matches_sql(job(spark, odd_dir), load_sql_definition(definition), odd_dir)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job, definition):
    assert_matches_sql(
        job(spark, empty_dir), load_sql_definition(definition), empty_dir
    )
