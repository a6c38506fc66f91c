"""Each report job equals its reference SQL (run in DuckDB) on the sf0.01 tables."""

import pytest

from tests.compare import assert_same
from tripforge.plans import reports
from tripforge.plans import reports_sql as sql

CASES = [
    (reports.repartition_n, sql.TYPED_TRIPS_SQL),
    (reports.filter_year, sql.FILTER_YEAR_SQL),
    (reports.filter_date_range, sql.FILTER_DATE_RANGE_SQL),
    (reports.filter_station, sql.FILTER_STATION_SQL),
    (reports.table_shape, sql.TABLE_SHAPE_SQL),
    (reports.extract_date_part, sql.EXTRACT_DATE_PART_SQL),
    (reports.sql_view, sql.SQL_VIEW_SQL),
    (reports.date_bucket_usage, sql.DATE_BUCKET_USAGE_SQL),
    (reports.usage_dashboard, sql.USAGE_DASHBOARD_SQL),
    (reports.usage_by_start_station, sql.USAGE_BY_START_STATION_SQL),
    (reports.top_start_stations, sql.TOP_START_STATIONS_SQL),
    (reports.station_pair_flows, sql.STATION_PAIR_FLOWS_SQL),
    (reports.station_daily_net_flow, sql.STATION_DAILY_NET_FLOW_SQL),
    (reports.usage_by_hour_of_day, sql.USAGE_BY_HOUR_OF_DAY_SQL),
    (reports.usage_by_weekday, sql.USAGE_BY_WEEKDAY_SQL),
    (reports.round_trip_share, sql.ROUND_TRIP_SHARE_SQL),
    (reports.yearly_trip_totals, sql.YEARLY_TRIP_TOTALS_SQL),
    (reports.rolling_7day_usage, sql.ROLLING_7DAY_USAGE_SQL),
    (reports.busiest_hour_per_station, sql.BUSIEST_HOUR_PER_STATION_SQL),
    (reports.station_hourly_imbalance, sql.STATION_HOURLY_IMBALANCE_SQL),
    (reports.commute_peak_share, sql.COMMUTE_PEAK_SHARE_SQL),
    (reports.dashboard_station_picklist, sql.DASHBOARD_STATION_PICKLIST_SQL),
    (reports.bike_usage_summary, sql.BIKE_USAGE_SUMMARY_SQL),
    (reports.monthly_active_bikes, sql.MONTHLY_ACTIVE_BIKES_SQL),
    (reports.station_name_history, sql.STATION_NAME_HISTORY_SQL),
    (reports.trip_anomalies, sql.TRIP_ANOMALIES_SQL),
    (reports.extract_week_coverage, sql.EXTRACT_WEEK_COVERAGE_SQL),
    (reports.duration_consistency_check, sql.DURATION_CONSISTENCY_CHECK_SQL),
    (reports.rental_id_duplicates, sql.RENTAL_ID_DUPLICATES_SQL),
    (reports.extract_quality_report, sql.EXTRACT_QUALITY_REPORT_SQL),
    (reports.cast_columns_report, sql.CAST_COLUMNS_SQL),
    (reports.parse_timestamp_multi, sql.PARSE_TIMESTAMP_MULTI_SQL),
    (reports.parse_timestamp_fixed, sql.PARSE_TIMESTAMP_FIXED_SQL),
    (reports.preview_rows, sql.PREVIEW_ROWS_SQL),
    (reports.column_profile, sql.COLUMN_PROFILE_SQL),
    (reports.filter_globs, sql.FILTER_GLOBS_SQL),
    (reports.late_lines_by_extract, sql.LATE_LINES_BY_EXTRACT_SQL),
    (reports.station_id_name_conflicts, sql.STATION_ID_NAME_CONFLICTS_SQL),
    (reports.duplicate_extract_copies, sql.DUPLICATE_EXTRACT_COPIES_SQL),
    (reports.bike_relocation_gaps, sql.BIKE_RELOCATION_GAPS_SQL),
    (reports.concurrent_rentals_peak, sql.CONCURRENT_RENTALS_PEAK_SQL),
    (reports.filter_suffix, sql.FILTER_SUFFIX_SQL),
    (reports.normalize_name_report, sql.NORMALIZE_NAME_SQL),
    (reports.path_parts, sql.PATH_PARTS_SQL),
    (reports.filter_nonempty, sql.FILTER_NONEMPTY_SQL),
    (reports.build_url_report, sql.BUILD_URL_SQL),
    (reports.filter_sequence_range, sql.FILTER_SEQUENCE_RANGE_SQL),
    (reports.first_n_files, sql.FIRST_N_FILES_SQL),
    (reports.sequence_completeness, sql.SEQUENCE_COMPLETENESS_SQL),
    (reports.sync_plan, sql.SYNC_PLAN_SQL),
    (reports.substitute_file, sql.SUBSTITUTE_FILE_SQL),
    (reports.listing_parse, sql.LISTING_PARSE_SQL),
    (reports.listing_snapshot_diff, sql.LISTING_SNAPSHOT_DIFF_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, query, scale):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, tables_dir), tables_dir, query)
