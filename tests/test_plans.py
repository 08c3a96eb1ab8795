"""Check each deterministic plan against an independent SQL reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reviewdock.plans import (
    archive,
    live,
    reading,
    rejects,
    reports,
    restarts,
    review_table,
    routes,
    row_functions,
    traffic,
    uploads,
    windows,
    writing,
)
from tests.compare import assert_matches

EXPECTED = {
    routes.ingest_files_to_table: routes.LABELLED_LINES_SQL,
    routes.ingest_stream_to_table: routes.LABELLED_DELIVERIES_SQL,
    routes.ingest_stream_to_files: routes.WINDOWED_DELIVERIES_SQL,
    routes.ingest_files_to_files: routes.LABELLED_JSON_LINES_SQL,
    routes.ingest_declared_schema: routes.WIDER_RECORDS_SQL,
    routes.rerun_into_existing_table: routes.STORED_AND_TWICE_LOADED_SQL,
    routes.fan_out_and_reconcile: routes.DELIVERY_RECONCILIATION_SQL,
    routes.ingest_launches: routes.LAUNCH_OUTCOMES_SQL,
    restarts.resume_stream_to_table: restarts.RESUMED_TABLE_SQL,
    restarts.resume_stream_to_files: restarts.RESUMED_WINDOWS_SQL,
    restarts.relaunch_in_new_session: restarts.FOUR_LAUNCHES_SQL,
    restarts.evolve_table_schema: restarts.WIDENED_TABLE_SQL,
    restarts.backfill_beside_stream: restarts.DELIVERIES_AND_LINES_SQL,
    restarts.resume_after_bad_message: restarts.DELIVERY_OUTCOMES_SQL,
    restarts.ingest_stream_exactly_once: restarts.FIRST_DELIVERIES_SQL,
    reading.scan_text: reading.MATCHED_LINES_SQL,
    reading.scan_stream: reading.RECEIVED_MESSAGES_SQL,
    reading.read_source: reading.RECORDS_OF_BOTH_SOURCES_SQL,
    reading.parse_json: reading.PARSED_FIELDS_SQL,
    reading.project_schema: reading.FRESH_RECORDS_SQL,
    row_functions.label_sentiment: row_functions.DELIVERY_LABELS_SQL,
    row_functions.set_fields: row_functions.RELABELLED_TABLE_SQL,
    row_functions.identity_udf: row_functions.UNLABELLED_ARCHIVE_SQL,
    row_functions.apply_row_udf: row_functions.STRIPPED_URLS_SQL,
    row_functions.apply_named_udf: row_functions.LABELS_PER_RUN_SQL,
    row_functions.conform_udf_output: row_functions.CLAMPED_SCORES_SQL,
    row_functions.isolate_function_errors: row_functions.LINE_OUTCOMES_SQL,
    windows.assign_event_time: windows.EVENT_TIMES_SQL,
    windows.tumbling_window: windows.WINDOW_BOUNDS_SQL,
    windows.allowed_lateness: windows.RETAINED_MESSAGES_SQL,
    windows.ingest_stream_without_watermark: windows.WINDOWED_BY_MAX_EVENT_TIME_SQL,
    windows.discarding_panes: windows.PANES_SQL,
    windows.restore_expired_rows: windows.RESTORED_WINDOWS_SQL,
    windows.lateness_tradeoff: windows.LATENESS_OUTCOMES_SQL,
    writing.rows_to_json: writing.JSON_LINES_SQL,
    writing.sink_table: writing.STORED_TWICE_SQL,
    writing.sink_windowed_files: writing.ALL_WINDOWED_SQL,
    writing.export_table_to_files: writing.STORED_BY_DAY_SQL,
    writing.write_destination: writing.STORED_IN_BOTH_SQL,
    rejects.dead_letter_stream: rejects.DEAD_LETTERS_SQL,
    rejects.repair_dead_letters: rejects.REPAIRED_REVIEWS_SQL,
    uploads.file_load_audit: uploads.FILE_AUDIT_SQL,
    uploads.audit_upload_folder: uploads.REJECTED_FILES_SQL,
    uploads.require_valid: uploads.FULLY_VALID_FILES_SQL,
    uploads.ingest_new_files: uploads.LINES_PER_RUN_SQL,
    uploads.skip_reuploaded_files: uploads.REUPLOADS_SQL,
    archive.archive_raw_stream: archive.RAW_BY_HOUR_SQL,
    archive.replay_raw_archive: archive.REPLAYED_DELIVERIES_SQL,
    archive.load_archive_to_table: archive.ARCHIVED_REVIEWS_SQL,
    archive.compact_archive: archive.COMPACTED_WINDOWS_SQL,
    archive.relabel_archive_windows: archive.RELABELLED_ARCHIVE_SQL,
    review_table.backfill_missing_labels: review_table.BACKFILLED_TABLE_SQL,
    review_table.compact_review_table: review_table.STORED_AND_STREAMED_SQL,
    review_table.dedupe_stored_reviews: review_table.CLEANED_TABLE_SQL,
    review_table.purge_domain_reviews: review_table.PURGED_STORES_SQL,
    review_table.roll_up_old_reviews: review_table.ROLLED_AND_KEPT_SQL,
    review_table.relabel_impact: review_table.LABEL_CHANGES_SQL,
    live.upsert_page_totals: live.PAGE_TOTALS_SQL,
    live.upsert_latest_review: live.LATEST_REVIEWS_SQL,
    live.stream_minute_sentiment: live.MINUTE_SENTIMENT_SQL,
    live.stream_region_throughput: live.REGION_THROUGHPUT_SQL,
    live.stream_invalid_rate_alerts: live.INVALID_RATE_ALERTS_SQL,
    live.stream_silent_publishers: live.SILENCES_SQL,
    live.stream_trending_pages: live.TRENDING_PAGES_SQL,
    live.stream_negative_bursts: live.NEGATIVE_BURSTS_SQL,
    reports.page_sentiment_summary: reports.PAGE_RATINGS_SQL,
    reports.host_daily_trend: reports.DAILY_TREND_SQL,
    reports.worst_pages_per_host: reports.WORST_PAGES_SQL,
    reports.adjust_page_scores: reports.ADJUSTED_SCORES_SQL,
    reports.subscription_backlog: reports.BACKLOG_SQL,
    reports.payload_key_drift: reports.KEY_USAGE_SQL,
    traffic.generate_messages: traffic.GENERATED_MESSAGES_SQL,
    traffic.generate_stream: traffic.GENERATED_TOPIC_SQL,
}


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected plans four at a time; one plan on small data leaves most cores idle."""
    items = [item for item in request.session.items if item.module is request.module]
    selected_cases = [item.callspec.params for item in items]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["plan"], case["capture"]): pool.submit(
                _compare, spark, case["plan"], request.getfixturevalue(case["capture"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)
    assert not spark.streams.active


def _compare(spark, plan, data_dir):
    assert_matches(plan(spark, data_dir), EXPECTED[plan], data_dir)


@pytest.mark.parametrize("capture", ["recorded", "odd"])
@pytest.mark.parametrize("plan", EXPECTED, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(runs, plan, capture):
    runs[plan, capture].result()
