"""Every report with reference SQL returns exactly what the SQL returns, at sf0.01 and on odd data."""

from __future__ import annotations

import pytest

from msgflow.plans import delivery_reports as D
from msgflow.plans import log_reports as L
from msgflow.plans import queue_jobs as Q
from msgflow.plans import store_reports as S
from tests.oracle import assert_same, duck

CASES = {
    "correlation_threads": (L.correlation_threads, L.CORRELATION_THREADS_SQL),
    "request_reply_latency": (L.request_reply_latency, L.REQUEST_REPLY_LATENCY_SQL),
    "body_size_profile": (L.body_size_profile, L.BODY_SIZE_PROFILE_SQL),
    "message_size_histogram": (L.message_size_histogram, L.MESSAGE_SIZE_HISTOGRAM_SQL),
    "jms_type_mix": (L.jms_type_mix, L.JMS_TYPE_MIX_SQL),
    "kind_daily_pivot": (L.kind_daily_pivot, L.KIND_DAILY_PIVOT_SQL),
    "daily_destination_rollup": (L.daily_destination_rollup, L.DAILY_DESTINATION_ROLLUP_SQL),
    "top_destinations": (L.top_destinations, L.TOP_DESTINATIONS_SQL),
    "top_correlations_per_destination": (L.top_correlations_per_destination, L.TOP_CORRELATIONS_PER_DESTINATION_SQL),
    "repeated_bodies": (L.repeated_bodies, L.REPEATED_BODIES_SQL),
    "content_search": (L.content_search, L.CONTENT_SEARCH_SQL),
    "destination_daily_volume": (L.destination_daily_volume, L.DESTINATION_DAILY_VOLUME_SQL),
    "late_arrivals": (L.late_arrivals, L.LATE_ARRIVALS_SQL),
    "publish_batch_summary": (L.publish_batch_summary, L.PUBLISH_BATCH_SUMMARY_SQL),
    "duplicate_delivery_report": (L.duplicate_delivery_report, L.DUPLICATE_DELIVERY_REPORT_SQL),
    "json_schema_drift": (L.json_schema_drift, L.JSON_SCHEMA_DRIFT_SQL),
    "text_messages": (Q.text_messages, L.TEXT_MESSAGES_SQL),
    "consume_run_summary": (S.consume_run_summary, S.CONSUME_RUN_SUMMARY_SQL),
    "double_acks": (S.double_acks, S.DOUBLE_ACKS_SQL),
    "orphan_acks": (S.orphan_acks, S.ORPHAN_ACKS_SQL),
    "redelivery_rate": (S.redelivery_rate, S.REDELIVERY_RATE_SQL),
    "consumer_throughput": (S.consumer_throughput, S.CONSUMER_THROUGHPUT_SQL),
    "message_envelope": (S.message_envelope, S.MESSAGE_ENVELOPE_SQL),
    "outbox_replay_audit": (S.outbox_replay_audit, S.OUTBOX_REPLAY_AUDIT_SQL),
    "pending_deliveries": (D.pending_deliveries, D.PENDING_DELIVERIES_SQL),
    "topic_fanout_deliveries": (D.topic_fanout_deliveries, D.TOPIC_FANOUT_DELIVERIES_SQL),
    "delivery_reconciliation": (D.delivery_reconciliation, D.DELIVERY_RECONCILIATION_SQL),
    "pending_backlog": (D.pending_backlog, D.PENDING_BACKLOG_SQL),
    "stale_pending": (D.stale_pending, D.STALE_PENDING_SQL),
    "subscriber_lag": (D.subscriber_lag, D.SUBSCRIBER_LAG_SQL),
    "subscription_fanout_volume": (D.subscription_fanout_volume, D.SUBSCRIPTION_FANOUT_VOLUME_SQL),
    "ack_latency_stats": (D.ack_latency_stats, D.ACK_LATENCY_STATS_SQL),
    "hourly_backlog_series": (D.hourly_backlog_series, D.HOURLY_BACKLOG_SERIES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_dir, name, folder):
    fn, sql = CASES[name]
    table_dir = f"{data_dir}/{folder}"
    assert_same(fn(spark, table_dir), duck(table_dir), sql)


MORE = {
    "ack_throughput_hourly": (S.ack_throughput_hourly, S.ACK_THROUGHPUT_HOURLY_SQL),
    "unmatched_replies": (L.unmatched_replies, L.UNMATCHED_REPLIES_SQL),
    "bracket_body_fields": (L.bracket_body_fields, L.BRACKET_BODY_FIELDS_SQL),
    "queue_read": (Q.queue_read, Q.QUEUE_READ_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(MORE))
def test_more_reports_match_reference_sql(spark, data_dir, name, folder):
    fn, sql = MORE[name]
    table_dir = f"{data_dir}/{folder}"
    assert_same(fn(spark, table_dir), duck(table_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["idle_gap_batches", "burst_stats", "received_idle_batches"])
def test_burst_reports_match_reference_sql(spark, data_dir, name, folder):
    from msgflow.plans import flow_reports as FR

    fn = getattr(FR, name)
    sql = getattr(FR, name.upper() + "_SQL")
    table_dir = f"{data_dir}/{folder}"
    assert_same(fn(spark, table_dir), duck(table_dir), sql)
