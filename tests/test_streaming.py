"""Streaming results do not depend on arrival order, batch sizes, failures or restarts."""

import dataclasses
import os
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flowguard.models.forest import read_forests
from flowguard.queries import live, live_sql, sql_parts
from flowguard.queries.features import category_vocabulary
from flowguard.schema import CATEGORICAL
from flowguard.sources.lines import FEED_SCHEMA, LineSource
from flowguard.streaming import delivery, detectors, monitors, retention
from flowguard.streaming.job import Stream
from tests import building
from tests.building import make_attack_line, line
from tests.comparing import assert_matches_sql, run_sql


@pytest.fixture
def stream(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    source = LineSource(str(tmp_path / "feed"), "parquet", FEED_SCHEMA)
    return Stream(spark, source, str(tmp_path / "output"), str(tmp_path / "checkpoint"))


@pytest.fixture(scope="module")
def forests(spark, odd_data):
    return read_forests(spark, f"{odd_data}/forest_nodes.parquet")


@pytest.fixture(scope="module")
def deliveries():
    """Shuffle the edge-case feed into three batches, with duplicate messages across batches."""
    rows = building.make_edge_case_tables()["feed_lines"]
    random.Random(0).shuffle(rows)
    return rows[:150], rows[150:170], rows[170:]


def write_feed_file(stream: Stream, rows: list[tuple]) -> None:
    feed_dir = Path(stream.source.path)
    building.write_rows(
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet", "feed_lines", rows
    )


def inject_failure_after_write(job) -> None:
    """Fail a micro-batch after it writes all of its output, so that Spark replays it."""
    original_process = job.process

    def process_then_fail(batch_df, batch):
        original_process(batch_df, batch)
        raise RuntimeError("lost before the commit")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        job.catch_up()


def run_with_restarts(stream, batches, job_factory):
    write_feed_file(stream, batches[0])
    job_factory().catch_up()
    write_feed_file(stream, batches[1])
    inject_failure_after_write(job_factory())
    write_feed_file(stream, batches[2])
    return job_factory().catch_up()


def assert_each_invalid_line_is_quarantined_once(stream, odd_data):
    invalid_lines_clause = f"FROM {sql_parts.parsed_lines_sql('feed_lines', '41')} WHERE reason IS NOT NULL"
    expected = run_sql(
        f"SELECT message_id, reason {invalid_lines_clause}", odd_data
    ).to_pylist()
    quarantine_df = stream.spark.read.parquet(f"{stream.output}/quarantine")
    assert sorted(quarantine_df.select("message_id", "reason").collect()) == sorted(
        tuple(row.values()) for row in expected
    )


def test_detector(stream, deliveries, odd_data):
    model_path = f"{odd_data}/forest_nodes.parquet"
    alerts_df = run_with_restarts(
        stream, deliveries, lambda: detectors.Detector(stream, model_path)
    )
    actual_df = alerts_df.select(
        "message_id", "sensor_id", "captured_at", *CATEGORICAL, "message"
    )
    assert_matches_sql(actual_df, live_sql.DELIVERY_ALERTS, odd_data)
    assert_each_invalid_line_is_quarantined_once(stream, odd_data)


def test_feed_loader(stream, deliveries, odd_data):
    result_df = run_with_restarts(
        stream, deliveries, lambda: detectors.FeedLoader(stream)
    )
    assert_matches_sql(
        result_df.drop("received_date"), live_sql.TYPED_MESSAGES, odd_data
    )
    assert_each_invalid_line_is_quarantined_once(stream, odd_data)


def test_family_detector(stream, deliveries, odd_data, forests):
    alerts_df = run_with_restarts(
        stream, deliveries, lambda: detectors.FamilyDetector(stream, forests[-1])
    )
    assert_matches_sql(alerts_df.drop("received_at"), live_sql.FAMILY_ALERTS, odd_data)
    partition_dirs = {
        path.name for path in Path(stream.output, "alerts").glob("family=*")
    }
    assert partition_dirs == {f"family={row.family}" for row in alerts_df.collect()}


@pytest.mark.parametrize(
    ("monitor", "statement"),
    [
        (monitors.HourlyCounts, live_sql.HOURLY_COUNTS),
        (monitors.CurrentThreats, live_sql.CURRENT_THREATS),
        (monitors.Incidents, live_sql.INCIDENTS),
        (monitors.LiveAccuracy, live_sql.DAILY_ACCURACY),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_monitor(stream, deliveries, odd_data, forests, monitor, statement):
    result_df = run_with_restarts(
        stream, deliveries, lambda: monitor(stream, forests[-1])
    )
    assert_matches_sql(result_df, statement, odd_data)


def test_unseen_categories(spark, stream, deliveries, odd_data):
    vocabulary = category_vocabulary(spark, odd_data)
    result_df = run_with_restarts(
        stream, deliveries, lambda: monitors.UnseenCategories(stream, vocabulary)
    )
    assert_matches_sql(result_df, live_sql.UNSEEN_CATEGORIES, odd_data)


def test_batch_replay_across_model_rollover(stream, deliveries, odd_data, forests):
    old_model, new_model = forests
    write_feed_file(stream, deliveries[0])
    initial_alerts = (
        detectors.RolloverDetector(stream, old_model, live.ROLLOVER_TIME)
        .catch_up()
        .collect()
    )
    assert {row.model_version for row in initial_alerts} == {old_model.version}
    write_feed_file(stream, deliveries[1])
    inject_failure_after_write(
        detectors.RolloverDetector(stream, old_model, live.ROLLOVER_TIME)
    )
    write_feed_file(stream, deliveries[2])

    for _ in range(2):
        alerts_df = detectors.RolloverDetector(
            stream, old_model, live.ROLLOVER_TIME, new_model
        ).catch_up()
        actual_df = alerts_df.select(
            "message_id", "received_at", "model_version", "score"
        )
        assert_matches_sql(actual_df, live_sql.ROLLOVER_ALERTS, odd_data)


def test_pending_messages_are_scored_once_across_restarts(stream, deliveries, forests):
    def list_alert_files() -> set[Path]:
        return set(Path(stream.output, "alerts").rglob("*.parquet"))

    old_model, new_model = forests
    write_feed_file(stream, deliveries[0])
    detectors.RolloverDetector(stream, old_model, live.ROLLOVER_TIME).catch_up()
    resumed_job = detectors.RolloverDetector(
        stream, old_model, live.ROLLOVER_TIME, new_model
    )
    alerts = sorted(resumed_job.catch_up().collect())
    written_files = list_alert_files()
    assert {row.model_version for row in alerts} == {
        old_model.version,
        new_model.version,
    }
    for next_model in (new_model, dataclasses.replace(old_model, version=9)):
        job = detectors.RolloverDetector(
            stream, old_model, live.ROLLOVER_TIME, next_model
        )
        assert sorted(job.catch_up().collect()) == alerts
        assert list_alert_files() == written_files


def test_redeliveries_are_deduplicated_per_period_across_compactions(stream, forests):
    def make_message(message_id: int) -> tuple:
        timestamp = live.ROLLOVER_TIME + timedelta(hours=message_id)
        return message_id, 1, timestamp, timestamp, make_attack_line()

    for message_id in range(10):
        write_feed_file(
            stream, [make_message(message_id), make_message(message_id // 3)]
        )
    threats_df = monitors.CurrentThreats(stream, forests[-1]).catch_up(
        files_per_batch=1
    )
    assert [(row.alerts, row.last_message_id) for row in threats_df.collect()] == [
        (10, 9)
    ]
    assert len({Path(file).parent for file in threats_df.inputFiles()}) == 3


def test_text_line_ids_are_unique_across_batches(spark, odd_data, tmp_path):
    for sensor in ("north", "south", "west"):
        (tmp_path / "captures" / sensor).mkdir(parents=True)
        (tmp_path / "captures" / sensor / "today").write_text(
            f"{make_attack_line()}\n" * 4
        )
    source = f"{tmp_path}/captures/*"
    stream = Stream(
        spark, source, str(tmp_path / "output"), str(tmp_path / "checkpoint")
    )
    alerts = (
        detectors.Detector(stream, f"{odd_data}/forest_nodes.parquet")
        .catch_up(1)
        .collect()
    )
    batch_read_ids = {row.line_id for row in LineSource(source).read(spark).collect()}
    assert len(alerts) == len(batch_read_ids) == 12
    assert {row.line_id for row in alerts} == batch_read_ids


@pytest.mark.parametrize("midnight", [-3_600, 450, 750])
def test_late_alert_merges_two_bursts(stream, forests, midnight):
    base_time = live.ROLLOVER_TIME - timedelta(seconds=midnight)

    def make_attack_message(message_id, offset_seconds, service="http"):
        timestamp = base_time + timedelta(seconds=offset_seconds)
        return message_id, 1, timestamp, timestamp, make_attack_line(service=service)

    def collect_bursts():
        rows = monitors.Incidents(stream, forests[-1]).catch_up().toArrow().to_pylist()
        intervals = (
            (row["burst_start"] - base_time, row["burst_end"] - base_time, row)
            for row in rows
        )
        return sorted(
            (start.total_seconds(), end.total_seconds(), row["alerts"], row["services"])
            for start, end, row in intervals
        )

    write_feed_file(
        stream,
        [
            make_attack_message(1, 0),
            make_attack_message(2, 300),
            make_attack_message(3, 900, "ftp"),
            make_attack_message(4, 1200.000001),
        ],
    )
    assert collect_bursts() == [
        (0, 300, 2, 1),
        (900, 900, 1, 1),
        (1200.000001, 1200.000001, 1, 1),
    ]
    write_feed_file(stream, [make_attack_message(5, 600)])
    assert collect_bursts() == [(0, 900, 4, 2), (1200.000001, 1200.000001, 1, 1)]


def test_running_detector_ingests_new_text_files(spark, odd_data, tmp_path):
    captures_dir = tmp_path / "captures"
    captures_dir.mkdir()
    stream = Stream(
        spark, str(captures_dir), str(tmp_path / "output"), str(tmp_path / "checkpoint")
    )
    job = detectors.Detector(stream, f"{odd_data}/forest_nodes.parquet")
    query = job.start(interval="100 milliseconds")
    try:
        for name, text in (
            ("quiet", line()),
            ("loud", f"broken\n{make_attack_line(labelled=False)}"),
        ):
            # Files must appear atomically, so write to a hidden file and then rename it.
            (captures_dir / f".{name}").write_text(text)
            (captures_dir / f".{name}").rename(captures_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert [row.file_name for row in job.result().collect()] == ["loud"]
    assert [row.line for row in job.quarantine.read().collect()] == ["broken"]


def test_file_with_old_modification_time_is_not_skipped(stream):
    now = live.ROLLOVER_TIME
    write_feed_file(stream, [(1, 1, now, now, line())])
    detectors.FeedLoader(stream).catch_up()
    write_feed_file(stream, [(2, 1, now, now, line())])
    os.utime(Path(stream.source.path, "1.parquet"), (86_400, 86_400))
    assert detectors.FeedLoader(stream).catch_up().count() == 2


def test_output_cannot_be_reused_with_new_checkpoint(spark, stream, tmp_path):
    assert detectors.FeedLoader(stream).catch_up().isEmpty()
    with pytest.raises(ValueError, match="another checkpoint"):
        detectors.FeedLoader(
            Stream(spark, stream.source, stream.output, str(tmp_path / "new"))
        )


def test_jobs_requiring_message_ids_reject_text_sources(spark, tmp_path):
    with pytest.raises(ValueError, match="no message ids"):
        detectors.FeedLoader(
            Stream(spark, "captures", str(tmp_path / "a"), str(tmp_path / "b"))
        )


def test_alerts_are_dispatched_once_with_bounded_retries(
    stream, deliveries, odd_data, tmp_path
):
    calls_dir = tmp_path / "calls"
    model_path = f"{odd_data}/forest_nodes.parquet"
    calls_dir.mkdir()

    def flaky_send(message_id, text):
        """Time out on the first ``message_id % 5`` attempts for each alert, then succeed."""
        with open(calls_dir / str(message_id), "a") as attempts_file:
            attempts_file.write("x")
        if (calls_dir / str(message_id)).stat().st_size <= message_id % 5:
            raise TimeoutError("made-up outage")

    delivery_log = run_with_restarts(
        stream,
        deliveries,
        lambda: delivery.AlertDispatcher(stream, model_path, flaky_send, max_tries=4),
    ).collect()

    alerts = run_sql(
        f"SELECT DISTINCT * FROM ({live_sql.DELIVERY_ALERTS})", odd_data
    ).to_pylist()
    expected = [
        (alert["message_id"], alert["sensor_id"], alert["message"]) for alert in alerts
    ]
    assert sorted(row[:3] for row in delivery_log) == sorted(expected)
    attempt_counts = {
        int(path.name): path.stat().st_size for path in calls_dir.iterdir()
    }
    assert attempt_counts == {row.message_id: row.attempts for row in delivery_log}
    for row in delivery_log:
        failure_count = row.message_id % 5
        assert row.status == ("sent" if failure_count < 4 else "failed")
        assert row.attempts == min(failure_count + 1, 4)
        assert row.last_error == (
            "TimeoutError('made-up outage')" if failure_count else None
        )
    assert_each_invalid_line_is_quarantined_once(stream, odd_data)


def test_alert_store_rolls_up_expired_days_and_preserves_counts(
    stream, deliveries, odd_data
):
    model_path = f"{odd_data}/forest_nodes.parquet"
    stored_df = run_with_restarts(
        stream,
        deliveries,
        lambda: retention.AlertStore(stream, model_path, 2, upkeep_batches=2),
    )
    assert_matches_sql(
        stored_df, live_sql.ALERT_STORE.replace("latest - 7", "latest - 2"), odd_data
    )
    rows = stored_df.collect()
    assert {row.message_id is None for row in rows} == {True, False}
    assert_each_invalid_line_is_quarantined_once(stream, odd_data)

    time_after_expiry = building.START_TIME + timedelta(days=30)
    write_feed_file(
        stream,
        [(9_999, 1, None, time_after_expiry, "even a broken line moves the clock")],
    )
    rolled_up_rows = retention.AlertStore(stream, model_path, 2).catch_up().collect()
    assert all(row.message_id is None for row in rolled_up_rows)
    assert sum(row.alerts for row in rolled_up_rows) == sum(row.alerts for row in rows)
