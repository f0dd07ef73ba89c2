"""Tests for streaming jobs with late and duplicate messages, restarts and replayed batches."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from secweave.plans.conversion import Conversion
from secweave.sources.schemas import SECURITIES, SECURITY_UPDATES
from secweave.streaming import messages
from secweave.streaming.ingest import FeedIngest
from tests import book
from tests.book import timestamp_at_hour, message
from tests.support import to_multiset, make_df


@pytest.fixture(scope="module")
def layers(spark):
    return Conversion(book.tables(spark))


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that appends input messages, restarts a job from its checkpoint and returns its result."""

    def append_and_run(job_class, *updates: dict, lookups=()):
        make_df(spark, SECURITY_UPDATES, *updates).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "inbox"))
        job = job_class(spark, tmp_path / "inbox", tmp_path / "job", *lookups)
        job.catch_up()
        return job.result()

    return append_and_run


def test_stale_and_duplicate_messages_do_not_overwrite_latest_record(run):
    run(messages.LatestSecurity, message(1, "a", 5, "NEW"), message(2, None, 5))
    latest_df = run(
        messages.LatestSecurity,
        message(1, "a", 5, "NEW"),
        message(3, "a", 4),
        message(4, "a", None),
    )
    assert to_multiset(
        latest_df, "security_id", "update_id", "asset_class_code", "message_count"
    ) == to_multiset([("a", 1, "NEW", 3)])


def test_batch_replay_after_crash_is_idempotent(run, layers):
    class CrashAfterWriteJob(messages.ConformUpdates):
        def write(self, batch_df, tag):
            super().write(batch_df, tag)
            raise InterruptedError

    lookups = (layers["map_asset_classes"], layers["strategy_crosswalk"])
    with pytest.raises(StreamingQueryException):
        run(
            CrashAfterWriteJob,
            message(1, "a", 1),
            message(2, "a", 2, "JUNK"),
            lookups=lookups,
        )
    conformed_df = run(
        messages.ConformUpdates,
        message(1, "a", 1),
        message(3, None, 1),
        lookups=lookups,
    )
    assert to_multiset(
        conformed_df, "update_id", "ASSET_CLASS_CODE", "STRATEGY_CODE"
    ) == to_multiset([(1, "EQD", "T1"), (2, "FIHY", "OTHR_DEF"), (3, "EQD", None)])


def test_late_message_is_counted_in_its_event_time_window(run, layers):
    lookups = (layers["map_asset_classes"],)
    on_time_messages = [
        *(message(update_id, "a", 1) for update_id in range(4)),
        message(4, "a", 1, "DEBT"),
        message(5, "a", 600),
    ]
    assert to_multiset(
        run(messages.QualityWindows, *on_time_messages, lookups=lookups), "alert"
    ) == {(False,): 2}
    late_message = message(
        6, None, 1, "UNKNOWN", currency_code="US", _loaded_at=timestamp_at_hour(601)
    )
    windows_df = run(messages.QualityWindows, late_message, lookups=lookups)
    assert to_multiset(windows_df.filter("alert")) == to_multiset(
        [(datetime(2026, 3, 1, 1), 6, 1, 1, 1, 2, True)]
    )


def test_late_load_shortens_or_removes_feed_gap(run):
    def make_load_messages(*hours: int) -> list[dict]:
        return [
            message(hour, "a", 0, country_code="se", _loaded_at=timestamp_at_hour(hour))
            for hour in hours
        ]

    assert to_multiset(
        run(messages.FeedGaps, *make_load_messages(0, 24, 72, 121)),
        "gap_seconds",
        "status",
    ) == to_multiset([(48 * 3600, "warn"), (49 * 3600, "fail")])
    assert to_multiset(
        run(messages.FeedGaps, *make_load_messages(48, 73))
    ) == to_multiset(
        [("SE", datetime(2026, 3, 4, 1), datetime(2026, 3, 6, 1), 48 * 3600, "warn")]
    )


def test_late_messages_add_update_and_retract_alerts(run, layers):
    def run_alerts_job(*updates: dict):
        alerts_df = run(
            messages.ReclassificationAlerts,
            *updates,
            lookups=(layers["map_asset_classes"],),
        )
        return to_multiset(alerts_df, "update_id", "old_class_code", "new_class_code")

    class_by_hour = {1: "SMALL", 3: "HOME", 5: "JUNK", 7: "JUNK", 9: "HOME"}
    assert run_alerts_job(
        *(message(hour, "a", hour, code) for hour, code in class_by_hour.items())
    ) == to_multiset([(3, "EQI", "EQD"), (5, "EQD", "FIHY"), (9, "FIHY", "EQD")])
    late_messages = [
        message(4, "a", 4, "JUNK"),
        message(6, "a", 6, "BLANK"),
        message(8, "a", 8, "SMALL"),
        message(10, "b", 1),
    ]
    assert run_alerts_job(*late_messages) == to_multiset(
        [(3, "EQI", "EQD"), (4, "EQD", "FIHY"), (8, "FIHY", "EQI"), (9, "EQI", "EQD")]
    )


def test_ingest_processes_each_file_once_and_tolerates_malformed_files(spark, tmp_path):
    # The files and their malformed records are synthetic test data.
    csv_content = (
        ",".join(SECURITIES.names) + "\r\na, Name " + "," * 21 + "\r\ncut,short"
    )
    landing_dir = tmp_path / "landing" / "securities"
    landing_dir.mkdir(parents=True)
    for new_files in (
        {"one.csv": csv_content, "drifted.csv": "id\n1", "empty.csv": ""},
        {"two.csv": csv_content},
        {},
    ):
        for file_name, content in new_files.items():
            (landing_dir / file_name).write_text(content)
        job = FeedIngest(spark, tmp_path / "landing", tmp_path / "job")
        job.catch_up()
    assert to_multiset(job.result(), "file_name", "security_name") == to_multiset(
        [("one.csv", "Name"), ("two.csv", "Name")]
    )
    assert to_multiset(job.rejects.read(), "file_name") == {
        ("one.csv",): 1,
        ("two.csv",): 1,
        ("drifted.csv",): 2,
    }
