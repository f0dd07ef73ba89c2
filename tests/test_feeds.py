"""Tests for loading CSV deliveries. All files, including the malformed ones, are synthetic."""

from __future__ import annotations

import gzip

import pytest

from secweave.quality.deliveries import detect_header_drift
from secweave.session import create_local_df, temporary_settings
from secweave.sources import loading
from secweave.sources.csv_feeds import FEEDS, load_csv_feed, load_seed
from secweave.sources.deliveries import Delivery, land_deliveries
from secweave.sources.loading import FeedTables
from secweave.streaming.ingest import SECURITIES_FEED, FeedIngest
from tests import book
from tests.support import to_multiset, stop

FEED = FEEDS["security_classifications"]
HEADER = ",".join(FEED.schema.names)


def inbox(spark, files: dict[str, str | None]):
    rows = [(FEED.name, name, content) for name, content in files.items()]
    return create_local_df(spark, rows, "feed string, file_name string, content string")


def test_preserves_raw_values(spark, tmp_path):
    lines = [
        "\ufeff",
        "ID,Note",
        "007, 1.23E+08 ",
        "",
        '"a,b"',
        ",",
        "#x,N/A\ry",
        "ID,Note",
        " ",
        "1,2,3",
        "\x00,é",
    ]
    (tmp_path / "a+b 100%.csv").write_bytes("\r\n".join(lines).encode())
    parsed = load_csv_feed(spark, str(tmp_path), ["id", "note"])
    assert to_multiset(parsed.rows(), "id", "note") == to_multiset(
        [
            ("007", " 1.23E+08 "),
            ('"a', 'b"'),
            (None, None),
            ("#x", "N/A\ry"),
            ("ID", "Note"),
            ("\x00", "é"),
        ]
    )
    assert to_multiset(parsed.rejects()) == to_multiset(
        ("a+b 100%.csv", line, "wrong_field_count") for line in (" ", "1,2,3")
    )


def test_large_file_is_read_in_splits_and_has_one_header(spark, tmp_path):
    (tmp_path / "big.csv").write_text("id\n" + "".join(f"{i}\n" for i in range(5000)))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = load_csv_feed(spark, str(tmp_path), ["id"]).rows()
    assert len(df.inputFiles()) > 1
    assert to_multiset(df, "id") == to_multiset((str(i),) for i in range(5000))


def test_seed_allows_quoted_fields_and_requires_integer_priorities(spark, tmp_path):
    valid = {
        '"a, ""b""",+5': ('a, "b"', 5),
        '"",': (None, None),
        ' c\\,"-7"': (" c\\", -7),
    }
    invalid = {
        "d, 1": "bad_value",
        "e,1.0": "bad_value",
        "f,2147483648": "bad_value",
        "g,1,": "wrong_field_count",
    }
    (tmp_path / "seed.csv").write_text("\n".join(['"Code",priority', *valid, *invalid]))
    parsed = load_seed(spark, str(tmp_path / "seed.csv"), "code string, priority int")
    assert to_multiset(parsed.rows(), "code", "priority") == to_multiset(valid.values())
    assert to_multiset(parsed.rejects(), "line", "reason") == to_multiset(
        invalid.items()
    )


def test_manifest_accounts_for_every_file_and_line(spark, tmp_path, either_plan):
    files = {
        "good.csv": f"{HEADER.upper()}\na,,,,,,\na,,,,,,\nshort,\n",
        "_odd/näme: 1.gz": f"{HEADER}\r\nb,,,,,,",
        "header only.csv": HEADER,
        "drifted.csv": f"extra,{HEADER}\nc,,,,,,,",
        "blank.csv": "\ufeff\r\n\n",
        "null.csv": None,
    }
    land_deliveries(inbox(spark, files), tmp_path / "landing", [FEED.name])
    tables = FeedTables(spark, tmp_path / "raw", FEED)
    tables.load_new(tmp_path / "landing")
    assert to_multiset(tables.manifest.read().drop("feed")) == to_multiset(
        [
            ("good.csv", "loaded", 3, 2, 1),
            ("_odd/näme: 1.gz", "loaded", 1, 1, 0),
            ("header only.csv", "loaded", 0, 0, 0),
            ("drifted.csv", "bad_header", 1, 0, 1),
            ("blank.csv", "empty", 0, 0, 0),
            ("null.csv", "empty", 0, 0, 0),
        ]
    )
    assert to_multiset(tables.rows.read(), "sec_id") == to_multiset("aab")
    assert to_multiset(tables.rejects.read(), "file_name") == to_multiset(
        [("good.csv",), ("drifted.csv",), ("drifted.csv",)]
    )


def test_preserves_file_names_exceeding_filesystem_limit(spark, tmp_path):
    files = {
        "証券" * 15 + ".csv": f"{HEADER}\n1,,,,,,",
        "_" + "é%+ " * 2000: None,
        "short.csv": f"{HEADER}\n2,,,,,,",
    }
    tables = FeedTables(spark, tmp_path / "raw", FEED)
    landing = tmp_path / "landing"
    for _ in range(2):
        land_deliveries(inbox(spark, files), landing, [FEED.name])
        tables.load_new(landing)
    assert to_multiset(tables.manifest.read(), "file_name", "status") == to_multiset(
        zip(files, ("loaded", "empty", "loaded"))
    )
    assert to_multiset(
        load_csv_feed(spark, str(landing / FEED.name), FEED.schema.names).rows()
    ) == to_multiset(tables.rows.read())

    name = next(iter(files))
    content = ",".join(SECURITIES_FEED.schema.names) + "\na" + "," * 22
    land_deliveries(
        inbox(spark, {name: content}).replace(FEED.name, "securities"),
        landing,
        ["securities"],
    )
    stream = FeedIngest(spark, landing, tmp_path / "stream")
    stream.catch_up()
    assert to_multiset(stream.result(), "file_name", "security_id") == to_multiset(
        [(name, "a")]
    )


def test_rerun_after_interruption_loads_each_file_exactly_once(
    spark, tmp_path, monkeypatch
):
    def land_file(name: str, sec_id: str):
        land_deliveries(
            inbox(spark, {name: f"{HEADER}\n{sec_id},,,,,,\nshort"}),
            tmp_path / "landing",
            [FEED.name],
        )

    land_file("first.csv", "a")
    interrupted_tables = FeedTables(spark, tmp_path / "raw", FEED)
    monkeypatch.setattr(interrupted_tables.rows, "append", stop)
    with pytest.raises(InterruptedError):
        interrupted_tables.load_new(tmp_path / "landing")

    land_file("same content.csv", "a")
    tables = FeedTables(spark, tmp_path / "raw", FEED)
    for _ in range(2):
        tables.load_new(tmp_path / "landing")
    for table in (tables.rows, tables.rejects, tables.manifest):
        assert to_multiset(table.read(), "file_name") == to_multiset(
            [("first.csv",), ("same content.csv",)]
        )


def test_loaded_files_are_not_reread(spark, tmp_path):
    feed_dir = tmp_path / "landing" / FEED.name
    tables = FeedTables(spark, tmp_path / "raw", FEED)
    feed_dir.mkdir(parents=True)
    (feed_dir / "day1.csv.gz").write_bytes(gzip.compress(f"{HEADER}\na,,,,,,".encode()))
    tables.load_new(tmp_path / "landing")
    (feed_dir / "day1.csv.gz").write_bytes(b"unreadable now")
    (feed_dir / "day2.csv").write_text(f"{HEADER}\nb,,,,,,")
    tables.load_new(tmp_path / "landing")
    assert to_multiset(tables.rows.read(), "sec_id") == to_multiset("ab")


@pytest.fixture
def listings(monkeypatch):
    """Record the file names returned by each call to `Delivery.files`."""
    recorded, original_files = [], Delivery.files

    def record_listing(delivery):
        recorded.append({row.file_name for row in original_files(delivery).collect()})
        return original_files(delivery)

    monkeypatch.setattr(Delivery, "files", record_listing)
    return recorded


def make_dated_delivery(name: str, day: int, *sec_ids: str) -> tuple:
    return book.make_delivery(FEED.name, name, day, *([sec_id] for sec_id in sec_ids))


def test_incremental_load_skips_completed_partitions_but_finds_late_and_empty_files(
    spark, tmp_path, listings
):
    tables = FeedTables(spark, tmp_path / "raw", FEED)
    landing = tmp_path / "landing"
    on_time = [
        make_dated_delivery("mon.csv", 0, "a"),
        make_dated_delivery("tue.csv", 1, "b"),
        make_dated_delivery("wed.csv", 2, "c"),
    ]
    late = [
        make_dated_delivery("mon late.csv", 0, "d"),
        (*make_dated_delivery("tue empty.csv", 1)[:3], None),
        make_dated_delivery("wed 2.csv", 2, "e"),
    ]
    for files in (
        on_time,
        on_time + late,
        [
            *late,
            make_dated_delivery("mon later.csv", 0, "f"),
            make_dated_delivery("mon.csv", 3, "sent again"),
        ],
    ):
        land_deliveries(book.inbox(spark, *files), landing, [FEED.name])
        tables.load_new(landing)
    tables.load_new(landing)

    assert listings == [
        {"mon.csv", "tue.csv", "wed.csv"},
        {"mon late.csv", "tue empty.csv", "wed.csv", "wed 2.csv"},
        {"mon later.csv", "wed.csv", "wed 2.csv", "mon.csv"},
        {"mon.csv"},
    ]
    assert to_multiset(tables.rows.read(), "sec_id") == to_multiset("abcdef")
    assert to_multiset(tables.manifest.read(), "status") == {
        ("loaded",): 6,
        ("empty",): 1,
    }


def test_backlog_is_listed_in_batches_and_deduplicated_by_file_name(
    spark, tmp_path, listings, monkeypatch
):
    monkeypatch.setattr(loading, "DAYS_PER_LOAD", 2)
    tables = FeedTables(spark, tmp_path / "raw", FEED)
    landing = tmp_path / "landing"
    files = [
        make_dated_delivery("twice.csv", 0, "a"),
        make_dated_delivery("twice.csv", 1, "not this"),
        make_dated_delivery("last.csv", 2, "b"),
    ]
    land_deliveries(book.inbox(spark, *files), landing, [FEED.name])
    (landing / FEED.name / "no day [1].csv").write_text(f"{HEADER}\nc,,,,,,")
    tables.load_new(landing)
    assert listings == [{"twice.csv", "no day [1].csv"}, {"last.csv"}]
    assert to_multiset(tables.rows.read(), "sec_id") == to_multiset("abc")

    # A producer violates the delivery contract by adding a file to a completed day partition.
    (landing / FEED.name / "day=2026-03-02" / "slipped in.csv").write_text(
        f"{HEADER}\nd,,,,,,"
    )
    tables.load_new(landing, recheck=True)
    assert to_multiset(tables.rows.read(), "sec_id") == to_multiset("abcd")


def interrupt_second_load(spark, tmp_path, monkeypatch) -> FeedTables:
    """Load Monday and Tuesday, then interrupt the load of Wednesday and Thursday before it writes their rows."""
    tables = FeedTables(spark, tmp_path / "raw", FEED)
    landing = tmp_path / "landing"
    land_deliveries(
        book.inbox(
            spark,
            make_dated_delivery("mon.csv", 0, "a"),
            make_dated_delivery("tue.csv", 1, "b"),
        ),
        landing,
        [FEED.name],
    )
    tables.load_new(landing)
    land_deliveries(
        book.inbox(
            spark,
            make_dated_delivery("wed.csv", 2, "c"),
            make_dated_delivery("thu.csv", 3, "d"),
        ),
        landing,
        [FEED.name],
    )
    monkeypatch.setattr(tables.rows, "append", stop)
    with pytest.raises(InterruptedError):
        tables.load_new(landing)
    return FeedTables(spark, tmp_path / "raw", FEED)


def test_interrupted_load_resumes_from_its_original_partitions(
    spark, tmp_path, listings, monkeypatch
):
    tables = interrupt_second_load(spark, tmp_path, monkeypatch)
    landing = tmp_path / "landing"
    land_deliveries(
        book.inbox(spark, make_dated_delivery("wed.csv", 0, "namesake", "of Monday")),
        landing,
        [FEED.name],
    )
    listings.clear()
    tables.load_new(landing)
    assert set().union(*listings) == {"tue.csv", "wed.csv", "thu.csv"}
    assert to_multiset(tables.rows.read(), "sec_id") == to_multiset("abcd")


def test_resumed_load_fails_until_missing_file_is_redelivered(
    spark, tmp_path, monkeypatch
):
    tables = interrupt_second_load(spark, tmp_path, monkeypatch)
    landing = tmp_path / "landing"
    next(landing.rglob("wed.csv")).unlink()
    with pytest.raises(FileNotFoundError, match="lacks 1 of the 2 files"):
        tables.load_new(landing)
    land_deliveries(
        book.inbox(spark, make_dated_delivery("wed.csv", 2, "c")), landing, [FEED.name]
    )
    tables.load_new(landing)
    assert (
        to_multiset(tables.rows.read(), "sec_id") == to_multiset("abcd")
        and tables.manifest.read().count() == 4
    )


def test_load_is_noop_when_all_partitions_are_already_loaded(spark, tmp_path):
    day_dir = tmp_path / "landing" / FEED.name / "day=2026-03-02"
    tables = FeedTables(spark, tmp_path / "raw", FEED)
    day_dir.mkdir(parents=True)
    (day_dir / "a.csv").write_text(f"{HEADER}\na,,,,,,")
    (day_dir / "_SUCCESS").touch()
    for _ in range(2):
        tables.load_new(tmp_path / "landing")
    assert (
        to_multiset(tables.rows.read(), "sec_id") == to_multiset("a")
        and tables.manifest.latest().number == 1
    )


def test_header_drift_compares_untrimmed_names_at_their_first_position(spark):
    header = HEADER.replace(
        "sec_id,classification_scheme", "CLASSIFICATION_SCHEME,sec_id"
    ).replace("end_dt", "end_dt ")
    files = {
        "drifted": f"\ufeff\r\n{header},sec_id\r\nx",
        "sound": HEADER,
        "blank": "\n",
        "null": None,
    }
    assert to_multiset(detect_header_drift(inbox(spark, files))) == to_multiset(
        [
            ("drifted", "sec_id", "moved", 1, 2),
            ("drifted", "classification_scheme", "moved", 2, 1),
            ("drifted", "end_dt", "missing", 6, None),
            ("drifted", "end_dt ", "unexpected", None, 6),
        ]
    )


def test_compacts_small_input_files(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for i in range(5 * cores):
        (tmp_path / f"{i}.csv").write_text(f"a,b\n{i},x\n")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        df = load_csv_feed(spark, str(tmp_path), ["a", "b"]).rows()
    assert len(df.inputFiles()) <= 2 * cores
    assert to_multiset(df) == to_multiset(
        (f"{i}.csv", str(i), "x") for i in range(5 * cores)
    )
