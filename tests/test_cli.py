"""End-to-end CLI tests, from synthetic CSV files to a validated mart."""

from __future__ import annotations

import csv

from secweave.cli import main, get_builtin_jobs
from secweave.plans.conversion import Conversion
from secweave.plans.options import Options
from secweave.plans.warehouse import Warehouse
from secweave.sources.history import read_results
from secweave.sources.raw import FolderSource
from secweave.sources.tables import PublishedTable
from tests import book
from tests.support import JOBS_WITH_SQL_SPEC, to_multiset


def write_csv(path, header, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([header, *rows])


def test_load_build_refresh_and_validate(spark, tmp_path, capsys):
    tables = book.tables(
        spark,
        book.make_security(
            "a", "HOME", sec_name="A", _loaded_at=book.timestamp_at_hour(1)
        ),
    )
    for name, df in tables.items():
        write_csv(tmp_path / "landing" / name / "1.csv", df.columns, df.collect())
    source_args = ["--loaded", f"{tmp_path}/raw"]
    dest_args = ["--destination", f"{tmp_path}/built"]

    assert (
        main(
            [
                "load",
                "--landing",
                f"{tmp_path}/landing",
                "--destination",
                f"{tmp_path}/raw",
            ]
        )
        == 0
    )
    # The sample taxonomy has a duplicate code. This fails a data quality check, but a valid mart is still published.
    assert (
        main(["build", *source_args, *dest_args, "--staging-schema", "from_files"]) == 1
    )
    assert main(["test", *dest_args, "--tag", "mart"]) == 0
    assert main(["mart", *dest_args]) == 0
    assert to_multiset(
        spark.newSession().table("from_files.stage_securities"), "security_id"
    ) == to_multiset([("a",)])

    edited_csv = tmp_path / "edited.csv"
    refresh_args = ["refresh", "class_crosswalk", *dest_args, "--csv"]
    write_csv(
        edited_csv,
        tables["class_crosswalk"].columns,
        [("HOME", "", "Cash", "CASH", "first")],
    )
    assert main([*refresh_args, str(edited_csv)]) == 1
    assert to_multiset(
        Warehouse(spark, tmp_path / "built")["securities_mart"], "ASSET_CLASS"
    ) == to_multiset([("Home shares",)])
    write_csv(
        edited_csv,
        tables["class_crosswalk"].columns,
        [("HOME", "", "Cash, at call", "CASH", 1)],
    )
    assert main([*refresh_args, str(edited_csv)]) == 0
    assert to_multiset(
        Warehouse(spark, tmp_path / "built")["securities_mart"], "ASSET_CLASS"
    ) == to_multiset([("Cash, at call",)])

    assert main(["validate", *dest_args, "--history", f"{tmp_path}/history"]) == 1
    assert main(["freshness", *source_args, "--run-time", "2026-03-02T12:00:00"]) == 1
    output = capsys.readouterr().out
    assert (
        "|overall" in output
        and "securities: warn" in output
        and "asset_classes: fail" in output
    )


def test_commands_after_nightly_build_preserve_delivered_securities(
    spark, tmp_path, capsys
):
    source = FolderSource(spark, tmp_path / "tables")
    dest_args = ["--destination", f"{tmp_path}/built"]
    delivery = book.make_delivery(
        "securities",
        "1.csv",
        1,
        ["y", "Y", *[""] * 6, "HOME", *[""] * 13, book.timestamp_at_hour(60)],
    )
    for name, df in book.tables(
        spark, book.make_security("x", "HOME", sec_name="X")
    ).items():
        source.append(name, df)
    source.append("inbox", book.inbox(spark, delivery))
    write_csv(
        tmp_path / "edited.csv",
        source["class_crosswalk"].columns,
        [("HOME", "", "Cash", "CASH", 1)],
    )

    main(
        [
            "nightly",
            *dest_args,
            "--source",
            source.folder,
            "--deliveries",
            f"{source.folder}/inbox.parquet",
        ]
    )
    assert (
        main(
            [
                "refresh",
                "class_crosswalk",
                *dest_args,
                "--csv",
                f"{tmp_path}/edited.csv",
            ]
        )
        == 0
    )
    assert main(["extract", *dest_args, "--output", f"{tmp_path}/extract"]) == 0
    changes_df = (
        PublishedTable(spark, tmp_path / "extract")
        .read()
        .filter("change = 'update_after'")
    )
    assert to_multiset(changes_df, "SECURITY_ID", "ASSET_CLASS_CODE") == to_multiset(
        [("x", "CASH"), ("y", "CASH")]
    )

    # Refreshing with --source reads only the crosswalk from the original tables.
    assert (
        main(["refresh", "class_crosswalk", *dest_args, "--source", source.folder]) == 0
    )
    assert main(["mart", *dest_args]) == main(["status", *dest_args]) == 0
    main(["validate", *dest_args, "--history", f"{tmp_path}/history"])
    main(["freshness", *dest_args, "--run-time", "2026-03-04T00:00:00"])

    mart_df = Warehouse(spark, tmp_path / "built")["securities_mart"]
    assert to_multiset(mart_df, "SECURITY_ID", "ASSET_CLASS_CODE") == to_multiset(
        [("x", "EQD"), ("y", "EQD")]
    )
    reconciliation_df = read_results(spark, tmp_path / "history").filter(
        "suite = 'reconcile_layers'"
    )
    assert (
        to_multiset(reconciliation_df, "status") == {("pass",): 4}
        and "securities: pass" in capsys.readouterr().out
    )


def test_mart_changes_sync_to_replica_unless_replica_was_modified(
    spark, tmp_path, capsys
):
    warehouse = Warehouse(spark, tmp_path / "built")
    replica = PublishedTable(spark, tmp_path / "copy")
    mart_df = Conversion(
        book.tables(spark, book.make_security("x", "HOME")), Options()
    )["securities_mart"]
    warehouse.publish("securities_mart", mart_df)
    feed_args = ["--changes", f"{tmp_path}/changes"]
    assert (
        main(["send", "--destination", warehouse.root, *feed_args])
        == main(["receive", *feed_args, "--copy", replica.path])
        == 0
    )
    assert to_multiset(
        replica.read(), "SECURITY_ID", "ASSET_CLASS_CODE"
    ) == to_multiset([("x", "EQD")])

    replica.replace(replica.read().replace("EQD", "CASH"))
    assert (
        main(["receive", *feed_args, "--copy", replica.path]) == 1
        and "Refused" in capsys.readouterr().out
    )


def test_builtin_jobs_can_be_run_by_name(spark, data_root, tmp_path):
    assert set(JOBS_WITH_SQL_SPEC) < set(get_builtin_jobs())
    assert (
        main(
            [
                "run",
                "filter_roots",
                "--data",
                f"{data_root}/sf0.001",
                "--output",
                f"{tmp_path}/roots",
            ]
        )
        == 0
    )
    assert not spark.read.parquet(f"{tmp_path}/roots").isEmpty()
