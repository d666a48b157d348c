"""Tests for the CLI, run in-process with the shared test SparkSession."""

from datetime import date

from pyspark.sql import DataFrameReader

from lakeferry import backfill
from lakeferry.cli import FILE_REPORTS, RUN_REPORTS, main
from tests.support import TABLE, to_multiset, ids, get_run_states, stock
from tests.test_database import create_test_database
from tests.test_launcher import events, payload


def test_table_lifecycle_from_unload_to_retention(spark, lake, tmp_path, capsys):
    stock(spark).write.parquet(str(tmp_path / "stock.parquet"))
    target_args = [TABLE, "--root", lake.root]
    source_args = ["--from-folder", str(tmp_path)]
    commands = [
        (["unload", *target_args, *source_args], 0),
        (
            [
                "unload",
                *target_args,
                *source_args,
                "--flag",
                "y",
                "--value",
                "2025-03-01",
            ],
            1,
        ),
        (["repartition", *target_args], 0),
        (["backfill", *target_args, *source_args, "--first", "2025-03-02"], 0),
        (["backfill", *target_args, *source_args, "--resume"], 0),
        (["compact", *target_args], 0),
        (["dedupe", *target_args, "--identity", "entry_id"], 0),
        (["metrics", "--root", lake.root, "--output", str(tmp_path / "metrics")], 0),
    ]
    assert [main(command) for command, _ in commands] == [
        exit_code for _, exit_code in commands
    ]
    assert "another layout" in capsys.readouterr().err
    assert ids(lake.table(TABLE).read()) == [1, 2, 3, 4, 5]
    metrics_df = spark.read.csv(
        str(tmp_path / "metrics"), header=True, inferSchema=True
    )
    assert tuple(metrics_df.groupBy().sum("invocations", "errors").first()) == (7, 1)

    assert main(["expired", *target_args, "--keep-days", "1"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 3


def test_reads_database_url_from_environment(spark, lake, monkeypatch):
    command = [
        "increment",
        TABLE,
        "--root",
        lake.root,
        "--url-variable",
        "SHOP_URL",
        "--staging-schema",
        "staging",
    ]
    assert main(command) == 1
    monkeypatch.setenv("SHOP_URL", create_test_database(stock(spark)))
    assert main(command) == 0
    assert ids(lake.table(TABLE).read()) == [1, 2, 2, 3, 4, 5]


def test_launch_processes_events_and_sync_updates_table(
    spark, lake, tmp_path, monkeypatch, capsys
):
    inbox_path = str(tmp_path / "inbox")
    events(
        spark, {1: payload(LakePath=lake.root, SnapshotYN="y"), 2: payload()}
    ).write.parquet(inbox_path)
    monkeypatch.setenv("SHOP_URL", create_test_database(stock(spark)))
    for _ in range(2):
        assert (
            main(
                [
                    "launch",
                    "--root",
                    lake.root,
                    "--events",
                    inbox_path,
                    "--connection",
                    "net",
                    "SHOP_URL",
                ]
            )
            == 0
        )
        assert capsys.readouterr().out == "so far: 1 rejected, 1 written\n"
    assert (
        main(
            [
                "sync",
                TABLE,
                "--root",
                lake.root,
                "--url-variable",
                "SHOP_URL",
                "--last",
                "2025-03-03",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.startswith("reloaded 1 partitions")
    assert ids(lake.table(TABLE).read()) == [1, 2, 2, 3, 4]


def test_erase_deletes_rows_by_key(spark, lake, tmp_path):
    table = backfill(stock(spark), TABLE, lake).table
    stock(spark).filter("entry_id = 2").select("entry_id").write.parquet(
        str(tmp_path / "keys")
    )
    assert (
        main(["erase", TABLE, "--root", lake.root, "--keys", str(tmp_path / "keys")])
        == 0
    )
    assert ids(table.read()) == [1, 3, 4, 5]


def test_generates_all_reports_from_lake(spark, lake, tmp_path):
    backfill(stock(spark), TABLE, lake)
    for command, reports in (("metrics", RUN_REPORTS), ("audit", FILE_REPORTS)):
        for report in reports:
            assert (
                main(
                    [
                        command,
                        "--root",
                        lake.root,
                        "--report",
                        report,
                        "--output",
                        str(tmp_path / report),
                    ]
                )
                == 0
            )
    assert spark.read.csv(str(tmp_path / "inventory"), header=True).count() == 3


def test_connector_receives_role_staging_path_options_and_column_types(
    spark, lake, tmp_path, monkeypatch
):
    export_path = str(tmp_path / "export")
    captured_options = {}
    original_method = DataFrameReader.options
    (tmp_path / "export").write_text("entry_id|day\n1|2025-03-01\n2|\n")
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda self, **kwargs: captured_options.update(kwargs)
        or original_method(self, **kwargs),
    )
    monkeypatch.setenv("READER_SECRET", "made-up")
    command = [
        "unload",
        TABLE,
        "--root",
        lake.root,
        "--connector",
        "csv",
        "--staging-folder",
        export_path,
    ]
    command += "--staging-option path --option sep | --option header true --secret-option token READER_SECRET".split()
    command += "--column-type entry_id bigint --role-option access_role".split()

    assert main(command) == 1 and not captured_options
    assert main([*command, "--role", "writer", "--column-type", "day", "int"]) == 1
    assert main([*command, "--role", "writer", "--column-type", "day", "date"]) == 0
    assert (
        captured_options["access_role"],
        captured_options["path"],
        captured_options["token"],
    ) == ("writer", export_path, "made-up")
    assert to_multiset(lake.table(TABLE).read()) == {
        (1, date(2025, 3, 1)): 1,
        (2, None): 1,
    }
    assert get_run_states(lake) == ["FAILED"] * 3 + ["SUCCEEDED"]
