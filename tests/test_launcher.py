"""Tests for event submission and request validation. All connection settings are dummy values."""

import json
from datetime import datetime

import pytest

from lakeferry import RequestRejected, run_requests, unload
from lakeferry.functions.frames import create_report_df
from lakeferry.functions.passwords import mask_passwords, mask_passwords_sql
from lakeferry.operators.launcher import Launcher, parse_events
from lakeferry.operators.redaction import archive_log
from lakeferry.operators.requests import resolve_requests, validate_and_write_requests
from lakeferry.plans.setting import load
from lakeferry.sources import FrameSource
from tests.support import TABLE, to_multiset, directories, stock

EVENT_SCHEMA = (
    "event_id bigint, account_id bigint, sent_at timestamp_ntz, payload string"
)
COMPLETE_PAYLOAD = {
    "PrefixedTablename": TABLE,
    "LakePath": "lake://x",
    "JdbcUrl": "jdbc:x://h?password=made-up",
    "ConnectionName": "net",
    "RoleName": "role",
}


def payload(**overrides) -> str:
    return json.dumps(COMPLETE_PAYLOAD | overrides)


def events(spark, payloads: dict):
    return create_report_df(
        spark,
        [(n, 1, datetime(2025, 3, 1, n), text) for n, text in payloads.items()],
        EVENT_SCHEMA,
    )


def test_parse_events_assigns_statuses(spark):
    valid = payload()
    expected = {
        "launched": [
            valid,
            f"\n{valid} ",
            payload(SnapshotYN=1, other=[1e300]),
            valid.replace("Role", "\\u0052ole"),
        ],
        "incomplete": [
            "{}",
            payload(RoleName=""),
            payload(RoleName=7),
            valid.lower(),
            json.dumps({"body": COMPLETE_PAYLOAD}),
        ],
        "unreadable": [
            None,
            "",
            "null",
            json.dumps(valid),
            f"[{valid}]",
            valid[:-1],
            valid + valid,
            valid + "]",
            valid + ',"x"]',
            valid[:-1] + ",}",
            valid.replace('"', "'"),
            payload(other=float("nan")),
        ],
    }
    cases = [(status, text) for status, texts in expected.items() for text in texts]
    parsed = (
        parse_events(events(spark, dict(enumerate(text for _, text in cases))))
        .orderBy("event_id")
        .collect()
    )
    assert [row.status for row in parsed] == [status for status, _ in cases]
    assert all(row.snapshot_yn is None for row in parsed)


def test_supports_custom_payload_field_names(spark, tmp_path):
    launcher = Launcher(spark, str(tmp_path), renamed={"LakePath": "lake's path"})
    launcher.launch(
        events(spark, {1: payload().replace("LakePath", "lake's path"), 2: payload()})
    )
    assert to_multiset(launcher.submissions().select("event_id", "lake_path")) == {
        (1, "lake://x"): 1
    }


def test_each_event_is_submitted_or_quarantined_and_counted_once(spark, tmp_path):
    launcher = Launcher(spark, str(tmp_path))
    first_batch_df = events(
        spark, {1: payload(), 2: payload(RoleName=None), 3: payload()[:-5]}
    )
    launcher.launch(first_batch_df.union(first_batch_df))
    launcher.launch(first_batch_df.union(events(spark, {4: payload(SnapshotYN="y")})))

    submitted = launcher.submissions().select("event_id", "job_name", "jdbc_url")
    assert to_multiset(submitted) == {
        (n, "shop.stock_ExtractToDataLake", "jdbc:x://h?password=***"): 1
        for n in (1, 4)
    }
    assert to_multiset(launcher.quarantine().select("event_id", "status")) == {
        (2, "incomplete"): 1,
        (3, "unreadable"): 1,
    }
    assert to_multiset(
        launcher.counters().groupBy("metric_name").sum("metric_value")
    ) == {
        ("Invocation count", 4): 1,
        ("Error", 2): 1,
    }
    assert "made-up" not in str(launcher.events().collect())


def test_run_requests_accepts_launcher_submissions(spark, tmp_path, lake):
    launcher = Launcher(spark, str(tmp_path / "launcher"))
    launcher.launch(
        events(
            spark,
            {1: payload(SnapshotYN="Y", DayPartitionValue="2025-03-01"), 2: payload()},
        )
    )
    report = run_requests(
        FrameSource(stock(spark)), lake, launcher.submissions(), order_by="event_id"
    )
    assert [(row.outcome, row.rows_after) for row in report.collect()] == [
        ("written", 4),
        ("rejected", None),
    ]


def test_partitions_requests_by_verdict_and_masks_passwords(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    validated_df = validate_and_write_requests(
        load(spark, odd_dir, "unload_requests"), output_dir
    )
    assert directories(output_dir) == ["verdict=quarantined", "verdict=valid"]
    assert validated_df.filter(
        "(verdict = 'valid') <> (problem IS NULL) OR contains(jdbc_url, 'made-up')"
    ).isEmpty()


@pytest.mark.parametrize(
    "table, flag, file_format, mode, key, value",
    [
        (TABLE, None, None, None, None, None),
        (TABLE, "Y", "CSV", "Ignore", "remark", "a/b: c%\n"),
        (TABLE, "Y", "CSV", "Ignore", "remark", "a/b: c%"),
        (TABLE, "y", None, None, "remark", "x" * 81),
        (TABLE, "y", None, None, "remark", ""),
        (TABLE, "y", None, None, "re mark", "x"),
        (TABLE, "", None, None, None, None),
        (TABLE, None, None, "replace", None, None),
        ("a.b.c", None, None, None, None, None),
    ],
)
def test_bulk_validation_matches_unload(
    spark, lake, table, flag, file_format, mode, key, value
):
    schema = (
        "received_at timestamp_ntz, lake_path string, jdbc_url string, role_name string, table_name string, "
        "snapshot_yn string, file_format string, write_mode string, "
        "day_partition_key string, day_partition_value string"
    )
    row = (
        datetime(2025, 3, 1),
        lake.root,
        "url",
        "role",
        table,
        flag,
        file_format,
        mode,
        key,
        value,
    )
    try:
        result = unload(
            stock(spark),
            table,
            lake,
            flag=flag,
            file_format=file_format,
            mode=mode,
            key=key,
            value=value,
        )
        destination = result.destination + "/"
    except RequestRejected:
        destination = None
    assert (
        resolve_requests(create_report_df(spark, [row], schema)).first().destination
        == destination
    )


def test_masks_passwords_consistently_in_messages_and_columns(spark, tmp_path):
    expected = {
        "a?PASSWORD=x&password=;b": "a?PASSWORD=***&password=***;b",
        "password=password=x\npassword=": "password=***\npassword=***",
        "paſſword=x password=$1\\é\x0bz y": "paſſword=x password=*** y",
    }
    assert {text: mask_passwords(text) for text in expected} == expected
    log_df = create_report_df(
        spark,
        [(text, text) for text in (*expected, None)],
        "before string, after string",
    )
    archive_df = archive_log(log_df, ["after"], str(tmp_path / "archive"))
    assert dict(archive_df.collect()) == expected | {None: None}
    assert archive_df.filter(f"after <> {mask_passwords_sql('after')}").isEmpty()


def test_masks_passwords_in_quarantined_payloads_without_breaking_json(spark):
    incomplete = COMPLETE_PAYLOAD | {
        "RoleName": "",
        "JdbcUrl": 'jdbc:x://h?PassWord=made"up\\é\tnext',
        "note": "kept",
    }
    compact = json.dumps(incomplete, separators=(",", ":"))
    escaped = (
        json.dumps(COMPLETE_PAYLOAD | {"RoleName": None})
        .replace("=", "\\u003d")
        .replace("pass", "p\\u0061ss")
    )
    payloads = {
        1: compact,
        2: escaped,
        3: f"[{compact}]",
        4: payload().replace("=", "\\u003D")[:-1],
        5: '{ "a": 1.0 }',
    }
    masked = {
        row.event_id: row.payload
        for row in parse_events(events(spark, payloads)).collect()
    }
    assert (
        json.loads(masked[1])
        == json.loads(masked[3])[0]
        == incomplete | {"JdbcUrl": "jdbc:x://h?PassWord=***\tnext"}
    )
    assert json.loads(masked[2]) == COMPLETE_PAYLOAD | {
        "RoleName": None,
        "JdbcUrl": "jdbc:x://h?password=***",
    }
    assert "made" not in masked[4] and masked[5] == payloads[5]
