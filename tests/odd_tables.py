"""Generate small random tables with nulls, ties, duplicates and edge-case strings.

All data, including passwords, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXTS = [
    None,
    "",
    " ",
    '"',
    "\\",
    "\\N",
    "NULL",
    "a,b",
    "one\ntwo",
    "one\r\ntwo",
    "\r",
    " pad ",
    "#x",
    "港口",
    '😀\x00"',
]
LANES = [
    None,
    "",
    "north",
    "North",
    "north ",
    "7",
    "007",
    "Vale/O'Rin 10:30",
    "a+b%41",
    "{x}",
    "[r]*?",
    "..",
    "a_key=b",
    "__HIVE_DEFAULT_PARTITION__",
    "tab\there",
    "é",
    "e\u0301",
    "/" * 80,
    "x" * 81,
    "back\\slash",
]
TABLE_NAMES = [
    "hub.live",
    "hub.live",
    "hub.live",
    "a.b",
    "A.b",
    "a.b ",
    "a.b\n",
    "a",
    "a.b.c",
    ".",
    "é.x",
]
DAYS = [
    "2025-02-10",
    "2025-02-12",
    "2025-02-25",
    "2025-02-26",
    "2025-02-27",
    "2025-02-28",
    "2025-03-01",
    "2025-03-02",
    "2025-03-10",
    "2025-03-11",
    "2025-03-14",
    "2025-04-01",
    "2099-12-31",
]
TIMES = [
    "2025-02-28 23:59:59.999999",
    "2025-03-01",
    "2025-03-01 21:00",
    "2025-03-03",
    "2025-03-03 00:00:00.000001",
    "2025-03-09 02:30",
    "2025-03-09 03:10",
    "2025-03-15",
    "2025-03-20",
    "2025-04-01",
    "2025-11-02 01:30",
]
URLS = [
    None,
    "",
    "jdbc:x://h?user=u",
    "jdbc:x://h?PassWord=made-up&a=1",
    "password=;password=password=x\ty",
    "password=",
]

PROJECT_TABLES = (
    "stock_days freight_orders consignments depots unload_requests request_inbox nightly_requests job_runs "
    "run_counters lake_objects lake_csv_lines stock_days_later"
).split()
SHARED_TABLES = ("events", "lineitem", "supply_inbox", "connection_roles")


def write_empty_tables(output_dir: Path, schemas_dir: str) -> str:
    for name in (*PROJECT_TABLES, *SHARED_TABLES):
        pq.write_table(
            pq.read_schema(f"{schemas_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, schemas_dir: str, seed: int = 7) -> str:
    generator = _RowGenerator(seed)
    for name in PROJECT_TABLES:
        schema = pq.read_schema(f"{schemas_dir}/{name}.parquet")
        rows = [dict(zip(schema.names, row)) for row in getattr(generator, name)()]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    for name in SHARED_TABLES:
        pq.write_table(
            pq.read_table(f"{schemas_dir}/{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class _RowGenerator:
    """Generate random rows. Each table has a method that returns tuples in schema column order."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def any(self, *choices):
        return self.random.choice(choices)

    def time(self) -> datetime:
        return datetime.fromisoformat(self.any(*TIMES)) + timedelta(
            minutes=self.any(0, 0, 0, 20, 35, 50, -600)
        )

    def day(self) -> date | None:
        return self.any(None, *map(date.fromisoformat, DAYS))

    def repeated(self, rows: list) -> list:
        """Return the rows in random order, with some duplicated and one repeated heavily to add skew."""
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 3)
        )
        self.random.shuffle(rows)
        return rows

    def stock_days(self):
        return self.repeated(
            [
                (
                    2**62 + n,
                    self.day(),
                    self.any(None, 101, 102),
                    2**62 + self.random.randrange(12),
                    self.any(None, None, -3, 2**31 - 1),
                    self.any(None, Decimal("-0.0001"), Decimal("99999999999999.9999")),
                    self.any(None, 0.1, 3e38),
                    self.any(None, True, False),
                    self.any(*TEXTS),
                    self.any(*TEXTS),
                    self.time(),
                )
                for n in range(300)
            ]
        )

    def stock_days_later(self):
        return [row for row in self.stock_days() if str(row[1]) != DAYS[0]]

    def freight_orders(self):
        return self.repeated(
            [
                (
                    n // 2,
                    self.any(None, 101, 102),
                    self.any(*LANES),
                    self.any(None, 1, 2, 3, 32767),
                    self.any(None, 2**31 - 1),
                    self.any(None, 0.1),
                    self.any(None, 1e-9, 1e300),
                    self.any(None, Decimal("99999999999999.9999")),
                    self.any(None, True),
                    self.any(self.day(), date(1900, 1, 1)),
                    self.any(None, self.time().replace(tzinfo=timezone.utc)),
                    self.any(None, self.time()),
                    self.any(*TEXTS),
                )
                for n in range(300)
            ]
        )

    def consignments(self):
        parcels = (
            None,
            [],
            [None],
            [{"barcode": None, "weight_kg": None}, {"barcode": "", "weight_kg": 1.5}],
        )
        receivers = (None, {"firm": None, "town": None}, {"firm": "", "town": "港口"})
        return [
            (
                n,
                self.any(None, 1),
                self.any(*receivers),
                self.any(*parcels),
                self.any(None, [], [None], ["a", "a", ""]),
            )
            for n in range(60)
        ]

    def depots(self):
        northern_depots = [
            (101, "busy", "N1", None),
            (102, "padded", "N1 ", None),
            (103, "idle", "N2", None),
        ]
        return [
            (n, self.any(*TEXTS[1:]), self.any(*TEXTS), self.day()) for n in range(20)
        ] + northern_depots

    def options(self) -> tuple:
        return (
            self.any(None, "y", "y", "Y", "n", "N", "yes", ""),
            self.any(None, None, "parquet", "csv", "CSV", "avro"),
            self.any(
                None,
                "append",
                "APPEND",
                "append",
                "Overwrite",
                "ignore",
                "default",
                "replace",
            ),
        )

    def partition(self) -> tuple:
        return (
            self.any(None, None, None, "snapshot_day", "day\n", "", "a b"),
            self.any(
                None,
                "2025-03-01",
                "2025-03-01",
                "",
                "a/b:c'😀\x00\x7f\n%",
                "2025/03/01",
            ),
        )

    def unload_requests(self):
        return self.repeated(
            [
                (
                    n,
                    self.any(1, 1, 2),
                    self.time(),
                    self.any(None, "", f"s.t{self.random.randrange(60)}", *TABLE_NAMES),
                    *self.options(),
                    self.any(
                        None, "", "/", "lake://x", "lake://x", "lake://x", "lake://x//"
                    ),
                    self.any(*URLS, *URLS[2:]),
                    self.any(None, "net"),
                    self.any(None, "", *["role"] * 8),
                    *self.partition(),
                )
                for n in range(900)
            ]
        )

    def payload(self) -> str | None:
        required = ("LakePath", "JdbcUrl", "ConnectionName", "RoleName")
        fields = {
            name: self.any(*["x?password=made-up"] * 12, "", None, 1, ["x"])
            for name in required
        }
        fields |= {
            "PrefixedTablename": self.any(*TABLE_NAMES, None),
            "extra": {"WriteMode": "inner"},
        }
        optional = ("SnapshotYN", "fileformat")
        fields |= {
            name: self.any("y", 'q"\\\n😀', "", True, 1.5, {"a": "b"})
            for name in optional
        }
        text = json.dumps(
            fields, ensure_ascii=self.any(True, False), indent=self.any(None, 1)
        )
        malformed = (
            None,
            "",
            "null",
            '"{}"',
            "{}",
            text[:-1],
            f"[{text}]",
            text + text,
            text + " x",
            text + "]",
            text + ',"x"]',
            text.replace('"', "'"),
            json.dumps({"body": text}),
        )
        return self.any(text, text, f" {text}\r\n", self.any(*malformed))

    def request_inbox(self):
        return self.repeated(
            [(n, self.any(1, 2), self.time(), self.payload()) for n in range(300)]
        )

    def nightly_requests(self):
        partitions = (
            (None, None),
            (None, "2025-03-01"),
            (None, "2025-03-09"),
            (None, "2025-3-1"),
            ("Snapshot_Day", "2025-03-01"),
            ("lane", "a+b%41"),
            ("lane", "{x}"),
            ("lane", ""),
            ("due_day", "2025-03-14"),
            ("priority", "1"),
            ("remark", "one\ntwo"),
            ("district", "\\N"),
        )
        tables = ["supply.stock_days", "supply.freight_orders", "supply.depots"] * 4
        return [
            (
                10 * n,
                self.any(*tables, "supply.consignments", "other.depots", None),
                self.any(None, "y", "y", "Y", "y", "x"),
                self.any(None, "ORC", "csv"),
                self.any(None, "overwrite", "Ignore", "error", "append"),
                *self.any(*partitions),
            )
            for n in self.random.sample(range(70), 70)
        ]

    def source_columns(self):
        columns = [None, {"name": None, "data_type": "int"}]
        columns += [
            {"name": name, "data_type": dtype}
            for name in ("a", "A", "b")
            for dtype in ("int", None)
        ]
        return self.any(
            None, [], columns[2:5], columns[2:5], self.random.choices(columns, k=4)
        )

    def job_runs(self):
        runs = []
        for n in range(900):
            started_at = self.time()
            before_start = started_at - timedelta(seconds=1)
            normal_end = started_at + timedelta(minutes=20)
            ended_at = self.any(None, started_at, before_start, self.time(), normal_end)
            state = self.any(
                "SUCCEEDED",
                "SUCCEEDED",
                "FAILED",
                "FAILED",
                "FAILED",
                "RUNNING",
                "STOPPED",
                "failed",
            )
            runs.append(
                {
                    "run_id": n,
                    "request_id": self.any(
                        None,
                        0,
                        5,
                        self.random.randrange(1000),
                        self.random.randrange(300),
                    ),
                    "previous_run_id": self.any(
                        None, n, 0, -1, self.random.randrange(900)
                    ),
                    "attempt": self.any(0, 1),
                    "table_name": self.any(*TABLE_NAMES),
                    "started_at": started_at,
                    "ended_at": ended_at,
                    "state": state,
                    "error_text": self.any(*URLS),
                    "source_columns": self.source_columns(),
                }
            )
        for n in range(900, 1050):
            runs.append(
                {
                    **runs[n - 900],
                    "run_id": n,
                    "previous_run_id": n - 1,
                    "started_at": datetime(2025, 12, 1),
                }
            )
        return [tuple(run.values()) for run in runs]

    def run_counters(self):
        counter_names = (
            "Invocation count",
            "Invocation errors",
            "Error",
            "error",
            "Other",
        )
        return self.repeated(
            [
                (
                    n,
                    self.any("Job-ETL", "job-etl"),
                    self.any(*counter_names),
                    self.any(None, "", *TABLE_NAMES),
                    self.any(None, self.time()),
                    self.time(),
                    self.any(1, 1, 0, -1, 2**31 - 1),
                    "Count",
                )
                for n in range(400)
            ]
        )

    def lake_objects(self):
        prefixes = (
            "hub/parquet/live/",
            "a/csv/b/",
            "a/CSV/b/",
            "/orc/b/",
            "a/orc//",
            "_temporary/orc/_temporary/",
            "a/orc/",
        )
        subdirs = (
            "",
            "",
            "_key=1/",
            "k_key=/",
            "a_key=b_key=2025-03-05/",
            "_key=a_key=b/",
            "k_key=2025-02-30/",
            "/",
            "k_key=2025-3-1/",
            "k_key=2025/03/01/",
            "_temporary/0/",
            "k_key=1/_temporary/",
            "old/",
            "k_key=2025-04-02/",
            "snapshot_day_key=2025-03-01/",
        )
        names = ("part-0", "part-1", "_SUCCESS", ".crc", "", "_temporary", "é\n")
        keys = {
            (
                self.any(*prefixes) + self.any(*subdirs) + self.any(*names),
                self.any("lake://x", ""),
            )
            for _ in range(500)
        }
        keys |= {
            (
                f"{prefix}k_key={date(2025, 2, 20) + timedelta(self.random.randrange(45))}/{self.any(*names)}",
                "lake://x",
            )
            for prefix in prefixes[:2]
            for _ in range(90)
        }
        sizes = (0, 1, 300, 900, 901, 2**20 - 1, 2**20)
        return [
            (key, root, self.any(*sizes), self.time()) for key, root in sorted(keys)
        ]

    def lake_csv_lines(self):
        field_choices = (
            ("1", "007", "9" * 18, '"1\\2"', "", "9" * 19, "-1", "+1", " 1", "١", '""'),
            (
                "2025-03-01",
                "",
                "0001-01-01",
                '"2024-02-29"',
                "2025-02-29",
                "0000-01-01",
                "2025-3-1",
                '""',
            ),
            (
                "1.5",
                "",
                "-0.05",
                "9999999999.99",
                "1.",
                ".5",
                "1.234",
                "1e3",
                "12345678901",
            ),
            ("true", "", "false", '"true"', "True", "t"),
            (
                "",
                '""',
                "a\\b",
                '"a,\\"b\\\\"',
                " x ",
                "a\nb",
                '"' + 'long \\" ' * 5000 + '"',
                'a"b',
                '"open',
                '"a"b',
                '"a\\"',
            ),
        )
        lines = [
            "",
            ",,,,",
            "1,,,,",
            "1,,,",
            "1,,,,,",
            "1,,,,\n",
            "posting_id,snapshot_day,amount,settled,memo",
        ]
        for _ in range(400):
            values = (
                self.any(*choices[:4]) if self.any(0, 1, 1) else self.any(*choices)
                for choices in field_choices
            )
            lines.append(",".join(values))
        return [(f"file-{n % 3}", n, line) for n, line in enumerate(lines, start=1)]
