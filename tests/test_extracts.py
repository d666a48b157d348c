"""Tests for referentially complete extracts and column encryption. All secrets are dummy values."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from lakeferry import (
    FolderSource,
    KeyVault,
    Reference,
    RequestRejected,
    backfill,
    unload_encrypted,
    unload_related,
)
from lakeferry.functions import skew
from lakeferry.functions.frames import create_report_df
from lakeferry.operators.encryption import EncryptingSource
from tests.support import TABLE, to_multiset, snapshot_files, physical_plan

SHOP_TABLES = {
    "regions": ("id int", [(1,), (2,), (3,)]),
    "depots": ("id int, region int", [(10, 1), (11, None), (20, 2), (30, 3)]),
    "trips": (
        "id int, origin int, goal int, maker string, model int",
        [(1, 10, 20, "a", 1)] * 2
        + [
            (2, 20, 10, "a", None),
            (3, 10, 10, "b", 2),
            (4, 20, 30, "b", 1),
            (5, 10, 99, "", 0),
        ],
    ),
    "trucks": (
        "maker string, model int",
        [("a", 1), ("a", 2), ("b", 1), ("b", 2), ("a", None)],
    ),
    "stops": ("trip int", [(1,), (1,), (4,), (None,), (77,)]),
}
REFERENCES = [
    Reference("shop.stops", ["trip"], "shop.trips", ["id"]),
    Reference("shop.trips", ["origin"], "shop.depots", ["id"]),
    Reference("shop.trips", ["goal"], "shop.depots", ["id"]),
    Reference("shop.trips", ["maker", "model"], "shop.trucks"),
    Reference("shop.depots", ["region"], "shop.regions", ["id"]),
    Reference("shop.unrelated", ["region"], "shop.regions", ["id"]),
]
NOTES = [
    (1, "made-up secret"),
    (1, "made-up secret"),
    (2, None),
    (2, ""),
    (None, ' "港口",\r\n' * 99),
    (3, "\x00"),
]


def test_extract_includes_child_rows_and_referenced_parents(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    for name, (schema, rows) in SHOP_TABLES.items():
        create_report_df(spark, rows, schema).coalesce(1).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    source = FolderSource(spark, str(tmp_path), "shop")
    tables = unload_related(source, "shop.depots", lake, col("id") < 20, REFERENCES)
    assert {
        name: sorted(row[:2] for row in to_multiset(table.read()).elements())
        for name, table in tables.items()
    } == {
        "shop.depots": [(10, 1), (11, None), (20, 2)],
        "shop.trips": [(1, 10), (1, 10), (2, 20), (3, 10), (5, 10)],
        "shop.stops": [(1,), (1,)],
        "shop.trucks": [("a", 1), ("b", 2)],
        "shop.regions": [(1,), (2,)],
    }
    assert to_multiset(lake.run_log.runs().select("table_name")) == {
        (name,): 1 + (name == "shop.depots") for name in tables
    }
    with pytest.raises(RequestRejected, match="cycle"):
        unload_related(
            source,
            "shop.depots",
            lake,
            lit(True),
            [Reference("shop.trips", ["id"], "shop.trips")],
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_crypto_shredding_is_permanent_and_preserves_lake_files(
    spark, lake, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    df = create_report_df(spark, NOTES, "owner int, note string")
    vault = KeyVault(spark, f"{tmp_path}/keys")
    source = EncryptingSource(
        FolderSource(spark, str(tmp_path), "shop"), vault, "owner", ["note"]
    )
    df.selectExpr("*", "1 AS part").write.parquet(f"{tmp_path}/stock.parquet")
    tables = [
        unload_encrypted(
            df, TABLE, lake, vault, "owner", ["note"], file_format="csv"
        ).table,
        backfill(
            source, TABLE, lake, key="part", options={"compression": "none"}
        ).table,
    ]

    def decrypt(table):
        return vault.decrypt(table.read(), "owner", ["note"]).select(
            "owner", "note", "readable"
        )

    def read_all_bytes(directory: str) -> bytes:
        return b"".join(
            path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
        )

    keys = dict(
        spark.read.parquet(f"{vault.folder}/odd")
        .select("_subject", "_secret")
        .collect()
    )
    assert len(set(map(bytes, keys.values()))) == 4 and len(
        to_multiset(tables[0].read().select("note"))
    ) == len(NOTES)
    assert not any(
        secret in read_all_bytes(lake.root) for secret in (b"made-up", *keys.values())
    )
    assert all(
        to_multiset(decrypt(table)) == to_multiset(df.selectExpr("*", "true"))
        for table in tables
    )
    assert keys["=1"].hex() not in physical_plan(decrypt(tables[0])).lower()

    before = snapshot_files(lake.root)
    vault.forget(create_report_df(spark, [(2,), (None,), (9,)], "anyone bigint"))
    expected_df = df.selectExpr(
        "owner", "IF(owner IN (1, 3), note, NULL)", "(owner IN (1, 3)) IS TRUE"
    )
    assert (
        all(to_multiset(decrypt(table)) == to_multiset(expected_df) for table in tables)
        and snapshot_files(lake.root) == before
    )
    assert keys["=2"] not in read_all_bytes(vault.folder) and keys[
        "=1"
    ] in read_all_bytes(vault.folder)
    unload_encrypted(df, TABLE, lake, vault, "owner", ["note"], file_format="csv")
    assert to_multiset(decrypt(tables[0])) == to_multiset(expected_df) + to_multiset(
        df.selectExpr("*", "true")
    )


def test_encryption_rejects_invalid_config_and_tampering(spark, lake, tmp_path):
    df = create_report_df(spark, NOTES, "owner int, note string")
    vault = KeyVault(spark, f"{tmp_path}/keys")
    for case_vault, columns, kwargs in (
        (KeyVault(spark, f"{lake.root}/_keys"), ["note"], {}),
        (vault, ["owner"], {}),
        (vault, ["note"], {"flag": "y", "key": "note", "value": "made-up secret"}),
    ):
        with pytest.raises(RequestRejected):
            unload_encrypted(df, TABLE, lake, case_vault, "owner", columns, **kwargs)
    renamed_df = vault.encrypt(df, "owner", ["note"]).withColumnRenamed("note", "other")
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        vault.decrypt(renamed_df, "owner", ["other"]).collect()
