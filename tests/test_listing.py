"""Tests for distributed listing of lake files on the executors."""

import os
from datetime import datetime

from lakeferry import backfill
from lakeferry.operators.inventory import layout_faults
from lakeferry.sources.listing import list_objects
from tests.support import TABLE, to_multiset, stock


def test_every_file_is_listed_once_at_any_depth(spark, tmp_path):
    keys = [
        "stray",
        "a/.hidden",
        "a/csv/b/_SUCCESS",
        "a/csv/b/k_key=é %2F/part-0",
        "a/csv/b/k_key=1/2/3/4/part-0",
    ]
    roots = [tmp_path / "one läke%41", tmp_path / "two", tmp_path / "three"]
    for root in roots:
        (root / "a/orc/c/k_key=empty/below").mkdir(parents=True)
        for size, key in enumerate(keys):
            (root / key).parent.mkdir(parents=True, exist_ok=True)
            (root / key).write_text("x" * size)
            os.utime(root / key, (86_400, 86_400))

    root_paths = [str(roots[0]), f"file:{roots[1]}", os.path.relpath(roots[2])]
    objects_df = list_objects(
        spark, [*root_paths, f"{root_paths[0]}/", str(tmp_path / "absent")]
    )
    assert to_multiset(objects_df) == {
        (path, key, size, datetime(1970, 1, 2)): 1
        for path in root_paths
        for size, key in enumerate(keys)
    }


def test_layout_faults_flags_external_write_but_not_library_writes(spark, lake):
    table = backfill(stock(spark), TABLE, lake).table
    assert layout_faults(list_objects(spark, [lake.root])).isEmpty()
    stock(spark).write.mode("append").parquet(table.path)
    violations_df = layout_faults(list_objects(spark, [lake.root])).select(
        "table_dir", "mixed_layout"
    )
    assert to_multiset(violations_df) == {("shop/parquet/stock/", True): 1}
