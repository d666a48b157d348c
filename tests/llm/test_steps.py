"""Test that intermediate tables are stored in the shared folder and do not depend on executor state."""

import pytest

from lakeferry.llm.steps import SHUFFLE_CLEANUP, Steps, stored
from lakeferry.storage import shared
from tests.support import to_multiset, physical_plan


@pytest.fixture
def shared_folder(tmp_path, monkeypatch):
    monkeypatch.setattr(shared, "shared_folder", lambda _: f"file://{tmp_path}")
    return tmp_path


def test_removes_intermediate_tables_and_truncates_result_lineage(spark, shared_folder):
    original_cleanup_conf = spark.conf.get(SHUFFLE_CLEANUP)
    with Steps(spark) as steps:
        counts = steps.store(
            spark.range(100).selectExpr("id % 3 AS part").groupBy("part").count()
        )
        result = stored(counts.toDF("part", "size").groupBy("size").count())
    assert [path.name.partition("-")[0] for path in shared_folder.iterdir()] == [
        "corpus"
    ]
    assert to_multiset(result) == {
        (34, 1): 1,
        (33, 2): 1,
    } and "Exchange" not in physical_plan(result)
    assert spark.conf.get(SHUFFLE_CLEANUP) == original_cleanup_conf


def test_removes_intermediate_tables_on_failure(spark, shared_folder):
    with pytest.raises(Exception, match="broke off"), Steps(spark) as steps:
        steps.store(
            steps.store(spark.range(3)).filter("raise_error('broke off') IS NULL")
        )
    assert not list(shared_folder.iterdir())
