"""Plan shape: no Python in the wide table, narrow per-row jobs, partitioning-independent results."""

from __future__ import annotations

import pytest

from roadspark.functions.params import int_list, road_references, text_list
from roadspark.operators.segments import flatten_struct
from roadspark.plans import features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_table_has_no_python(spark, odd_dir):
    table, _ = features.wide_feature_table(spark, odd_dir, 9107)
    plan = _plan(table)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_shuffle_partitions(spark, odd_dir, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        got = sorted(tuple(r) for r in features.latest_versions(spark, odd_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = sorted(tuple(r) for r in features.latest_versions(spark, odd_dir).collect())
    assert got == want


def test_flatten_struct_names_key_paths(spark):
    df = spark.createDataFrame(
        [(1, {"b": {"c": 2, "d": [1, 2]}, "e": "x"}), (2, None)],
        "a long, s struct<b: struct<c: int, d: array<int>>, e: string>",
    )
    flat = flatten_struct(df)
    assert flat.columns == ["a", "s__b__c", "s__b__d", "s__e"]
    assert [tuple(r) for r in flat.orderBy("a").collect()] == [(1, 2, [1, 2], "x"), (2, None, None, None)]


def test_parameter_parsing():
    assert int_list(" 61 , 64") == [61, 64]
    assert text_list("Hoved,Detaljert") == ["Hoved", "Detaljert"]
    assert road_references("E,EV6, RV12") == [("E", None, None), ("E", "V", 6), ("R", "V", 12)]
    with pytest.raises(ValueError):
        road_references("E6X")
