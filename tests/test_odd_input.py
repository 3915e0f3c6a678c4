"""Input that is valid but unusual: long fractions, white space around and inside values, missing ids."""

import json

from pyspark.sql import functions as F
from roadspark.operators.versions import feature_versions
from roadspark.schemas import JSON_OPTIONS, PAGE_META_SCHEMA
from roadspark.sources.pages import is_json_object


def test_json_object_with_white_space_around(spark):
    body = json.dumps({"objekter": [], "metadata": {"returnert": 0}})
    df = spark.createDataFrame([(body + "\n",), ("\t\r\n" + body,), ("[1]\n",), (None,)], "body string")
    parsed = df.select("body", F.from_json("body", PAGE_META_SCHEMA, JSON_OPTIONS).alias("p"))
    found = [r[0] for r in parsed.select(is_json_object(F.col("body"), F.col("p"))).collect()]
    assert found[:3] == [True, True, False] and not found[3]


def test_versions_without_id(spark):
    rows = [(None, 1, 9, "r", 1, 0, None, None), (None, 2, 9, "r", 1, 1, None, None), (5, 1, 9, "r", 1, 2, None, None)]
    names = "id long, versjon long, type_id long, run_id string, page_no long, position long, startdato string, sluttdato string"
    found = {(r.id, r.versjon): r.is_latest for r in feature_versions(spark.createDataFrame(rows, names)).collect()}
    assert found == {(None, 1): False, (None, 2): True, (5, 1): True}
