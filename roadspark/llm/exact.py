"""Exact duplicates, found by combining texts in steps that no large group can overload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspark.llm.common import SPACE, text_of
from roadspark.session import read_table


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 32
) -> DataFrame:
    """Group documents whose texts are identical apart from white space.

    Copies are combined three times, each time comparing the digest and the
    full normalised text: within the task that reads them, then among the
    tasks that share a salt, then among the salts. A text that a third of all
    rows repeat thus reaches each later step once per task or salt.

    Of a group the row with the longest original text stays, then the one
    with the smallest id (null last). Returns one row per input row: the id,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. A null text is an
    empty one. Of rows that repeat an id within a group, one is kept. An
    empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    text = text_of(text_col)
    body = F.regexp_replace(text, SPACE, "")
    rows = docs.select(
        F.col(id_col).alias("id"), F.length(text).alias("chars"), body.alias("body"), F.sha2(body, 256).alias("digest")
    )
    # The order of preference: more characters, then an id, then a smaller id.
    best = F.struct("chars", F.col("id").isNotNull().alias("has_id"), (-F.col("id")).alias("minus_id"))
    salted = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "body")
        .agg(F.max(best).alias("best"), F.count("*").alias("size"))
    )
    groups = (
        salted.groupBy("digest", "body")
        .agg(F.max("best").alias("best"), F.sum("size").alias("group_size"))
        .select("digest", (-F.col("best.minus_id")).alias("keep_id"), "group_size")
    )
    same_id = Window.partitionBy("digest", "id").orderBy(F.desc("chars"))
    return (
        rows.drop("body")
        .withColumn("turn", F.row_number().over(same_id))
        .join(groups, "digest")
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("turn") == 1)).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and the number of copies."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
