"""Shared helpers for reading, cleaning and filtering the document table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.operators.joins import exclude_keys
from oddsmill.runtime.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def clean_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, the cleaned ``text`` and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long"), clean_text().alias("text"), *extra_cols
    )


def quote_column_names(docs: DataFrame) -> list[str]:
    """Return all column names, backtick-quoted so none is parsed as a nested field or pattern."""
    return ["`" + name.replace("`", "``") + "`" for name in docs.columns]


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and keep one row per ``doc_id``, choosing one whose text sorts last.

    The ids are checked first, so texts are shuffled only if there are duplicates.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs_with_id
    max_text_row = F.max_by(F.struct(*quote_column_names(docs)), clean_text()).alias(
        "row"
    )
    return docs_with_id.groupBy("doc_id").agg(max_text_row).select("row.*")


def anti_join_on_keys(
    docs: DataFrame, content: Column, excluded: DataFrame
) -> DataFrame:
    """Drop rows whose (``doc_id``, `content`) key appears in the two-column `excluded` table.

    `content` distinguishes rows with duplicate or null ids. A bitmap of the excluded keys acts as
    a prefilter, so retained texts are shuffled only if they are false positives.
    """
    keys = materialize(
        excluded.toDF("id", "content").select(F.struct("*").alias("key")).distinct()
    )
    key = F.struct(F.col("doc_id").cast("long").alias("id"), content.alias("content"))
    keyed = docs.select(
        F.struct(*quote_column_names(docs)).alias("row"), key.alias("key")
    )
    return exclude_keys(keyed, keys, ["key"]).select("row.*")
