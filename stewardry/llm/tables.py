"""Intermediate table, join and sampling helpers shared by the corpus operators.

Documents are rows with a `doc_id` and a `text`. Results are joined back on the id and a hash of the
text, so rows with null ids, duplicate rows and rows with duplicate ids all get the result for their
own text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stewardry.operators.lookup import join_null_safe
from stewardry.sources.scratch import temporary_scratch

DOCUMENT_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Scope a series of steps that each materialize a table, keeping only the last table on exit.

    No step needs an earlier step's shuffle files, so eager shuffle file cleanup is enabled.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_scratch(spark, keep_last=True):
            yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select the document key, `text` and the original row as a `document` struct."""
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
        F.struct("*").alias("document"),
    )


def join_documents(
    left: DataFrame, right: DataFrame, how: str, *extra_keys: str
) -> DataFrame:
    """Join on the document key. Both sides grow with the corpus, so neither is broadcast."""
    return join_null_safe(left, right.hint("merge"), [*DOCUMENT_KEY, *extra_keys], how)


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_df` on the document key, preserving all columns."""
    remaining_df = join_documents(
        with_document_key(docs).drop("text"), excluded_df.select(*DOCUMENT_KEY), "anti"
    )
    return remaining_df.select("document.*")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is referenced inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def sample_by_doc_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` rows by a hash of `doc_id`."""
    return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def fetch_sample(docs: DataFrame, sample_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the rows from `sample_by_doc_id` with their full `text`, up to `max_bytes` of text.

    Null texts and texts larger than an eighth of that limit are skipped. Invalid UTF-8 bytes are
    converted to the Unicode replacement character.
    """
    text_bytes = F.octet_length("text")
    sort_cols = (F.xxhash64("doc_id", "text"), *sample_df.columns)
    cumulative_window = Window.orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        with_document_key(docs)
        .select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .withColumn("text", F.make_valid_utf8("text"))
        .filter(text_bytes <= max_bytes // 8)
        .distinct()
        .withColumn("bytes_so_far", F.sum(text_bytes).over(cumulative_window))
        .filter(F.col("bytes_so_far") <= max_bytes)
        .drop("bytes_so_far")
        .toArrow()
    )
