"""Benchmark contamination detection for training documents, using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stewardry.llm.phrase_index import build_index, find_phrases
from stewardry.llm.tables import (
    DOCUMENT_KEY,
    intermediate_tables,
    join_documents,
    evaluate_once,
    exclude_documents,
)
from stewardry.llm.words import extract_alphanumeric_words
from stewardry.operators.lookup import LookupTable
from stewardry.sources.scratch import materialize


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per distinct `item_id` (cast to string) and n-gram (`words`).

    A non-empty item shorter than `ngram_size` produces a single n-gram.
    """
    ngrams = evaluate_once(
        extract_alphanumeric_words(F.col("text").cast("string")),
        lambda words: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(words) - ngram_size + 1, F.lit(1))),
            lambda start: F.slice(words, start, ngram_size),
        ),
    )
    item_ngrams = benchmark.select(
        F.col("item_id").cast("string"), F.explode(ngrams).alias("words")
    )
    return item_ngrams.filter(F.size("words") > 0).distinct()


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by at least one match in each document."""
    spans = matches.select(
        *DOCUMENT_KEY, "start", (F.col("start") + F.size("words")).alias("end")
    )
    span_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = F.greatest(F.col("end") - F.greatest("start", prev_max_end), F.lit(0))
    span_counts = spans.withColumn("added", n_new_words)
    return span_counts.groupBy(*DOCUMENT_KEY).agg(F.sum("added").alias("n_hit"))


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Measure each document's n-gram overlap with a benchmark of `item_id` and `text` rows.

    Returns one row per row of `docs`, with the document key and:

    - `n_words`: the number of words in the document.
    - `n_hit`: the number of words covered by any occurrence of a benchmark n-gram.
    - `item_ids`: the distinct ids of the matched items, sorted as strings.
    - `contaminated`: whether `n_hit` is positive and at least `min_percent` percent of `n_words`.

    Null or empty text has no words. Items with a null id count towards `n_hit` but are not listed,
    and items that share an id are listed once. Duplicate documents and documents with a null id
    each get their own row. An empty benchmark flags no documents. Other columns are ignored.
    """
    with intermediate_tables(docs.sparkSession):
        ngrams = LookupTable.of(build_benchmark_ngrams(benchmark, window_words))
        index = build_index(docs, only_for=ngrams.rows)
        matches = materialize(find_phrases(index, ngrams.rows))
        matched_items = (
            ngrams.join_to(matches, ["words"], ["doc_id", "start"])
            .groupBy(*DOCUMENT_KEY)
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        word_counts = join_documents(
            index.lengths(), _count_matched_words(matches), "left"
        )
        n_hit = F.coalesce("n_hit", F.lit(0))
        report = join_documents(word_counts, matched_items, "left").select(
            *DOCUMENT_KEY,
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
        return materialize(report)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows of `docs` flagged by `measure_contamination`, preserving all columns."""
    report = measure_contamination(docs, benchmark, window_words, min_percent)
    return exclude_documents(docs, report.filter("contaminated"))
