"""Reports that run each corpus operator on the tables in a folder.

The folder contains Parquet tables: `documents` (doc_id, text, source), `labels` (doc_id, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding). Long outputs are reported as
SHA-256 digests; the operators themselves return the texts, spans and ids.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.llm import mixing, pii, pivot_search, toxicity
from stewardry.llm.decontamination import measure_contamination
from stewardry.llm.language_model import score_documents
from stewardry.llm.line_templates import drop_recurring_lines
from stewardry.llm.minhash import SimilarityConfig
from stewardry.llm.near_duplicates import find_near_duplicate_groups
from stewardry.llm.pii_patterns import PII_KINDS
from stewardry.llm.repeated_passages import remove_repeated_passages
from stewardry.sources.tables import table_path

SOURCE_WEIGHTS = (3, 1, 2)


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the folder, including any extra columns."""
    return spark.read.parquet(table_path(folder, table_name))


def get_reference_sql(report_name: str) -> str:
    """Return the brute-force DuckDB SQL that the tests validate the report against."""
    return (resources.files(__package__) / "sql" / f"{report_name}.sql").read_text(
        "utf-8"
    )


def is_held_out(n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the one fold out of `n_folds` excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 1


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training split (two thirds) of the toxicity labels."""
    return read_corpus_table(spark, folder, "labels").filter(~is_held_out(3))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, find the top five other embeddings by quantized inner product."""
    vector = pivot_search.quantize(F.col("embedding")).alias("vector")
    vectors = read_corpus_table(spark, folder, "embeddings").select("vec_id", vector)
    queries = vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return pivot_search.top_k(pivot_search.build_pivot_table(vectors), queries, k=5)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    docs, items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report document log10 probabilities under a trigram model trained on 80% of the corpus."""
    scores, model = score_documents(
        read_corpus_table(spark, folder, "documents"), ~is_held_out(5)
    )
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def lines_without_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text after dropping lines whose template recurs across documents."""
    cleaned_df = drop_recurring_lines(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned_df.select("document.doc_id", "n_lines", "n_dropped", "document.text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on two thirds of the labels and report each document's toxicity and toxic spans."""
    docs = read_corpus_table(spark, folder, "documents")
    model = toxicity.train_toxicity_model(docs, training_labels(spark, folder))
    return docs.select(
        "doc_id", toxicity.predict_toxicity(F.col("text"), model).alias("verdict")
    ).select(
        "doc_id",
        is_held_out(3).alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= toxicity.REJECT_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        F.array_join(F.transform("verdict.spans", _format_span), ",").alias("spans"),
    )


def _format_span(span: Column) -> Column:
    return F.concat_ws(":", span["start"], span["end"])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's pattern match counts by PII kind and all detected PII spans."""
    docs = read_corpus_table(spark, folder, "documents")
    pii_spans = pii.detect_pii(F.col("text"), pii.train_pii_network(docs))
    pattern_spans = F.filter("found", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span["kind"], _format_span(span))
        )
        return F.array_join(formatted, ",")

    return docs.select("doc_id", pii_spans.alias("found")).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("found")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates by two-word shingles and flag the document to keep in each group."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=2)).drop(
        "text_hash"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_corpus_table(spark, folder, "documents")
    sizes = mixing.compute_document_sizes(docs, mixing.word_count())
    sampled_words = F.col("copies") * F.col("document.size")
    return mixing.with_copy_counts(
        sizes, mixing.plan_mix(sizes, SOURCE_WEIGHTS)
    ).select(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-word windows that occur in an earlier document."""
    return remove_repeated_passages(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
