"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a session, the previous stage's output, and the directory containing the `labels`
and `benchmark` tables. All stages but the last preserve their input columns. Null and empty texts
pass every filter, duplicate rows are kept or dropped together, and empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.llm import mixing, toxicity
from stewardry.llm.decontamination import drop_contaminated
from stewardry.llm.line_templates import drop_recurring_lines
from stewardry.llm.near_duplicates import drop_near_duplicates
from stewardry.llm.queries import SOURCE_WEIGHTS, read_corpus_table, training_labels
from stewardry.llm.tables import intermediate_tables
from stewardry.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it flags."""
    model = toxicity.train_toxicity_model(docs, training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each recurring line template only in its first document, and update `n_chars`.

    Documents left blank by the removal are dropped.
    """
    document = F.col("document")
    cleaned = drop_recurring_lines(docs, keep_first=True)
    is_changed = F.col("n_dropped") > 0
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        length = F.when(is_changed, F.length(document["text"]).cast(n_chars_type))
        document = document.withField("n_chars", length.otherwise(document["n_chars"]))
    filtered = cleaned.filter(~is_changed | F.col("document.text").rlike(r"\S"))
    return filtered.select(document.alias("document")).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, numbering each `copy`."""
    sizes = mixing.compute_document_sizes(docs, mixing.word_count())
    return mixing.mix_sources(docs, mixing.plan_mix(sizes, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_recurring_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with intermediate_tables(spark):
        for _, stage in STAGES:
            with intermediate_tables(spark):
                docs = materialize(stage(spark, docs, sf_dir))
    return docs
