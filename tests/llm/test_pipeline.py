"""End-to-end tests for the five-stage corpus pipeline. The toxic examples are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
)
from tests.support import collect_rows

FOOTER = "Subscribe to our newsletter"


def write_corpus(spark, corpus_dir, rows, toxic_ids, benchmark_text):
    lengths = pa.array(
        [None if text is None else len(text) for _, text in rows], pa.int64()
    )
    docs_df = documents(
        spark, rows, source=pa.nulls(len(rows), pa.string()), n_chars=lengths
    )
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    labels = pa.array([int(doc_id in toxic_ids) for doc_id, _ in rows], pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": labels}), corpus_dir / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        corpus_dir / "benchmark.parquet",
    )
    return docs_df


def test_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    def make_text(seed, *extra_words):
        return " ".join([*random_text(seed, 100), *extra_words])

    benchmark_text = " ".join(random_text(-1000, 20))
    clean = (
        {doc_id: make_text(doc_id) for doc_id in range(60)}
        | dict(enumerate(EDGE_CASE_TEXTS, 60))
        | {None: make_text(99)}
    )
    toxic = {
        doc_id: make_text(doc_id, "grumbler", "you", "grumbler")
        for doc_id in range(100, 130)
    }
    with_footer = {doc_id: f"{clean[doc_id]}\n{FOOTER}" for doc_id in range(20)}
    to_drop = {
        200: FOOTER,
        201: clean[5],
        202: make_text(30, "again"),
        203: make_text(203, benchmark_text),
    }
    rows = list((clean | with_footer | toxic | to_drop).items())
    docs_df = write_corpus(
        spark, tmp_path, [*rows, (40, clean[40])], toxic, benchmark_text
    )

    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    actual = collect_rows(mixed_df)
    assert mixed_df.columns == [*docs_df.columns, "copy"]
    assert {row["doc_id"]: row["text"] for row in actual} == clean | {0: with_footer[0]}
    assert all((row["n_chars"] or 0) == len(row["text"] or "") for row in actual)
    assert all(row[name] == "extra" for row in actual for name in CONFLICTING_COLUMNS)
    assert 1.3 < len(actual) / len(clean) < 1.7


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], (), "an item")
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
