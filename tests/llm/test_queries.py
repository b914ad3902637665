"""Tests for the report queries on the sample corpus."""

import hashlib

import pyarrow.parquet as pq
import pytest

from stewardry.llm import queries
from stewardry.llm.pii_patterns import PII_KINDS, find_pattern_spans
from tests.llm.corpora import split
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def docs(sample):
    return {
        row["doc_id"]: row for row in collect_rows(run_sql(sample, "FROM documents"))
    }


@pytest.mark.parametrize(
    "report",
    [
        queries.nearest_embeddings,
        queries.benchmark_contamination,
        queries.near_duplicate_components,
        queries.repeated_passage_removal,
    ],
)
def test_report_matches_reference_sql(spark, sample, report):
    assert_same_rows(
        report(spark, sample),
        run_sql(sample, queries.get_reference_sql(report.__name__)),
    )


def test_pii_report_hashes_and_counts_pattern_matches(spark, sample, docs):
    rows = collect_rows(queries.personal_data_spans(spark, sample))
    assert len(rows) == len(docs) and any(row["spans"] for row in rows)
    for row in rows:
        spans = find_pattern_spans(docs[row["doc_id"]]["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.kind == kind for span in spans)
            for kind in PII_KINDS
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))


def test_mix_report_allocates_150_percent_of_corpus_word_count(spark, sample, docs):
    rows = collect_rows(queries.source_mix(spark, sample))
    sizes = {doc_id: len(split(row["text"])) for doc_id, row in docs.items()}
    targets = {docs[row["doc_id"]]["source"]: row["target"] for row in rows}
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sum(row["taken"] for row in rows) == pytest.approx(
        sum(targets.values()), rel=0.1
    )
    for source, target in targets.items():
        sampled_size = sum(
            row["taken"] for row in rows if docs[row["doc_id"]]["source"] == source
        )
        assert sampled_size == pytest.approx(target, rel=0.1)
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)


@pytest.mark.parametrize(
    "report",
    [
        queries.benchmark_contamination,
        queries.lines_without_templates,
        queries.toxicity_scores,
        queries.personal_data_spans,
        queries.near_duplicate_components,
        queries.source_mix,
    ],
)
def test_empty_input_returns_no_rows(spark, sample, tmp_path, report):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{sample}/{name}").slice(0, 0), tmp_path / name)
    assert collect_rows(report(spark, str(tmp_path))) == []
