import random

import pytest

from stewardry.llm.token_counts import Tokenizer, apply_edits, build_trees
from stewardry.llm.token_trees import Segmenter, TokenTree
from stewardry.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    sort_rows,
    random_text,
    collect_sorted_tuples,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = [*" \n\t'.,s1é日。😀 \x1c", "  ", "'re", "ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def count(tokenizer):
    encoding = tokenizer.segmenter().encoding
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize("segment_chars", [1, 12])
def test_incremental_count_matches_full_encoding_after_each_edit(
    tokenizer, count, segment_chars
):
    segmenter = Segmenter(tokenizer.ranks, segment_chars)
    rng = random.Random(0)
    for _ in range(60):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(80)))
        tree = TokenTree.of(text, segmenter)
        for _ in range(25):
            offset = rng.randint(0, len(text))
            n_deleted = rng.choice([0, 0, 1, 2, 9, 200])
            inserted_text = "".join(
                rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 3, 40]))
            )
            tree.edit(offset, n_deleted, inserted_text, segmenter)
            text = text[:offset] + inserted_text + text[offset + n_deleted :]
            assert (tree.text(), tree.n_tokens()) == (text, count(text))


def test_edit_reencodes_only_nearby_text(tokenizer):
    segmenter = tokenizer.segmenter()
    tree = TokenTree.of(" ".join(random_text(0, 50_000)), segmenter)
    assert tree.edit(100_000, 3, "new", segmenter) < 600


def test_count_matches_full_encoding_for_long_text_without_split_points(
    tokenizer, count
):
    segmenter = tokenizer.segmenter()
    for text in (
        "a" * 5001,
        " " * 6000 + "x",
        "".join(random_text(1, 2000)),
        "日本語" * 1500,
    ):
        assert segmenter.count(text) == count(text)


@pytest.mark.usefixtures("as_if_large")
def test_materialized_trees_handle_batches_with_invalid_and_duplicate_edits(
    spark, tokenizer, count
):
    rows = [
        *with_edge_case_rows(["left alone"]),
        (100, "Hello world"),
        (101, None),
        (102, "hot"),
    ]
    schema = "doc_id long, edit_id long, offset long, deleted long, inserted string"
    first_batch = [
        (100, 2, 0, 5, "Bye"),
        (100, 1, 99, 0, "!"),
        (100, 1, 99, 0, "!"),
        (101, 1, -5, None, "new"),
    ]
    first_batch += [
        (100, None, 0, 9, ""),
        (100, 3, None, 9, ""),
        (None, 1, 0, 9, ""),
        (999, 1, 0, 0, "x"),
    ]
    second_batch = [
        *first_batch,
        (100, 4, 3, 6, None),
        *((102, edit_id, 0, 0, "a ") for edit_id in range(500)),
    ]

    trees_df = build_trees(documents(spark, rows), tokenizer)
    for edits in (first_batch, second_batch):
        trees_df = materialize(
            apply_edits(trees_df, spark.createDataFrame(edits, schema), tokenizer)
        )

    edited = {100: ("Bye!", 3), 101: ("new", 1), 102: ("a " * 500 + "hot", 500)}
    expected = [
        (doc_id, count(text), *edited.get(doc_id, (text or "", 0)))
        for doc_id, text in rows
    ]
    actual = collect_sorted_tuples(
        trees_df, "doc_id", "original_tokens", "text", "n_edits", "n_tokens"
    )
    assert actual == sort_rows((*row, count(row[2])) for row in expected)


def test_empty_input_returns_no_rows(spark, tokenizer):
    edits_df = spark.createDataFrame(
        [], "doc_id long, edit_id int, offset int, deleted int, inserted string"
    )
    assert (
        collect_sorted_tuples(
            apply_edits(
                build_trees(documents(spark, []), tokenizer), edits_df, tokenizer
            )
        )
        == []
    )
