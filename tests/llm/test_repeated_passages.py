import numpy as np
import pytest

from stewardry.llm import arrays
from stewardry.llm.recompression import recompress, window_anchors
from stewardry.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    sort_rows,
    random_text,
    split,
    collect_sorted_tuples,
    with_edge_case_rows,
)


def brute_force_remove_passages(rows, width):
    def extract_windows(doc_id, text):
        words = split(text) if doc_id is not None else []
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in extract_windows(doc_id, text):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        starts = [
            i
            for i, window in enumerate(extract_windows(doc_id, text))
            if min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        retained_words = [
            word for i, word in enumerate(split(text)) if i not in removed_positions
        ]
        yield doc_id, len(split(text)), len(removed_positions), " ".join(retained_words)


@pytest.mark.usefixtures("as_if_large")
def test_passage_removal_matches_brute_force(spark):
    passage = random_text(1, 200)
    word_lists = [passage] * 20 + [
        [word.upper() for word in passage],
        random_text(2, 60) * 3,
    ]
    for seed, length in enumerate((49, 50, 51, 120)):
        word_lists += [
            random_text(seed + copy, 7 * copy % 40)
            + random_text(10 + seed, length)
            + [f"end{copy}"]
            for copy in (100, 210)
        ]
    word_lists += [["ha"] * count for count in (49, 70, 4000)] + [
        ["a", "b"] * 40,
        ["b", "a"] * 30 + ["c"],
    ]
    word_lists += [
        random_text(seed, 300, vocabulary=2) + random_text(3, 55, vocabulary=2)
        for seed in range(20, 30)
    ]
    rows = with_edge_case_rows(
        [" \n"[i % 2].join(words) for i, words in enumerate(word_lists)]
    )
    rows.append((rows[0][0], " ".join(random_text(4, 80))))
    assert collect_sorted_tuples(
        remove_repeated_passages(documents(spark, rows))
    ) == sort_rows(brute_force_remove_passages(rows, 50))


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(remove_repeated_passages(documents(spark, []))) == []


@pytest.mark.parametrize(
    ("alphabet", "width", "rounds"),
    [(1, 50, 4), (2, 12, 4), (3, 1, 2), (4, 50, 9), (999, 50, 4)],
)
def test_identical_windows_get_same_anchor_regardless_of_context(
    alphabet, width, rounds
):
    rng = np.random.default_rng(0)
    anchor_by_window = {}
    passages = [rng.integers(0, alphabet, 70) for _ in range(5)]
    for _ in range(60):
        words = np.concatenate(
            [passages[i][rng.integers(15) :] for i in rng.integers(0, 5, 4)]
        )
        starts = np.arange(len(words) - width + 1)
        for start, anchor in zip(
            starts,
            window_anchors(
                arrays.mix_hash(words.astype(np.uint64)), starts, width, rounds
            ),
        ):
            assert (
                anchor_by_window.setdefault(
                    words[start : start + width].tobytes(), anchor
                )
                == anchor
            )


def test_recompression_shrinks_text_and_yields_few_distinct_anchors():
    word_hashes = arrays.mix_hash(np.arange(20_000, dtype=np.uint64))
    assert len(recompress(word_hashes, 4)[-1].names) < 7000
    assert len(set(window_anchors(word_hashes, np.arange(19_951), 50, 4))) < 2000
