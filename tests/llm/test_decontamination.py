import re

import pytest

from stewardry.llm.decontamination import measure_contamination
from stewardry.llm.phrase_index import build_index, find_phrases
from tests.llm.corpora import (
    ascii_lower,
    documents,
    sort_rows,
    random_text,
    collect_sorted_tuples,
    with_edge_case_rows,
)
from tests.support import get_physical_plan

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(doc_id, text, items):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        width = min(len(item_words), 13)
        ngrams = {
            item_words[i : i + width] for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words)):
            if words[i : i + width] in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def run_contamination(spark, rows, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    return collect_sorted_tuples(
        measure_contamination(documents(spark, rows), benchmark), *COLUMNS
    )


@pytest.mark.usefixtures("as_if_large")
def test_contamination_report_matches_brute_force(spark):
    first = random_text(1, 30)
    second = random_text(2, 13)
    items = [
        (10, " ".join(first)),
        (9, " ".join(second)),
        (11, " ".join(second)),
        (9, "Été, one"),
    ]
    items += [(3, "ha " * 14), (None, "one"), (4, None), (5, "?!"), (6, "never seen")]
    texts = [
        ", ".join(first).upper() + " " + " ".join(second),
        " ".join(first[:12] + ["gap"] + first[13:25]),
        " ".join(random_text(3, 247) + second),
        " ".join(random_text(3, 248) + second),
        " ".join(second[:5] + second[6:4:-1] + second[7:]),
        "ha " * 3000,
        "Été one",
        "été one",
    ]
    rows = with_edge_case_rows(texts)
    rows.append((rows[1][0], texts[2]))
    assert run_contamination(spark, rows, items) == sort_rows(
        brute_force_contamination(*row, items) for row in rows
    )


def test_empty_benchmark_reports_no_contamination(spark):
    assert run_contamination(spark, [(1, "some words")], []) == [(1, 2, 0, [], False)]


def test_phrases_match_exactly_or_within_slop_without_python_udfs(spark):
    rows = [
        (doc_id, " ".join(random_text(doc_id, 40, vocabulary=6))) for doc_id in range(8)
    ]
    phrases = [
        random_text(seed, 1 + seed % 4, vocabulary=6) for seed in range(100, 108)
    ]
    index = build_index(documents(spark, rows))
    queries = spark.sql(
        "SELECT explode(?) AS words", [[" ".join(phrase) for phrase in phrases]]
    )
    queries = queries.selectExpr("split(words, ' ') AS words")
    for slop in (0, 2):
        expected = {
            (doc_id, start, " ".join(phrase))
            for doc_id, words in ((doc_id, text.split()) for doc_id, text in rows)
            for phrase in phrases
            for start in range(len(words))
            if words[start] == phrase[0]
            and all(
                word in words[max(position - slop, 0) : position + slop + 1]
                for position, word in enumerate(phrase, start)
            )
        }
        matches = find_phrases(index, queries, slop).selectExpr(
            "doc_id", "start", "array_join(words, ' ')"
        )
        assert collect_sorted_tuples(matches) == sort_rows(expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(matches)
    )
