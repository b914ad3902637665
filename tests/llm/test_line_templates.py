import pytest

from stewardry.llm.line_templates import (
    TemplateConfig,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_text,
    collect_sorted_tuples,
)

RULES = TemplateConfig(min_documents=3)


def make_page(page_number):
    """Return a synthetic page's lines, each paired with whether its template recurs."""
    name, *sentence = random_text(page_number, 5)
    return [
        ("All rights reserved.", True),
        (" ".join(["Posted", "by", *sentence]), False),
        ("", False),
        (f"Posted by {name} in general news", True),
        (f"{page_number} {page_number * 7}", False),
        (f"Page {page_number}  of\tv{page_number}.0\r", True),
    ]


PAGES = [(page_number, make_page(page_number)) for page_number in range(12)] + [
    (20, [("only in two documents", False)] * 5),
    (21, [("only in two documents", False)]),
    (21, [("only in two documents", False)]),
    (None, [("only in two documents", False), ("All rights reserved.", True)]),
    (22, [("All rights reserved.", True)] * 2000),
    (23, [("All rights granted.", False), ("all rights reserved.", False)]),
]
EDGE_CASE_ROWS = list(enumerate(EDGE_CASE_TEXTS, 30))
ROWS = [
    (doc_id, "\n".join(line for line, _ in lines)) for doc_id, lines in PAGES
] + EDGE_CASE_ROWS


def collect_cleaned_rows(spark, **options):
    result = drop_recurring_lines(documents(spark, ROWS), RULES, **options)
    return collect_sorted_tuples(
        result,
        "document.doc_id",
        "document.text",
        "n_lines",
        "n_dropped",
        "document.line",
    )


def expected_rows(spared=()):
    rows = [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    for doc_id, lines in PAGES:
        kept_lines = [
            line for line, is_recurring in lines if not is_recurring or doc_id in spared
        ]
        rows.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return sort_rows((*row, "extra") for row in rows)


@pytest.mark.usefixtures("as_if_large")
def test_drops_recurring_templates_and_keeps_prose_in_same_leaf(spark):
    assert collect_cleaned_rows(spark) == expected_rows()


def test_keep_first_preserves_lines_in_first_document(spark):
    assert collect_cleaned_rows(spark, keep_first=True) == expected_rows(spared=[0])


def test_templates_replace_variable_fields_with_wildcards(spark):
    assert collect_sorted_tuples(
        find_recurring_templates(documents(spark, ROWS), RULES)
    ) == [
        ("All rights reserved.", 13, 0),
        ("Page <*> of <*>", 12, 0),
        ("Posted by <*> in general news", 12, 0),
    ]


def make_word(number):
    """Encode a number as a unique synthetic word without digits."""
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def make_single_line_docs(spark, lines):
    return documents(spark, list(enumerate(lines)))


def collect_kept_lines(docs):
    return collect_sorted_tuples(
        drop_recurring_lines(docs).filter("n_dropped = 0"), "document.text"
    )


@pytest.mark.usefixtures("as_if_large")
def test_drops_template_alongside_line_twenty_times_as_frequent(spark):
    # The bylines are synthetic test data.
    templated_lines = [
        f"Posted by {make_word(number)} in general news" for number in range(12)
    ]
    frequent_lines = ["Posted by admin on the forum"] * 240
    unique_line = "Posted by hand in blue envelopes"
    assert collect_kept_lines(
        make_single_line_docs(spark, [*templated_lines, *frequent_lines, unique_line])
    ) == [(unique_line,)]


def test_templates_per_leaf_are_not_capped(spark):
    def make_byline(name, topic):
        """Build a synthetic byline."""
        return f"Posted by {name} in {make_word(topic)} {make_word(topic)} {make_word(topic)}"

    lines = [make_byline(make_word(number), number // 10) for number in range(409)]
    assert collect_sorted_tuples(
        find_recurring_templates(make_single_line_docs(spark, lines))
    ) == sort_rows((make_byline("<*>", topic), 10, topic * 10) for topic in range(40))


def test_finds_template_when_dissimilar_lines_dominate_all_its_tokens(spark):
    # Synthetic data: each competing line shares two of the template's words and occurs more often.
    fixed_tokens = ["one", "two", "three"]
    lines = [
        f"Seen at one two three {make_word(n)} {make_word(n)} {make_word(n)}"
        for n in range(10)
    ]
    for number in range(100, 160):
        unique_word = make_word(number)
        prefix = [
            unique_word if i == number % 3 else token
            for i, token in enumerate(fixed_tokens)
        ]
        lines.append(
            "\n".join(
                [
                    " ".join(
                        ["Seen", "at", *prefix, unique_word, unique_word, unique_word]
                    )
                ]
                * 10
            )
        )
    assert collect_sorted_tuples(
        find_recurring_templates(make_single_line_docs(spark, lines))
    ) == [("Seen at one two three <*> <*> <*>", 10, 0)]


def test_drops_lines_with_digit_in_every_token_only_if_exact_duplicates(spark):
    # The URL and numbers are synthetic test data.
    repeated = ["https://example.com/terms-v2", "1-800-555-0199", "1 2 3 4"]
    near_duplicates = [f"1 2 3 {number}" for number in range(10, 30)] + [
        "1-800-555-0100"
    ] * 9
    blank = ["", " \t"] * 10
    docs = make_single_line_docs(spark, repeated * 10 + near_duplicates + blank)
    assert collect_kept_lines(docs) == sort_rows(
        (line,) for line in near_duplicates + blank
    )
    assert collect_sorted_tuples(find_recurring_templates(docs)) == sort_rows(
        (line, 10, first_doc_id) for first_doc_id, line in enumerate(repeated)
    )
