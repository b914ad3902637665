"""Test natural-language questions against hand-computed answers. The chat turns are synthetic."""

import re
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from stewardry.plans import questions
from tests.catalogs import make_record, write_sources
from tests.support import CLUSTER_SETTINGS, session_settings

NO_STEWARD = {"data_steward": None}
NO_LEVEL = {"certification_level": None}
UNCLASSIFIED_PII = {"pii_flag": "true", "security_classification": None}
NO_DESCRIPTIONS = {"column_desc": None, "table_desc": None}

# The scores are 100, 77.78, 33.33 and 83.33, so the tiers are High, Medium, Low and Medium.
TABLES = {
    "crm.sales.core.orders": {"id": {}, "total": {}},
    "crm.sales.raw.orders": {
        "id": {},
        "email": NO_STEWARD | UNCLASSIFIED_PII,
        "note": NO_STEWARD | NO_LEVEL,
    },
    "erp.hr.core.people": {"name": NO_STEWARD | NO_LEVEL | NO_DESCRIPTIONS},
    "erp.hr.core.teams": {"lead": NO_LEVEL},
}

# Each conversation lists (question, expected value) pairs; None means it must be declined.
CONVERSATIONS = [
    [("How many tables have no PII violations?", 3)],
    [
        ("How many tables are not High maturity?", 3),
        ("How many of those are in erp?", 2),
    ],
    [("HOW MANY tables are Low or Medium?", 3), ("Which of them aren't certified?", 3)],
    [("Count the High and Low tables.", 2)],
    [("How many tables are compliant?", 1)],
    [("How complete is the orders table?", 88.9), ("And its steward coverage?", 60)],
    [("Which table has the lowest completeness?", 33.33), ("List its fields.", 1)],
    [
        ("Which table has the most columns?", 3),
        ("Show its columns.", 3),
        ("Only those that score below 100%.", 2),
        ("What about those that are certified?", 1),
        ("Which tables are they in?", 1),
        ("How complete are their columns?", 77.78),
    ],
    [('Which columns of "crm.sales.raw.orders" are unowned?', 2)],
    [("Which tables in crm or erp have unowned columns?", 2)],
    [("Which columns of orders score at least 100% or are uncertified?", 4)],
    [("Which column is the least complete?", 33.33)],
    [
        ("Which column of orders is the least complete?", 66.67),
        ("How many are they?", 2),
    ],
    [("List the tables in hr that score above 90%.", 0)],
    [
        ("How many people live in Paris?", None),
        ("How many of them?", None),
        ("Count tables", 4),
    ],
    [("Which tables are not High or Low?", None), ("How complete are they?", None)],
    [
        ("Show them.", None),
        (None, None),
        ("Thanks!", None),
        ("Count tables below", None),
    ],
]


def read_source_rows(source_dir, table_name):
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def sources(tmp_path_factory, sample):
    key_fields = ("system_name", "database_name", "schema_name", "table_name")
    records = [
        make_record(
            f"{key}.{column}",
            column_name=column,
            **dict(zip(key_fields, key.split("."))),
            **overrides,
        )
        for key, columns in TABLES.items()
        for column, overrides in columns.items()
    ]
    question_rows = [
        {
            "question_id": 100 * conversation_id - turn,
            "conversation_id": conversation_id,
            "turn": turn,
            "question": text,
        }
        for conversation_id, conversation in enumerate(CONVERSATIONS)
        for turn, (text, _) in enumerate(conversation)
    ]
    source_dir = tmp_path_factory.mktemp("chat")
    terms = read_source_rows(sample, "question_terms")
    return write_sources(
        source_dir, raw_metadata=records, questions=question_rows, question_terms=terms
    )


@pytest.fixture(scope="module")
def answers(spark, sources):
    with session_settings(spark, CLUSTER_SETTINGS):
        rows = questions.assistant_free_text_answers(spark, sources).collect()
    assert len(rows) == sum(map(len, CONVERSATIONS))
    return {row.question: row for row in rows}


def test_each_question_returns_expected_value_or_is_declined(answers):
    assert {text: row.value for text, row in answers.items()} == dict(
        sum(CONVERSATIONS, [])
    )
    assert answers["How many people live in Paris?"].what.startswith(
        "This question cannot"
    )
    assert answers["Which tables are not High or Low?"].what.startswith(
        "This question is not clear"
    )


def test_answers_include_table_and_column_names_reason_and_fix(answers):
    lowest = answers["Which table has the lowest completeness?"]
    assert lowest.what == "erp.hr.core.people is the least complete, at 33.33%."
    assert answers["How complete is the orders table?"].what.startswith(
        "2 table(s) are 88.9%"
    )
    assert answers["Show its columns."].what.endswith(
        "crm.sales.raw.orders: email, id, note."
    )
    unowned = answers['Which columns of "crm.sales.raw.orders" are unowned?']
    assert unowned.what.endswith(": email, note.") and "steward" in unowned.why
    assert unowned.fix == "assign a steward"
    assert answers["How many tables are compliant?"].fix is None


def test_evidence_has_one_row_per_affected_column(spark, sources, answers):
    evidence = questions.assistant_answer_evidence(spark, sources).collect()

    def get_evidence_keys(answer):
        rows = (row for row in evidence if row.selection == answer.selection)
        return sorted((row.logical_table_key, row.column_name) for row in rows)

    for answer in answers.values():
        assert len(dict(get_evidence_keys(answer))) == (answer.table_count or 0)
        assert (
            answer.subject != "columns"
            or len(get_evidence_keys(answer)) == answer.column_count
        )
    assert get_evidence_keys(answers["How many tables are compliant?"]) == [
        ("crm.sales.core.orders", None)
    ]
    assert get_evidence_keys(
        answers["Which tables in crm or erp have unowned columns?"]
    ) == [
        ("crm.sales.raw.orders", "email"),
        ("crm.sales.raw.orders", "note"),
        ("erp.hr.core.people", "name"),
    ]


def parse_question(question, terms, catalog_names):
    """Parse a question into (role, meaning) tokens, or return None if any word is unknown."""
    words = [word.strip('?!.,"') for word in re.split(r"[ \t-\r]", question or "")]
    words, tokens = [word for word in words if word], []
    while words:
        phrases = (
            " ".join(words[:count]).lower() for count in range(len(words), 0, -1)
        )
        phrase = next((phrase for phrase in phrases if phrase in terms), "")
        role, meaning = terms.get(phrase, ("condition", catalog_names.get(words[0])))
        del words[: phrase.count(" ") + 1]
        if role == "comparison":
            threshold_match = words and re.fullmatch("([0-9]+)%", words.pop(0))
            role = "condition"
            meaning = threshold_match and meaning + threshold_match[1]
        if not meaning:
            return None
        tokens += [(role, meaning)] * (role != "filler")
    return tokens
