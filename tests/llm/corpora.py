"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document",
    "text_hash",
    "words",
    "n_words",
    "position",
    "line",
    "block",
    "rate",
    "score",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï\xa0code ÉTÉ 日本語 😀 İ",
    "a\x00b\x1fc",
    "x" * 30_000,
]


def random_text(seed, n_words, vocabulary=5000):
    """Return a list of `n_words` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return [
        "".join("bdaekolnsu"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    ]


def with_edge_case_rows(texts):
    """Return rows with shuffled ids, adding edge-case texts, a duplicate row and a null id."""
    ids = list(range(-3, len(texts) + len(EDGE_CASE_TEXTS) - 3))
    random.Random(0).shuffle(ids)
    rows = list(zip(ids, [*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, texts[0])]


def documents(spark, rows, **extra_columns):
    """Build a three-partition DataFrame of (doc_id, text) rows plus `CONFLICTING_COLUMNS`."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
        **extra_columns,
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def collect_sorted_tuples(df, *columns):
    """Collect the rows as sorted tuples, for comparison with the output of `sort_rows`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows):
    return sorted(rows, key=repr)


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
