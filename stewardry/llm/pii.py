"""PII detection in full documents, combining regex matches with neural network predictions.

The network is trained on a bounded sample and serialized to the tasks, which run inference on every
character. No shuffle is required.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stewardry.llm.pii_examples import bootstrap_examples
from stewardry.llm.pii_network import BiLstmCrf, tag_texts
from stewardry.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from stewardry.llm.pii_training import fit_network
from stewardry.llm.tables import sample_by_doc_id, fetch_sample
from stewardry.llm.words import iter_text_slices

# Per PII kind: a regex and the minimum number of matches a predicted span needs, in any format.
_PREFILTER_PATTERNS = {
    "email": (r".(@|\b(at|AT)\b).", 1),
    "ip": ("[0-9]", 4),
    "card": ("[0-9]", 12),
    "phone": ("[0-9]", 7),
}
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


def train_pii_network(
    docs: DataFrame, max_documents: int = 1000, max_bytes: int = 4 << 20
) -> BiLstmCrf:
    """Train a network without manual labels on a sample capped by `max_documents` and `max_bytes`.

    With an empty corpus, the network learns only the built-in templates. To train on manually
    labelled spans, call `fit_network` instead.
    """
    sample_ids = sample_by_doc_id(
        docs.select(F.col("doc_id").cast("long")), max_documents
    )
    return fit_network(
        bootstrap_examples(
            _decode_texts(fetch_sample(docs, sample_ids, max_bytes)["text"])
        )
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _reconcile_spans(text: str, tagged: list[Span]) -> list[tuple]:
    spans, pattern_mask = [], bytearray(len(text))
    for kind, start, end in find_pattern_spans(text):
        spans.append((kind, start, end, True))
        pattern_mask[start:end] = b"\1" * (end - start)
    for kind, start, end in tagged:
        prefilter, min_matches = _PREFILTER_PATTERNS[kind]
        if (
            not any(pattern_mask[start:end])
            and len(re.findall(prefilter, text[start:end])) >= min_matches
        ):
            spans.append((kind, start, end, False))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def detect_pii(text: Column, network: BiLstmCrf) -> Column:
    """Return the PII spans in `text`, each with `kind`, `start`, `end` and a `by_pattern` flag.

    Spans are sorted by kind (in PII_KINDS order), then by start. Offsets are in code points, and
    `end` is exclusive. All regex matches are kept; predicted spans are added only if they overlap
    no regex match. Null and empty texts have no spans, and identical texts yield identical spans.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def spans(texts: pa.Array) -> pa.Array:
        results = []
        for rows in iter_text_slices(texts, 1 << 19):
            batch = _decode_texts(texts[rows])
            results += map(_reconcile_spans, batch, tag_texts(network, batch))
        return pa.array(results, _SPANS_TYPE)

    return spans(text.cast("string"))
