"""Generate labelled PII training examples without manual annotation.

Regex patterns label the PII in a corpus sample. Those labels alone would teach the network nothing
beyond the patterns, so the sample text is augmented with synthetic values in formats the patterns
miss, and with hard negatives that only resemble PII.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from stewardry.llm.pii_patterns import Span, find_pattern_spans
from stewardry.llm.pii_training import Example

# Templates for each PII kind and for hard negatives. Placeholders: # is a digit, & a number up to
# 255, * a name, and ~ a top-level domain.
_PII_TEMPLATES = {
    "email": (
        "*@*.~",
        "*.*@*.~",
        "*##@*.*.~",
        "*_*@*-*.~",
        "*[at]*.~",
        "*(at)*.~",
        "* [at] *.~",
        "*[at]*[dot]~",
        "* [at] * [dot] ~",
        "* (at) * (dot) ~",
        "* @ *.~",
    ),
    "ip": ("&.&.&.&", "&[.]&[.]&[.]&", "&.&.&[.]&"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "### ### ####",
        "## ## ## ## ##",
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "######",
    "#.#",
    "#.#.",
    "#.##.#",
    "v#.#.#",
    "##.##",
    "##%",
    "$###.##",
    "#,###",
    "#,###,###",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "##:##:##",
    "####-####",
    "(####)",
    "[##]",
    "##-##",
    "+##",
    "@*",
    "*.~",
    "*.*",
    "(*)",
    "[*]",
    "*-*",
    "*_*",
    "*##",
    "at",
    "https://*.~/*",
)
_DOMAIN_SUFFIXES = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "&": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "*": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
        "~": lambda: rng.choice(_DOMAIN_SUFFIXES),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def bootstrap_examples(
    texts: Sequence[str], count: int = 12_000, seed: int = 0
) -> list[Example]:
    """Generate `count` examples: context words from `texts` followed by PII or a hard negative."""
    pattern_matches, context_words = [], []
    for text in texts:
        spans, cursor = find_pattern_spans(text), 0
        pattern_matches += [(span.kind, text[span.start : span.end]) for span in spans]
        for _, start, end in sorted(spans, key=lambda span: span.start):
            context_words += text[cursor:start].split()
            cursor = max(cursor, end)
        context_words += text[cursor:].split()
    # Use words containing a digit or @ as negatives only when isolated; adjacent ones may be parts
    # of a PII number in an unrecognized format.
    candidate_indices = {
        i
        for i, word in enumerate(context_words)
        if not word.isalpha() and re.search("[0-9@]", word)
    }
    corpus_negatives = [
        context_words[i]
        for i in sorted(candidate_indices)
        if not {i - 1, i + 1} & candidate_indices
    ]

    rng, examples = random.Random(seed), []
    for _ in range(count):
        draw = rng.random()
        if draw < 0.1 and pattern_matches:
            kind, value = rng.choice(pattern_matches)
        elif draw < 0.55:
            kind = rng.choice(list(_PII_TEMPLATES))
            value = _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
        elif draw < 0.7 and corpus_negatives:
            kind = None
            value = rng.choice(corpus_negatives)[:200]
        else:
            kind = None
            value = _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)
        context_start = rng.randrange(max(len(context_words), 1))
        prefix = " ".join(
            [*context_words[context_start : context_start + rng.randint(1, 8)], ""]
        )[-200:]
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        examples.append((prefix + value + rng.choice(("", "", "", ".", ",")), spans))
    return examples
