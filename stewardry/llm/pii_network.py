"""Character-level BiLSTM-CRF model and sliding-window inference over full texts.

Each character is tagged as outside (0) or as a PII kind (Lample et al., "Neural architectures for
named entity recognition", 2016). The LSTMs process batches of overlapping windows. Each character
is scored by the window that gives it context on both sides. Scores from all windows are decoded as
a single sequence, so spans can cross window boundaries and never conflict.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np

from stewardry.llm import arrays
from stewardry.llm.pii_patterns import PII_KINDS, Span

# Each window scores STRIDE characters, with MARGIN characters of context on either side.
STRIDE, MARGIN = 224, 32
_WINDOWS_PER_BATCH = 1024

# Characters mapped to each symbol id. Symbol 0 is whitespace; the last is out-of-vocabulary.
ALPHABET = (
    string.whitespace,
    string.digits,
    string.ascii_uppercase,
    *string.punctuation,
    *string.ascii_lowercase,
    "",
)
_SYMBOL_LOOKUP = np.array(
    [
        next(
            (i for i, chars in enumerate(ALPHABET) if chr(code) in chars),
            len(ALPHABET) - 1,
        )
        for code in range(129)
    ],
    np.uint8,
)


class BiLstmCrf(NamedTuple):
    """Model weights. The LSTM weights have a leading axis for the two directions."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


class LstmStep(NamedTuple):
    """Activations of both LSTMs at one time step, each with shape (direction, unit, window)."""

    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


def encode_text(text: str) -> np.ndarray:
    """Map each code point to its symbol id."""
    return _SYMBOL_LOOKUP.take(
        np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), mode="clip"
    )


def run_lstms(network: BiLstmCrf, symbols: np.ndarray) -> Iterator[LstmStep]:
    """Run the forward pass of both LSTMs over `symbols` with shape (step, direction, window).

    The gate order is input, forget, output and cell candidate. The activations are hard sigmoid
    and hard tanh, which only clip and so are much cheaper than their smooth counterparts.
    """
    units = network.output.shape[2]
    batch_size = symbols.shape[2]
    hidden = cell = np.zeros((2, units, batch_size), network.gates.dtype)
    ones = np.ones((2, 1, batch_size), network.gates.dtype)
    for step_symbols in symbols:
        embedded = network.embedding.take(step_symbols, axis=0).transpose(0, 2, 1)
        inputs = np.concatenate([hidden, embedded, ones], axis=1)
        gates = network.gates @ inputs
        input_gate, forget_gate, output_gate, candidate = gates.reshape(
            2, 4, units, batch_size
        ).swapaxes(0, 1)
        gates[:, : 3 * units].clip(0, 1, out=gates[:, : 3 * units])
        candidate.clip(-1, 1, out=candidate)
        prev_cell = cell
        cell = forget_gate * cell + input_gate * candidate
        cell_activation = cell.clip(-1, 1)
        hidden = output_gate * cell_activation
        yield LstmStep(inputs, gates, prev_cell, cell_activation, hidden)


def _window_scores(network: BiLstmCrf, windows: np.ndarray) -> np.ndarray:
    """Return emission scores per PII kind, excluding margins and concatenated across windows."""
    bidirectional_symbols = np.stack(
        [windows.T[:-MARGIN], windows.T[MARGIN:][::-1]], axis=1
    )
    steps = islice(
        run_lstms(network, np.ascontiguousarray(bidirectional_symbols)), MARGIN, None
    )
    scores = np.stack([network.output @ step.hidden for step in steps])
    scores = scores[:, 0] + scores[::-1, 1] + network.bias[:, None]
    return scores.transpose(1, 2, 0).reshape(len(PII_KINDS), -1)


def _candidate_tag_mask(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the optimal path could have a PII tag.

    The outside tag scores 0, so a PII tag is only possible in a segment where the best per-position
    scores sum to more than the minimum cost of entering and exiting a span. This pruning is exact
    and eliminates nearly all positions in typical text.
    """
    relative_transitions = transitions - transitions[0, 0]
    max_inside_scores = relative_transitions[1:, 1:].max(axis=0)
    entry_exit_score = (
        relative_transitions[0, 1:] - max_inside_scores
    ).max() + relative_transitions[1:, 0].max()
    prefix_sums = np.zeros(scores.shape[1] + 1)
    np.cumsum(
        (scores + max_inside_scores[:, None]).max(axis=0),
        out=prefix_sums[1:],
        dtype=np.float64,
    )
    max_segment_scores = np.maximum.accumulate(prefix_sums[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_sums[:-1])
    return max_segment_scores + entry_exit_score > -1e-3


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the Viterbi path, forcing the outside tag beyond both ends and where `mask` is false."""
    tags = np.zeros(len(mask), np.uint8)
    positions = np.flatnonzero(mask & _candidate_tag_mask(scores, transitions))
    _, starts, ends = arrays.find_consecutive_runs(positions, np.array([0, len(tags)]))
    longest_first = np.argsort(starts - ends)
    starts, lengths = starts[longest_first], (ends - starts)[longest_first]
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()

    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = np.zeros((len(tags), len(transitions)), np.uint8)
    for step, batch_size in enumerate(batch_sizes):
        path_scores = best_scores[:batch_size, :, None] + transitions
        indices = starts[:batch_size] + step
        backpointers[indices], best_scores[:batch_size] = path_scores.argmax(
            axis=1
        ), path_scores.max(axis=1)
        best_scores[:batch_size, 1:] += scores[:, indices].T
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step, batch_size in reversed(list(enumerate(batch_sizes))):
        indices = starts[:batch_size] + step
        tags[indices] = current_tags[:batch_size]
        current_tags[:batch_size] = backpointers[indices, current_tags[:batch_size]]
    return tags


def tag_texts(network: BiLstmCrf, texts: Sequence[str]) -> list[list[Span]]:
    """Predict PII spans for each of one or more texts. A window never covers multiple texts."""
    lengths = np.array([len(text) for text in texts])
    padded_lengths = -(-(lengths + MARGIN) // STRIDE) * STRIDE
    offsets = arrays.sizes_to_offsets(padded_lengths)
    padding = " " * MARGIN
    symbols = encode_text(
        "".join([padding, *map(str.ljust, texts, padded_lengths.tolist()), padding])
    )
    windows = np.lib.stride_tricks.sliding_window_view(symbols, STRIDE + 2 * MARGIN)[
        ::STRIDE
    ]
    batches = np.array_split(windows, -(-len(windows) // _WINDOWS_PER_BATCH))
    scores = np.hstack([_window_scores(network, batch) for batch in batches])

    text_mask = np.repeat(
        [True, False] * len(texts),
        np.stack([lengths, padded_lengths - lengths], axis=1).ravel(),
    )
    tags = viterbi_decode(scores, network.transitions, text_mask)
    run_offsets = arrays.run_offsets(tags)
    spans: list[list[Span]] = [[] for _ in texts]
    for run in np.flatnonzero(tags[run_offsets[:-1]]):
        text_index = np.searchsorted(offsets, run_offsets[run], "right") - 1
        start, end = (run_offsets[run : run + 2] - offsets[text_index]).tolist()
        spans[text_index].append(
            Span(PII_KINDS[tags[run_offsets[run]] - 1], start, end)
        )
    return spans
