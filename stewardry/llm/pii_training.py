"""Train the character-level BiLSTM-CRF on labelled spans with backpropagation through time and Adam."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from stewardry.llm.pii_network import (
    ALPHABET,
    BiLstmCrf,
    LstmStep,
    run_lstms,
    encode_text,
)
from stewardry.llm.pii_patterns import PII_KINDS, Span

Example = tuple[str, Sequence[Span]]

_WINDOW, _BATCH = 64, 32


def init_network(
    units: int, embedding_size: int, rng: np.random.Generator
) -> BiLstmCrf:
    """Initialize the network with random weights.

    All lowercase letters start with the same embedding, and the forget gates with a high bias.
    """
    embedding = rng.normal(0, 1, (len(ALPHABET), embedding_size))
    embedding[ALPHABET.index("a") :] = embedding[-1]
    gates = rng.normal(0, 0.08, (2, 4 * units, units + embedding_size + 1))
    gates[:, :, -1] = np.repeat([0.5, 0.8, 0.5, 0], units)
    output = rng.normal(0, 0.2, (2, len(PII_KINDS), units))
    weights = (
        embedding,
        gates,
        output,
        -np.ones(len(PII_KINDS)),
        2 * np.eye(len(PII_KINDS) + 1),
    )
    return BiLstmCrf(*(param.astype(np.float32) for param in weights))


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of `tags` and its gradients for scores and transitions.

    `scores` has shape (step, tag, window), and `tags` has shape (step, window).
    """
    exp_scores = np.exp(scores.astype(np.float64))
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    normalizers = np.empty_like(exp_scores[:, :1])
    for step in range(len(exp_scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        normalizers[step] = forward[step].sum(axis=0)
        forward[step] /= normalizers[step]
    exp_scores /= normalizers
    for step in range(len(exp_scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot_tags = np.eye(len(transitions))[tags].swapaxes(1, 2)
    observed_counts = np.tensordot(
        one_hot_tags[:-1], one_hot_tags[1:], ((0, 2), (0, 2))
    )
    expected_counts = exp_transitions * np.tensordot(
        forward[:-1], (exp_scores * backward)[1:], ((0, 2), (0, 2))
    )
    loss = (
        np.log(normalizers).sum()
        - (one_hot_tags * scores).sum()
        - (observed_counts * transitions).sum()
    )
    return loss, forward * backward - one_hot_tags, expected_counts - observed_counts


def _backprop_through_time(
    network: BiLstmCrf, steps: LstmStep, grad_outputs: np.ndarray
) -> np.ndarray:
    """Compute the gate pre-activation gradients at each step from the hidden state gradients."""
    units = network.output.shape[2]
    input_gate, forget_gate, output_gate, candidate = np.split(steps.gates, 4, axis=2)
    dhidden_dcell = output_gate * (np.abs(steps.squashed_cell) < 1)
    grad_gates = np.concatenate(
        [candidate, steps.cell_before, steps.squashed_cell, input_gate], axis=2
    )
    grad_gates *= (np.abs(steps.gates) < 1) & (steps.gates != 0)
    recurrent_weights = np.ascontiguousarray(network.gates[:, :, :units].swapaxes(1, 2))
    grad_hidden = grad_cell = np.zeros_like(grad_outputs[0])
    for step in reversed(range(len(grad_outputs))):
        grad_hidden = grad_hidden + grad_outputs[step]
        grad_cell = grad_cell + grad_hidden * dhidden_dcell[step]
        grad_gates[step] *= np.concatenate(
            [grad_cell, grad_cell, grad_hidden, grad_cell], axis=1
        )
        grad_hidden = recurrent_weights @ grad_gates[step]
        grad_cell = grad_cell * forget_gate[step]
    return grad_gates


def compute_loss_and_gradients(
    network: BiLstmCrf, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, BiLstmCrf]:
    """Return the loss and all weight gradients for a batch with shape (step, window)."""
    bidirectional_symbols = np.stack([symbols, symbols[::-1]], axis=1)
    steps = LstmStep(*map(np.stack, zip(*run_lstms(network, bidirectional_symbols))))
    scores = network.output @ steps.hidden
    scores = scores[:, 0] + scores[::-1, 1] + network.bias[:, None]
    scores_with_outside = np.pad(scores, ((0, 0), (1, 0), (0, 0)))
    loss, grad_scores, grad_transitions = _crf_loss(
        scores_with_outside, network.transitions, tags
    )

    grad_scores = grad_scores[:, 1:].astype(scores.dtype)
    grad_directional_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1)
    grad_gates = _backprop_through_time(
        network, steps, network.output.swapaxes(1, 2) @ grad_directional_scores
    )
    grad_embedded_inputs = (
        network.gates[:, :, network.output.shape[2] : -1].swapaxes(1, 2) @ grad_gates
    )
    grad_embedding = [
        np.bincount(bidirectional_symbols.ravel(), grad.ravel(), len(ALPHABET))
        for grad in np.moveaxis(grad_embedded_inputs, 2, 0)
    ]
    return loss, BiLstmCrf(
        np.stack(grad_embedding, axis=1),
        (grad_gates @ steps.inputs.swapaxes(2, 3)).sum(axis=0),
        (grad_directional_scores @ steps.hidden.swapaxes(2, 3)).sum(axis=0),
        grad_scores.sum(axis=(0, 2)),
        grad_transitions,
    )


def _concatenate_examples(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate examples into symbol and tag arrays, appending a space to each example."""
    symbols = encode_text("".join(f"{text} " for text, _ in examples).ljust(_WINDOW))
    tags, offset = np.zeros(len(symbols), np.int64), 0
    for text, spans in examples:
        for span in spans:
            tags[offset : offset + len(text)][span.start : span.end] = (
                PII_KINDS.index(span.kind) + 1
            )
        offset += len(text) + 1
    return symbols, tags


def fit_network(
    examples: Sequence[Example],
    units: int = 8,
    embedding_size: int = 7,
    steps: int = 400,
    seed: int = 0,
) -> BiLstmCrf:
    """Train on labelled texts for `steps` batches of windows. Deterministic for a given seed.

    Half of the windows are sampled around tagged characters so that rare spans are also learned.
    """
    rng = np.random.default_rng(seed)
    symbols, tags = _concatenate_examples(examples)
    tagged_positions = np.flatnonzero(tags) if tags.any() else np.arange(len(tags))
    network = init_network(units, embedding_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        centres = np.append(
            rng.choice(tagged_positions, _BATCH // 2),
            rng.choice(len(tags), _BATCH // 2),
        )
        window_indices = (
            np.clip(centres - _WINDOW // 2, 0, len(tags) - _WINDOW)
            + np.arange(_WINDOW)[:, None]
        )
        _, grads = compute_loss_and_gradients(
            network, symbols[window_indices], tags[window_indices]
        )
        clip_divisor = max(np.sqrt(sum(np.square(g).sum() for g in grads)), _BATCH)
        learning_rate = (
            0.02
            * min(1, 2 * (1 - step / (steps + 1)))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * (np.square(grad / clip_divisor) - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-4)
    return network
