"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

import numpy as np

from keyferry.llm import arrays


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Return per-token label marginals and the expected transition counts summed over all sequences.

    ``emissions`` has a row of label scores per token and ``transitions`` a score per label pair, both in log
    space. Tokens are packed by position, longest sequence first, so each time step is vectorised across sequences.
    """
    lengths = np.diff(offsets)
    positions = arrays.concat_ranges(0, lengths)
    step_offsets = arrays.lengths_to_offsets(np.bincount(positions))
    packed_idx = step_offsets[positions] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    step_offsets = step_offsets.tolist()
    step_slices = [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(step_offsets, step_offsets[1:], step_offsets[2:])
    ]

    ones = np.ones((len(transitions), 1), emissions.dtype)
    transition_weights = np.exp(transitions - transitions.max()).astype(emissions.dtype)
    likelihood = np.empty_like(emissions, order="C")
    likelihood[packed_idx] = np.exp(emissions - emissions.max(axis=1, keepdims=True))

    forward = likelihood / (likelihood @ ones)
    for prev, curr in step_slices:
        unnormalised = forward[prev] @ transition_weights * likelihood[curr]
        forward[curr] = unnormalised / (unnormalised @ ones)

    backward = np.ones_like(forward)
    next_messages = np.zeros_like(forward)
    for prev, curr in reversed(step_slices):
        message = likelihood[curr] * backward[curr]
        next_messages[prev] = message = message / (message @ ones)
        backward[prev] = message @ transition_weights.T

    forward /= (forward * backward) @ ones
    return (forward * backward).take(packed_idx, axis=0), transition_weights * (
        forward.T @ next_messages
    )
