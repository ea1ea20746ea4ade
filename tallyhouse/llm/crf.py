"""A linear-chain conditional random field (CRF) over multiple sequences concatenated into one array.

``scores[i, a]`` is the emission score of label *a* at position *i*, ``transitions[a, b]`` is the score of *b*
following *a*, and ``is_start[i]`` marks whether position *i* starts a sequence.
"""

import numpy as np

_CHUNK_LENGTH = 128


def marginals(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the marginal probability of each label at each position using the forward-backward algorithm."""
    forward, emissions, backward = _forward_backward(scores, transitions, is_start)
    return _normalise_rows(forward * emissions * backward)


def gradients(
    scores: np.ndarray,
    transitions: np.ndarray,
    is_start: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute log-likelihood gradients with respect to scores and transitions (observed minus expected counts)."""
    forward, emissions, backward = _forward_backward(scores, transitions, is_start)
    one_hot = np.eye(len(transitions))[labels]
    next_idx = np.flatnonzero(~is_start)
    factors = np.exp(transitions)
    left = (forward * emissions)[next_idx - 1]
    right = (emissions * backward)[next_idx]
    expected = (
        (left / (left @ factors * right).sum(axis=1, keepdims=True)).T @ right * factors
    )
    return (
        one_hot - _normalise_rows(forward * emissions * backward),
        one_hot[next_idx - 1].T @ one_hot[next_idx] - expected,
    )


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, ...]:
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    factors = np.exp(transitions)
    backward = _forward_messages(
        emissions[::-1], factors.T, np.roll(is_start, -1)[::-1]
    )[::-1]
    return _forward_messages(emissions, factors, is_start), emissions, backward


def _forward_messages(
    emissions: np.ndarray, factors: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from the preceding positions in its sequence.

    The input is split into fixed-length chunks and vectorised across them, so the steps per pass don't depend on
    sequence length. A chunk is recomputed whenever the message from the previous chunk changes. The influence of
    earlier positions decays quickly, so this rarely happens more than twice.
    """
    (n_items, n_labels), n_chunks = emissions.shape, -(-len(emissions) // _CHUNK_LENGTH)
    padding = n_chunks * _CHUNK_LENGTH - n_items
    emissions = np.pad(emissions, ((0, padding), (0, 0)), constant_values=1).reshape(
        n_chunks, _CHUNK_LENGTH, n_labels
    )
    is_start = np.pad(is_start, (0, padding), constant_values=True).reshape(
        n_chunks, _CHUNK_LENGTH
    )
    messages = np.empty_like(emissions)
    chunk_inputs = np.ones((n_chunks + 1, n_labels))
    pending = np.arange(n_chunks)
    while len(pending):
        steps = emissions[pending].transpose(1, 2, 0).copy()
        message = chunk_inputs[pending].T
        for step, reset_mask in zip(steps, is_start[pending].T):
            message = np.where(reset_mask, 1.0, message)
            belief = message * step
            step[:] = message
            message = factors.T @ (belief / belief.sum(axis=0))
        messages[pending] = steps.transpose(2, 0, 1)
        changed = ~np.isclose(
            message.T, chunk_inputs[pending + 1], rtol=1e-10, atol=0
        ).all(axis=1)
        chunk_inputs[pending + 1] = message.T
        pending = pending[changed & (pending + 1 < n_chunks)] + 1
    return messages.reshape(-1, n_labels)[:n_items]


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
