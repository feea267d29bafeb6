"""Forward-backward inference on one long chain of states, at a cost per position that is quadratic in the states.

The chain is cut into pieces whose message vectors advance side by side, each from a guess. A piece is then run again
from the message that its predecessor really ends with, until the new messages meet the old ones, and so on until all
cuts agree. A chain soon forgets where it began, so that takes a few positions per piece; where it does not, the
corrections simply travel further.
"""

from math import isqrt

import numpy as np

TOLERANCE = 1e-12
STEPS_PER_COMPARISON = 4


def sweep(
    emissions: np.ndarray, transitions: np.ndarray, entering: np.ndarray
) -> np.ndarray:
    """The message that reaches each position from those before it, starting with ``entering``, and the one that leaves.

    ``emissions`` is ``(states, positions)``. Both it and ``transitions[i, j]``, from state i to state j, are potentials
    and not logarithms. Messages are known up to a factor.
    """
    n_states, length = emissions.shape
    # With many states a step is costly even for a few pieces, and longer pieces need fewer corrections.
    steps = isqrt(length * n_states) // 5 + 1
    pieces = length // steps + 1
    padded = np.pad(
        emissions, ((0, 0), (0, pieces * steps - length)), constant_values=1
    )
    by_step = np.ascontiguousarray(
        padded.reshape(n_states, pieces, steps).transpose(2, 0, 1)
    )
    messages = np.empty((steps + 1, n_states, pieces))
    messages[0], messages[0, :, 0] = 1, entering

    def advanced(step: int, chosen: np.ndarray | slice) -> np.ndarray:
        weighed = messages[step][:, chosen] * by_step[step][:, chosen]
        return transitions.T @ (weighed / weighed.sum(axis=0))

    for step in range(steps):
        messages[step + 1] = advanced(step, slice(None))
    while len(
        stale := np.flatnonzero(_differ(messages[-1, :, :-1], messages[0, :, 1:])) + 1
    ):
        messages[0][:, stale] = messages[-1][:, stale - 1]
        for step in range(steps):
            corrected = advanced(step, stale)
            if step % STEPS_PER_COMPARISON == 0:
                moved = _differ(corrected, messages[step + 1][:, stale])
                stale = stale[moved]
                corrected = corrected[:, moved]
            if not len(stale):
                break
            messages[step + 1][:, stale] = corrected
    return messages[:-1].transpose(1, 2, 0).reshape(n_states, -1)[:, : length + 1]


def sweep_back(
    emissions: np.ndarray, transitions: np.ndarray, entering: np.ndarray
) -> np.ndarray:
    """The message that leaves at the front, and the one that reaches each position from those after it."""
    return sweep(emissions[:, ::-1], transitions.T, entering)[:, ::-1]


def normalised(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The normalised forward messages and the marginals of a whole chain, both shaped like ``emissions``."""
    free = np.ones(len(transitions))
    forward = normalised(sweep(emissions, transitions, free)[:, :-1] * emissions)
    return forward, normalised(
        forward * sweep_back(emissions, transitions, free)[:, 1:]
    )


def expected_transitions(
    forward: np.ndarray, marginals: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """How often each transition is expected to be taken along the chain."""
    before = forward[:, :-1]
    return transitions * (before @ (marginals[:, 1:] / (transitions.T @ before)).T)


def _differ(new: np.ndarray, old: np.ndarray) -> np.ndarray:
    return (np.abs(new - old) > TOLERANCE * new).any(axis=0)
