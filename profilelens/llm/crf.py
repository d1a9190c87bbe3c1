"""Batched forward-backward inference for linear-chain CRFs.

`potentials` has one row per position and one column per label, `bounds` splits the rows into
chains, and ``transitions[a, b]`` is the potential of label b following label a.
"""

from typing import NamedTuple

import numpy as np

from profilelens.llm import arrays


class Chains(NamedTuple):
    """Chains with their forward (`before`) and backward (`after`) messages at each position."""

    potentials: np.ndarray
    bounds: np.ndarray
    transitions: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def probabilities(self) -> np.ndarray:
        """Return the marginal probability of each label at each position, given the full chain."""
        marginals = self.before * self.potentials
        marginals *= self.after
        marginals /= np.einsum("pl->p", marginals)[:, None]
        return marginals

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all chains."""
        non_initial = np.flatnonzero(arrays.positions(self.bounds))
        forward = (self.before * self.potentials)[non_initial - 1]
        backward = (self.potentials * self.after)[non_initial]
        normalizers = np.einsum("pl,pl->p", forward @ self.transitions, backward)
        return (forward / normalizers[:, None]).T @ backward * self.transitions


def forward_backward(
    potentials: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> Chains:
    """Compute the forward and backward messages for all chains."""
    forward = _pass_messages(potentials, bounds, arrays.positions(bounds), transitions)
    backward = _pass_messages(
        potentials, bounds, arrays.remaining_in_row(bounds) - 1, transitions.T
    )
    return Chains(potentials, bounds, transitions, forward, backward)


def _pass_messages(
    potentials: np.ndarray,
    bounds: np.ndarray,
    steps: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return the scaled incoming message at each position, visiting positions in `steps` order.

    Rows are packed in time-major order with the longest chain first. The chains still active at a
    step then form a contiguous slice and advance with a single matrix multiplication.
    """
    ranks = np.argsort(np.argsort(-np.diff(bounds)))
    step_bounds = arrays.lengths_to_bounds(np.bincount(steps))
    packed_indices = step_bounds[steps] + arrays.repeat_per_value(ranks, bounds)
    packed = np.empty_like(potentials)
    packed[packed_indices] = potentials

    # The extra column yields each message's sum, which is used to normalize it.
    augmented = np.column_stack([transitions, transitions.sum(axis=1)]).astype(
        potentials.dtype
    )
    messages = np.ones_like(potentials)
    step_bounds = step_bounds.tolist()
    for prev_start, start, end in zip(step_bounds, step_bounds[1:], step_bounds[2:]):
        active = slice(prev_start, prev_start + end - start)
        unscaled = (messages[active] * packed[active]).dot(augmented)
        np.divide(unscaled[:, :-1], unscaled[:, -1:], out=messages[start:end])
    return messages.take(packed_indices, axis=0)
