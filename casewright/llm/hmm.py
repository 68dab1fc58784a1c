"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

The recursions are vectorised across sequences, with one matrix product per time step, so a task
processes a whole batch of documents in NumPy. Sequences are never truncated or padded.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Number of forward probabilities kept in memory at a time. A single long sequence can exceed it.
_CELLS_PER_GROUP = 4_000_000


@dataclass(frozen=True)
class HiddenMarkovModel:
    """``transitions`` has one row per state, plus a final row for the initial state distribution.

    ``emissions`` has one row per symbol and one column per state.
    """

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, symbol_probs: np.ndarray, states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialise with strong self-transitions and randomly perturbed emissions per state."""
        noise = np.random.default_rng(seed).lognormal(size=(len(symbol_probs), states))
        emissions = symbol_probs[:, None] * noise
        transitions = np.ones((states + 1, states)) + 30 * states * np.eye(
            states + 1, states
        )
        return cls(_normalise(transitions, axis=1), _normalise(emissions, axis=0))

    @classmethod
    def from_counts(cls, counts: np.ndarray, prior: np.ndarray) -> "HiddenMarkovModel":
        """Re-estimate from summed ``expected_counts``, plus ``prior`` pseudocounts per symbol."""
        trans, emit = np.split(counts, [counts.shape[1] + 1])
        return cls(
            _normalise(trans + 1, axis=1), _normalise(emit + prior[:, None], axis=0)
        )

    @property
    def states(self) -> int:
        return self.transitions.shape[1]

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Score each sequence concatenated in ``symbols``. Sequences must be non-empty."""
        indices, bounds = _time_major_indices(_start_offsets(lengths), lengths)
        scales = np.empty(len(symbols))
        scales[indices] = np.concatenate(
            [s for _, s in self._forward(symbols[indices], bounds)]
        )
        return np.add.reduceat(np.log10(scales), _start_offsets(lengths))

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the expected transition counts stacked above the expected emission counts."""
        by_length = np.argsort(lengths)
        groups = (
            np.cumsum(lengths[by_length], dtype=np.int64)
            * self.states
            // _CELLS_PER_GROUP
        )
        counts = np.zeros((len(self.transitions) + len(self.emissions), self.states))
        for group in np.split(by_length, np.flatnonzero(np.diff(groups)) + 1):
            indices, bounds = _time_major_indices(
                _start_offsets(lengths)[group], lengths[group]
            )
            counts += self._forward_backward(symbols[indices].astype(np.intp), bounds)
        return counts

    def _forward(
        self, symbols: np.ndarray, bounds: list[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each sequence's state probabilities and symbol probability at every time step."""
        transitions = self.transitions[:-1]
        ones = np.ones(self.states)
        predicted = np.tile(self.transitions[-1], (bounds[1], 1))
        for start, end in zip(bounds, bounds[1:]):
            alpha = self.emissions.take(symbols[start:end], axis=0)
            alpha *= predicted[: end - start]
            scale = alpha.dot(ones)
            alpha /= scale[:, None]
            predicted = alpha.dot(transitions)
            yield alpha, scale

    def _forward_backward(self, symbols: np.ndarray, bounds: list[int]) -> np.ndarray:
        spans = list(zip(bounds, bounds[1:]))
        posterior = np.empty((len(symbols), self.states))
        scales = np.empty(len(symbols))
        for (start, end), (alpha, scale) in zip(spans, self._forward(symbols, bounds)):
            posterior[start:end], scales[start:end] = alpha, scale
        evidence = self.emissions.take(symbols, axis=0)
        evidence /= scales[:, None]
        trans = self.transitions[:-1]
        transposed = trans.T.copy()
        xi_sum = np.zeros_like(trans)
        for prev_start, (start, end) in zip(bounds[-3::-1], spans[:0:-1]):
            next_evidence = evidence[start:end]
            active = slice(prev_start, prev_start + end - start)
            alpha = posterior[active]
            prev_evidence = evidence[active]
            xi_sum += alpha.T.dot(next_evidence)
            beta = next_evidence.dot(transposed)
            alpha *= beta
            prev_evidence *= beta
        emit = [
            np.bincount(symbols, gamma, len(self.emissions)) for gamma in posterior.T
        ]
        return np.vstack(
            [xi_sum * trans, posterior[: bounds[1]].sum(axis=0), np.transpose(emit)]
        )


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _time_major_indices(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Return the symbol indices in time-major order, and the bounds of each time step.

    Sequences are sorted longest first, so those that continue always form a prefix of each step.
    """
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    bounds = np.concatenate([[0], np.cumsum(n_active)])
    ranks = np.arange(bounds[-1]) - np.repeat(bounds[:-1], n_active)
    indices = starts[np.argsort(-lengths, kind="stable")][ranks]
    indices += np.repeat(np.arange(len(n_active)), n_active)
    return indices, bounds.tolist()


def _normalise(values: np.ndarray, axis: int) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
