"""A two-state linear-chain conditional random field (CRF), vectorized across sequences."""

from dataclasses import dataclass

import numpy as np

from pricelake.llm.arrays import concat_ranges
from pricelake.llm.learning import minimise

# Keep emission odds above zero, since zero would rule out a state regardless of its neighbours.
_MIN_ODDS = 1e-100
# Regularize transitions more strongly, so an item's own features can override its neighbours even
# if no training sequence contains a state change.
_WEIGHT_PENALTY, _TRANSITION_PENALTY = 0.1, 20.0


@dataclass(frozen=True)
class ChainCrf:
    """Binary CRF: `weights` give the log odds of state 1; `transitions[a, b]` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> "ChainCrf":
        """Fit the model to labelled sequences by maximum likelihood with L2 regularization."""
        labels = labels.astype(int)
        successors = np.flatnonzero(_chain_positions(offsets))
        transition_counts = np.bincount(
            2 * labels[successors - 1] + labels[successors], minlength=4
        )
        observed = np.concatenate([labels @ features, transition_counts])
        penalty = np.repeat(
            [_WEIGHT_PENALTY, _TRANSITION_PENALTY], [features.shape[1], 4]
        )

        def build_model(params: np.ndarray) -> ChainCrf:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            marginals, expected_transitions, log_partition = build_model(
                params
            ).posterior(features, offsets)
            expected = np.concatenate(
                [marginals @ features, expected_transitions.ravel()]
            )
            loss = log_partition - params @ observed + penalty @ params**2 / 2
            return loss, expected - observed + penalty * params

        return build_model(minimise(objective, len(observed), max_steps=60))

    def posterior(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run forward-backward; return state 1 marginals, expected transition counts and log Z."""
        log_odds = features @ self.weights
        positions = _chain_positions(offsets)
        shift = np.maximum(log_odds, 0)
        emissions = np.exp(np.stack([-shift, log_odds - shift], 1)) + _MIN_ODDS
        transition_matrix = np.exp(self.transitions)
        forward = _forward_pass(emissions, transition_matrix, positions)
        backward = _forward_pass(
            emissions[::-1], transition_matrix.T, _chain_positions(-offsets[::-1])
        )[::-1]

        successors = np.flatnonzero(positions)
        messages = np.ones_like(emissions)
        messages[successors] = forward[successors - 1] @ transition_matrix
        backward = backward / (messages * backward).sum(1, keepdims=True)
        expected_transitions = transition_matrix * (
            forward[successors - 1].T @ backward[successors]
        )
        log_partition = np.log((messages * emissions).sum(1)).sum() + shift.sum()
        return (messages * backward)[:, 1], expected_transitions, log_partition


def _chain_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each item's position within its sequence."""
    return concat_ranges(0, np.diff(offsets))


def _forward_pass(
    emissions: np.ndarray, transition_matrix: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute each item's state distribution given the sequence up to and including that item.

    Uses a parallel prefix scan over the 2 x 2 step matrices. The stride doubles on each pass, so a
    sequence of a million items takes only twenty passes.
    """
    products = np.ascontiguousarray(
        np.where(positions > 0, transition_matrix[:, :, None], 1) * emissions.T
    )
    stride, active_idx = 1, np.flatnonzero(positions)
    while len(active_idx):
        combined = np.einsum(
            "abi,bci->aci",
            products.take(active_idx - stride, 2),
            products.take(active_idx, 2),
        )
        products[:, :, active_idx] = combined / combined.sum((0, 1))
        stride *= 2
        active_idx = active_idx[positions[active_idx] >= stride]
    return (products[0] / products[0].sum(0)).T
