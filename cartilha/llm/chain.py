"""A linear-chain conditional random field (CRF) with boolean labels."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cartilha.llm.arrays import offsets_to_row_indices

_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF that scores `weights · features` per True label and `transitions[a, b]` per transition."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties resolve to True."""
        (stay_false, to_true), (to_false, stay_true) = self.transitions.tolist()
        # With two labels, it suffices to track the score margin of the best path ending in True over False.
        margins = (features @ self.weights).tolist()
        labels = [False] * len(margins)
        for start, end in pairwise(offsets.tolist()):
            for idx in range(start + 1, end):
                prev_margin = margins[idx - 1]
                margins[idx] += max(prev_margin + stay_true, to_true) - max(
                    prev_margin + to_false, stay_false
                )
            threshold = 0.0
            for idx in reversed(range(start, end)):
                labels[idx] = margins[idx] >= threshold
                threshold = (
                    to_true - stay_true if labels[idx] else stay_false - to_false
                )
        return np.array(labels, bool)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, prior: LinearChainCRF
) -> LinearChainCRF:
    """Fit a CRF to short labelled sequences by MAP estimation, with a unit Gaussian centred on `prior`."""
    if not len(labels):
        return prior
    sequence_ids = offsets_to_row_indices(offsets)
    step = np.arange(len(labels)) - offsets[sequence_ids]
    # Element indices for each time step after the first; an element's predecessor is at index - 1.
    indices_by_step = [np.flatnonzero(step == idx) for idx in range(1, step.max() + 1)]
    non_initial = np.flatnonzero(step > 0)
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    observed = np.concatenate([features[labels].sum(axis=0), transition_counts])
    prior_mean = np.concatenate([prior.weights, prior.transitions.ravel()])

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = parameters[-4:].reshape(2, 2)
        emissions = np.column_stack([np.zeros(len(labels)), features @ parameters[:-4]])
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in indices_by_step:
            forward[idx] += np.logaddexp.reduce(
                forward[idx - 1, :, None] + transitions, axis=1
            )
        for idx in reversed(indices_by_step):
            backward[idx - 1] = np.logaddexp.reduce(
                (emissions[idx] + backward[idx])[:, None] + transitions, axis=2
            )
        log_z = np.logaddexp.reduce(forward + backward, axis=1)
        true_marginals = np.exp(forward[:, 1] + backward[:, 1] - log_z)
        pair_scores = (
            forward[non_initial - 1, :, None]
            + transitions
            + (emissions + backward)[non_initial, None]
        )
        expected_transitions = np.exp(pair_scores - log_z[non_initial, None, None]).sum(
            axis=0
        )
        expected = np.concatenate(
            [true_marginals @ features, expected_transitions.ravel()]
        )
        deviation = parameters - prior_mean
        return (
            log_z[step == 0].sum() - observed @ parameters + deviation @ deviation / 2,
            expected - observed + deviation,
        )

    best_params = _minimise_bfgs(compute_loss_and_gradient, prior_mean)
    return LinearChainCRF(best_params[:-4], best_params[-4:].reshape(2, 2))


def _minimise_bfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Run BFGS with backtracking line search. `loss_fn` must be strictly convex and return (loss, gradient)."""
    loss, gradient = loss_fn(point)
    identity = np.eye(len(point))
    inv_hessian = identity / max(1.0, np.sqrt(np.linalg.norm(gradient)))
    for _ in range(_MAX_ITERATIONS):
        step = -inv_hessian @ gradient
        if -gradient @ step < 1e-6:
            break
        while (trial := loss_fn(point + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 4
        gradient_delta = trial[1] - gradient
        point, (loss, gradient) = point + step, trial
        if (curvature := gradient_delta @ step) <= 0:
            break
        projection = identity - np.outer(step, gradient_delta) / curvature
        inv_hessian = (
            projection @ inv_hessian @ projection.T + np.outer(step, step) / curvature
        )
    return point
