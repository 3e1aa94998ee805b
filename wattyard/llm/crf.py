"""A linear-chain conditional random field (CRF) with binary labels.

Any number of sequences are concatenated in one array, with ``is_first`` marking their starts.
Transition scores are masked at those positions, which keeps the sequences independent.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: emission ``weights`` for label 1, and ``transitions[a, b]`` from a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its sequence."""
        pair_probs, _ = forward_backward(self.potentials(features, is_first))
        return pair_probs[:, :, 1].sum(axis=1)

    def potentials(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return the potential of every (previous, current) label pair at each position."""
        logits = features @ self.weights
        emissions = -np.logaddexp(0, np.column_stack([logits, -logits]))
        return np.exp(
            emissions[:, None, :] + self.transitions * ~is_first[:, None, None]
        )


def forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the (previous, current) label marginals by position and the log partition function."""
    uniform = np.full((1, 2), 0.5)
    forward = np.concatenate([uniform, _prefix_products(potentials).sum(axis=1)])[:-1]
    backward = _prefix_products(potentials[::-1].transpose(0, 2, 1)).sum(axis=1)
    backward = np.concatenate([backward[::-1], uniform])[1:]
    joint = forward[:, :, None] * potentials
    return (
        _normalize_matrices(joint * backward[:, None, :]),
        np.log(joint.sum(axis=(1, 2))).sum(),
    )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    is_first: np.ndarray,
    l2: float,
    max_iter: int,
) -> ChainModel:
    """Fit a CRF by maximum likelihood, penalised by ``l2`` times half the squared parameters."""
    positions = np.arange(len(labels))
    prev_labels = np.roll(labels, 1)
    observed = np.bincount((2 * prev_labels + labels)[~is_first], minlength=4)

    def build_model(params: np.ndarray) -> ChainModel:
        return ChainModel(params[:-4], params[-4:].reshape(2, 2))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = build_model(params).potentials(features, is_first)
        pair_probs, log_partition = forward_backward(potentials)
        gold_score = np.log(
            potentials[positions, prev_labels, labels].clip(1e-300)
        ).sum()
        errors = pair_probs[:, :, 1].sum(axis=1) - labels
        gradient = np.append(
            errors @ features, pair_probs[~is_first].sum(axis=0).ravel() - observed
        )
        return (
            log_partition - gold_score + l2 * params @ params / 2,
            gradient + l2 * params,
        )

    return build_model(
        _minimise_lbfgs(loss_and_gradient, np.zeros(features.shape[1] + 4), max_iter)
    )


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute all prefix products, each normalised to sum to 1, by a recursive pairwise scan."""
    products = _normalize_matrices(matrices)
    if len(products) > 1:
        products[1::2] = _prefix_products(products[:-1:2] @ products[1::2])
        products[2::2] = _normalize_matrices(products[1:-1:2] @ products[2::2])
    return products


def _normalize_matrices(matrices: np.ndarray) -> np.ndarray:
    return matrices / np.einsum("nab->n", matrices)[:, None, None]


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking. ``loss_fn`` returns a strictly convex loss and its gradient."""
    (loss, gradient), history = loss_fn(params), deque(maxlen=20)
    for _ in range(max_iter):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )
        if -(gradient @ step) <= 1e-6 * (1 + loss):
            break
        step = step / max(1, np.linalg.norm(step))
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
