"""Logistic regression on a bounded set of sparse examples."""

from __future__ import annotations

from collections import deque

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    rows: np.ndarray,
    features: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    max_iter: int = 200,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the L2-regularised log loss, using L-BFGS.

    Example `rows[i]` has feature `features[i]`, whose value is that feature's entry in `scales`.
    The bias gets only a tiny penalty, which keeps it finite when a class has no examples.
    """
    penalties = np.append(np.full(len(scales), penalty), 1e-3)
    squared_norms = np.append(
        np.bincount(features, minlength=len(scales)) * scales**2, len(labels)
    )
    preconditioner = 1 / (penalties + squared_norms / 100)

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            np.bincount(rows, (params[:-1] * scales)[features], len(labels))
            + params[-1]
        )
        errors = sigmoid(logits) - labels
        grad = np.append(
            np.bincount(features, errors[rows], len(scales)) * scales, errors.sum()
        )
        loss = (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + penalties @ params**2 / 2
        return loss, grad + penalties * params

    params = np.zeros(len(penalties))
    loss, grad = compute_loss_and_grad(params)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(grad, history, preconditioner)
        while (trial := compute_loss_and_grad(params + step))[0] > loss + 1e-4 * (
            grad @ step
        ):
            step /= 2
        if loss - trial[0] <= 1e-6 * loss:
            break
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params[:-1], float(params[-1])


def _apply_inverse_hessian(
    grad: np.ndarray, history: deque, preconditioner: np.ndarray
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to `grad`, using recent steps and gradient differences."""
    result, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    result *= preconditioner
    if history:
        step, grad_diff = history[-1]
        result *= step @ grad_diff / (grad_diff @ (preconditioner * grad_diff))
    for step, grad_diff in history:
        result += step * (alphas.pop() - grad_diff @ result / (step @ grad_diff))
    return result
