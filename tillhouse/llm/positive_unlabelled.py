"""Positive-unlabelled (PU) learning of a linear classifier with the non-negative risk estimator (Kiryo et al., 2017).

The unlabelled set is a mixture with positive class prior ``prior``. The negative-class risk is therefore estimated as
the loss of classifying all unlabelled examples as negative, minus ``prior`` times the loss of classifying the positives
as negative. Overfitting the positives drives this estimate below zero, which is impossible for a true loss, so training
then takes a gradient ascent step on that term.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.vectors import sigmoid


@dataclass(frozen=True)
class TrainingExamples:
    """A sparse feature matrix in COO format (``rows``, ``columns``, ``values``) with positive and unlabelled masks."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int
    is_positive: np.ndarray
    is_unlabelled: np.ndarray

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + np.bincount(
            self.rows, self.values * weights[self.columns], len(self.is_positive)
        )


def compute_risk_gradients(
    margins: np.ndarray, examples: TrainingExamples, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU objective with respect to each margin, using logistic loss."""
    positive_weights = prior * examples.is_positive / examples.is_positive.sum()
    negative_weights = (
        examples.is_unlabelled / examples.is_unlabelled.sum() - positive_weights
    )
    if negative_weights @ np.logaddexp(0, margins) < 0:
        return -negative_weights * sigmoid(margins)
    return negative_weights * sigmoid(margins) - positive_weights * sigmoid(-margins)


def fit_weights(
    examples: TrainingExamples,
    prior: float,
    steps: int = 400,
    learning_rate: float = 0.1,
    l1_strength: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with full-batch Adam.

    Features are evidence for the positive class, so weights are constrained to be non-negative. The L1 penalty is
    ``l1_strength`` times the sample weight of one positive example in the risk.
    """
    params = np.append(np.zeros(examples.width), np.log(prior / (1 - prior)))
    if not (examples.is_positive.any() and examples.is_unlabelled.any()):
        return params[:-1], params[-1]
    l1_penalty = l1_strength * prior / examples.is_positive.sum()
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        margin_grads = compute_risk_gradients(
            examples.margins(params[:-1], params[-1]), examples, prior
        )
        weight_grads = np.bincount(
            examples.columns,
            examples.values * margin_grads[examples.rows],
            examples.width,
        )
        gradient = np.append(weight_grads + l1_penalty, margin_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params -= learning_rate * min(1, 2 * (1 - step / steps)) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], params[-1]
