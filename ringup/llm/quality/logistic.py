"""Ridge logistic regression on a sample that fits in memory."""

from typing import NamedTuple, Self

import numpy as np

NEWTON_STEPS, TOLERANCE = 25, 1e-3


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class LogisticModel(NamedTuple):
    """A linear model of log-odds."""

    weights: np.ndarray
    bias: float = 0.0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return features @ self.weights + self.bias

    def refit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray | float,
        ridge: float,
    ) -> Self:
        """Minimise the weighted log loss by Newton's method with step halving, warm-starting from this model."""
        design_matrix = np.column_stack([features, np.ones(len(features))])

        def compute_loss(params: np.ndarray) -> float:
            log_odds = design_matrix @ params
            return (
                np.sum(sample_weight * (np.logaddexp(0, log_odds) - labels * log_odds))
                + ridge * params @ params / 2
            )

        params = np.append(self.weights, self.bias)
        for _ in range(NEWTON_STEPS):
            probs = probability(design_matrix @ params)
            gradient = (
                design_matrix.T @ (sample_weight * (probs - labels)) + ridge * params
            )
            weighted_design = (
                design_matrix * np.sqrt(sample_weight * probs * (1 - probs))[:, None]
            )
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + ridge * np.eye(len(params)),
                gradient,
            )
            if gradient @ step < TOLERANCE:
                break
            current_loss = compute_loss(params)
            while compute_loss(params - step) > current_loss:
                step /= 2
            params = params - step
        return type(self)(params[:-1], params[-1])
