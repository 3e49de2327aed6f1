"""Multiple-instance logistic regression, trained on bag-level labels only.

A bag is negative only if all its instances are. An instance's *hazard* is defined as
-log P(negative), which reduces the noisy-OR to a sum of hazards.
"""

from typing import NamedTuple

import numpy as np

L1_PENALTY = 0.2
L2_PENALTY = 0.3

# Larger bags contain more features by chance, so their instances get lower prior odds.
_SIZE_EXPONENT = 0.5

_NUM_STEPS = 400
_INITIAL_LEARNING_RATE = 0.3
_INITIAL_LOG_ODDS = -4.0
_MIN_LOG_ODDS = -20.0
_EPSILON = 1e-12


class Bags(NamedTuple):
    """Labelled bags of instances with binary features.

    ``labels``, ``importance`` and ``sizes`` have one entry per bag. ``bag_of`` has one entry per
    instance with at least one feature. Instance ``instance_of[i]`` has feature ``features[i]``.
    """

    labels: np.ndarray
    importance: np.ndarray
    sizes: np.ndarray
    bag_of: np.ndarray
    instance_of: np.ndarray
    features: np.ndarray


class NoisyOr(NamedTuple):
    """Feature weights, a bias, and the log of the *leak* (the hazard unexplained by any feature).

    The leak is constant across bags, so size alone does not make a bag positive. To keep large bags
    from diluting evidence, the size adjustment for a standalone instance is capped at
    ``usual_size``, the median bag size in the training data.
    """

    weights: np.ndarray
    bias: float
    log_leak: float
    usual_size: float = np.inf

    def hazards(
        self, bag_size: int, instance_ids: np.ndarray, features: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the bag hazard and the standalone instance hazards, which share the leak evenly.

        The bag hazard sums over all instances and is at least the largest standalone hazard.
        """
        if not bag_size:
            return 0.0, np.zeros(0)
        evidence = np.bincount(instance_ids, self.weights[features], bag_size)
        has_features = np.bincount(instance_ids, minlength=bag_size) > 0
        total_hazard = (has_features * self.explained(evidence, bag_size)).sum()
        instance_hazards = has_features * self.explained(
            evidence, min(bag_size, self.usual_size)
        )
        leak = np.exp(self.log_leak)
        return (
            max(total_hazard, instance_hazards.max()) + leak,
            instance_hazards + leak / bag_size,
        )

    def explained(
        self, evidence: np.ndarray, bag_sizes: np.ndarray | float
    ) -> np.ndarray:
        """Compute instance hazards from summed feature weights and bag sizes, without the leak."""
        return np.logaddexp(
            0, self.bias + evidence - _SIZE_EXPONENT * np.log(bag_sizes)
        )


def fit_noisy_or(bags: Bags, n_features: int) -> NoisyOr:
    """Maximize the elastic-net penalized likelihood using projected adaptive gradient descent.

    Weights are constrained to be non-negative, so one feature cannot cancel another's evidence.
    """
    lower_bounds = np.append(np.zeros(n_features), [_MIN_LOG_ODDS] * 2)
    if not bags.labels.any():
        return _unpack_params(lower_bounds)
    params = np.maximum(lower_bounds, _INITIAL_LOG_ODDS)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _NUM_STEPS + 1):
        gradient = _compute_gradient(bags, _unpack_params(params))
        first_moment += (gradient - first_moment) / min(step, 10)
        second_moment += (gradient**2 - second_moment) / min(step, 20)
        learning_rate = _INITIAL_LEARNING_RATE * (1 - step / _NUM_STEPS)
        params = np.maximum(
            params - learning_rate * first_moment / np.sqrt(second_moment + _EPSILON),
            lower_bounds,
        )
    return _unpack_params(params)._replace(usual_size=float(np.median(bags.sizes)))


def _unpack_params(params: np.ndarray) -> NoisyOr:
    return NoisyOr(params[:-2], float(params[-2]), float(params[-1]))


def _compute_gradient(bags: Bags, model: NoisyOr) -> np.ndarray:
    """Compute the penalized negative log-likelihood gradient for the weights, bias and log leak."""
    evidence = np.bincount(
        bags.instance_of, model.weights[bags.features], len(bags.bag_of)
    )
    instance_hazards = model.explained(evidence, bags.sizes[bags.bag_of])
    leak = np.exp(model.log_leak)
    bag_hazards = np.bincount(bags.bag_of, instance_hazards, len(bags.labels)) + leak
    hazard_grad = bags.importance * (
        1 - bags.labels / np.maximum(-np.expm1(-bag_hazards), _EPSILON)
    )
    logit_grad = hazard_grad[bags.bag_of] * -np.expm1(-instance_hazards)
    weight_grad = np.bincount(
        bags.features, logit_grad[bags.instance_of], len(model.weights)
    )
    penalty_grad = L1_PENALTY + L2_PENALTY * model.weights
    return np.append(
        weight_grad + penalty_grad, [logit_grad.sum(), hazard_grad.sum() * leak]
    )
