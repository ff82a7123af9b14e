"""A generative label model of noisy labeling functions (LFs), conditioned on a document's latent class.

Each LF depends on the class and on at most one other LF. Dependencies follow the strongest class-conditional
correlations, so redundant LFs are not double-counted. Correlations and accuracies are estimated jointly by
expectation-maximisation from vote pattern counts. Gold labels are optional; when a document has one, it replaces the
posterior.
"""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 200
TOLERANCE = 1e-6

# Without gold labels, LFs correlated below this threshold are treated as independent. If all LFs were linked, the
# dependencies would leave no signal for the class to explain.
MIN_CORRELATION = 0.3

# Pseudo-count: each probability is estimated as if this many extra documents voted at the rate pooled across classes.
SMOOTHING = 1.0


@dataclass(frozen=True)
class LabelModel:
    """A label model parameterised by ``fire_rates[lf, class, parent_vote]``. Independent LFs have parent -1.

    ``precisions`` holds the probability of class 1 when each LF fires; ``correlations`` are class-conditional.
    """

    prevalence: float
    parents: np.ndarray
    fire_rates: np.ndarray
    precisions: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        initial_posterior: np.ndarray,
        labels: np.ndarray,
    ) -> "LabelModel":
        """Fit the model on rows of 0/1 votes, each with a count, an initial posterior and a label (NaN if unknown)."""
        posterior = np.where(np.isnan(labels), initial_posterior, labels)
        min_correlation = MIN_CORRELATION if np.isnan(labels).all() else 0
        for _ in range(MAX_ITERATIONS):
            model = cls._estimate(votes, counts, posterior, min_correlation)
            prev_posterior = posterior
            posterior = np.where(np.isnan(labels), model.posterior(votes), labels)
            if np.abs(posterior - prev_posterior).max(initial=0) < TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of votes."""
        parent_votes = np.where(self.parents >= 0, votes[:, self.parents], 0)
        rates = self.fire_rates[np.arange(len(self.parents)), :, parent_votes]
        log_likelihood = np.log(np.where(votes[..., None], rates, 1 - rates)).sum(
            axis=1
        )
        return sigmoid(
            log_likelihood[:, 1]
            - log_likelihood[:, 0]
            + np.log(self.prevalence / (1 - self.prevalence))
        )

    @classmethod
    def _estimate(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        posterior: np.ndarray,
        min_correlation: float,
    ) -> "LabelModel":
        lf_ids = np.arange(votes.shape[1])
        class_counts = np.stack([1 - posterior, posterior]) * counts
        one_hot = np.eye(2)[votes].reshape(len(votes), 2 * len(lf_ids))
        pair_counts = ((class_counts[:, None] * one_hot.T) @ one_hot).reshape(
            2, len(lf_ids), 2, len(lf_ids), 2
        )
        pair_counts = pair_counts.transpose(
            1, 3, 0, 4, 2
        )  # Axes: LF, other LF, class, other LF's vote, own vote

        joint = pair_counts + 1e-9
        independent = (
            joint.sum(3, keepdims=True)
            * joint.sum(4, keepdims=True)
            / joint.sum((3, 4), keepdims=True)
        )
        covariances = (joint - independent)[..., 1, 1].sum(2)
        std_devs = np.sqrt(np.diag(covariances) + SMOOTHING)
        correlations = covariances / np.outer(std_devs, std_devs)
        parents = _maximum_spanning_forest(np.abs(correlations), min_correlation)

        observed = pair_counts[lf_ids, parents]
        observed[parents < 0] = observed[parents < 0].sum(axis=2, keepdims=True)
        pooled_rates = (observed[..., 1].sum(1, keepdims=True) + 0.5) / (
            observed.sum(3).sum(1, keepdims=True) + 1
        )
        fire_counts = class_counts @ votes
        return cls(
            prevalence=(class_counts[1].sum() + 0.1) / (counts.sum() + 1),
            parents=parents,
            fire_rates=(observed[..., 1] + SMOOTHING * pooled_rates)
            / (observed.sum(3) + SMOOTHING),
            precisions=(fire_counts[1] + 0.5) / (fire_counts.sum(0) + 1),
            correlations=correlations,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _maximum_spanning_forest(weights: np.ndarray, min_weight: float) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree, or -1 for the root and for edges below ``min_weight``."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = (
            parent if cut_weights.max() >= min_weight else -1
        ), True
    return parents
