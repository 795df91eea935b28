"""Label model that estimates the accuracy of each quality rule without ground truth (Dawid and Skene, 1979).

Each rule votes ``GOOD`` or ``BAD``, or abstains, and has separate accuracies on good and bad documents.
Expectation-maximisation (EM) finds the accuracies that best explain the agreement between rules. The model
cannot distinguish documents with identical votes, so it is fitted on counts per vote pattern. There are
at most ``3 ** rule_count`` patterns, regardless of corpus size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# The priors assume that a rule passes nearly all good texts and catches only the defects it targets.
# They make the two classes identifiable and prevent a clean corpus from being split between them.
_PRIOR_GOOD_FRACTION = 0.7
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_PSEUDO_COUNT = 20
_PRIOR_CORPUS_FRACTION = 0.02

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6

Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def _weights(self) -> list[dict[int, float]]:
        """Return, for each rule, each vote's contribution to the log-odds that a document is good."""
        return [
            {
                GOOD: math.log(on_good / (1 - on_bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - on_good) / on_bad),
            }
            for on_good, on_bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posteriors(self, patterns: list[Votes]) -> list[float]:
        """Return the posterior probability that a document is good for each vote pattern."""
        weights = self._weights()
        prior = self._prior_log_odds()
        return [
            1 / (1 + math.exp(-sum(map(dict.get, weights, votes), prior)))
            for votes in patterns
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good for a column of vote arrays."""
        log_odds = F.lit(self._prior_log_odds())
        for rule_index, weight in enumerate(self._weights()):
            log_odds += (
                F.when(votes[rule_index] == GOOD, weight[GOOD])
                .when(votes[rule_index] == BAD, weight[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))

    def _parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad


def fit_label_model(counts: dict[Votes, int], rule_count: int) -> LabelModel:
    """Fit the maximum a posteriori model with EM, given the document count for each vote pattern."""
    patterns = sorted(counts)
    total = sum(counts.values())
    pseudo_count = _PRIOR_PSEUDO_COUNT + _PRIOR_CORPUS_FRACTION * total

    def estimate_accuracies(
        class_counts: list[float], correct_vote: int, prior: float
    ) -> tuple[float, ...]:
        correct_counts = [prior * pseudo_count] * rule_count
        vote_counts = [pseudo_count] * rule_count
        for votes, weight in zip(patterns, class_counts):
            for rule_index, vote in enumerate(votes):
                correct_counts[rule_index] += weight * (vote == correct_vote)
                vote_counts[rule_index] += weight * (vote != ABSTAIN)
        return tuple(
            n_correct / n_votes
            for n_correct, n_votes in zip(correct_counts, vote_counts)
        )

    model = LabelModel(
        _PRIOR_GOOD_FRACTION,
        (_PRIOR_ACCURACY_ON_GOOD,) * rule_count,
        (_PRIOR_ACCURACY_ON_BAD,) * rule_count,
    )
    for _ in range(_MAX_ITERATIONS):
        good_counts = [
            counts[votes] * posterior
            for votes, posterior in zip(patterns, model.posteriors(patterns))
        ]
        bad_counts = [
            counts[votes] - n_good for votes, n_good in zip(patterns, good_counts)
        ]
        previous, model = model, LabelModel(
            (sum(good_counts) + _PRIOR_GOOD_FRACTION * pseudo_count)
            / (total + pseudo_count),
            estimate_accuracies(good_counts, GOOD, _PRIOR_ACCURACY_ON_GOOD),
            estimate_accuracies(bad_counts, BAD, _PRIOR_ACCURACY_ON_BAD),
        )
        if math.dist(previous._parameters(), model._parameters()) < _TOLERANCE:
            break
    return model
