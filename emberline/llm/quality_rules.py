"""Quality filtering by weak supervision.

Each rule votes that a document is good or bad, or abstains. No labels are needed: expectation-
maximisation estimates each rule's accuracy from the rules' agreement (Dawid and Skene, 1979), and
a document is scored by the posterior probability that it is good. A single bad vote from a rule
that often disagrees with the others is therefore not enough to reject a document.

Documents with the same votes are interchangeable, so fitting needs only a count per vote pattern.
The counts are aggregated over the whole corpus and have at most 3 ** len(rules) rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays
from emberline.llm.frames import get_unused_column_name
from emberline.llm.text_statistics import ratio, with_statistics
from emberline.plans.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Limits the vote patterns collected to the driver to 531,441.
MAX_RULES = 12
# Priors for rule accuracy and for the fraction of good documents. `PRIOR_DOCUMENTS` is their
# weight, as a pseudo-count of documents.
PRIOR_ACCURACY = 0.9
PRIOR_GOOD_SHARE = 0.8
PRIOR_DOCUMENTS = 2.0
MAX_ITERATIONS = 200
TOLERANCE = 1e-7


@dataclass(frozen=True)
class Rule:
    """Votes on one of `text_statistics.RATIOS`: good inside `usual`, bad outside `tolerated`."""

    ratio: str
    usual: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        """Return the rule's vote, abstaining on texts too short for ratios to be meaningful."""
        value = ratio(self.ratio)
        return (
            F.when(F.col("n_words") < MIN_WORDS, ABSTAIN)
            .when(value.between(*self.usual), GOOD)
            .when(value.between(*self.tolerated), ABSTAIN)
            .otherwise(BAD)
        )


RULES = (
    Rule("word_length", usual=(3, 7.5), tolerated=(2.5, 12)),
    Rule("symbols", usual=(0, 0.05), tolerated=(0, 0.2)),
    Rule("letters", usual=(0.88, 1), tolerated=(0.75, 1)),
    Rule("capitals", usual=(0, 0.15), tolerated=(0, 0.5)),
    Rule("exclamations", usual=(0, 0.05), tolerated=(0, 0.3)),
    Rule("sentence_length", usual=(4, 50), tolerated=(2, 150)),
    Rule("short_words", usual=(0.15, inf), tolerated=(0.08, inf)),
    Rule("letterless_words", usual=(0, 0.1), tolerated=(0, 0.25)),
    Rule("top_word", usual=(0, 0.15), tolerated=(0, 0.3)),
    Rule("stutters", usual=(0, 0.06), tolerated=(0, 0.2)),
    Rule("repeated_words", usual=(0, 0.1), tolerated=(0, 0.5)),
    Rule("repeated_lines", usual=(0, 0.1), tolerated=(0, 0.5)),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and on bad documents."""

    rules: tuple[Rule, ...]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def estimate(
        cls, rules: Sequence[Rule], votes: np.ndarray, counts: np.ndarray
    ) -> LabelModel:
        """Fit by EM to the patterns in `votes`, one per row, weighted by document `counts`."""
        good_votes = (votes == GOOD).astype(float)
        bad_votes = (votes == BAD).astype(float)
        # Bad texts fail in different ways, so each gets bad votes from only a few rules.
        p_good = 1 - np.minimum(bad_votes.sum(axis=1), 2) / 2
        for _ in range(MAX_ITERATIONS):
            n_good = counts * p_good
            n_bad = counts * (1 - p_good)
            model = cls(
                tuple(rules),
                float(
                    _smoothed_proportion(n_good.sum(), n_bad.sum(), PRIOR_GOOD_SHARE)
                ),
                _smoothed_proportion(
                    n_good @ good_votes, n_good @ bad_votes, PRIOR_ACCURACY
                ),
                _smoothed_proportion(
                    n_bad @ bad_votes, n_bad @ good_votes, PRIOR_ACCURACY
                ),
            )
            prior, good_weights, bad_weights = model.log_odds()
            prev_p_good = p_good
            p_good = 1 / (
                1
                + np.exp(-(prior + good_votes @ good_weights + bad_votes @ bad_weights))
            )
            if np.allclose(p_good, prev_p_good, rtol=0, atol=TOLERANCE):
                break
        return model

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good, and the weight each good and bad vote adds.

        A rule that is estimated to be worse than chance is ignored, never inverted.
        """
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior = np.log(self.good_share / (1 - self.good_share))
        return float(prior), np.maximum(good_weights, 0), np.minimum(bad_weights, 0)

    def posterior(self, votes: Column) -> Column:
        prior, good_weights, bad_weights = self.log_odds()
        logit = F.lit(prior)
        for i, (w_good, w_bad) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist(), strict=True)
        ):
            logit += (
                F.when(votes[i] == GOOD, w_good)
                .when(votes[i] == BAD, w_bad)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-logit))


def fit_label_model(statistics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from all `with_statistics` rows. Empty input returns the priors."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    patterns = (
        statistics.groupBy(_build_vote_array(rules).alias("votes")).count().toArrow()
    )
    votes = arrays.from_lists(patterns["votes"].combine_chunks())[0].reshape(
        -1, len(rules)
    )
    order = np.lexsort(votes.T)
    return LabelModel.estimate(rules, votes[order], patterns["count"].to_numpy()[order])


def with_quality_verdicts(
    statistics: DataFrame, model: LabelModel, min_quality: float = 0.5
) -> DataFrame:
    """Add `votes`, the posterior `quality`, `base_failed` and `kept` to `with_statistics` output.

    A text fails the base filter if it has under 20 words, or over 30% of them in repeated windows.
    It is kept if it passes the base filter and its quality is at least `min_quality`.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (
        statistics.withColumn("votes", _build_vote_array(model.rules))
        .withColumn("quality", model.posterior(F.col("votes")))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_quality))
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, statistics and quality verdict, reading texts once.

    Rows are evaluated individually, even if their ids are null or duplicated. Null and empty texts
    fail the base filter, and empty input returns no rows.
    """
    statistics = materialize(
        with_statistics(docs.select("doc_id", "text")).drop("text"), "statistics"
    )
    return with_quality_verdicts(
        statistics, fit_label_model(statistics, rules), min_quality
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the rows `evaluate_quality` keeps, unchanged. Texts are read twice, never shuffled."""
    row_col = get_unused_column_name(docs, "_row")
    statistics = with_statistics(docs.select(F.struct("*").alias(row_col), "text"))
    evaluated = with_quality_verdicts(
        statistics, fit_label_model(statistics, rules), min_quality
    )
    return evaluated.filter("kept").select(f"{row_col}.*")


def _build_vote_array(rules: Sequence[Rule]) -> Column:
    return F.array(*(rule.vote().cast("tinyint") for rule in rules))


def _smoothed_proportion(
    successes: np.ndarray, failures: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + PRIOR_DOCUMENTS * prior) / (
        successes + failures + PRIOR_DOCUMENTS
    )
