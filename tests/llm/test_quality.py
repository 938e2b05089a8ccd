from __future__ import annotations

import numpy as np
import pytest

from emberline.llm import quality_rules
from emberline.llm.boosting import BoostingParams, fit_forest
from emberline.llm.quality_classifier import classify_quality
from emberline.llm.quality_rules import (
    RULES,
    LabelModel,
    drop_low_quality,
    evaluate_quality,
)
from emberline.llm.text_statistics import with_statistics
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, junk, prose

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
LABELS_SCHEMA = "doc_id long, quality int"


def test_base_counts_match_brute_force(spark):
    phrase = prose(1, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        phrase,
        phrase,
        f"{phrase} {phrase}",
        f"{phrase} {prose(2)} {phrase}",
    ]
    actual = collect_by_id(with_statistics(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert tuple(
            actual[doc_id][name] for name in BASE_COUNT_COLUMNS
        ) == brute_force.base_counts(text)


def test_statistics_match_hand_computed_values(spark):
    row = (
        with_statistics(documents(spark, ["So so so, 42 | éé\nEnd!\nEnd!"]))
        .first()
        .asDict()
    )
    expected = {
        **{"n_words": 8, "n_distinct_words": 7, "n_top_word": 2, "n_stutters": 1},
        **{
            "n_short_words": 2,
            "n_letterless_words": 2,
            "longest_word": 4,
            "n_letters": 14,
        },
        **{
            "n_capitals": 3,
            "n_digits": 2,
            "n_lines": 3,
            "n_dup_lines": 1,
            "n_ended_lines": 2,
        },
    }
    assert {name: row[name] for name in expected} == expected


def test_label_model_recovers_simulated_rule_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.97, 0.9, 0.8, 0.95, 0.7])
    accuracy_on_bad = np.array([0.9, 0.6, 0.85, 0.5, 0.75])
    is_good = rng.random((60_000, 1)) < 0.7
    is_correct = rng.random((60_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((60_000, 5)) < 0.8)
    model = LabelModel.estimate(
        RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_drops_low_quality_documents_but_tolerates_single_bad_vote(spark):
    unpunctuated = [prose(seed, 200).replace(".", "") for seed in range(10)]
    texts = [*unpunctuated, *map(prose, range(200)), *map(junk, range(45))]
    docs = documents(spark, texts)
    verdicts = collect_by_id(evaluate_quality(docs))
    assert all(quality_rules.BAD in verdicts[doc_id].votes for doc_id in range(10))
    assert {doc_id for doc_id, row in verdicts.items() if row.kept} == set(range(210))
    assert sorted(drop_low_quality(docs).collect()) == sorted(
        docs.filter("doc_id < 210").collect()
    )


def test_keeps_clean_documents_and_applies_base_thresholds_exactly(spark):
    def make_text_with_repeat(n_filler_words: int) -> str:
        return f"{prose(1, 15)} {prose(2, n_filler_words)} {prose(1, 15)}"

    texts = [
        prose(0, 19),
        make_text_with_repeat(69),
        prose(0, 20),
        make_text_with_repeat(70),
        *map(prose, range(80)),
    ]
    verdicts = collect_by_id(evaluate_quality(documents(spark, texts)))
    assert [doc_id for doc_id in range(84) if verdicts[doc_id].base_failed] == [0, 1]
    assert [doc_id for doc_id in range(84) if not verdicts[doc_id].kept] == [0, 1]


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    rows = np.random.default_rng(1).normal(size=(4_000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.2)).astype(float)
    forest = fit_forest(
        rows[:3_000], labels[:3_000], BoostingParams(n_trees=30, depth=3)
    )
    assert ((forest.probabilities(rows[3_000:]) >= 0.5) == labels[3_000:]).mean() > 0.97

    def traverse_tree(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse_tree(row, tree, 2 * node + 1 + goes_right)

    leaf_sums = np.array(
        [sum(traverse_tree(row, tree) for tree in range(30)) for row in rows[:50]]
    )
    expected = 1 / (1 + np.exp(-forest.base_log_odds - leaf_sums))
    assert forest.probabilities(rows[:50]) == pytest.approx(expected)


def test_classifier_generalizes_to_unlabeled_documents(spark):
    texts = [junk(i) if i % 4 == 0 else prose(i) for i in range(400)]
    dirty_labels = [(1, 1), (2, None), (3, 7), (None, 0), (9_999, 0)]
    labels = spark.createDataFrame(
        [(i, int(i % 4 > 0)) for i in range(300)] + dirty_labels, LABELS_SCHEMA
    )
    docs = documents(spark, [*texts, None, ""])
    scores = collect_by_id(classify_quality(docs, labels, max_training_rows=200))
    assert all(scores[i].predicted == (i % 4 > 0) for i in range(300, 400))
    assert 0 <= scores[400].score == scores[401].score <= 1


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(0, 0)], 0), ([(0, 1)], 1)]
)
def test_classifier_returns_constant_score_with_too_few_labels(
    spark, labels, predicted
):
    scores = classify_quality(
        documents(spark, EDGE_CASE_TEXTS), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    (distinct_row,) = scores.drop("doc_id").distinct().collect()
    assert distinct_row.predicted == predicted
