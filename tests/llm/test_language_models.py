from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from emberline.llm.ftrl import Ftrl, fit_temperature, softmax
from emberline.llm.language_id import LanguageIdentifier
from emberline.llm.lexicon import N_CLASSES, SMOOTHING, TokenBlock, build_context_rows
from emberline.llm.lm_scoring import LanguageModel, ModelSettings
from emberline.llm.log_bilinear import LogBilinear, Shape
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    prose,
    table,
)

SHAPE = Shape(n_targets=1_500, n_near=9, n_far=5, width=4)


def random_model() -> LogBilinear:
    size = len(LogBilinear(SHAPE).state)
    return LogBilinear(SHAPE, np.random.default_rng(0).normal(0, 0.5, size))


def test_probabilities_sum_to_one_in_every_context():
    examples = np.indices((SHAPE.n_far, SHAPE.n_near, SHAPE.n_targets)).reshape(3, -1).T
    probabilities = np.exp(random_model().normalised().log_probabilities(examples))
    assert probabilities.reshape(-1, SHAPE.n_targets).sum(axis=1) == pytest.approx(
        1, abs=1e-4
    )


def test_contrastive_gradients_match_finite_differences():
    model = random_model()
    rng = np.random.default_rng(1)
    far, near, target = rng.integers(5, size=(3, 8))
    noise = rng.integers(5, size=(2, 3))
    log_noise = rng.normal(size=SHAPE.n_targets)

    def compute_objective() -> float:
        predicted = (
            model.contexts[near] @ model.near_map + model.contexts[far] @ model.far_map
        )
        logits = predicted @ model.targets[:, :-1].T + model.targets[:, -1] - log_noise
        noise_logits = np.take_along_axis(logits, noise.repeat(4, axis=0), axis=1)
        return (
            -np.logaddexp(0, -logits[range(8), target]).sum()
            - np.logaddexp(0, noise_logits).sum()
        )

    for name, gradient in model.gradients(far, near, target, noise, log_noise).items():
        for index in np.ndindex(gradient[:5].shape):
            baseline = compute_objective()
            getattr(model, name)[index] += 1e-3
            assert (compute_objective() - baseline) / 1e-3 == pytest.approx(
                gradient[index], abs=0.02
            )
            getattr(model, name)[index] -= 1e-3


@pytest.fixture(scope="module")
def counting_texts() -> list[str]:
    """Return texts in which each word determines the next, followed by prose and edge cases."""
    cyclic_texts = [
        " ".join(f"w{(start + i) % 40}" for i in range(400)) for start in range(400)
    ]
    return [*cyclic_texts, *map(prose, range(40)), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def language_model(spark, counting_texts) -> LanguageModel:
    settings = ModelSettings(predicted_tokens=60, listed_tokens=200)
    return LanguageModel.train(documents(spark, counting_texts), settings)


def test_base_scores_include_rare_token_counts(spark, counting_texts, language_model):
    texts = [*counting_texts[395:], prose(1_000), prose(1).upper()]
    actual = collect_by_id(language_model.score(documents(spark, texts)))
    for doc_id, expected in enumerate(
        brute_force.unigram_scores(counting_texts, texts)
    ):
        assert actual[doc_id][1:4] == pytest.approx(expected, rel=1e-9)
        assert -np.inf < actual[doc_id].score < 0


def test_model_scores_learned_word_order_higher(spark, language_model):
    words = [f"w{i % 40}" for i in range(7, 107)]
    scores = collect_by_id(
        language_model.score(documents(spark, map(" ".join, (words, words[::-1]))))
    )
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert (
        scores[1].score
        < scores[0].base_score
        < scores[0].base_score / 2
        < scores[0].score
    )


def test_masses_sum_to_smoothed_total_and_contexts_respect_document_boundaries(
    language_model,
):
    lexicon = language_model.lexicon
    smoothed_total = lexicon.n_tokens + SMOOTHING * (lexicon.n_distinct + N_CLASSES)
    assert lexicon.masses.sum() == pytest.approx(smoothed_total)

    def build_examples(*texts: bytes) -> list[list[int]]:
        tokens = TokenBlock.of(pa.array(texts))
        return build_context_rows(
            tokens, lexicon.look_up(tokens)[0], language_model.shape
        ).tolist()

    texts = (b"w1 w2 w3", b"", b"w4", b"w5 new")
    assert build_examples(*texts) == [
        row for text in texts for row in build_examples(text)
    ]


def test_model_trained_on_empty_corpus_has_empty_vocabulary(spark):
    scores = LanguageModel.train(documents(spark, [])).score(
        documents(spark, ["a b", None])
    )
    assert sorted(row[:4] for row in scores.collect()) == [
        (0, 3, 0, 0.0),
        (1, 1, 0, 0.0),
    ]


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(2)
    labels = rng.integers(3, size=900)
    values = np.array([1, 0.2], np.float32)
    rows = [(np.array([label, rng.integers(3, 300)]), values) for label in labels]
    weights = Ftrl(l1_penalty=0.5).fit(rows, labels, 300, 3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert not weights[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(0, 1.5, (5_000, 3))
    labels = [rng.choice(3, p=row) for row in softmax(logits)]
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_identifies_language_of_unseen_texts(spark):
    class_sizes = {"aa": 300, "bb": 40, "cc": 3}
    rows = [
        {"doc_id": seed, "text": prose(seed, lang=lang), "lang": lang}
        for lang, n_texts in class_sizes.items()
        for seed in range(n_texts)
    ]
    invalid_rows = [
        {"text": prose(0, lang="bb")},
        {"lang": "dd"},
        {"text": "123", "lang": "dd"},
    ]
    identifier = LanguageIdentifier.train(
        table(spark, rows + invalid_rows), max_training_rows=120
    )
    assert identifier.languages == ("aa", "bb", "cc")

    cases = [
        (prose(1_000 + n, n, lang), lang) for lang in SYLLABLES for n in (6, 50, 5_000)
    ]
    cases += [(f"{prose(1, 30)} {prose(1, 3_000, 'bb')}", "bb")]
    cases += [(text, "und") for text in (None, "", "12 + 3 = 15 😀")]
    actual = collect_by_id(
        identifier.with_languages(documents(spark, (text for text, _ in cases)))
    )
    for doc_id, (_, lang) in enumerate(cases):
        assert actual[doc_id].lang_pred == lang
        assert (
            0.5 < actual[doc_id].score <= 1
            if lang != "und"
            else actual[doc_id].score == 0
        )


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [prose(1), None])
    predicted = LanguageIdentifier.train(docs).with_languages(docs)
    assert {(row.lang_pred, row.score) for row in predicted.collect()} == {("und", 0)}
