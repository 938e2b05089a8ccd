"""Language identification by logistic regression on TF-IDF weighted character n-grams.

Lowercased n-grams of one to three characters are hashed to a fixed number of features. Document
frequencies are computed over all labelled documents. The classifier is fitted on a bounded sample,
part of which is held out to calibrate probabilities with temperature scaling.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays, texts
from emberline.llm.ftrl import Ftrl, SparseRow, fit_temperature, softmax

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17
N_FEATURES = 2**FEATURE_BITS
# Multiplier for 32-bit Fibonacci hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

MAX_LANGUAGES = 256
MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 32 * 1024 * 1024
HOLDOUT_INTERVAL = 8
# Augment each training text with an excerpt of up to this many words to handle short inputs.
MAX_EXCERPT_WORDS = 8


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier over `languages` (most frequent first) with per-feature `idf` and `weights`."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        max_training_bytes: int = MAX_TRAINING_BYTES,
        optimiser: Ftrl = Ftrl(),
    ) -> LanguageIdentifier:
        """Train on rows with a non-null `lang` and at least one letter in `text`.

        The training sample has at most `max_training_rows` full texts and an expected size of at
        most `max_training_bytes`. Both budgets are split equally across languages.
        """
        labelled = docs.select(
            "doc_id", F.col("lang").cast("string"), F.col("text").cast("string")
        )
        labelled = labelled.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        lang_stats = labelled.groupBy("lang").agg(
            F.count("*").alias("n"), F.sum(F.octet_length("text"))
        )
        lang_stats = (
            lang_stats.orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_stats) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
        rates = {
            lang: min(max_training_rows / n_rows, max_training_bytes / n_bytes)
            / len(lang_stats)
            for lang, n_rows, n_bytes in lang_stats
        }
        idf = _compute_idf(labelled, sum(row.n for row in lang_stats))
        return cls._fit(
            _sample_by_language(labelled, rates, max_training_rows),
            tuple(rates),
            idf,
            optimiser,
        )

    def with_languages(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its probability `score` to each row, based only on its full text.

        Null texts and texts without letters get `und` and 0, as do all rows if the model had no
        training data. Ties go to the more frequent language.
        """
        return texts.with_block_analysis(
            docs, lambda: self._identify, "lang_pred string, score double"
        )

    @classmethod
    def _fit(
        cls,
        sample: pa.Table,
        languages: tuple[str, ...],
        idf: np.ndarray,
        optimiser: Ftrl,
    ) -> LanguageIdentifier:
        train_rows = []
        train_labels = []
        holdout_rows = []
        holdout_labels = []
        rng = np.random.default_rng(0)
        label_counts = [0] * len(languages)
        for lang, content in zip(
            sample["lang"].to_pylist(), sample["text"], strict=True
        ):
            label = languages.index(lang)
            text = _decode_text(content.as_py())
            label_counts[label] += 1
            if label_counts[label] % HOLDOUT_INTERVAL:
                train_rows += [
                    _compute_tf_idf(text, idf),
                    _compute_tf_idf(_sample_excerpt(text, rng), idf),
                ]
                train_labels += [label, label]
            else:
                holdout_rows.append(_compute_tf_idf(text, idf))
                holdout_labels.append(label)
        weights = optimiser.fit(train_rows, train_labels, N_FEATURES, len(languages))
        logits = np.array(
            [_compute_logits(row, weights) for row in holdout_rows], float
        )
        return cls(languages, idf, weights, fit_temperature(logits, holdout_labels))

    def _identify(self, block: pa.BinaryArray) -> dict[str, np.ndarray | pa.Array]:
        predictions = [UNDETERMINED] * len(block)
        scores = np.zeros(len(block))
        for i, text in enumerate(map(_decode_text, texts.as_bytes(block))):
            if self.languages and any(map(str.isalpha, text)):
                logits = _compute_logits(_compute_tf_idf(text, self.idf), self.weights)
                probabilities = softmax(logits.astype(float) / self.temperature)
                predictions[i], scores[i] = (
                    self.languages[probabilities.argmax()],
                    probabilities.max(),
                )
        return {"lang_pred": pa.array(predictions, pa.string()), "score": scores}


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's hashed n-gram feature indices in ascending order, and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    # Treat line breaks and other control characters as spaces.
    code_points = np.maximum(code_points, ord(" "))
    hashes = [code_points * HASH_MULTIPLIER]
    for shift in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[shift:]) * HASH_MULTIPLIER)
    features = np.sort(np.concatenate(hashes) >> (32 - FEATURE_BITS))
    run_offsets = arrays.find_run_offsets(features)
    return features[run_offsets[:-1]], np.diff(run_offsets)


def _decode_text(text: bytes) -> str:
    return text.decode(errors="replace")


def _compute_tf_idf(text: str, idf: np.ndarray) -> SparseRow:
    features, counts = count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.sqrt(values @ values)


def _compute_logits(row: SparseRow, weights: np.ndarray) -> np.ndarray:
    features, values = row
    return values @ weights.take(features, 0)


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    start = rng.integers(len(words))
    return " ".join(words[start : start + rng.integers(MAX_EXCERPT_WORDS) + 1])


def _compute_idf(docs: DataFrame, n_docs: int) -> np.ndarray:
    def count_doc_frequencies(
        blocks: Iterable[pa.BinaryArray],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(N_FEATURES, np.int64)
        for block in blocks:
            for text in texts.as_bytes(block):
                doc_counts[count_ngrams(_decode_text(text))[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "n": doc_counts[doc_counts > 0]}
        )

    partial_counts = texts.summarise_blocks(
        docs, count_doc_frequencies, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_frequencies = np.bincount(
        totals["feature"].to_numpy(), totals["n"].to_numpy(), N_FEATURES
    )
    return (1 + np.log((1 + n_docs) / (1 + doc_frequencies))).astype(np.float32)


def _sample_by_language(
    labelled: DataFrame, rates: dict[str, float], max_rows: int
) -> pa.Table:
    """Return a sample stratified by language at the given rates, using a hash for determinism."""
    languages = F.lit(list(rates)).cast("array<string>")
    rate_values = F.lit(list(rates.values())).cast("array<double>")
    rate = F.map_from_arrays(languages, rate_values)[F.col("lang")]
    sample_key = F.pmod(F.xxhash64("doc_id", "text"), 2**52) / 2**52 / rate
    candidates = labelled.select(
        "lang", texts.text_bytes().alias("text"), sample_key.alias("draw")
    )
    return candidates.filter("draw < 1").orderBy("draw").limit(max_rows).toArrow()
