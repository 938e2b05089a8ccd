"""Per-document text statistics and the ratios used for quality scoring."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays, texts

REPEAT_WINDOW_WORDS = 8
SHORT_WORD_BYTES = 3
SENTENCE_TERMINATORS = b".!?"

# In UTF-8, each non-ASCII character contains exactly one of these bytes.
UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
# Maps each output column to the byte values it counts.
BYTE_CLASSES = {
    "word_chars": bytes(range(0x80)).translate(None, texts.WHITE_SPACE)
    + UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_commas": b",",
    "n_exclamations": b"!",
    "n_sentence_ends": SENTENCE_TERMINATORS,
}
WORD_COUNTS = (
    "n_words",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
    "n_stutters",
    "n_short_words",
    "n_letterless_words",
    "longest_word",
)
LINE_COUNTS = ("n_lines", "n_dup_lines", "n_ended_lines")
STATISTICS = (*WORD_COUNTS, *BYTE_CLASSES, *LINE_COUNTS)

# Maps each ratio to its (numerator, denominator) columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "letters": ("n_letters", "word_chars"),
    "capitals": ("n_capitals", "n_letters"),
    "digits": ("n_digits", "word_chars"),
    "commas": ("n_commas", "n_words"),
    "exclamations": ("n_exclamations", "n_words"),
    "sentence_length": ("n_words", "n_sentence_ends"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "top_word": ("n_top_word", "n_words"),
    "stutters": ("n_stutters", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "letterless_words": ("n_letterless_words", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "ended_lines": ("n_ended_lines", "n_lines"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns as longs, without a shuffle. Null text produces zeros.

    In addition to the `BYTE_CLASSES` counts, which treat non-ASCII characters as letters:

    * `n_repeat_words`: words covered by a repeated eight-word window, including its first occurrence
    * `n_top_word`: count of the most frequent word; `n_stutters`: words equal to the previous word
    * `n_short_words`: alphabetic words of up to three bytes, a proxy for function words
    * `n_lines`: non-blank lines; `n_dup_lines`: those that duplicate an earlier line;
      `n_ended_lines`: those that end with a sentence terminator
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return texts.with_block_analysis(docs, lambda: _compute_block_statistics, schema)


def ratio(name: str) -> Column:
    """Compute one of `RATIOS` from `with_statistics` columns, treating a zero denominator as 1."""
    numerator, denominator = RATIOS[name]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _compute_block_statistics(block: pa.BinaryArray) -> dict[str, np.ndarray]:
    contents = texts.as_bytes(block)
    histograms = np.stack(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in contents]
    )
    line_counts = np.array([_count_lines(text) for text in contents], np.int64)
    return {
        **_count_words(texts.WordBlock.of(block)),
        **{
            name: histograms[:, list(byte_class)].sum(axis=1)
            for name, byte_class in BYTE_CLASSES.items()
        },
        **dict(zip(LINE_COUNTS, line_counts.T, strict=True)),
    }


def _count_lines(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    n_terminated = sum(line.rstrip()[-1] in SENTENCE_TERMINATORS for line in lines)
    return len(lines), len(lines) - len(set(lines)), n_terminated


def _count_words(words: texts.WordBlock) -> dict[str, np.ndarray]:
    def aggregate_by_text(values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        return arrays.reduce_segments(values, words.offsets, reducer)

    vocab_bytes, vocab_offsets = arrays.from_binary(words.vocabulary)
    is_letter_byte = ((vocab_bytes | 0x20) - ord("a") < 26) | (vocab_bytes >= 0x80)
    n_letter_bytes = arrays.reduce_segments(is_letter_byte, vocab_offsets)
    lengths = pc.binary_length(words.vocabulary).to_numpy()
    is_short = (n_letter_bytes == lengths) & (lengths <= SHORT_WORD_BYTES)

    text_word_keys = arrays.offsets_to_segment_ids(words.offsets) << 32 | words.ids
    runs = arrays.find_run_offsets(np.sort(text_word_keys))
    runs_by_text = np.searchsorted(runs, words.offsets)
    return {
        "n_words": words.counts,
        "n_repeat_words": aggregate_by_text(_in_repeated_window(words)),
        "n_distinct_words": np.diff(runs_by_text),
        "n_top_word": arrays.reduce_segments(np.diff(runs), runs_by_text, np.maximum),
        "n_stutters": aggregate_by_text(np.diff(text_word_keys, prepend=-1) == 0),
        "n_short_words": aggregate_by_text(is_short[words.ids]),
        "n_letterless_words": aggregate_by_text((n_letter_bytes == 0)[words.ids]),
        "longest_word": aggregate_by_text(lengths[words.ids], np.maximum),
    }


def _in_repeated_window(words: texts.WordBlock) -> np.ndarray:
    n_windows = np.maximum(words.counts - REPEAT_WINDOW_WORDS + 1, 0)
    text_ids = arrays.offsets_to_segment_ids(arrays.lengths_to_offsets(n_windows)).view(
        np.uint64
    )
    hashes = words.window_hashes(REPEAT_WINDOW_WORDS, n_windows) + text_ids
    starts = arrays.concat_ranges(words.offsets[:-1], n_windows)[
        arrays.is_duplicated(hashes)
    ]
    is_covered = np.zeros(len(words.ids), bool)
    for shift in range(REPEAT_WINDOW_WORDS):
        is_covered[starts + shift] = True
    return is_covered
