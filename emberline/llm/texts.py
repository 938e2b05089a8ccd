"""Batch texts into size-bounded blocks for NumPy processing, and split them into words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays
from emberline.llm.frames import with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Small blocks keep their working arrays in the CPU cache. Large blocks amortise work that is
# done once per distinct word in a block.
SMALL_BLOCK_BYTES = 1 << 19
LARGE_BLOCK_BYTES = 1 << 24

BlockAnalyser = Callable[[pa.BinaryArray], dict[str, np.ndarray | pa.Array]]


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def iter_blocks(
    texts: pa.Array, block_bytes: int = SMALL_BLOCK_BYTES
) -> Iterator[pa.BinaryArray]:
    """Yield texts in order, in blocks of up to `block_bytes`. A larger text gets its own block."""
    offsets = arrays.lengths_to_offsets(pc.binary_length(texts).to_numpy())
    for rows in arrays.iter_bounded_slices(offsets, block_bytes):
        yield texts[rows].cast(pa.binary())


def with_block_analysis(
    docs: DataFrame,
    analyser_factory: Callable[[], BlockAnalyser],
    schema: str,
    block_bytes: int = SMALL_BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by running an analyser over blocks of texts.

    Each task calls `analyser_factory` once. Only the text column is sent to the Python worker.
    """

    def analyse_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        analyse = analyser_factory()
        for texts in batches:
            for block in iter_blocks(texts, block_bytes):
                yield arrays.to_struct(analyse(block))

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    analysis_udf = F.arrow_udf(analyse_texts, schema).asNondeterministic()
    return with_struct_fields(docs, analysis_udf(text_bytes()))


def summarise_blocks(
    docs: DataFrame,
    summarise: Callable[[Iterable[pa.BinaryArray]], Iterator[pa.RecordBatch]],
    schema: str,
    block_bytes: int = SMALL_BLOCK_BYTES,
) -> DataFrame:
    """Apply `summarise` to each partition's text blocks and return the resulting rows."""

    def summarise_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summarise(
            block
            for batch in batches
            for block in iter_blocks(batch["text"], block_bytes)
        )

    return docs.select(text_bytes().alias("text")).mapInArrow(summarise_texts, schema)


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert binary values to Python objects, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.BinaryArray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


@dataclass(frozen=True)
class WordBlock:
    """Dictionary-encoded words: text `i` is `vocabulary[ids[offsets[i] : offsets[i + 1]]]`."""

    vocabulary: pa.BinaryArray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray, fold_case: bool = False) -> WordBlock:
        """Split texts on ASCII whitespace. `fold_case` lowercases ASCII letters only."""
        strings = texts.view(pa.string())
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(strings) if fold_case else strings
        )
        tokens = token_lists.flatten().view(pa.binary())
        # Leading or trailing whitespace produces empty tokens.
        is_word = pc.binary_length(tokens).to_numpy() > 0
        offsets = token_lists.offsets.to_numpy().astype(np.int64)
        offsets -= np.searchsorted(np.flatnonzero(~is_word), offsets)
        words = tokens.filter(is_word).dictionary_encode()
        return cls(words.dictionary, words.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def window_hashes(self, width: int, n_windows: np.ndarray) -> np.ndarray:
        """Return 64-bit hashes of each text's first `n_windows` sliding windows of `width` words.

        A window that extends past the end of its text is hashed on only the words it contains.
        """
        starts = self.offsets[:-1] + (width - 1) * np.arange(len(n_windows))
        length = len(self.ids) + (width - 1) * len(n_windows)
        padded = np.zeros(length + width, np.uint64)
        padded[arrays.concat_ranges(starts, self.counts)] = hash_strings(
            self.vocabulary
        )[self.ids]
        hashes = padded[:length].copy()
        for shift in range(1, width):
            hashes *= np.uint64(arrays.GOLDEN_GAMMA)
            hashes += padded[shift : shift + length]
        return arrays.hash_uint64(hashes[arrays.concat_ranges(starts, n_windows)])
