"""Byte-exact substring deduplication using suffix arrays built in parallel.

A single suffix array would shuffle many times the corpus size. Instead, suffixes are partitioned by
`anchors`, so that all suffixes sharing a `min_bytes` prefix end up in the same small suffix array:

1. List segments (runs of suffixes, also called stretches) by anchor and digest, without their text.
2. Keep the first of each group of identical segments and mark the rest as full duplicates. Any
   number of copies of a document or passage therefore reduces to one row.
3. For distinct segments that share an anchor, fetch their bytes and sort their suffixes.
   The longest-previous-factor array then identifies the suffixes with an earlier match.
4. Repartition skewed anchors (too many suffixes for one task, e.g. at the edge of a very common
   passage) using longer anchors. At worst, step 2 resolves them once the anchor fills a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm import anchors, arrays, texts
from emberline.llm.frames import (
    salted_join,
    map_groups,
    get_unused_column_name,
    with_struct_fields,
)
from emberline.llm.suffix_arrays import SuffixArray
from emberline.plans.scratch import materialize, materialize_result

# Long enough that few documents share an anchor by chance or through common phrases.
ANCHOR_BYTES = 64
# The slack is divided by this factor each time skewed anchors are repartitioned.
SLACK_REDUCTION_FACTOR = 20
SUFFIXES_PER_SORT = 2_048
MAX_ID = 2**63 - 1

# Documents are keyed by id and text hash; passages add their start offset in the document.
DOCUMENT_KEY_COLUMNS = ("id", "version")
PASSAGE_KEY_COLUMNS = (*DOCUMENT_KEY_COLUMNS, "origin")
SEGMENT_COLUMNS = ("anchor", "digest", "start", "n_windows", "periodic")
SPAN_SCHEMA = "id long, version long, start long, end long"
REMOVAL_SCHEMA = "kept binary, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes every byte covered by a substring of length `min_bytes` that also occurs elsewhere.

    Text is compared as UTF-8 bytes, with null treated as empty. Matches may occur within a document
    and may overlap, but never cross document boundaries. With `keep_first`, the first occurrence is
    not a duplicate, ordering by `doc_id` (nulls last) and then position. Rows with the same id are
    separate documents; if their text is also identical, neither counts as the earlier copy.
    """

    min_bytes: int = 400
    keep_first: bool = True
    max_suffixes: int = 100_000

    def __post_init__(self) -> None:
        if self.min_bytes < 1:
            raise ValueError("min_bytes must be at least 1")

    def with_cuts(self, docs: DataFrame, whole_characters: bool = False) -> DataFrame:
        """Add `removed`, the merged (`start`, `end`) spans, and `kept`, the remaining bytes.

        With `whole_characters`, partly covered characters are retained so `kept` is valid UTF-8.
        """
        spans = materialize_result(
            docs.sparkSession, lambda: self._spans(docs), "spans"
        )
        match_col = get_unused_column_name(docs, "_found")
        spans = spans.select(F.struct("*").alias(match_col))
        id_, version = _document_key()
        join_condition = (id_ == F.col(match_col)["id"]) & (
            version == F.col(match_col)["version"]
        )
        doc_spans = F.col(match_col)["spans"]

        def remove_batch_spans(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
            return _remove_spans(contents, span_lists, whole_characters)

        # Only send texts with spans to remove to the Python worker.
        affected_text = F.when(doc_spans.isNotNull(), texts.text_bytes())
        removal = F.arrow_udf(remove_batch_spans, REMOVAL_SCHEMA).asNondeterministic()(
            affected_text, doc_spans
        )
        result_df = with_struct_fields(
            docs.join(spans, join_condition, "left"), removal
        ).drop(match_col)
        return result_df.withColumn("kept", F.coalesce("kept", texts.text_bytes()))

    def remove_from(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate substrings from `text`, dropping modified rows with no words left."""
        row_col = get_unused_column_name(docs, "_row")
        deduped_df = self.with_cuts(
            docs.select(F.struct("*").alias(row_col), "doc_id", "text"), True
        )
        is_unchanged = F.size("removed") == 0
        remaining_text = F.col("kept").cast("string")
        text = F.when(is_unchanged, F.col("text")).otherwise(remaining_text)
        retained_df = deduped_df.filter(
            is_unchanged | remaining_text.rlike(texts.WORD_PATTERN)
        )
        return retained_df.select(
            F.col(row_col).withField("text", text).alias(row_col)
        ).select(f"{row_col}.*")

    def _spans(self, docs: DataFrame) -> DataFrame:
        """Return the possibly overlapping `spans` to remove from each affected document."""
        origin = F.lit(0).cast("long").alias("origin")
        data = texts.text_bytes().alias("data")
        passages = docs.select(*_document_key(), origin, data)
        passages = passages.filter(F.length("data") >= self.min_bytes)
        slack = self.min_bytes - min(ANCHOR_BYTES, (self.min_bytes + 1) // 2)
        find_matches = partial(
            _find_duplicate_spans, window=self.min_bytes, keep_first=self.keep_first
        )
        span_dfs = []
        while True:
            duplicates, candidates = self._compare_stretches(passages, slack)
            is_skewed = (F.col("n_suffixes") > self.max_suffixes) & F.lit(slack > 0)
            matches = map_groups(
                candidates.filter(~is_skewed), ["anchor"], find_matches, SPAN_SCHEMA
            )
            span_dfs.append(materialize(duplicates.unionByName(matches), "found"))
            passages = candidates.filter(is_skewed).select(*PASSAGE_KEY_COLUMNS, "data")
            if passages.isEmpty():
                spans = reduce(DataFrame.unionByName, span_dfs).groupBy(
                    *DOCUMENT_KEY_COLUMNS
                )
                return spans.agg(F.collect_set(F.struct("start", "end")).alias("spans"))
            slack //= SLACK_REDUCTION_FACTOR

    def _compare_stretches(
        self, passages: DataFrame, slack: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the spans of exact duplicate segments and the segments needing a suffix array."""
        segments = _find_candidate_segments(passages, self.min_bytes, slack)
        dedup_keys = ["anchor", "digest", "n_windows", "periodic"]
        position = F.struct(*DOCUMENT_KEY_COLUMNS, "start", "origin")
        end = (F.col("start") + F.col("n_windows") + self.min_bytes - 1).alias("end")

        aggregations = F.count("*").alias("n"), F.min(position).alias("first")
        distinct_df = materialize(
            segments.groupBy(dedup_keys).agg(*aggregations), "distinct"
        )
        duplicates = salted_join(segments, distinct_df.filter("n > 1"), dedup_keys)
        duplicates = (
            duplicates.filter(position != F.col("first"))
            if self.keep_first
            else duplicates
        )

        n_suffixes = F.sum("n_windows").alias("n_suffixes")
        candidate_anchors = (
            distinct_df.groupBy("anchor")
            .agg(_is_duplicate_candidate(), n_suffixes)
            .filter("may_repeat")
        )
        candidates = salted_join(
            distinct_df, materialize(candidate_anchors, "anchors"), ["anchor"]
        )
        candidates = candidates.select(
            "anchor", "n_windows", "n_suffixes", "first.*"
        ).select("*", end)
        return duplicates.select(*DOCUMENT_KEY_COLUMNS, "start", end), materialize(
            _fetch_segment_text(candidates, passages), "contested"
        )


def _document_key() -> tuple[Column, Column]:
    id_ = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return id_.alias("id"), F.xxhash64(texts.text_bytes()).alias("version")


def _is_duplicate_candidate() -> Column:
    return ((F.count("*") > 1) | (F.max("periodic") > 0)).alias("may_repeat")


def _find_candidate_segments(passages: DataFrame, window: int, slack: int) -> DataFrame:
    def iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = arrays.from_binary(batch["data"])[1]
            for rows in arrays.iter_bounded_slices(offsets, texts.SMALL_BLOCK_BYTES):
                yield _extract_segments(batch[rows], window, slack)

    schema = ", ".join(
        f"{name} long" for name in (*PASSAGE_KEY_COLUMNS, *SEGMENT_COLUMNS)
    )
    segments = materialize(passages.mapInArrow(iter_segments, schema), "stretches")
    candidate_anchors = (
        segments.groupBy("anchor")
        .agg(_is_duplicate_candidate())
        .filter("may_repeat")
        .select("anchor")
    )
    segments = salted_join(
        segments, materialize(candidate_anchors, "anchors"), ["anchor"], "left_semi"
    )
    return materialize(segments, "stretches")


def _extract_segments(
    passages: pa.RecordBatch, window: int, slack: int
) -> pa.RecordBatch:
    segments = [
        np.concatenate(list(anchors.stretches(text, window, slack)))
        for text in texts.as_bytes(passages["data"])
    ]
    counts = list(map(len, segments))
    columns = {
        name: passages[name].to_numpy().repeat(counts) for name in PASSAGE_KEY_COLUMNS
    }
    columns |= dict(zip(SEGMENT_COLUMNS, np.concatenate(segments).T, strict=True))
    return pa.record_batch(columns | {"start": columns["start"] + columns["origin"]})


def _fetch_segment_text(stretches: DataFrame, passages: DataFrame) -> DataFrame:
    """Extract each segment as its own passage, joining each source passage only once."""

    def slice_segment(segment: Column) -> Column:
        data = F.substring(
            "data", segment.start - F.col("origin") + 1, segment.end - segment.start
        )
        return segment.withField("origin", segment.start).withField("data", data)

    segment_struct = F.struct("anchor", "n_suffixes", "start", "end")
    segments_by_passage = stretches.groupBy(*PASSAGE_KEY_COLUMNS).agg(
        F.collect_list(segment_struct).alias("wanted")
    )
    return (
        passages.join(segments_by_passage, list(PASSAGE_KEY_COLUMNS))
        .select(*DOCUMENT_KEY_COLUMNS, F.inline(F.transform("wanted", slice_segment)))
        .drop("start", "end")
        # Duplicate input rows would otherwise emit a segment twice, causing a self-match.
        .distinct()
    )


def _find_duplicate_spans(
    stretches: pa.RecordBatch, groups: np.ndarray, window: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Find duplicate spans in the segments, building suffix arrays for a few anchors at a time."""
    data, offsets = arrays.from_binary(stretches["data"])
    ids, versions, origins = (
        stretches[name].to_numpy() for name in PASSAGE_KEY_COLUMNS
    )
    n_windows = np.diff(offsets) - window + 1
    # Assign compact positions that preserve the corpus order of the suffixes.
    corpus_order = np.lexsort((origins, versions, ids))
    first_positions = np.empty(len(ids), np.int64)
    first_positions[corpus_order] = arrays.lengths_to_offsets(n_windows[corpus_order])[
        :-1
    ]

    duplicate_starts = []
    for group_slice in arrays.iter_bounded_slices(
        arrays.lengths_to_offsets(n_windows)[groups], SUFFIXES_PER_SORT
    ):
        rows = slice(groups[group_slice.start], groups[group_slice.stop])
        starts = arrays.concat_ranges(offsets[rows], n_windows[rows])
        positions = arrays.concat_ranges(first_positions[rows], n_windows[rows])
        suffix_array = SuffixArray.build(data, starts, window)
        factors = suffix_array.longest_previous_factors(positions, at_least=window)
        if not keep_first:
            factors |= suffix_array.longest_previous_factors(
                -positions, at_least=window
            )
        duplicate_starts.append(starts[factors > 0])

    starts = np.concatenate(duplicate_starts)
    segment_ids = offsets.searchsorted(starts, side="right") - 1
    runs = arrays.find_run_offsets(starts - np.arange(len(starts)), segment_ids)
    segment_ids = segment_ids[runs[:-1]]
    starts = starts[runs[:-1]]
    starts += origins[segment_ids] - offsets[segment_ids]
    spans = {"start": starts, "end": starts + np.diff(runs) + window - 1}
    yield pa.record_batch(
        {"id": ids[segment_ids], "version": versions[segment_ids], **spans}
    )


def _remove_spans(
    contents: pa.Array, span_lists: pa.ListArray, whole_characters: bool
) -> pa.Array:
    """Remove the spans from each non-null text and return the remaining bytes and merged spans."""
    spans = np.column_stack(
        [span_lists.flatten().field(name) for name in ("start", "end")]
    )
    lengths = span_lists.value_lengths().fill_null(0).to_numpy()
    remaining_texts, removed_spans = [], []
    for text, doc_spans in zip(
        texts.as_bytes(contents), np.split(spans, lengths.cumsum()[:-1])
    ):
        if text is not None:
            doc_spans = _merge_spans(doc_spans)
            doc_spans = (
                _align_to_utf8_boundaries(text, doc_spans)
                if whole_characters
                else doc_spans
            )
            bounds = [0, *doc_spans.ravel().tolist(), len(text)]
            text = b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
        remaining_texts.append(text)
        removed_spans.append(doc_spans)
    starts, ends = np.concatenate(removed_spans).T
    offsets = arrays.lengths_to_offsets(list(map(len, removed_spans)))
    merged = arrays.to_lists(arrays.to_struct({"start": starts, "end": ends}), offsets)
    return arrays.to_struct(
        {"kept": pa.array(remaining_texts, pa.binary()), "removed": merged}
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    starts, ends = np.sort(spans, axis=0).T
    has_gap_after = starts[1:] > ends[:-1]
    is_start = np.append(True, has_gap_after)
    is_end = np.append(has_gap_after, True)
    return np.column_stack([starts[is_start], ends[is_end]])


def _align_to_utf8_boundaries(text: bytes, spans: np.ndarray) -> np.ndarray:
    """Shrink the spans to the nearest UTF-8 character boundaries."""
    is_continuation = np.append(np.frombuffer(text, np.uint8) & 0xC0 == 0x80, False)
    is_continuation[0] = False
    while (is_misaligned := is_continuation[spans]).any():
        spans = spans + is_misaligned * [1, -1]
    return spans[spans[:, 0] < spans[:, 1]]
