from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import anchors
from emberline.llm.repeats import SubstringDeduplicator
from emberline.llm.suffix_arrays import SuffixArray
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    perturb_text,
    prose,
    table,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from(b"\x00ab\xff"), min_size=12, max_size=80
).map(bytes)


def repetitive_corpus(window: int) -> list[str | None]:
    """Build a corpus with repeats near the window size, a widely shared passage and periodic text."""
    rng = random.Random(window)
    passage = prose(1, 200)
    long_text = prose(2, 14_000)
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"<{n}{prose(10 + n // 2, 200)[: window - 1 + n // 2]}{n}>"
            for n in range(6)
        ),
        *(
            f"{prose(20 + n, 30, 'bb')}{passage}{prose(20 + n, 30, 'cc')}"
            for n in range(25)
        ),
        *(perturb_text(passage, 2, seed) for seed in range(5)),
        *("".join(rng.choices("ab", k=60)) for _ in range(5)),
        *(
            "z" * window,
            "y" * (window + 1),
            "xw" * window,
            prose(3) * 3,
            prose(4),
            prose(4),
        ),
        # One window split across two adjacent documents and intact in a third.
        *(
            prose(5, 99)[: window // 2],
            prose(5, 99)[window // 2 : window],
            prose(5, 99)[:window],
        ),
        *(
            long_text,
            long_text[
                anchors.WINDOWS_PER_BATCH - 300 : anchors.WINDOWS_PER_BATCH + 600
            ],
        ),
    ]


@given(REPETITIVE_BYTES, st.integers(1, 8), st.integers(1, 8), st.randoms())
@settings(deadline=None, derandomize=True)
def test_longest_previous_factors_match_brute_force(text, depth, min_length, rng):
    windows = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    positions = rng.sample(range(len(windows)), len(windows))
    suffix_array = SuffixArray.build(
        np.frombuffer(text, np.uint8), np.arange(len(windows)), depth
    )
    assert [windows[i] for i in suffix_array.order] == sorted(windows)

    factors = suffix_array.longest_previous_factors(np.array(positions), min_length)
    for window, position, factor in zip(windows, positions, factors, strict=True):
        earlier = [
            other
            for other, other_pos in zip(windows, positions, strict=True)
            if other_pos < position
        ]
        max_lcp = max(
            (len(os.path.commonprefix([window, other])) for other in earlier), default=0
        )
        assert factor == (max_lcp if max_lcp >= min_length else 0)


@given(REPETITIVE_BYTES, st.integers(0, 7))
@settings(deadline=None, derandomize=True)
def test_identical_windows_have_same_anchor(text, slack):
    anchor_by_window, covered_offsets = {}, []
    for anchor, _, start, n_windows, is_periodic in next(
        anchors.stretches(text, 8, slack)
    ):
        windows = [
            text[offset : offset + 8] for offset in range(start, start + n_windows)
        ]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert is_periodic or len(set(windows)) == n_windows
        covered_offsets += range(start, start + n_windows)
    assert covered_offsets == list(range(len(text) - 7))


@pytest.mark.parametrize(
    ("window", "keep_first", "max_suffixes"),
    [(400, False, 100_000), (400, True, 60), (13, False, 20)],
)
def test_removed_spans_match_brute_force(spark, window, keep_first, max_suffixes):
    texts = repetitive_corpus(window)
    deduplicator = SubstringDeduplicator(window, keep_first, max_suffixes)
    actual = collect_by_id(deduplicator.with_cuts(documents(spark, texts)))
    for doc_id, removal_mask in enumerate(
        brute_force.repeated_byte_masks(texts, window, keep_first)
    ):
        assert list(map(tuple, actual[doc_id].removed)) == brute_force.spans(
            removal_mask
        )
        assert actual[doc_id].kept == brute_force.kept_bytes(
            texts[doc_id], removal_mask
        )


def test_deduplication_keeps_first_occurrence_and_respects_character_boundaries(spark):
    passage = "a passage that is repeated"
    # On each side of the passage, the accented letters differ but share the adjacent UTF-8 byte.
    rows = [
        (2, f"2ĩ{passage}è2"),
        (1, f"1é{passage}é1"),
        (3, f" {passage}\n"),
        (4, None),
    ]
    rows += [(5, ""), (None, f"{passage}?"), *[(6, "twice the same whole row")] * 2]
    docs = table(spark, ({"doc_id": doc_id, "text": text} for doc_id, text in rows))
    deduped_df = SubstringDeduplicator(min_bytes=20).remove_from(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert [tuple(row[:2]) for row in deduped_df.orderBy("doc_id").collect()] == [
        *((None, "?"), rows[1], (2, "2ĩè2"), (4, None), (5, "")),
        *rows[-2:],
    ]
