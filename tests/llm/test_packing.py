from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate, chain

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from emberline.llm import packing
from emberline.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from emberline.llm.tokenizer_files import read_tokenizer
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose


def assert_valid_packing(bins, sizes, capacity):
    assert sorted(chain.from_iterable(bins)) == sorted(sizes)
    assert all(0 < sum(bin_items) <= capacity for bin_items in bins)


def check_contiguous_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets
        assert total <= capacity
    return sequences


def test_small_instances_are_packed_optimally():
    rng, n_improved = random.Random(0), 0
    for _ in range(400):
        capacity = rng.randint(10, 60)
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(0, 10))]
        bins = complete_bins(sizes, capacity)
        assert_valid_packing(bins, sizes, capacity)
        assert (
            bin_count_lower_bound(sizes, capacity)
            <= len(bins)
            == brute_force.min_bin_count(sizes, capacity)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert n_improved > 3


@pytest.mark.parametrize("max_steps", [1, 300, None])
def test_bin_completion_is_no_worse_than_best_fit_and_better_with_enough_steps(
    max_steps,
):
    rng = random.Random(1)
    sizes = [rng.randint(120, 520) for _ in range(3_000)]
    bins = complete_bins(sizes, 1_024, max_steps)
    best_fit_bins = best_fit_decreasing(sizes, 1_024)
    assert_valid_packing(bins, sizes, 1_024)
    assert len(bins) <= len(best_fit_bins) - (max_steps is None)


def test_documents_round_trip_through_packed_sequences(spark):
    tokenizer = Tokenizer.from_buffer(read_tokenizer(None, packing.DEFAULT_TOKENIZER))
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(prose(n, n) for n in range(1, 60)),
    ]
    packed_df = packing.pack_documents(documents(spark, texts), capacity=64)
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.piece)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert sequences.keys() == check_contiguous_sequences(pieces, 64).keys()

    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert piece.length == 64 or piece.piece == 0
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        tokens_by_doc[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    for doc_id, text in enumerate(texts):
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]


def test_duplicate_rows_are_distributed_across_pools_and_packed_tightly(spark):
    pieces = spark.range(3_000).selectExpr(
        "3 + id % 3 AS length", "'x' AS offset", "1 AS _number"
    )
    packed_df = packing.pack_pieces(pieces, capacity=12, pieces_per_pool=500)
    assert packed_df.columns == ["length", "_number", "sequence_id", "offset"]
    sequences = check_contiguous_sequences(packed_df.collect(), 12)
    assert sum(map(len, sequences.values())) == 3_000
    assert len(sequences) <= 1_015


@pytest.mark.parametrize("length", ["13", "0", "CAST(NULL AS INT)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(PythonException, match="length from 1 to 12"):
        packing.pack_pieces(
            spark.sql(f"SELECT {length} AS length"), capacity=12
        ).collect()
