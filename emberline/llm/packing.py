"""Pack tokenised documents into training sequences, splitting only those that don't fit in one.

A piece that fills a sequence needs no packing and is not shuffled. The remaining pieces are hash
partitioned into pools of bounded size, each with the corpus's length distribution, and every pool
is bin-packed by `bin_completion`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.llm import arrays, texts
from emberline.llm.bin_completion import complete_bins
from emberline.llm.byte_bpe import ChunkEncoder, validate_tokenizer_definition
from emberline.llm.frames import get_unused_column_name
from emberline.llm.tokenizer_files import read_tokenizer
from emberline.plans.scratch import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1_024
EOS_TOKEN_ID = 2
PIECES_PER_POOL = 10_000
PIECE_FIELDS = (
    StructType().add("piece", "integer").add("start", "long").add("length", "long")
)


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise each row, append EOS, and split it into the fewest pieces that fit `capacity`.

    Each piece has a `doc_id`, its index `piece`, its `start` in the document, its `length`, and its
    `ids` as little-endian unsigned 32-bit integers. All but a document's first piece are full. A
    null or empty text yields one piece holding only EOS. Duplicate rows each get their own pieces.
    """
    definition = read_tokenizer(tokenizer_path, DEFAULT_TOKENIZER)
    validate_tokenizer_definition(definition)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(definition)
        for batch in batches:
            offsets = arrays.from_binary(batch["text"])[1]
            for rows in arrays.iter_bounded_slices(offsets, texts.LARGE_BLOCK_BYTES):
                ids, id_offsets = encoder.encode(batch["text"][rows])
                ids = np.insert(ids, id_offsets[1:], eos_token_id).astype(
                    "<i4", copy=False
                )
                yield _build_piece_batch(
                    batch["doc_id"][rows], ids, np.diff(id_offsets) + 1, capacity
                )

    text = F.make_valid_utf8(texts.text_bytes().cast("string")).cast("binary")
    schema = StructType([docs.schema["doc_id"], *PIECE_FIELDS]).add("ids", "binary")
    return docs.select("doc_id", text.alias("text")).mapInArrow(tokenise, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, filling each sequence contiguously from 0.

    Only `length` is read, and it must be between 1 and `capacity`. Empty input returns no rows.
    """
    id_col = get_unused_column_name(pieces, "_number")
    indexed = pieces.withColumn(id_col, F.monotonically_increasing_id())
    indexed = materialize(indexed.drop("sequence_id", "offset"), "pieces")
    is_full = F.col("length").eqNullSafe(capacity)
    # A sequence's id is the id of its first piece.
    full = indexed.filter(is_full).withColumns(
        {"sequence_id": F.col(id_col), "offset": F.lit(0).cast("long")}
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        piece_ids = pool[id_col].to_numpy()
        lengths = pool["length"].to_numpy()
        if not ((lengths >= 1) & (lengths <= capacity)).all():
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        order, first_slots, offsets = _compute_packing_layout(
            lengths, piece_ids, capacity
        )
        packed_pool = pool.take(order).append_column(
            "sequence_id", [piece_ids[order][first_slots]]
        )
        return packed_pool.append_column("offset", [offsets])

    short = indexed.filter(~is_full)
    n_pools = max(1, math.ceil(short.count() / pieces_per_pool))
    packed = short.groupBy(F.pmod(F.xxhash64(id_col), n_pools)).applyInArrow(
        pack_pool, full.schema
    )
    return full.unionByName(packed).drop(id_col)


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split documents with `split_into_pieces` and assign them to sequences with `pack_pieces`."""
    return pack_pieces(
        split_into_pieces(docs, capacity, eos_token_id, tokenizer_path), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' `ids`, `doc_ids` and `lengths` in order."""
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            ids.alias("ids"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, n_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-n_tokens // capacity)
    doc_indices = arrays.offsets_to_segment_ids(arrays.lengths_to_offsets(n_pieces))
    piece_indices = arrays.concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = n_tokens[doc_indices] - capacity * (
        n_pieces[doc_indices] - 1 - piece_indices
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": arrays.to_binary(ids, arrays.lengths_to_offsets(lengths)),
        }
    )


def _compute_packing_layout(
    lengths: np.ndarray, piece_ids: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each packed slot's piece index, the first slot of its sequence, and its offset."""
    bins = complete_bins(lengths.tolist(), capacity)
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    order = np.empty(len(slot_lengths), np.int64)
    order[slot_lengths.argsort(kind="stable")] = np.lexsort(
        (arrays.hash_uint64(piece_ids), lengths)
    )
    n_slots = list(map(len, bins))
    first_slots = arrays.lengths_to_offsets(n_slots)[:-1].repeat(n_slots)
    starts = arrays.lengths_to_offsets(slot_lengths)[:-1]
    return order, first_slots, starts - starts[first_slots]
