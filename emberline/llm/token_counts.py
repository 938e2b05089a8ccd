"""Exact token counts for a SentencePiece BPE model, skipping BPE merges for most of the text.

Two lookups are precomputed once from the vocabulary:

* Safe split points. If two bytes are never adjacent in any piece, no merge can join them. A text
  can be split into pre-tokens at all such boundaries, and its token count is the sum of theirs.
* The vocabulary strings that encode to a single token on their own. Not every piece does, since
  the merge order may never produce it.

A pre-token in that set counts as one token. Only the others are encoded, once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from emberline.llm import arrays, texts
from emberline.llm.tokenizer_files import read_tokenizer

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece writes a space as this character, and reads the character itself as a space.
SPACE_MARKER = "▁"
STRINGS_PER_BATCH = 50_000

# Field numbers in SentencePiece's ModelProto, TrainerSpec and NormalizerSpec messages.
TRAINER_SPEC, NORMALIZER_SPEC = 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
ESCAPE_SPACES = 5
BPE_MODEL_TYPE = 2
# Appending this to a serialised model sets normalizer_spec.add_dummy_prefix to false.
NO_DUMMY_PREFIX = bytes([NORMALIZER_SPEC << 3 | 2, 2, ADD_DUMMY_PREFIX << 3, 0])


@dataclass(frozen=True)
class WholeTokens:
    """Precomputed model lookups: single-token `strings` and a `can_cut` flag per byte pair."""

    model: bytes
    text_prefix: bytes
    strings: pa.BinaryArray
    can_cut: np.ndarray

    @classmethod
    def prove(cls, model: bytes) -> WholeTokens:
        """Build the lookups. Raise ValueError if pre-tokens can't be encoded independently."""
        text_prefix = _validate_and_get_text_prefix(model)
        model += NO_DUMMY_PREFIX
        tokenizer = SentencePieceProcessor(model_proto=model)
        pieces = [
            tokenizer.id_to_piece(i).replace(SPACE_MARKER, " ")
            for i in range(tokenizer.vocab_size())
            if not (
                tokenizer.is_byte(i)
                or tokenizer.is_control(i)
                or tokenizer.is_unknown(i)
            )
        ]
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece in pieces:
            piece_bytes = list(piece.encode())
            can_split[piece_bytes[:-1], piece_bytes[1:]] = False
        encoded = tokenizer.encode(pieces, num_threads=1)
        single_tokens = [
            piece.encode() for piece, ids in zip(pieces, encoded) if len(ids) == 1
        ]
        return cls(
            model, text_prefix, pa.array(single_tokens, pa.binary()), can_split.ravel()
        )

    def with_counts(self, docs: DataFrame) -> DataFrame:
        """Like `with_token_counts`, but use these lookups, which may be prebuilt and saved."""
        schema = "n_bytes long, n_tokens long"
        return texts.with_block_analysis(
            docs, self.start_counting, schema, texts.LARGE_BLOCK_BYTES
        )

    def start_counting(self) -> texts.BlockAnalyser:
        return partial(self._count, SentencePieceProcessor(model_proto=self.model))

    def _count(
        self, tokenizer: SentencePieceProcessor, block: pa.BinaryArray
    ) -> dict[str, np.ndarray]:
        pre_tokens, offsets = self._pre_tokens(block)
        encoded = pre_tokens.dictionary_encode()
        is_single_token = pc.is_in(encoded.dictionary, self.strings).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(is_single_token), np.int32)
        unmatched_indices = np.flatnonzero(~is_single_token)
        for start in range(0, len(unmatched_indices), STRINGS_PER_BATCH):
            batch_indices = unmatched_indices[start : start + STRINGS_PER_BATCH]
            strings = texts.as_bytes(encoded.dictionary.take(batch_indices)).tolist()
            counts[batch_indices] = list(
                map(len, tokenizer.encode(strings, num_threads=1))
            )
        return {
            "n_bytes": pc.binary_length(block).cast(pa.int64()),
            "n_tokens": arrays.reduce_segments(
                counts[encoded.indices.to_numpy()], offsets
            ),
        }

    def _pre_tokens(self, block: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return all pre-tokens in the block and each text's offset into them."""
        normalised = [
            (
                self.text_prefix + text.replace(SPACE_MARKER.encode(), b" ")
                if text
                else text
            )
            for text in texts.as_bytes(block)
        ]
        data, text_offsets = arrays.from_binary(pa.array(normalised, pa.binary()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.to_binary(data, boundaries), np.searchsorted(
            boundaries, text_offsets
        )


def with_token_counts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` to every row, without a shuffle.

    The count matches SentencePiece's `encode` on the whole text: no BOS or EOS token is added,
    and strings such as `<s>` are treated as plain text. Null and empty texts have a count of 0.
    """
    return WholeTokens.prove(read_tokenizer(model_path, DEFAULT_MODEL)).with_counts(
        docs
    )


def _validate_and_get_text_prefix(model: bytes) -> bytes:
    """Check that the model's settings allow splitting, and return the prefix it adds to texts."""
    specs = dict(_iter_protobuf_fields(model))
    trainer = dict(_iter_protobuf_fields(specs.get(TRAINER_SPEC, b"")))
    normalizer = dict(_iter_protobuf_fields(specs.get(NORMALIZER_SPEC, b"")))
    requirements = {
        "be a BPE model": trainer.get(MODEL_TYPE) == BPE_MODEL_TYPE,
        "fall back to bytes": trainer.get(BYTE_FALLBACK),
        "put spaces before words": not trainer.get(SPACE_AS_SUFFIX),
        "leave characters as they are": not normalizer.get(CHARACTER_MAP),
        "keep repeated spaces": not normalizer.get(REMOVE_EXTRA_SPACES, True),
        "mark spaces": normalizer.get(ESCAPE_SPACES, True),
    }
    if unmet := [name for name, is_met in requirements.items() if not is_met]:
        raise ValueError(f"the tokenizer must {' and '.join(unmet)}")
    return b" " if normalizer.get(ADD_DUMMY_PREFIX, True) else b""


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs, which SentencePiece doesn't expose."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in (1, 5):
            position += 8 if wire_type == 1 else 4
            continue
        value, position = _read_varint(message, position)
        if wire_type == 2:
            value, position = message[position : position + value], position + value
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
