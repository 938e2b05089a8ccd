"""Byte-level BPE tokenization that encodes each distinct word in a block only once.

The pre-tokenizer regex has no lookbehind, and no match extends from a visible character into
whitespace, or from a letter into a period or comma. Text can therefore be split into chunks at
those boundaries, and its token ids are the concatenation of the chunks' ids.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from emberline.llm import arrays, texts

CHUNKS_PER_BATCH = 512
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
MULTIBYTE_SPACE_MARKERS = (0xC2, 0x9A, 0xA0, 0x80, 0x81)


def validate_tokenizer_definition(definition: bytes) -> None:
    """Raise ValueError if a `tokenizers` JSON definition does not support chunked encoding."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    requirements = {
        "split at the byte level": pre_tokenizer.get("type") == "ByteLevel",
        "split by its pattern": pre_tokenizer.get("use_regex", True),
        "add no space in front": not pre_tokenizer.get("add_prefix_space"),
        "leave characters as they are": not config.get("normalizer"),
        "be plain BPE": not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        ),
        "keep added tokens clear of spaces, stops and commas": not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        ),
    }
    if unmet := [name for name, is_met in requirements.items() if not is_met]:
        raise ValueError(f"the tokenizer must {' and '.join(unmet)}")


class ChunkEncoder:
    """Batch encoder whose ids match `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, definition: bytes) -> None:
        # Each task has one core, and Spark provides the parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # The vocabulary represents each byte as one character, except in added tokens.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, block: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        data, text_offsets = arrays.from_binary(block)
        is_boundary = _chunk_boundary_mask(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = arrays.to_binary(data, chunk_offsets).dictionary_encode()
        ids, offsets = arrays.from_lists(
            self._encode_each(chunks.dictionary).take(chunks.indices)
        )
        return ids, offsets[chunk_offsets.searchsorted(text_offsets)]

    def _encode_each(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Encode each chunk. For speed, chunks are concatenated wherever they can be split again."""
        data, offsets = arrays.from_binary(chunks)
        is_batch_boundary = ~_chunk_boundary_mask(data)[offsets]
        is_batch_boundary[::CHUNKS_PER_BATCH] = True
        encoded_batches = (
            self._tokenizer.encode_batch_fast(
                [batch.decode()], add_special_tokens=False
            )[0].ids
            for batch in texts.as_bytes(
                arrays.to_binary(data, offsets[is_batch_boundary])
            )
        )
        ids = np.fromiter(chain.from_iterable(encoded_batches), np.int32)
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.to_lists(ids, token_offsets.searchsorted(offsets))


def _chunk_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of valid chunk starts, over byte offsets 0 to `len(data)` inclusive."""
    is_boundary = np.zeros(len(data) + 1, bool)
    tail = data[2:]
    spaces = np.flatnonzero((tail == ord(" ")) | (tail == ord("\n"))) + 2
    last_byte = data[spaces - 1]
    second_last_byte = data[spaces - 2]
    maybe_multibyte_space = (last_byte >= 0x80) & np.isin(
        second_last_byte, MULTIBYTE_SPACE_MARKERS
    )
    is_boundary[spaces] = (last_byte > ord(" ")) & ~maybe_multibyte_space
    punctuation = np.flatnonzero((tail == ord(".")) | (tail == ord(","))) + 2
    is_boundary[punctuation] = (data[punctuation - 1] | 0x20) - ord("a") < 26
    return is_boundary
