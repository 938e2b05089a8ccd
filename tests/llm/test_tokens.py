from __future__ import annotations

import json
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from emberline.llm import byte_bpe, packing, token_counts
from emberline.llm.token_counts import WholeTokens, with_token_counts
from emberline.llm.tokenizer_files import read_tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, prose

UNICODE_SPACES = "\x85\xa0\u1680\u180e\u2000\u200a\u2028\u2029\u202f\u205f\u3000"
FRAGMENTS = [
    *" \n\t\r▁'sé1.,",
    *UNICODE_SPACES,
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
    "<s>",
    "😀",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
)


def block(texts: list[str]) -> pa.BinaryArray:
    return pa.array([text.encode() for text in texts], pa.binary())


@pytest.fixture(scope="module")
def piece_model() -> bytes:
    return read_tokenizer(None, token_counts.DEFAULT_MODEL)


@pytest.fixture(scope="module")
def byte_definition() -> bytes:
    return read_tokenizer(None, packing.DEFAULT_TOKENIZER)


def test_token_counts_match_sentencepiece_on_full_documents(spark, piece_model):
    tokenizer = SentencePieceProcessor(model_proto=piece_model)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 20_000),
        prose(2, lang="bb"),
        prose(3, lang="cc"),
    ]
    actual = collect_by_id(with_token_counts(documents(spark, texts)))
    for doc_id, text in enumerate(text or "" for text in texts):
        expected = len(text.encode()), len(tokenizer.encode(text))
        assert (actual[doc_id].n_bytes, actual[doc_id].n_tokens) == expected


def test_token_counts_match_sentencepiece_on_generated_texts(piece_model):
    tokenizer = SentencePieceProcessor(model_proto=piece_model)
    count_tokens = WholeTokens.prove(piece_model).start_counting()

    @given(TRICKY_TEXTS)
    @settings(deadline=None, derandomize=True, max_examples=200)
    def assert_counts_match(texts):
        assert count_tokens(block(texts))["n_tokens"].tolist() == [
            len(tokenizer.encode(t)) for t in texts
        ]

    assert_counts_match()


def test_single_token_words_skip_bpe_encoding(piece_model, monkeypatch):
    count_tokens = WholeTokens.prove(piece_model).start_counting()
    encoder_inputs = []
    original_encode = SentencePieceProcessor.encode

    def encode_spy(self, strings, **kwargs):
        encoder_inputs.extend(strings)
        return original_encode(self, strings, **kwargs)

    monkeypatch.setattr(SentencePieceProcessor, "encode", encode_spy)
    count_tokens(block(["the house of the kalomine and the kalomine"]))
    assert encoder_inputs == [b" kalomine"]


def test_rejects_model_that_collapses_whitespace(piece_model):
    normalizer_override = [
        token_counts.NORMALIZER_SPEC << 3 | 2,
        2,
        token_counts.REMOVE_EXTRA_SPACES << 3,
        1,
    ]
    with pytest.raises(ValueError, match="keep repeated spaces"):
        WholeTokens.prove(piece_model + bytes(normalizer_override))


def test_chunk_encoder_ids_match_reference_tokenizer(byte_definition):
    tokenizer = Tokenizer.from_buffer(byte_definition)
    encoder = byte_bpe.ChunkEncoder(byte_definition)

    @given(TRICKY_TEXTS | st.just(EDGE_CASE_TEXTS[1:]))
    @settings(deadline=None, derandomize=True, max_examples=300)
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(block(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_ids_match()


def test_rejects_tokenizer_with_normalizer(byte_definition):
    lowercase_definition = json.loads(byte_definition) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="leave characters as they are"):
        byte_bpe.validate_tokenizer_definition(
            json.dumps(lowercase_definition).encode()
        )
