"""Test the token automaton against naive BPE, and the tokenizer against ``tokenizers``."""

import hashlib
import os
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewarden.llm import bpe, queries
from lakewarden.llm.token_automaton import compile_merges
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    read_input_rows,
    table,
    with_colliding_columns,
)
from tests.support import collect_tuples

FRAGMENTS = [
    "a",
    "the",
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "ll",
    "'re",
    "00",
    "=",
    "é",
    "漢",
    "\xa0",
]
FRAGMENTS += ["\x1c", "\0", "\U0001f600", "<|endoftext|>", "<|"]


def random_merges(seed):
    rng = Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices([*b"aabb", *range(256, len(vocab))], k=2)
        if (token_bytes := vocab[left] + vocab[right]) not in vocab and len(
            token_bytes
        ) <= 5:
            merges.append((left, right, len(vocab)))
            vocab.append(token_bytes)
    return vocab, merges


def reference_bpe_merge(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_exactly_the_reference_encodings(seed):
    vocab, merges = random_merges(seed)
    automaton = compile_merges(vocab, merges)
    words = list(product(b"ab", repeat=8))
    encoded, offsets = automaton.encode(
        np.array(words, np.uint8).ravel(), 8 * np.arange(257)
    )
    for word, token_ids in zip(words, np.split(encoded, offsets[1:-1]), strict=True):
        assert token_ids.tolist() == reference_bpe_merge(word, merges)
    for tokens in product([*b"ab", *range(256, len(vocab))], repeat=3):
        word = b"".join(vocab[token] for token in tokens)
        assert automaton.accepts(tokens) == (
            list(tokens) == reference_bpe_merge(word, merges)
        )


def test_rejects_out_of_order_merges():
    vocab = [*(bytes([byte]) for byte in range(256)), b"ab", b"abc"]
    with pytest.raises(ValueError, match="out of order"):
        compile_merges(vocab, [(256, ord("c"), 257), (*b"ab", 256)])


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="only plain byte-level"):
        bpe.load_tokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encode_matches_library_and_round_trips(tokenizer, library_tokenizer, texts):
    ids = tokenizer.encode_texts(pa.array(texts))
    assert ids.to_pylist() == [library_tokenizer.encode(text).ids for text in texts]
    assert tokenizer.decode_ids(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_library(tokenizer, library_tokenizer, ids):
    decoded = tokenizer.decode_ids(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library_tokenizer.decode(ids, skip_special_tokens=False)
    ]


def test_handles_edge_case_rows(spark, tokenizer, library_tokenizer):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "=" * 20_001,
        "ab" * 20_000,
        "many words " * 70_000,
    ]
    encoded_df = bpe.encode(
        with_colliding_columns(documents(spark, texts), "token_ids"), tokenizer
    )
    assert collect_tuples(
        bpe.decode(encoded_df, tokenizer), "doc_id", "token_ids", "decoded"
    ) == [
        (doc_id, library_tokenizer.encode(text or "").ids, text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert_colliding_columns_preserved(encoded_df)


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    df = table(
        spark, "token_ids array<int>", [(None,), ([],), ([None, -1, 64, 10**6],)]
    )
    assert collect_tuples(bpe.decode(df, tokenizer), "decoded") == [
        ("",),
        ("",),
        ("a",),
    ]


def test_query_matches_library(spark, sample_dir, library_tokenizer):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in read_input_rows(sample_dir, "documents", "doc_id", "text"):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        )
    assert collect_tuples(queries.token_digests(spark, sample_dir)) == expected
