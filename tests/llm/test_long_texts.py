"""Test that chunking texts preserves results and bounds memory use. All texts are synthetic."""

import tracemalloc
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewarden.llm import bpe, language, minhash, text
from lakewarden.llm.folding import fold_each
from lakewarden.llm.text_counts import count_features
from lakewarden.llm.token_automaton import compile_merges
from lakewarden.llm.toxicity import Lexicon
from tests.llm.corpora import generate_text

FRAGMENTS = [
    "bad",
    "b4d",
    "egg",
    "!",
    "$",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "\u0301",
]
FRAGMENTS += [
    "'",
    "s",
    "Σ",
    "漢",
    "\x1c",
    "\u200b",
    "<|endoftext|>",
    "a b c d e f g h ",
]


@pytest.fixture(scope="module")
def kernels(tokenizer):
    probabilities = np.random.default_rng(1).dirichlet(np.ones(language.BUCKETS), 3)
    model = language.LanguageModel(("aa", "bb"), probabilities.astype(np.float32))
    return {
        "language": partial(language.infer_mixtures, model, 0.1),
        "tokens": tokenizer.encode_texts,
        "folding": fold_each,
        "toxicity": Lexicon({"bad": 1.0, "egg bad": 2.0}, ["bad egg"]).measure,
        "quality": count_features,
        "sketch": partial(minhash.sketch, minhash.SimilarityConfig()),
    }


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
    ),
    st.integers(1, 12),
)
def test_results_are_independent_of_chunk_size(kernels, texts, chunk_size):
    column = pa.array(texts)
    expected = {name: kernel(column).to_pylist() for name, kernel in kernels.items()}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(text, "PASSAGE_CHARS", chunk_size)
        assert {
            name: kernel(column).to_pylist() for name, kernel in kernels.items()
        } == expected


def test_added_token_containing_a_space_is_not_split(monkeypatch):
    monkeypatch.setattr(text, "PASSAGE_CHARS", 1)
    vocab = [*(bytes([byte]) for byte in range(256)), b"a b"]
    tokenizer = bpe.BytePairTokenizer(
        "test", compile_merges(vocab, []), vocab, {"a b": 256}
    )
    assert tokenizer.encode_texts(pa.array(["a b\na b"])).to_pylist() == [
        [256, ord("\n"), 256]
    ]


@pytest.mark.parametrize("name", ["language", "tokens", "toxicity", "quality"])
def test_peak_memory_is_bounded_for_long_text(kernels, name):
    column = pa.array([f"{generate_text(Random(1), 1000)}\n" * 1000])
    tracemalloc.start()
    try:
        kernels[name](column)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10 * column.nbytes
