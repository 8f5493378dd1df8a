"""Byte-level BPE encoding and decoding of text columns using a compiled token automaton.

The automaton is compiled once and broadcast; its size depends only on the vocabulary. Tasks
pre-tokenize texts into words and run the automaton once per distinct word. No shuffle is needed.
"""

import hashlib
import json
import re
from collections.abc import Mapping, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from lakewarden.llm.batches import make_arrow_udf, record, sanitize_text
from lakewarden.llm.tables import with_struct_fields
from lakewarden.llm.text import (
    SEPARATORS,
    CharMap,
    sizes_to_bounds,
    map_text_chunks,
    code_points,
    to_binary_array,
    flatten_bytes,
)
from lakewarden.llm.token_automaton import TokenAutomaton, compile_merges

# Each distinct word is encoded once per slice, so use larger slices than the default.
TOKENIZER_SLICE_SIZE = 2**20

# English contraction suffixes that form a separate word after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)


def _char_class(char: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + char)) == 1:
            return char_class
    return _SPACE


_CHAR_CLASSES = CharMap(_char_class)


class BytePairTokenizer:
    """A compiled BPE tokenizer. ``version`` identifies its source file by name and content hash."""

    def __init__(
        self,
        version: str,
        automaton: TokenAutomaton,
        token_bytes: Sequence[bytes],
        added: Mapping[str, int],
    ) -> None:
        self.version = version
        self.automaton = automaton
        self._labels = pa.array([*token_bytes, b""], pa.large_binary())
        self._added = dict(added)
        longest_first = sorted(added, key=len, reverse=True)
        self._added_pattern = (
            re.compile("|".join(map(re.escape, longest_first))) if added else None
        )
        # Chunking a long text must not split an added token.
        self._separators = "".join(
            char for char in SEPARATORS if char not in "".join(added)
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        chunks, offsets = map_text_chunks(
            self._encode_whole, texts.to_pylist(), self._separators
        )
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(chunks))

    def _encode_whole(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        words, offsets = self._split(texts)
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        indices = encoded.indices.to_numpy()
        content, byte_offsets = flatten_bytes(distinct_words)
        token_ids, token_offsets = self.automaton.encode(
            np.frombuffer(content, np.uint8), byte_offsets
        )
        bpe_ids = pa.ListArray.from_arrays(token_offsets, token_ids)
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], bpe_ids.type
        )
        added_indices = pc.index_in(
            distinct_words, pa.array(list(self._added), distinct_words.type)
        )
        ids_by_word = pc.coalesce(added_ids.take(added_indices), bpe_ids).take(indices)
        return ids_by_word.values, ids_by_word.offsets.to_numpy()[offsets]

    def decode_ids(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text by concatenating the bytes of its tokens."""
        unknown_id = len(self._labels) - 1
        token_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._labels.take(
            np.where((token_ids < 0) | (token_ids > unknown_id), unknown_id, token_ids)
        )
        content, byte_offsets = flatten_bytes(token_bytes)
        offsets = sizes_to_bounds(pc.list_value_length(ids).fill_null(0).to_numpy())
        text_bytes = to_binary_array(content, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [value.decode(errors="replace") for value in text_bytes], pa.string()
        )

    def count_tokens(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        return pc.list_value_length(self.encode_texts(texts)).cast(pa.int64())

    def encode_and_decode(self, texts: pa.Array) -> pa.StructArray:
        """Return the token ids of each text and the text decoded from them."""
        ids = self.encode_texts(texts)
        return record(token_ids=ids, decoded=self.decode_ids(ids))

    def _split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts into words, with per-text offsets. An added token is one word."""
        codepoints, offsets = code_points(texts)
        added_spans = [
            (start + match.start(), start + match.end())
            for text, start in zip(texts if self._added_pattern else (), offsets)
            for match in self._added_pattern.finditer(text)
        ]
        is_boundary = np.zeros(len(codepoints) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(added_spans, np.int64)] = True
        is_word_start = _find_word_starts(codepoints, is_boundary)
        for start, end in added_spans:
            is_word_start[start + 1 : end] = False
        content = pa.py_buffer("".join(texts).encode())
        is_char_start = np.append(np.frombuffer(content, np.uint8) & 0xC0 != 0x80, True)
        word_starts = np.flatnonzero(is_word_start)
        words = to_binary_array(content, np.flatnonzero(is_char_start)[word_starts])
        return words, np.searchsorted(word_starts, offsets)


def _find_word_starts(codepoints: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word starts. No word crosses a position set in ``is_boundary``.

    A word is a contraction or a run of characters of the same class. When text follows a whitespace
    run, the run's last character is split off; if it is a plain space, it prefixes the next word.
    """
    classes = _CHAR_CLASSES(codepoints)
    is_space = classes == _SPACE
    is_start = is_boundary.copy()
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (codepoints[:-1] != ord(" "))
    is_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    apostrophes = np.flatnonzero(is_start[:-1] & (codepoints == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[codepoints[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def load_tokenizer(path: str | Path) -> BytePairTokenizer:
    """Load and compile a byte-level BPE tokenizer from a ``tokenizers`` JSON file.

    Its truncation, padding and post-processor are not used. Any other setting that would change
    the ids raises ``ValueError`` instead of being ignored.
    """
    content = Path(path).read_bytes()
    config = json.loads(content)
    _check_supported(config)
    vocabulary = config["model"]["vocab"]
    merges = config["model"]["merges"]
    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    token_bytes = [b""] * (max([*vocabulary.values(), *added.values()]) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = _token_to_bytes(token)
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    merge_ids = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
    automaton = compile_merges(tuple(token_bytes), merge_ids)
    for token, token_id in added.items():
        token_bytes[token_id] = _token_to_bytes(token)
    version = f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}"
    return BytePairTokenizer(version, automaton, token_bytes, added)


def encode(
    docs: DataFrame, tokenizer: BytePairTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add the untruncated ``token_ids`` of each text. A null or empty text gives an empty list.

    No special tokens are inserted, but any that appear literally in a text are mapped to their ids.
    """
    encode_udf = make_arrow_udf(
        docs.sparkSession, tokenizer.encode_texts, "array<int>", TOKENIZER_SLICE_SIZE
    )
    return docs.withColumn("token_ids", encode_udf(sanitize_text(text_col)))


def decode(
    df: DataFrame, tokenizer: BytePairTokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add the ``decoded`` text of each list of ids, special tokens included.

    A null or empty list gives an empty string. Null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    decode_udf = make_arrow_udf(df.sparkSession, tokenizer.decode_ids, "string")
    return df.withColumn("decoded", decode_udf(col(ids_col)))


def round_trip(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    text_col: str = "text",
    decoded: str = "decoded",
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` into column ``decoded``, in one transfer to Python."""
    return_type = "token_ids array<int>, decoded string"
    round_trip_udf = make_arrow_udf(
        docs.sparkSession,
        tokenizer.encode_and_decode,
        return_type,
        TOKENIZER_SLICE_SIZE,
    )
    return with_struct_fields(
        docs, round_trip_udf(sanitize_text(text_col)), decoded=decoded
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    unsupported = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normalizer": config["normalizer"],
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel",
        "unsplit texts": not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{option: model.get(option) for option in options},
        **{
            flag: any(token[flag] for token in config["added_tokens"]) for flag in flags
        },
    }
    if violations := [name for name, is_used in unsupported.items() if is_used]:
        raise ValueError(
            f"only plain byte-level BPE is supported, not {', '.join(violations)}"
        )


def _token_to_bytes(token: str) -> bytes:
    """Convert a token to bytes, falling back to UTF-8 if it is outside the byte alphabet."""
    char_to_byte = _byte_alphabet()
    if all(char in char_to_byte for char in token):
        return bytes(char_to_byte[char] for char in token)
    return token.encode()


@cache
def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes are unchanged; others start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + k): b for k, b in enumerate(remapped)
    }
