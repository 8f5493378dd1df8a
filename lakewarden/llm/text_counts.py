"""Count features used by the quality rules. Words are delimited by ASCII whitespace.

- ``n_words``: number of words. ``word_chars``: total code points in those words.
- ``n_symbols``, ``n_non_letters``, ``n_capitals``: non-whitespace characters of each class.
- ``n_lines``: non-blank lines. ``n_dup_lines``: those that duplicate an earlier line.
- ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
- ``n_doubled_words``: words equal to the preceding word.
"""

import numpy as np
import pyarrow as pa

from lakewarden.llm.batches import record
from lakewarden.llm.text import (
    CharMap,
    code_points,
    segment_ids,
    iter_text_chunks,
    segment_sums,
    window_hashes,
    word_hashes,
)

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_non_letters",
    "n_capitals",
    "n_doubled_words",
)

_BLANK, _LETTER, _CAPITAL, _OTHER, _SYMBOL = range(5)


def _char_class(char: str) -> int:
    if char.isalpha():
        return _CAPITAL if char.isupper() else _LETTER
    return _BLANK if char in WHITE_SPACE else _SYMBOL if char in SYMBOLS else _OTHER


_CHAR_CLASSES = CharMap(_char_class)


def count_features(texts: pa.Array) -> pa.StructArray:
    """Compute all ``COUNT_COLUMNS`` for each text."""
    strings = texts.to_pylist()
    word_chars, n_symbols, n_non_letters, n_capitals = _count_characters(strings)
    words, bounds = word_hashes(texts)
    # Salt each hash with its text's index so that words only match within the same text.
    words = words + segment_ids(bounds).astype(np.uint64)
    lines_by_text = [
        [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        for text in strings
    ]
    is_doubled = np.zeros(len(words), bool)
    is_doubled[1:] = words[1:] == words[:-1]
    return record(
        n_words=np.diff(bounds),
        word_chars=word_chars,
        n_symbols=n_symbols,
        n_dup_lines=[len(lines) - len(set(lines)) for lines in lines_by_text],
        n_repeat_words=segment_sums(_in_repeated_window(words, bounds), bounds),
        n_lines=[len(lines) for lines in lines_by_text],
        n_non_letters=n_non_letters,
        n_capitals=n_capitals,
        n_doubled_words=segment_sums(is_doubled, bounds),
    )


def _count_characters(texts: list[str]) -> np.ndarray:
    """Count non-whitespace characters per text, and the symbols, non-letters and capitals among them."""
    totals = np.zeros((4, len(texts)), np.int64)
    for text_slice, chunks in iter_text_chunks(texts):
        points, bounds = code_points(chunks)
        classes = _CHAR_CLASSES(points)
        masks = (
            classes != _BLANK,
            classes == _SYMBOL,
            classes >= _OTHER,
            classes == _CAPITAL,
        )
        totals[:, text_slice] += [segment_sums(mask, bounds) for mask in masks]
    return totals


def _in_repeated_window(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    hashes, is_full_width = window_hashes(words, bounds, REPEAT_WINDOW)
    starts = np.flatnonzero(is_full_width)
    ngram_ids = pa.array(hashes[starts]).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered
