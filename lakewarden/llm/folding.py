"""Fold leetspeak and homoglyphs, so that ``1D10T`` and a Cyrillic ``іdіоt`` both become ``idiot``.

Accents are preserved because they distinguish words in most languages that use them.
"""

import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lakewarden.llm.text import (
    CharMap,
    sizes_to_bounds,
    code_points,
    iter_text_chunks,
    segment_sums,
)

# Cyrillic, Greek and rare Latin letters that look like a plain Latin one.
HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвЬьΒβ",
    "c": "Ссς",
    "d": "Ԁԁ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НнҺһΗ",
    "i": "ıІіӀӏΙι",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "q": "Ԛԛ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "Ԝԝω",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}

# Leetspeak digits and symbols used in place of letters.
DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
}
SIGNS = {"!": "i", "$": "s", "@": "a"}
MAX_CONSECUTIVE_SIGNS = 2

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_INVISIBLE = 0
_SPACE = ord(" ")
_FIRST_LETTER = ord("a")


def _fold_char(char: str) -> int:
    category = unicodedata.category(char)
    if category in ("Cf", "Mn", "Me"):
        return _INVISIBLE
    if char.isalnum() or category == "Mc" or char in SIGNS:
        lower = char.lower()[0]
        return ord(
            _HOMOGLYPH_TO_LATIN.get(char) or _HOMOGLYPH_TO_LATIN.get(lower, lower)
        )
    return _SPACE


_FOLD_MAP = CharMap(_fold_char)
_LEETSPEAK_MAP = CharMap(lambda char: ord((DIGITS | SIGNS).get(char, char)))


def fold_texts(texts: list[str]) -> tuple[str, np.ndarray]:
    """Fold and concatenate all texts, returning the combined string and per-text offsets.

    Each text becomes its lowercased words, with one space before each word and after the last.
    Digits and symbols count as letters only when adjacent to one, so numbers are preserved.
    """
    parts, sizes = [], np.ones(len(texts), np.int64)
    for span, chunk in iter_text_chunks(texts):
        folded, offsets = _fold_chunk(chunk)
        # Consecutive chunks of a text share a boundary space, so drop the duplicate.
        parts.append(folded[1:] if parts else folded)
        sizes[span] += np.diff(offsets) - 1
    return "".join(parts), sizes_to_bounds(sizes)


def _fold_chunk(texts: list[str]) -> tuple[str, np.ndarray]:
    codepoints, offsets = code_points(
        [f" {unicodedata.normalize('NFKC', text)} " for text in texts]
    )
    chars = _FOLD_MAP(codepoints)
    chars, offsets = _filter_chars(chars, offsets, chars != _INVISIBLE)

    exclamations = np.flatnonzero(chars == ord("!"))
    chars[exclamations[chars[_run_neighbours(exclamations)[1]] == _SPACE]] = _SPACE
    indices = np.flatnonzero((chars > _SPACE) & (chars < _FIRST_LETTER))
    is_symbol = np.isin(chars[indices], [ord(symbol) for symbol in SIGNS])
    symbol_indices = indices[is_symbol]
    digit_indices = indices[~is_symbol]
    before, after = _run_neighbours(symbol_indices)
    in_word = np.maximum(chars[before], chars[after]) != _SPACE
    in_word &= after - before - 1 <= MAX_CONSECUTIVE_SIGNS
    chars[symbol_indices] = np.where(
        in_word, _LEETSPEAK_MAP(chars[symbol_indices]), _SPACE
    )
    before, after = _run_neighbours(digit_indices)
    digit_indices = digit_indices[
        np.maximum(chars[before], chars[after]) >= _FIRST_LETTER
    ]
    chars[digit_indices] = _LEETSPEAK_MAP(chars[digit_indices])

    keep_mask = (chars != _SPACE) | (np.roll(chars, 1) != _SPACE)
    keep_mask[offsets[:-1]] = True
    chars, offsets = _filter_chars(chars, offsets, keep_mask)
    return chars.astype("<u4").tobytes().decode("utf-32-le"), offsets


def skeleton(folded: str) -> str:
    """Map "l" to "i" for comparing folded words, since "1" and "I" can stand for either."""
    return folded.replace("l", "i")


def fold_each(texts: pa.Array) -> pa.Array:
    """Return the folded words of each text, separated by single spaces."""
    folded, offsets = fold_texts(texts.to_pylist())
    parts = [folded[start:end].strip() for start, end in pairwise(offsets)]
    return pa.array(parts, pa.string())


def _filter_chars(
    chars: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        (chars, offsets)
        if mask.all()
        else (chars[mask], sizes_to_bounds(segment_sums(mask, offsets)))
    )


def _run_neighbours(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each index, return the positions just before and after its run of consecutive indices."""
    starts = np.flatnonzero(np.diff(indices, prepend=-2) != 1)
    lengths = np.diff(starts, append=len(indices))
    return np.repeat(indices[starts] - 1, lengths), np.repeat(
        indices[starts] + lengths, lengths
    )
