"""Error message normalization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    substring_index,
    translate,
    trim,
)

# Anchoring at the word start and using possessive quantifiers keeps matching linear on long words.
_WORD_WITH_DIGIT = "(?<![a-z0-9])[a-z]*+[0-9][a-z0-9]*+"
_STACK_FRAME_LINE = r'\n(\t| +at | +File ").*'


def error_signature(message: Column) -> Column:
    """Normalize the first line: lowercase ASCII, mask numbers and ids, and collapse whitespace."""
    return _mask_variable_tokens(substring_index(message, "\n", 1))


def error_template(message: Column) -> Column:
    """Apply the ``error_signature`` normalization to the whole message, excluding stack frames."""
    return _mask_variable_tokens(regexp_replace(message, _STACK_FRAME_LINE, ""))


def _mask_variable_tokens(text: Column) -> Column:
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    masked = regexp_replace(lowercased, _WORD_WITH_DIGIT, "#")
    return trim(regexp_replace(masked, r"[ \t\r\n]+", " "))
