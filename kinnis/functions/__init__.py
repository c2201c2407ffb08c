"""Column functions: collation key, text tests, time helpers and random draws."""

from kinnis.functions.text import (
    DEFAULT_AS_OF, as_of_literal, byte_length, char_length, fold, has_text,
    minus_days, norm_enum, to_seconds, trim_spaces,
)

__all__ = [
    "DEFAULT_AS_OF", "as_of_literal", "byte_length", "char_length", "fold",
    "has_text", "minus_days", "norm_enum", "to_seconds", "trim_spaces",
]
