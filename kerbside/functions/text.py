"""Expressions for parsing lines, tokens and numbers from text formats. All regexes run in linear time."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.arrays import take_while

# Regex fragments shared by all text formats.
SPACE = r"[ \t\r\n]"
TOKEN = r"[^ \t\r\n]++"
DIGITS = r"[0-9]{1,9}+"
INTEGER = rf"-?{DIGITS}"
NUMBER = rf"{INTEGER}(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"

# Vocabulary for codes read from images, in the order of the OCR model's scores. The last symbol is padding.
CODE_SYMBOLS = "0123456789abcdefghijklmnopqrstuvwxyz."
CODE_PADDING = CODE_SYMBOLS[-1]


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def build_line_pattern(*fields: str, separator: str = f"{SPACE}++") -> str:
    """Build a regex for a line with exactly these fields, allowing leading and trailing whitespace."""
    return f"{SPACE}*+{separator.join(fields)}{SPACE}*+"


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only whitespace."""
    return matches(line, f"{SPACE}*+")


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping the line endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def non_blank_lines(text: Column) -> Column:
    """Return the non-blank lines of the text."""
    return F.filter(split_lines(text), lambda line: ~is_blank(line))


def take_matching_lines(text: Column, pattern: str) -> Column:
    """Return the non-blank lines before the first one that does not match the regex."""
    return take_while(non_blank_lines(text), lambda line: matches(line, pattern))


def tokens(text: Column) -> Column:
    """Split text into whitespace-delimited tokens."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def parse_leading_integers(text: Column) -> Column:
    """Parse tokens as integers, stopping at the first non-integer token."""
    return take_while(tokens(text), lambda token: matches(token, INTEGER)).cast(
        "array<int>"
    )


def parse_first_number(text: Column) -> Column:
    """Parse the first token as a double, or return null if it is missing or non-numeric."""
    token = F.regexp_extract(text, TOKEN, 0)
    return F.when(matches(token, NUMBER), token.cast("double"))


def parse_numeric_fields(line: Column) -> Column:
    """Parse comma-separated doubles. Fields that are non-numeric or have trailing characters become NaN."""

    def parse_field(field: Column) -> Column:
        return F.when(
            matches(field, f"{SPACE}*+{NUMBER}"), field.cast("double")
        ).otherwise(float("nan"))

    return F.transform(F.split(line, ","), parse_field)


def split_quoted_fields(line: Column) -> Column:
    """Split on commas outside double quotes, preserving the quotes. An unclosed quote extends to the end of line."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(r',((?:[^,"]++|"[^"]*+"?+)*+)'), 1
    )


def remove_chars(text: Column, characters: str = " \t\n") -> Column:
    """Remove all occurrences of the given characters from the text."""
    return F.translate(text, characters, "")


def replace_first(text: Column, old: str, new: str) -> Column:
    """Replace the first occurrence of `old` with `new`."""
    return F.array_join(F.split(text, re.escape(old), 2), new)


def code_to_indices(code: Column, length: int) -> Column:
    """Truncate or pad a code to `length` and encode it as `CODE_SYMBOLS` indices, with -1 for unknown characters."""
    characters = F.split(F.rpad(code, length, CODE_PADDING), "")
    return F.transform(
        characters, lambda character: F.position(character, F.lit(CODE_SYMBOLS)) - 1
    )


def indices_to_code(indices: Column) -> Column:
    """Decode an array of `CODE_SYMBOLS` indices into a code string."""
    return F.array_join(
        F.transform(indices, lambda i: F.substring(F.lit(CODE_SYMBOLS), i + 1, 1)), ""
    )


def left_pad(value: Column | str, width: int, pad: str = " ") -> Column:
    """Cast a value to string and left-pad it to `width`. Longer values are never truncated."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.lpad(text, F.greatest(F.octet_length(text), F.lit(width)), pad)
