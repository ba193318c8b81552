"""Column expressions for reading delimited export text line by line.

Exports arrive as lines of text. These expressions split a line into fields
with quote handling, null the missing-value tokens and parse numbers, all as
built-in Spark expressions so that parsing stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmix.config import DELIMITER, NULL_TOKENS

BOM = "\ufeff"

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


# Characters that keep a one-character Java split pattern off its literal
# fast path.
REGEX_META = ".$|()[{^?*+\\"


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop a trailing carriage return, and a byte-order mark at file start."""
    text = F.when(
        line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)
    ).otherwise(line)
    return F.when(
        (line_no == 0) & text.startswith(BOM), F.substring(text, F.lit(2), F.length(text))
    ).otherwise(text)


def split_pattern(sep: str) -> str:
    """Java pattern matching ``sep`` literally; a plain one-character
    separator is passed as is so the split takes its no-regex fast path."""
    if len(sep) == 1 and sep not in REGEX_META:
        return sep
    return "\\Q" + sep + "\\E"


def split_raw(line: Column, sep: str = DELIMITER) -> Column:
    """Split one line into its fields, quoted fields still quoted.

    ``sep`` separates fields; a field wholly enclosed in double quotes may hold
    the separator. Lines without any quote take the fast path of a plain
    split. An empty line gives one empty field, as does every empty field
    between separators. Pair with ``unquote`` on the fields that are used.
    """
    q = "\\Q" + sep + "\\E"
    field_pattern = q + r'("(?:[^"]++|"")*+"(?=' + q + r"|$)|(?:(?!" + q + r").)*+)"
    quoted = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(field_pattern), 1)
    plain = F.split(line, split_pattern(sep), -1)
    return F.when(F.instr(line, '"') == 0, plain).otherwise(quoted)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes of a quoted field and undouble inner quotes."""
    return F.when(
        (F.length(field) >= 2) & field.startswith('"') & field.endswith('"'),
        F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def split_fields(line: Column, sep: str = DELIMITER) -> Column:
    """Split one line into its unquoted fields (see ``split_raw``)."""
    return F.transform(split_raw(line, sep), unquote)


def null_tokens(value: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Null for a missing-value token, the text itself otherwise."""
    return F.when(value.isin(list(tokens)), F.lit(None).cast("string")).otherwise(value)


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Double for number text (after null tokens are nulled), else null."""
    return F.when(is_number(text), text.cast("double"))
