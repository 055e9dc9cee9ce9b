"""Small text helpers shared by the filters and the signature parser."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_whitespace(text: Column) -> Column:
    """Remove surrounding white space, tabs and line breaks included (``trim`` keeps tabs)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def name_before_paren(function_name: Column) -> Column:
    """The function name before the first '(' of a signature."""
    return F.substring_index(function_name, "(", 1)


def json_string(text: Column) -> Column:
    """``text`` as a quoted JSON string literal."""
    escaped = F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), '"', '\\\\"')
    return F.concat(F.lit('"'), escaped, F.lit('"'))
