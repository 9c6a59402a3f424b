"""Text expressions: token lists, CSV records and strict number parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

# Strings that represent null in source files.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
# Additional null markers exported by spreadsheets, DataFrame libraries and C programs.
EXPORTED_NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_SPACE = r"\p{IsWhite_Space}"
_OUTER_SPACE = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"

_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_PLAIN_INTEGER = r"\A-?+\d++(?:\.0*+)?+\z"

# Matches one CSV field. Possessive quantifiers avoid a stack overflow on long fields.
_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD = rf'"{_QUOTED_BODY}"[^,]*+|(?!")[^,]*+'
_PLAIN_FIELD = r'"[^",]*+"|[^",]*+'


def strip_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def strip_trailing_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def has_unclosed_quote(text: Column) -> Column:
    """Return whether the CSV text ends inside a quoted field."""
    return text.contains('"') & ~F.concat(text, F.lit(",")).rlike(
        rf"\A(?:(?:{_FIELD}),)*+\z"
    )


def has_unquoted_carriage_return(text: Column) -> Column:
    """Return whether the CSV text contains a carriage return that is not enclosed in quotes."""
    return F.regexp_replace(text, rf'(?<![^,\r])"{_QUOTED_BODY}"', "").contains("\r")


def csv_fields(line: Column) -> Column:
    """Split a CSV record into unquoted fields, or return null if it has an unclosed quote.

    A quote is only special at the start of a field. Most lines have no embedded commas or quotes,
    so they take a fast path that splits on commas.
    """
    terminated = F.concat(line, F.lit(","))
    raw_fields = F.regexp_extract_all(terminated, F.lit(rf"\G({_FIELD}),"), 1)
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(
            terminated.rlike(rf"\A(?:(?:{_PLAIN_FIELD}),)*+\z"),
            F.split(F.replace(line, F.lit('"')), ","),
        )
        .when(~has_unclosed_quote(line), F.transform(raw_fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    body = F.regexp_extract(field, rf'\A"({_QUOTED_BODY})"', 1)
    after_closing_quote = F.substr(field, F.length(body) + 3)
    unquoted = F.concat(F.replace(body, F.lit('""'), F.lit('"')), after_closing_quote)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_value(
    text: Column, data_type: DataType, null_markers: Sequence[str] = NULL_MARKERS
) -> Column:
    """Cast a raw field to ``data_type``. Null markers and malformed numbers become null.

    Numbers must be in decimal notation. Integer types accept only in-range whole values, such as 7.0.
    """
    if isinstance(data_type, StringType):
        return F.when(~text.isin(*null_markers), text)
    if not isinstance(data_type, NumericType):
        return text.try_cast(data_type)
    if not isinstance(data_type, IntegralType):
        return F.when(text.rlike(_DECIMAL), text.try_cast(data_type))
    # The decimal cast preserves all 19 digits of a large ID; the double cast is only a pre-check.
    as_double = text.try_cast("double")
    as_decimal = text.try_cast("decimal(38,18)")
    is_integral = (
        text.rlike(_DECIMAL)
        & (F.abs(as_double) < 1e19)
        & (as_double % 1 == 0)
        & (as_decimal % 1 == 0)
    )
    integer_part = F.substring_index(text, ".", 1)
    return F.when(text.rlike(_PLAIN_INTEGER), integer_part.try_cast(data_type)).when(
        is_integral, as_decimal.try_cast(data_type)
    )
