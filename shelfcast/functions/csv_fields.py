"""Strict CSV field parsing for untrusted files.

Spark's CSV reader assumes one schema for all files, drops blank lines and accepts numbers such as
``+5`` or ``1e3``. Validating input files line by line requires the raw text of each field instead.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The missing-value marker and the accepted number formats.
MISSING_TEXT = "NA"
WHOLE_NUMBER_PATTERN = "-?[0-9]+"
DECIMAL_NUMBER_PATTERN = "-?[0-9]+(?:[.][0-9]+)?"

# From narrowest to widest; a column takes the widest type that any of its values needs.
INFERRED_TYPES = ("empty", "int", "bigint", "double", "string")

# Fields that parse unambiguously: unquoted, or quoted with inner quotes escaped by doubling.
WELL_FORMED_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'

# Java's regex engine is recursive, so limit the fields per pattern to avoid a stack overflow.
MAX_MATCHED_FIELDS = 1000


def strip_carriage_return(column: str) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending, if present."""
    return F.expr(
        f"if(endswith(`{column}`, '\\r'), left(`{column}`, length(`{column}`) - 1), `{column}`)"
    )


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a line on separators outside double quotes, preserving the quotes in each field.

    An unterminated quote extends to the end of the line.
    """
    if len(separator) != 1 or separator == '"':
        raise ValueError(
            f"The separator must be one character other than a quote: {separator!r}"
        )
    escaped_sep = re.escape(separator)
    field_pattern = f'{escaped_sep}((?:[^{escaped_sep}"]++|"[^"]*+"?)*+)'
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern)
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(
        F.split(line, escaped_sep)
    )


def without_enclosing_quotes(field: Column) -> Column:
    """Strip the field's enclosing double quotes, if present."""
    return F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")


def is_missing(field: str) -> Column:
    """Check whether the field, quoted or not, is empty or equals the missing-value marker."""
    return F.expr(f"""`{field}` IN ('', '{MISSING_TEXT}', '""', '"{MISSING_TEXT}"')""")


def infer_type_index(value: Column) -> Column:
    """Return the `INFERRED_TYPES` index of the narrowest type that can represent an unquoted value."""
    is_integer = value.rlike(rf"\A{WHOLE_NUMBER_PATTERN}\z")
    bigint_value = F.when(is_integer, value.try_cast("bigint"))
    return (
        F.when(value.isNull(), INFERRED_TYPES.index("empty"))
        .when(bigint_value.try_cast("int").isNotNull(), INFERRED_TYPES.index("int"))
        .when(bigint_value.isNotNull(), INFERRED_TYPES.index("bigint"))
        .when(
            value.rlike(rf"\A{DECIMAL_NUMBER_PATTERN}\z"),
            INFERRED_TYPES.index("double"),
        )
        .otherwise(INFERRED_TYPES.index("string"))
    )


def line_fits_types(
    line: Column, type_indices: Sequence[int], separator: str
) -> Column:
    """Check by regex that each field of a raw line fits its type, given as an `INFERRED_TYPES` index.

    The check is conservative: it returns false whenever parsing would be needed to decide, such as
    for an integer near the limit of its type.
    """
    if (
        len(type_indices) > MAX_MATCHED_FIELDS
        or len(separator) != 1
        or separator in f'0123456789-."{MISSING_TEXT}'
    ):
        return F.lit(False)
    escaped_sep = re.escape(separator)
    number_patterns = ("", "-?[0-9]{1,9}+", "-?[0-9]{1,18}+", DECIMAL_NUMBER_PATTERN)
    value_patterns = (f"(?:{number}|{MISSING_TEXT}|)" for number in number_patterns)
    patterns = [
        *(f'{value}|"{value}"' for value in value_patterns),
        f'"(?:[^"]++|"")*+"|[^{escaped_sep}"]*+',
    ]
    ends = [*[escaped_sep] * (len(type_indices) - 1), r"\z"]
    return line.rlike(
        r"\A"
        + "".join(
            f"(?>(?:{patterns[i]}){end})"
            for i, end in zip(type_indices, ends, strict=True)
        )
    )


def parse_whole_number(field: str, data_type: str) -> Column:
    """Parse the field as an ``int`` or ``bigint``, returning null if it is malformed or out of range."""
    cast_sql = f"""try_cast(btrim(`{field}`, '"') AS {data_type})"""
    return F.expr(
        f"if({_full_match_sql(field, WHOLE_NUMBER_PATTERN)}, {cast_sql}, NULL)"
    )


def parse_numbers(record: Column, field_types: Mapping[str, str]) -> Column:
    """Parse a comma-separated record into a struct of ``int``, ``bigint`` and ``double`` fields.

    The struct is null unless every field is missing or a plain number. Its extra `overflow` field is
    non-null only when an integer overflows its type; an overflowing double becomes infinite.
    """

    def build_field_pattern(data_type: str) -> str:
        number_pattern = (
            DECIMAL_NUMBER_PATTERN if data_type == "double" else WHOLE_NUMBER_PATTERN
        )
        value_pattern = f"(?:{number_pattern}|{MISSING_TEXT})?"
        return f'(?:{value_pattern}|"{value_pattern}")'

    is_well_formed = record.rlike(
        r"\A" + ",".join(map(build_field_pattern, field_types.values())) + r"\z"
    )
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in field_types.items()
    )
    options = {
        "nullValue": MISSING_TEXT,
        "emptyValue": MISSING_TEXT,
        "columnNameOfCorruptRecord": "overflow",
    }
    return F.from_csv(
        F.when(is_well_formed, record), f"{schema}, overflow string", options
    )


def parse_text(field: str) -> Column:
    """Unquote and unescape a well-formed field, returning null if it is missing."""
    unquoted = F.replace(
        without_enclosing_quotes(F.col(field)), F.lit('""'), F.lit('"')
    )
    return F.when(~is_missing(field), unquoted)


def _full_match_sql(field: str, pattern: str) -> str:
    return rf"""`{field}` RLIKE r'\A(?:{pattern}|"{pattern}")\z'"""
