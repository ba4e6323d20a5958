"""Parse pack sizes from catalogue product names such as ``Bollo Ruvata 4p 156g ZQA 283``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numbers import round_to_tenth
from shelfcast.functions.text import extract_number

# Catalogue names list the product, a piece count, then a weight. A size only matches when it is
# followed by a space.
SHORT_NAME_PATTERN = "^[^0-9]*"
PIECES_PATTERN = "([0-9]+)p "
WEIGHT_PATTERN = "([0-9]+)(Kg|g) "
GRAMS_PER_KILOGRAM = 1000


def short_name(name: Column) -> Column:
    """Extract the untrimmed text before the first digit; empty if the name starts with a digit."""
    return F.regexp_extract(name, SHORT_NAME_PATTERN, 0)


def pieces(name: Column) -> Column:
    """Extract the first piece count in the name, or null if there is none."""
    return extract_number(name, PIECES_PATTERN)


def weight_token(name: Column) -> Column:
    """Extract the first raw weight token, with its unit and trailing space, or null if there is none."""
    return F.regexp_substr(name, F.lit(WEIGHT_PATTERN))


def weight_grams(name: Column) -> Column:
    """Extract the first weight in the name, converted to grams, or null if there is none.

    Only the digits adjacent to the unit are parsed, so ``2.5Kg`` gives 5000.
    """
    grams_per_unit = F.when(
        weight_token(name).contains("Kg"), GRAMS_PER_KILOGRAM
    ).otherwise(1)
    return extract_number(name, WEIGHT_PATTERN) * grams_per_unit


def weight_per_piece(weight: Column, piece_count: Column) -> Column:
    """Return grams per piece rounded to one decimal, or null if the piece count is zero."""
    return round_to_tenth(F.try_divide(weight, piece_count))
