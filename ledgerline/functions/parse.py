"""Lenient parsing of text columns: numbers and dates that become null when unparsable."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_space

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# and an optional exponent. Thousands separators, currency signs, 'NaN', 'inf' and
# Java-style suffixes such as '1d' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Whole numbers: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# ISO calendar date text.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def to_number_or_null(text: Column) -> Column:
    """Decimal text (surrounding white space ignored) as a double, else null."""
    t = strip_space(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def non_negative_or_null(x: Column) -> Column:
    """Keeps zero and positive numbers; negative numbers and NaN become null."""
    return F.when((x >= 0) & ~F.isnan(x), x)


def price_or_null(text: Column) -> Column:
    """A price: decimal text, with unparsable and negative values as null and 0 kept."""
    return non_negative_or_null(to_number_or_null(text))


def iso_date_or_null(text: Column) -> Column:
    """An existing ISO ``YYYY-MM-DD`` date after trimming, else null.

    Only this one format is accepted, so the result never depends on row order.
    """
    t = strip_space(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def nan_to_null(x: Column) -> Column:
    """NaN is treated as missing."""
    return F.when(~F.isnan(x), x)


def parse_json_or_null(text: Column) -> Column:
    """JSON text as VARIANT, null if invalid; of a repeated key the last value counts.

    Spark refuses objects with repeated keys unless the session allows them, so this sets
    ``spark.sql.variant.allowDuplicateKeys``.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)
