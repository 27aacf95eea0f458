"""Normalization of manually entered text for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.names import ColumnOrName, as_column

MIN_PHONE_DIGITS = 7


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return F.lower(trim_to_null(text))


def phone_key(phone: ColumnOrName) -> Column:
    """Return a phone number's digits, or null for placeholders (too few digits or all zeros)."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return trim_to_null(
        F.regexp_extract(digits, rf"\A(?!0*\z)[0-9]{{{MIN_PHONE_DIGITS},}}", 0)
    )


def email_key(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address, returning null if it has no ``@``."""
    return F.when(as_column(email).contains("@"), folded(email))
