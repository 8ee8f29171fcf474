"""Expressions to normalize and validate phone numbers and personal tax IDs (CPFs), which both arrive as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    trim,
    when,
)

# A dialable phone number needs an area code and a subscriber number.
MIN_PHONE_DIGITS = 10

# Prefixes that campaigns add to 11-digit and 10-digit national numbers, respectively.
COUNTRY_CODE = "55"
TEN_DIGIT_PREFIX = "559"

CPF_DIGITS = 11


def digits(column: str) -> Column:
    """Strip everything except ASCII digits. Other Unicode digits are removed because they cannot be dialled."""
    return expr(f"regexp_replace({column}, '[^0-9]+', '')")


def unpadded(text: Column) -> Column:
    """Trim spaces from a numeric string, then strip leading zeros; ``000`` becomes ``0``."""
    return regexp_replace(trim(text), "^0+(?=.)", "")


def digit_count(column: str) -> Column:
    """Count the ASCII digits in a string, returning 0 for null."""
    return coalesce(F.length(digits(column)), lit(0))


def is_dialable(column: str = "phone", min_digits: int = MIN_PHONE_DIGITS) -> Column:
    """Check whether a phone number has enough digits to dial. Never returns null."""
    return digit_count(column) >= min_digits


def dialling_number(column: str = "phone") -> Column:
    """Format a phone number for the campaign sender, or return null if it has too few digits.

    A ten-digit number gets its extra 9 *before* the area code. Senders expect that format, but it is not the
    subscriber's international number; use :func:`e164_number` for that.
    """
    number = digits(column)
    length = F.length(number)
    prefix = (
        when(length == 10, TEN_DIGIT_PREFIX)
        .when(length == 11, COUNTRY_CODE)
        .when(length > 11, "")
    )
    return concat(prefix, number)


def e164_number(column: str = "phone") -> Column:
    """A Brazilian mobile number in international form, such as ``+5511900000001``; null if it is not one."""
    national = regexp_replace(
        digits(column), rf"^0*(?:{COUNTRY_CODE}(?=[0-9]{{10,11}}$))?", ""
    )
    mobile = regexp_replace(national, r"^([0-9]{2})([0-9]{8})$", r"$1\9$2")
    return when(F.length(mobile) == 11, concat(lit(f"+{COUNTRY_CODE}"), mobile))


def is_bare_cpf(column: str = "cpf") -> Column:
    """Check whether a string consists of exactly 11 ASCII digits. Never returns null."""
    return coalesce(col(column).rlike(rf"\A[0-9]{{{CPF_DIGITS}}}\z"), lit(False))


def normalize_cpf(column: str = "cpf") -> Column:
    """Normalize a CPF to its 11 digits. Return null for any other digit count or an all-zero placeholder."""
    return when(
        (digit_count(column) == CPF_DIGITS) & has_nonzero_digit(column), digits(column)
    )


def has_nonzero_digit(column: str) -> Column:
    """Check for a nonzero digit, to exclude all-zero placeholders entered at the point of sale."""
    return col(column).rlike("[1-9]")
