"""Text cleaning and number parsing for hand-typed spreadsheet cells.

Cells arrive as the text that was typed (``1,000``, ``合计``, ``''``, full-width
digits).  These helpers turn them into typed values with built-in Spark
expressions only, so they stay inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.constants import NUMBER_WHITESPACE, SENTINELS

MONEY = "decimal(20,4)"
CONVERTED = "decimal(37,8)"
RATE = "decimal(16,4)"
MEMO_RATE = "decimal(20,8)"

# Optional sign, ASCII digits, optional '.' fraction.  Java's [0-9] does not
# match full-width digits, which is what we want, and \z, unlike $, does not
# overlook a final line break.
NUMERIC_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
SIGNED_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"
UNSIGNED_NUMBER = r"[0-9]+(\.[0-9]+)?"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c) -> Column:
    """Join key form of a hand-typed name: upper-cased, trailing spaces removed."""
    return F.upper(F.rtrim(_col(c)))


def strip_number(c) -> Column:
    """Remove spaces, tabs, CR and LF around an account, phone or card number.

    Leading zeros stay because the value stays text.
    """
    return F.btrim(_col(c), F.lit(NUMBER_WHITESPACE))


def null_sentinel(c) -> Column:
    """NULL for cells whose whole text is one of the export sentinels."""
    c = _col(c)
    return F.when(~c.isin(*SENTINELS), c)


def _space_trimmed(c) -> Column:
    return F.trim(_col(c))


def is_numeric_text(c) -> Column:
    """True when the cell, trimmed of spaces, is a plain signed decimal number.

    ``'0'``, ``'-5'`` and ``'12.5'`` qualify; ``'1,000'``, labels, blanks,
    NULL and full-width digits do not (NULL gives false, never NULL).
    """
    return F.coalesce(_space_trimmed(c).rlike(NUMERIC_PATTERN), F.lit(False))


def numeric_text(c, dtype: str = MONEY) -> Column:
    """The value of a numeric-text cell, NULL for anything else."""
    t = _space_trimmed(c)
    return F.when(t.rlike(NUMERIC_PATTERN), t.try_cast(dtype))


def integer_text(c) -> Column:
    """The value of an integer-text cell as BIGINT, NULL otherwise."""
    t = _space_trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def without_commas(c) -> Column:
    return F.replace(_col(c), F.lit(","), F.lit(""))


def comma_number(c, dtype: str = MONEY) -> Column:
    """Commas removed, then parsed as numeric text; NULL when that fails."""
    return numeric_text(without_commas(c), dtype)


def first_number(c, dtype: str = MONEY) -> Column:
    """Commas removed, then the first signed number found anywhere in the text."""
    return F.regexp_substr(without_commas(c), F.lit(SIGNED_NUMBER)).try_cast(dtype)


def first_unsigned_number(c, dtype: str = MONEY) -> Column:
    """The first unsigned integer or decimal found in the text."""
    return F.regexp_substr(_col(c), F.lit(UNSIGNED_NUMBER)).try_cast(dtype)
