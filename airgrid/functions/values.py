"""Reading-value parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that pandas read_csv treats as a missing value by default; with the
# empty string these read as null.
MISSING_VALUE_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# A plain decimal number: optional sign, digits with an optional point
# fraction, optional exponent.  A decimal comma is not a number.
DECIMAL_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def reading_value_is_missing(col: Column | str) -> Column:
    c = _c(col)
    return c.isNull() | c.isin(MISSING_VALUE_TOKENS)


def reading_value_is_invalid(col: Column | str) -> Column:
    """True when the text is neither a missing-value token nor a decimal number."""
    c = _c(col)
    return ~reading_value_is_missing(c) & ~c.rlike(DECIMAL_NUMBER_PATTERN)


def parse_reading_value(col: Column | str) -> Column:
    """Decimal text to double; tokens, null and invalid text give null."""
    c = _c(col)
    return F.when(
        ~reading_value_is_missing(c) & c.rlike(DECIMAL_NUMBER_PATTERN), c.try_cast("double")
    )


def count_or_null(col: Column | str) -> Column:
    """A count with NaN turned into null."""
    c = _c(col)
    return F.when(~F.isnan(c), c)
