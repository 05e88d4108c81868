"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that CSV exports of the vaccination source use for a missing value,
# besides null and the empty string.  Matched exactly, without trimming.
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

DATE_FORMAT = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _or_fail(parsed: Column, text: Column, message: str) -> Column:
    """`parsed`, which is written once, so that each text is parsed once; the job fails if it is null for a text."""
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(F.concat(F.lit(message), text))))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other double, null included, is unchanged."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def missing_to_null(c: str | Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null, empty text and the exact missing-value tokens become null."""
    c = _col(c)
    return F.when(~c.isin("", *tokens), c)


def parse_date_strict(c: str | Column, name: str = "date", fmt: str = DATE_FORMAT) -> Column:
    """Parse date text; null stays null and invalid text fails the job.

    The failure does not depend on the session's ANSI setting: the parse is
    tolerant and a non-null text that yields no date raises explicitly.
    """
    return _or_fail(F.try_to_date(_col(c), fmt), _col(c), f"invalid {name} text, expected {fmt}: ")


_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_double_strict(c: str | Column, name: str = "value") -> Column:
    """Parse decimal or exponent text as a double; invalid text fails the job.

    Texts that a cast would also take, such as '1d', 'inf' or 'NAN', are invalid.
    """
    c = _col(c)
    return _or_fail(F.when(c.rlike(_NUMBER_TEXT), c.try_cast("double")), c, f"invalid number text in {name}: ")


def count_delimited_items(c: str | Column, delimiter: str = ",") -> Column:
    """Number of pieces when the text is cut at every literal delimiter.

    Empty and repeated pieces count and nothing is trimmed, so 'A,' gives 2.
    A null text gives null.
    """
    c = _col(c)
    return F.array_size(F.split(c, re.escape(delimiter), -1)).cast("int")


def rate_per_capita(numerator: str | Column, population: str | Column, scale: float) -> Column:
    """(numerator / population) * scale, dividing first; null for a null operand or zero divisor."""
    return F.try_divide(_col(numerator), _col(population)) * F.lit(float(scale))


def round_half_even(c: str | Column, digits: int = 1) -> Column:
    """Round to `digits` decimals as rint(x * 10^d) / 10^d, so halves go to even."""
    factor = float(10 ** digits)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)
