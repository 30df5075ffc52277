"""Column helpers. All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastlab.schemas import MONEY, WIDE_MONEY


def strict_cast(col: str | Column, dtype: T.DataType | str, what: str | None = None) -> Column:
    """Cast text to ``dtype`` and fail the job on a value that does not convert.

    NULL stays NULL. This holds whatever the session's ANSI setting is: a
    value that ``try_cast`` rejects raises an error naming the column.
    """
    c = F.col(col) if isinstance(col, str) else col
    name = what or (col if isinstance(col, str) else "value")
    dname = dtype if isinstance(dtype, str) else dtype.simpleString()
    converted = c.try_cast(dtype)
    fail = F.raise_error(
        F.concat(F.lit(f"cannot read {name} as {dname}: '"), c, F.lit("'"))
    )
    return F.when(c.isNull(), F.lit(None).cast(dtype)).otherwise(F.coalesce(converted, fail.cast(dtype)))


def money(col: str | Column) -> Column:
    """Text or number as ``decimal(14,2)``, rounding half away from zero."""
    return strict_cast(col, MONEY)


def label(col: str | Column) -> Column:
    """Lower-cased label; white space is kept as it is."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def blank_to_null(col: str | Column) -> Column:
    """The empty string becomes NULL; anything else, white space included, is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def floor_zero(x: Column) -> Column:
    """``max(x, 0)``; a NULL ``x`` gives 0 because ``greatest`` skips NULLs."""
    return F.greatest(x, F.lit(0))


def ratio(num: str | Column, den: str | Column, dtype: T.DecimalType, default: Column | None = None) -> Column:
    """Guarded ratio: ``num / den`` rounded half away from zero to ``dtype``
    when ``den > 0``, else ``default`` (0 unless given).

    Both operands are first widened to ``decimal(18,2)`` so the quotient keeps
    20 decimal places before the single rounding to the output scale.
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    q = (n.cast(WIDE_MONEY) / d.cast(WIDE_MONEY)).cast(dtype)
    fallback = F.lit(0).cast(dtype) if default is None else default.cast(dtype)
    return F.when(d > 0, q).otherwise(fallback)
