"""Exact means and deviations as text, rounded once, halves to the even digit.

Values are whole numbers of some unit, held as ``decimal(38,0)``, and so are
their sums and the sums of their squares. Results are rounded from these exact
sums by comparing whole numbers, never from a quotient that was rounded before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def _with(f: Callable[..., Column], *values: Column) -> Column:
    """``f`` of values that are computed once, however often ``f`` uses them."""
    packed = F.array(F.struct(*[v.alias(f"v{i}") for i, v in enumerate(values)]))
    return F.transform(packed, lambda x: f(*[x[f"v{i}"] for i in range(len(values))]))[0]


def _odd(n: Column) -> Column:
    return n % 2 == 1


def quotient(value: Column, by: Column) -> Column:
    """``value / by`` to the nearest whole number, for a value of either sign and ``by`` above 0."""
    def rounded(value: Column, by: Column, down: Column) -> Column:
        rest = 2 * (F.abs(value) - (down * by).cast(WHOLE))
        up = F.when((rest > by) | ((rest == by) & _odd(down)), 1).otherwise(0)
        return F.signum(value).cast("long") * (down + up)

    return _with(lambda v, d: _with(lambda down: rounded(v, d, down),
                                    F.call_function("div", F.abs(v), d)), value, by)


def root_quotient(square: Column, by: Column) -> Column:
    """``sqrt(square) / by`` to the nearest whole number, for ``square`` from 0 and ``by`` above 0.

    The floating-point result is off by one at most. It is put right by
    comparing squares: a result of n + 1/2 or more has 4 * square >= ((2n + 1) * by) ** 2.
    """
    def rounded(square: Column, by: Column, first: Column) -> Column:
        def passed(n: Column) -> Column:
            half = ((2 * n + 1).cast(WHOLE) * by).cast(WHOLE)
            return _with(lambda low, high: (high > low) | ((high == low) & _odd(n)),
                         (half * half).cast(WHOLE), (4 * square).cast(WHOLE))

        return first + sum((F.when(passed(first + i), 1).otherwise(0) for i in range(3)), F.lit(0))

    def first(square: Column, by: Column) -> Column:
        near = F.floor(F.sqrt(square.cast("double")) / by.cast("double")).cast("long")
        return F.greatest(near - 1, F.lit(0))

    return _with(lambda v, d: _with(lambda low: rounded(v, d, low), first(v, d)), square, by)


def fixed(value: Column, places: int) -> Column:
    """A whole number of 10 ** -places as text with that many decimals."""
    def written(value: Column) -> Column:
        digits = F.abs(value).cast("string")
        if places:
            padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(places + 1)), F.lit("0"))
            digits = F.regexp_replace(padded, f"([0-9]{{{places}}})$", ".$1")
        return F.concat(F.when(value < 0, "-").otherwise(""), digits)

    return _with(written, value)
