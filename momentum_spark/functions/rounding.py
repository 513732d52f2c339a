"""Two rounding rules, kept apart on purpose.

* Cent rounding (:func:`round_cents_exact`), used at ingest and for report
  text, rounds the exact binary value of a double to cents, as correctly
  rounded decimal printing does: 2.675 is stored as 2.67499999... and so
  gives 2.67; 0.125 is an exact half and goes to the even 0.12.
* Scaled rounding (:func:`round_half_even`), used for the study's errors,
  scales, rounds the scaled double half to even and scales back: 2.675 * 100
  is 267.5 exactly and gives 2.68.

Both add ``0.0`` so ``-0.0`` never appears in a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _two_decimals(x: Column) -> Column:
    return F.call_function("format_number", x, F.lit("0.00"))


def no_negative_zero(c: Column) -> Column:
    return c + F.lit(0.0)


def round_cents_exact(c: Column | str) -> Column:
    """Round to two decimals on the exact binary value (ingest rule).

    ``format_number`` formats the exact binary expansion with half-even
    rounding, which equals correctly rounded decimal printing.  It is slow, so
    only values close to half a cent go through it.  For all others of ordinary
    size, scaling cannot reach the wrong cent, and a whole number of cents
    divided by 100 is the double that its text stands for.
    """
    x = _col(c)
    scaled = x * F.lit(100.0)
    cents = F.rint(scaled)
    clear = (F.abs(x) < F.lit(1e9)) & (F.abs(scaled - cents) < F.lit(0.499))
    return no_negative_zero(F.when(clear, cents / F.lit(100.0)).otherwise(_two_decimals(x).try_cast("double")))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Scale by ``10**digits``, round half to even, scale back (report rule)."""
    scale = float(10**digits)
    return no_negative_zero(F.rint(_col(c) * F.lit(scale)) / F.lit(scale))


def return_text(c: Column | str) -> Column:
    """A percentage as report text: two decimals on the exact binary value, '-' only when negative.

    Rounding to a double first (which drops the sign of a zero) and then
    formatting means a tiny negative value reads ``0.00``, never ``-0.00``.
    """
    rounded = round_cents_exact(c)
    return F.when(rounded.isNull(), F.lit(None)).otherwise(_two_decimals(rounded))
