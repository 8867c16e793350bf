"""Division and rounding of monetary amounts. A null input or a zero divisor always returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_DECIMAL_PLACES = 4

# Amounts have four decimal places, so scaling by this factor makes them integers.
_FIXED_POINT_SCALE = 10_000
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
# Well above the relative error of a floating-point root.
_ROOT_TOLERANCE = 1e-12


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _to_fixed_point(amount: Column | str) -> Column:
    return F.rint(_to_column(amount).cast("double") * _FIXED_POINT_SCALE)


def ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """Divide two amounts, or sums of amounts, in floating point. Not suitable for ranking.

    The operands are scaled to integers, which doubles represent exactly for amounts up to 900
    billion. Adding zero normalizes -0.0 to 0.0.
    """
    return F.try_divide(_to_fixed_point(numerator), _to_fixed_point(divisor)) + 0.0


def decimal_ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """Divide two amounts, returning a decimal with scale 18."""
    return F.try_divide(numerator, divisor)


def comparable_ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """Divide two amounts so that equal quotients always produce the same double."""
    return decimal_ratio(numerator, divisor).cast("double")


def round_sql(decimal_expr: str) -> str:
    """Build SQL that rounds a decimal to report precision, with ties away from zero."""
    return f"double(round({decimal_expr}, {REPORT_DECIMAL_PLACES}))"


def round_compound_rate_sql(rate: str, first: str, last: str, years: int) -> str:
    """Build SQL that rounds `rate`, the CAGR from `first` to `last`, the same way as `round_sql`.

    When the floating-point root is too close to a rounding midpoint, the direction is determined
    with integer arithmetic by compounding `first` at the midpoint rate. Beyond four years those
    integers can overflow 38 digits, in which case rounding falls back to the floating-point root.
    """
    scale = 10**REPORT_DECIMAL_PLACES
    scaled = f"{rate} * {scale}"
    floored = f"floor({scaled})"

    def compound_sql(amount: str, factor: str) -> str:
        units = f"(abs({amount}) * {_FIXED_POINT_SCALE})::{_INTEGER_DECIMAL_TYPE}"
        return (
            "try_multiply(" * years
            + units
            + f",\n({factor})::{_INTEGER_DECIMAL_TYPE})" * years
        )

    midpoint_amount = compound_sql(
        first, f"2 * ({floored}::{_INTEGER_DECIMAL_TYPE} + {scale}) + 1"
    )
    midpoint_offset = f"{scaled} - {floored} - 0.5"
    return f"""({floored} + double(coalesce(
        CASE WHEN abs({midpoint_offset}) <= (abs({scaled}) + {scale}) * {_ROOT_TOLERANCE}
        THEN signum({compound_sql(last, str(2 * scale))} - {midpoint_amount}) END,
        signum({midpoint_offset})
    ) >= if({floored} >= 0, 0, 1))) / {scale}"""


def percentage(count: Column | str, total: Column | str) -> Column:
    """Return `count` as a percentage of `total`, rounded half-even to one decimal; 0/0 is 0."""
    unrounded = F.try_divide((_to_column(count) * 100).cast("decimal(19,0)"), total)
    return F.coalesce(F.bround(unrounded, 1).cast("double"), F.lit(0.0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to `[low, high]`, preserving nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )
