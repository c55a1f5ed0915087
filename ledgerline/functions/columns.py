"""Column expressions shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage code generation.

Rounding follows one rule everywhere: half away from zero. Money is kept in integer cents until the last step
and ratios of integers are rounded with exact integer arithmetic, so a tier boundary or a half-dollar never
depends on floating-point noise or row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(num: Column, den: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", num, den)


def div_round_half_away(num: Column | str, den: Column | str | int) -> Column:
    """``round(num / den)`` to a whole number, half away from zero, exactly, for integer inputs.

    NULL when either side is NULL or the divisor is 0.
    """
    num = _col(num).cast("long")
    den = (F.lit(den) if isinstance(den, int) else _col(den)).cast("long")
    magnitude = int_div(F.abs(num) * 2 + F.abs(den), F.abs(den) * 2)
    return F.when(den != 0, magnitude * F.signum(num).cast("long") * F.signum(den).cast("long"))


def div_round_half_away_sql(num: str, den: str) -> str:
    """SQL text of ``div_round_half_away`` over two SQL expressions (one parse instead of many column calls)."""
    n, d = f"CAST({num} AS BIGINT)", f"CAST({den} AS BIGINT)"
    return (f"CASE WHEN {d} != 0 THEN ((abs({n}) * 2 + abs({d})) div (abs({d}) * 2)) "
            f"* CAST(signum({n}) AS BIGINT) * CAST(signum({d}) AS BIGINT) END")


def ratio_pct(num: Column | str, den: Column | str, decimals: int) -> Column:
    """``num * 100 / den`` rounded half away from zero to ``decimals`` places, exact for integer inputs.

    NULL when the divisor is 0 or NULL.
    """
    scale = 10 ** decimals
    return (div_round_half_away(_col(num).cast("long") * (100 * scale), _col(den)) / F.lit(scale)).cast("double")


def round_half_away(x: Column | str, decimals: int = 0) -> Column:
    """Round a double half away from zero: ``sign(x) * floor(|x| * 10^n + 0.5) / 10^n``."""
    x = _col(x).cast("double")
    scale = float(10 ** decimals)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / F.lit(scale)


def cents_to_dollars(cents: Column | str) -> Column:
    """Whole dollars from cents, half away from zero, as a long."""
    return div_round_half_away(cents, 100)


def format_count(n: Column | str) -> Column:
    """A count as display text with comma grouping, like ``1,234``."""
    return F.format_number(_col(n).cast("long"), 0)


def format_dollars(dollars: Column | str) -> Column:
    """Whole dollars as display text, like ``$1,234`` (negative amounts read ``$-1,234``)."""
    return F.concat(F.lit("$"), F.format_number(_col(dollars).cast("long"), 0))


def json_scalar(doc: Column | str, path: str) -> Column:
    """A scalar read from a JSON text column; NULL when the path is missing or the text is not JSON."""
    return F.get_json_object(_col(doc), path)


def plan_key(plan_data: Column | str = "plan_data") -> Column:
    """The plan key a subscription points at: ``plan_data.$.id``."""
    return json_scalar(plan_data, "$.id")


def cancellation_reason(details: Column | str = "cancellation_details") -> Column:
    return json_scalar(details, "$.reason")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the session zone (UTC)."""
    return F.to_date(_col(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_start_ts(ts: Column | str) -> Column:
    """Start of the UTC month of a timestamp, as a timestamp."""
    return F.date_trunc("month", _col(ts))


def month_index(d: Column | str) -> Column:
    """Months since year 0 of a date or timestamp: ``12 * year + month - 1``."""
    d = _col(d)
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def month_from_index(idx: Column | str) -> Column:
    """The first day of the month with the given month index."""
    idx = _col(idx)
    return F.make_date(int_div(idx, F.lit(12)), idx % 12 + 1, F.lit(1))


def year_start_from_year(year: Column | str) -> Column:
    return F.make_date(_col(year), F.lit(1), F.lit(1))


def month_diff(later: Column | str, earlier: Column | str) -> Column:
    """Month boundaries crossed from ``earlier`` to ``later`` (31 Jan to 1 Feb is 1)."""
    later, earlier = _col(later), _col(earlier)
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def python_month_index(d: dt.date) -> int:
    return d.year * 12 + d.month - 1


def python_month_from_index(idx: int) -> dt.date:
    return dt.date(idx // 12, idx % 12 + 1, 1)


def add_months_py(d: dt.date, months: int) -> dt.date:
    """Shift a month start by whole months (driver-side constant folding of report bounds)."""
    return python_month_from_index(python_month_index(d) + months)
