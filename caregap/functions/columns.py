"""Column helpers shared by every job.

All helpers return Spark ``Column`` expressions built from built-in functions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a loader reading the exports as plain text turns into NULL (the pandas default NA set).
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "null", "NULL", "None", "nan", "<NA>", "NaN", "#N/A",
    "-NaN", "-nan", "#NA", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN", "#N/A N/A",
)

# White space removed by trimming: space, tab, carriage return, line feed.
TRIM_CHARS = " \t\r\n"

ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_INSTANT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
ISO_INSTANT_FRACTION_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z$"
MONEY_RE = r"^-?[0-9]+([.][0-9]{1,2})?$"
PLAIN_NUMBER_RE = r"^[+-]?[0-9]+([.][0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote(name: str) -> str:
    """A column name (``a`` or ``a.b``) as a quoted SQL reference."""
    return ".".join(f"`{part}`" for part in name.split("."))


_NA_SQL = "(" + ", ".join("'" + t + "'" for t in NA_TOKENS) + ")"
_WS_SQL = "concat(' ', char(9), char(13), char(10))"


def trim_sql(x: str) -> str:
    return f"btrim({x}, {_WS_SQL})"


def date_sql(x: str) -> str:
    t = trim_sql(x)
    return f"CASE WHEN {t} RLIKE '{ISO_DATE_RE}' THEN try_to_date({t}, 'yyyy-MM-dd') END"


def _expr(sql: str) -> Column:
    """Column from SQL text: one parser call in the JVM instead of one round trip per function."""
    return F.expr(sql)


def na_to_null(c: str | Column) -> Column:
    """NULL when the text is one of the NA tokens, else the text unchanged."""
    if isinstance(c, str):
        q = quote(c)
        return _expr(f"CASE WHEN {q} IN {_NA_SQL} THEN NULL ELSE {q} END")
    return F.when(~c.isin(*NA_TOKENS), c)


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF."""
    if isinstance(c, str):
        return _expr(trim_sql(quote(c)))
    return F.btrim(c, F.lit(TRIM_CHARS))


def strict_date(c: str | Column) -> Column:
    """Date from trimmed ``YYYY-MM-DD`` text naming a real day, else NULL."""
    if isinstance(c, str):
        return _expr(date_sql(quote(c)))
    t = trim_ws(c)
    return F.when(t.rlike(ISO_DATE_RE), F.try_to_date(t, "yyyy-MM-dd"))


def lenient_visit_date(c: str) -> Column:
    """Date part of trimmed ``YYYY-MM-DD`` text, optionally followed by ``THH:MM:SSZ``."""
    t = trim_sql(quote(c))
    return _expr(f"CASE WHEN {t} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z)?$' "
                 f"THEN try_to_date(substring({t}, 1, 10), 'yyyy-MM-dd') END")


def utc_instant(c: str | Column, allow_fraction: bool = False) -> Column:
    """UTC timestamp from trimmed ``YYYY-MM-DDTHH:MM:SS[.f]Z`` text, else NULL.

    The zone is read from the trailing ``Z`` so the result does not depend on the session time zone.
    """
    rx = ISO_INSTANT_FRACTION_RE if allow_fraction else ISO_INSTANT_RE
    fmt = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X" if allow_fraction else "yyyy-MM-dd'T'HH:mm:ssX"
    if isinstance(c, str):
        t = trim_sql(quote(c))
        return _expr(f"CASE WHEN {t} RLIKE '{rx}' THEN try_to_timestamp({t}, \"{fmt}\") END")
    t = trim_ws(c)
    return F.when(t.rlike(rx), F.try_to_timestamp(t, F.lit(fmt)))


def money(c: str) -> Column:
    """decimal(18,2) from trimmed text of an optional minus, digits and up to two decimals."""
    t = trim_sql(quote(c))
    return _expr(f"CASE WHEN {t} RLIKE '{MONEY_RE}' THEN try_cast({t} AS decimal(18,2)) END")


def plain_decimal(c: str, precision: int, scale: int) -> Column:
    """Decimal from a trimmed plain number, rounded half up; NULL when unreadable or too large."""
    t = trim_sql(quote(c))
    return _expr(f"CASE WHEN {t} RLIKE '{PLAIN_NUMBER_RE}' THEN try_cast({t} AS decimal({precision},{scale})) END")


def days_between(later: Column | _dt.date, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` as int."""
    if isinstance(later, _dt.date):
        later = F.lit(later)
    return F.datediff(later, earlier).cast("int")


def year_boundaries(as_of: _dt.date, birth: Column) -> Column:
    """Age as the number of calendar-year boundaries crossed, not birthdays."""
    return (F.lit(as_of.year) - F.year(birth)).cast("int")


def ratio_half_up(num: Column, den: Column, decimals: int = 1) -> Column:
    """num / den rounded half up to ``decimals`` places, exactly: floor((2 * 10^k * num + den) / (2 * den)).

    The integer quotient is taken through a double division, which is exact for any count below 10^12.
    NULL when den is 0 or NULL.
    """
    scale = 10 ** decimals
    num = num.cast("long")
    den = den.cast("long")
    q = F.floor((F.lit(2 * scale) * num + den).cast("double") / (F.lit(2) * den).cast("double"))
    return F.when(den != 0, q.cast("double") / F.lit(float(scale)))


def pct(n: Column, d: Column, zero: float | None = None) -> Column:
    """100 * n / d rounded half up to one decimal, computed exactly; ``zero`` (else NULL) when d is 0."""
    out = ratio_half_up(n.cast("long") * F.lit(100), d, 1)
    if zero is not None:
        out = F.coalesce(out, F.lit(float(zero)))
    return out


def decimal_mean_half_up(total: Column, n: Column, decimals: int) -> Column:
    """total / n rounded half up to ``decimals`` places for an exact decimal ``total`` and a count ``n``:
    floor((2 * 10^k * total + n) / (2n)) / 10^k, NULL when n is 0."""
    scale = 10 ** decimals
    q = F.floor((total * F.lit(2 * scale) + n).cast("double") / (F.lit(2) * n).cast("double"))
    return F.when(n > 0, q.cast("double") / F.lit(float(scale)))


def complement_pct(rate: Column) -> Column:
    """100 minus a one-decimal rate, kept exact in tenths."""
    return ((F.lit(1000) - F.round(rate * 10).cast("long")).cast("double") / F.lit(10.0))


def round_half_up(c: Column, scale: int) -> Column:
    """Round half up on the decimal value (doubles are read through their shortest text)."""
    return F.round(c.cast("decimal(38,12)"), scale).cast("double")


def empty_if_null(c: str | Column) -> Column:
    return F.coalesce(col_of(c), F.lit(""))
