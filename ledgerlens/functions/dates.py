"""Month parsing and the April-March fiscal calendar, as column expressions.

Parsing is done with anchored regular expressions and a month-name lookup rather than a
datetime pattern, so what is accepted is exactly what is written here: Spark's lenient
parsers accept shapes (padded or over-long years, stray text) that the jobs must reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_ws

# Full English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

_FULL = "|".join(m.lower() for m in MONTH_NAMES)
_ABBR = "|".join(m[:3].lower() for m in MONTH_NAMES)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_number(word: Column) -> Column:
    """1-12 for a full or three-letter English month name in any case, else NULL."""
    w = F.lower(word)
    full = F.array_position(F.array(*[F.lit(m.lower()) for m in MONTH_NAMES]), w)
    abbr = F.array_position(F.array(*[F.lit(m[:3].lower()) for m in MONTH_NAMES]), w)
    n = F.when(full > 0, full).when(abbr > 0, abbr)
    return n.cast("int")


def _first_of_month(year: Column, month: Column) -> Column:
    return F.when(
        (year >= 1) & month.between(1, 12),
        F.make_date(year.cast("int"), month.cast("int"), F.lit(1)),
    )


def _valid_date(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL when it does not exist (such as 30 February)."""
    text = F.format_string("%04d-%d-%d", year.cast("int"), month.cast("int"), day.cast("int"))
    return F.when(year >= 1, F.try_to_date(text, "yyyy-M-d"))


def parse_month_label(c: Column | str) -> Column:
    """'March-2024' (full month name in any case, one '-', four-digit year) -> 2024-03-01.

    Unicode white space at both ends is ignored; anything else, including abbreviations,
    a space in place of the hyphen or extra words, gives NULL.
    """
    s = strip_ws(c)
    pat = f"^(?i)({_FULL})-([0-9]{{4}})$"
    m = F.regexp_extract(s, pat, 1)
    y = F.regexp_extract(s, pat, 2)
    return F.when(s.rlike(pat), _first_of_month(y.try_cast("int"), _month_number(m)))


def parse_sheet_month(c: Column | str) -> Column:
    """'August 2024' (full month name in any case, one space, four-digit year) -> 2024-08-01.

    Nothing may stand before or after; 'Aug 2024', 'August-2024' or 'Sheet1' give NULL.
    """
    s = _col(c)
    pat = f"^(?i)({_FULL}) ([0-9]{{4}})\\z"
    m = F.regexp_extract(s, pat, 1)
    y = F.regexp_extract(s, pat, 2)
    return F.when(s.rlike(pat), _first_of_month(y.try_cast("int"), _month_number(m)))


def parse_news_date(c: Column | str) -> Column:
    """First day of the month of an article date, or NULL.

    Accepted, after trimming Unicode white space, month names in any case and days of one or
    two digits: 'March 5, 2024', 'Mar 5, 2024', '5 March 2024', '05 Mar 2024', '2024-03-05'.
    Impossible dates and every other form ('05/03/2024', 'March  5,  2024', '3 hours ago', 'unknown') give NULL.
    The result for a text depends on that text alone.
    """
    s = strip_ws(c)
    name = f"({_FULL}|{_ABBR})"
    md_y = f"^(?i){name} ([0-9]{{1,2}}), ([0-9]{{4}})\\z"
    d_m_y = f"^(?i)([0-9]{{1,2}}) {name} ([0-9]{{4}})\\z"
    iso = r"^([0-9]{4})-([0-9]{2})-([0-9]{1,2})\z"

    def grp(p: str, i: int) -> Column:
        return F.regexp_extract(s, p, i)

    a = _valid_date(grp(md_y, 3).try_cast("int"), _month_number(grp(md_y, 1)), grp(md_y, 2).try_cast("int"))
    b = _valid_date(grp(d_m_y, 3).try_cast("int"), _month_number(grp(d_m_y, 2)), grp(d_m_y, 1).try_cast("int"))
    c_ = _valid_date(grp(iso, 1).try_cast("int"), grp(iso, 2).try_cast("int"), grp(iso, 3).try_cast("int"))
    day = (
        F.when(s.rlike(md_y), a)
        .when(s.rlike(d_m_y), b)
        .when(s.rlike(iso), c_)
    )
    return F.trunc(day, "month")


def _fiscal_shift(d: Column, start_month: int) -> Column:
    return F.add_months(d, -(start_month - 1))


def financial_year(c: Column | str, start_month: int = 4) -> Column:
    """'FY2024-25' for any date from April 2024 to March 2025 (fiscal year starting in April)."""
    y = F.year(_fiscal_shift(_col(c), start_month))
    return F.when(
        _col(c).isNotNull(),
        F.concat(F.lit("FY"), y.cast("string"), F.lit("-"), F.lpad(F.pmod(y + 1, F.lit(100)).cast("string"), 2, "0")),
    )


def fiscal_month(c: Column | str, start_month: int = 4) -> Column:
    """Position of the month in its fiscal year, April = 1 ... March = 12."""
    return F.month(_fiscal_shift(_col(c), start_month))


def fiscal_quarter(c: Column | str, start_month: int = 4) -> Column:
    """Fiscal quarter: April-June = 1, July-September = 2, October-December = 3, January-March = 4."""
    return F.quarter(_fiscal_shift(_col(c), start_month))


def month_name(c: Column | str) -> Column:
    """Full English month name such as 'January'."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(_col(c)))


def calendar_year(c: Column | str) -> Column:
    return F.year(_col(c))
