"""Column expressions used by the jobs; all run inside the JVM."""

from ledgerlens.functions.text import (
    WHITE_SPACE_CLASS,
    file_name,
    glob_regex,
    strip_ws,
    parse_number,
    pdf_slug,
    url_host,
)
from ledgerlens.functions.dates import (
    MONTH_NAMES,
    calendar_year,
    financial_year,
    fiscal_month,
    fiscal_quarter,
    month_name,
    parse_month_label,
    parse_news_date,
    parse_sheet_month,
)
from ledgerlens.functions.numeric import (
    round_exact,
    round_half_even,
    round_half_up,
    safe_pct_change,
)

__all__ = [
    "WHITE_SPACE_CLASS",
    "MONTH_NAMES",
    "calendar_year",
    "file_name",
    "financial_year",
    "fiscal_month",
    "fiscal_quarter",
    "glob_regex",
    "month_name",
    "parse_month_label",
    "parse_news_date",
    "parse_number",
    "parse_sheet_month",
    "pdf_slug",
    "round_exact",
    "round_half_even",
    "round_half_up",
    "safe_pct_change",
    "strip_ws",
    "url_host",
]
