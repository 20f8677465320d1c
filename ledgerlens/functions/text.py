"""String expressions: white space, numbers written with Indian grouping, file names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage return,
# space, next line, no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (
    "[\\x{9}-\\x{d}\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)

# A decimal literal: optional sign, digits with an optional fraction, or a bare fraction,
# then an optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters a number cell may carry that do not change its value: grouping commas and the
# rupee sign (white space is handled by WHITE_SPACE_CLASS).
NUMBER_NOISE = "[,₹]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim Unicode white space at both ends (Spark's ``trim`` only removes spaces)."""
    ws = WHITE_SPACE_CLASS
    return F.regexp_replace(_col(c), f"^{ws}+|{ws}+$", "")


def parse_number(c: Column | str) -> Column:
    """Read a cell written in Indian or Western grouping as a double, else NULL.

    Every ',', '₹' and white-space character is removed, wherever it stands, so grouping
    positions do not matter ('19,78,353.23' and '1,978,353.23' are equal). What is left must be a
    plain decimal literal; '-', 'n/a', '12.5*', 'nan', 'inf', hexadecimal and type suffixes give NULL.
    """
    cleaned = F.regexp_replace(_col(c), f"{NUMBER_NOISE}|{WHITE_SPACE_CLASS}", "")
    return F.when(cleaned.rlike(DECIMAL_LITERAL), cleaned.try_cast("double"))


def file_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def glob_regex(pattern: str) -> str:
    """Anchored, case-sensitive regex for a file-name glob where '*' matches any run."""
    return "^" + ".*".join(re.escape(part) for part in pattern.split("*")) + "$"


def glob_match(name: Column | str, pattern: str) -> Column:
    """Case-sensitive glob match where '*' matches any run of characters, including none.

    A glob with at most one '*' is a prefix and suffix test, done with plain string functions;
    longer globs fall back to an anchored regular expression.
    """
    c = _col(name)
    parts = pattern.split("*")
    if len(parts) == 1:
        return c == F.lit(pattern)
    if len(parts) == 2:
        head, tail = parts
        return c.startswith(head) & c.endswith(tail) & (F.length(c) >= len(head) + len(tail))
    return c.rlike(glob_regex(pattern))


def pdf_slug(name: Column | str) -> Column:
    """Output name stem of a PDF: drop every lower-case '.pdf', spaces to '_', lower-case."""
    return F.lower(F.replace(F.replace(_col(name), F.lit(".pdf"), F.lit("")), F.lit(" "), F.lit("_")))


def url_host(url: Column | str) -> Column:
    """The URL up to, not including, the first '/' after '//'."""
    u = _col(url)
    return F.when(
        F.locate("//", u) > 0,
        F.regexp_extract(u, r"^(.*?//[^/]*)", 1),
    ).otherwise(F.regexp_extract(u, r"^([^/]*)", 1))


def _without_dot_segments(path: Column) -> Column:
    """An absolute path with its '.' and '..' segments applied and removed."""
    segments = F.split(path, "/")
    up = lambda kept: F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))
    kept = F.aggregate(
        F.slice(segments, F.lit(2), F.size(segments)), F.array().cast("array<string>"),
        lambda kept, s: F.when(s == "..", up(kept)).when(s == ".", kept).otherwise(F.array_append(kept, s)),
    )
    # A path that ends in a dot segment names a folder.
    folder = F.when(F.element_at(segments, -1).isin(".", ".."), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    return F.when(path.startswith("/") & path.contains("/."), F.concat(F.lit("/"), F.array_join(F.concat(kept, folder), "/"))).otherwise(path)


def absolute_url(url: Column | str, base: Column | str) -> Column:
    """A link as found on the page at ``base``, made absolute by the rules of RFC 3986, section 5.2.

    Links that are absolute already stay as they are, and so do all links of a page whose own URL is not absolute.
    """
    u, b = _col(url), _col(base)
    part = lambda text, pattern: F.regexp_extract(text, f"(?s)^{pattern}", 1)
    scheme = "[A-Za-z][A-Za-z0-9+.-]*:"
    query, site, path = r"[^?#]*(\?[^#]*)", "(//[^/?#]*)", part(u, "(?://[^/?#]*)?([^?#]*)")
    own_site = part(u, site)
    base_site, base_path = part(b, scheme + site), part(b, scheme + "(?://[^/?#]*)?([^?#]*)")
    beside = F.when((base_site != "") & (base_path == ""), F.lit("/")).otherwise(part(base_path, "(.*/)"))
    whole_path = F.when((own_site != "") | path.startswith("/"), path).otherwise(F.concat(beside, path))
    same_page = (own_site == "") & (path == "")
    resolved = F.concat(
        part(b, f"({scheme})"),
        F.when(own_site != "", own_site).otherwise(base_site),
        F.when(same_page, base_path).otherwise(_without_dot_segments(whole_path)),
        F.when(same_page & (part(u, query) == ""), part(b, query)).otherwise(part(u, query)),
        part(u, "[^#]*(#.*)"),
    )
    return F.when(u.rlike(f"^{scheme}") | b.isNull() | ~b.rlike(f"^{scheme}"), u).otherwise(resolved)
