"""Parse date texts by an ordered list of layouts, plus spreadsheet serial days.

Each layout is a regular expression with named parts; the first layout whose pattern
matches the whole (trimmed) text *and* gives a valid calendar date wins, so an
impossible day-first reading such as 31/04/2025 falls through to later layouts.  The
date is built with ``try_make_timestamp_ntz``; everything stays a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizlens.functions.text import col_, let

# Layouts in the order they are tried (day-first before month-first, four-digit before
# two-digit years).  Y = 4-digit year, y = 2-digit year, m = month number, d = day,
# b = English month abbreviation, B = full month name, H:M:S = 24-hour time.
DATE_LAYOUTS = [
    "Y-m-d", "Y/m/d", "Y.m.d",
    "d/m/Y", "d-m-Y", "d.m.Y",
    "m/d/Y", "m-d-Y",
    "d/m/y", "m/d/y",
    "d-b-Y", "d-b-y",
    "d b Y", "d B Y",
    "b d Y", "B d Y",
    "Y-m-d H:M:S", "Y-m-d H:M",
    "d/m/Y H:M", "d/m/Y H:M:S",
]

MONTH_ABBR = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
MONTH_FULL = ["january", "february", "march", "april", "may", "june", "july", "august",
              "september", "october", "november", "december"]

# Token patterns, one capture group each.
_TOKEN = {
    "Y": r"(\d{4})",
    "y": r"(\d{2})",
    "m": r"(1[0-2]|0[1-9]|[1-9])",
    "d": r"(3[01]|[12]\d|0[1-9]|[1-9])",
    "b": "(" + "|".join(MONTH_ABBR) + ")",
    "B": "(" + "|".join(MONTH_FULL) + ")",
    "H": r"(2[0-3]|[01]\d|\d)",
    "M": r"([0-5]\d|\d)",
    "S": r"([0-5]\d|\d)",
}

SERIAL_EPOCH = "1899-12-30"
SERIAL = r"^0*(\d{5})$"


def _layout_regex(layout: str) -> tuple[str, list[str]]:
    parts, order = [], []
    for ch in layout:
        if ch in _TOKEN:
            parts.append(_TOKEN[ch])
            order.append(ch)
        elif ch == " ":
            parts.append(r"\s+")
        else:
            parts.append("\\" + ch if ch in ".-/" else ch)
    return "(?i)^" + "".join(parts) + "$", order


def _month_number(name: Column) -> Column:
    key = F.lower(F.substring(name, 1, 3))
    mapping = F.create_map(*[x for i, m in enumerate(MONTH_ABBR) for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(mapping, key)


def _layout_value(s: Column, layout: str) -> Column:
    regex, order = _layout_regex(layout)
    grp = {tok: F.regexp_extract(s, regex, i + 1) for i, tok in enumerate(order)}
    if "Y" in grp:
        year = grp["Y"].cast("int")
    else:
        yy = grp["y"].cast("int")
        year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    if "m" in grp:
        month = grp["m"].cast("int")
    else:
        month = _month_number(grp.get("b", grp.get("B")))
    day = grp["d"].cast("int")
    hour = grp["H"].cast("int") if "H" in grp else F.lit(0)
    minute = grp["M"].cast("int") if "M" in grp else F.lit(0)
    second = grp["S"].cast("int") if "S" in grp else F.lit(0)
    value = F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)"))
    return F.when(s.rlike(regex), value)


def _mark(layout: str) -> str:
    """What stands between day, month and year."""
    return next(ch for ch in layout if ch in "/-. ")


def _any_layout_regex() -> str:
    bodies = [_layout_regex(layout)[0][len("(?i)^"):-1].replace("(", "(?:") for layout in DATE_LAYOUTS]
    return "(?i)^(?:" + "|".join(bodies) + ")$"


ANY_LAYOUT = _any_layout_regex()


def parse_date(c: str | Column) -> Column:
    """Timestamp (no zone) of a date text, or null.  One combined pattern screens out
    non-dates before the ordered layouts are tried, and only digits are cast: a failed cast costs
    more than all patterns."""
    def body(s: Column) -> Column:
        def first_of(mark: str) -> Column:
            return F.coalesce(*[_layout_value(s, layout) for layout in DATE_LAYOUTS if _mark(layout) == mark])

        # A text has one mark between its parts, so only the layouts with that mark can match it.
        value = F.when(s.contains("/"), first_of("/")).when(s.contains("-"), first_of("-")).when(s.contains("."), first_of(".")).otherwise(first_of(" "))
        serial = F.regexp_extract(s, SERIAL, 1).cast("int")
        serial_day = F.when((serial > 30000) & (serial < 60000),
                            F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial).cast("timestamp_ntz"))
        return F.when(s.rlike(ANY_LAYOUT), value).when(s.rlike(SERIAL), serial_day)

    return let(F.regexp_replace(col_(c), r"^\s+|\s+$", ""), body)


def is_ambiguous_date(c: str | Column) -> Column:
    """Cell splits at '/' and '-' into exactly three parts whose first two are whole
    numbers of at most 12 (day and month could be swapped)."""
    s = F.regexp_replace(col_(c), r"^\s+|\s+$", "")
    parts = F.split(s, "[/-]")
    whole = r"^\s*[+-]?\d+\s*$"
    p0, p1 = F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(2))

    def small(p: Column) -> Column:
        return p.rlike(whole) & (F.regexp_replace(p, r"\s", "").try_cast("decimal(38,0)") <= 12)

    return (F.size(parts) == 3) & small(p0) & small(p1)

