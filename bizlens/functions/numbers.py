"""Parse number texts written in the many styles spreadsheet exports use.

``parse_number`` is one chain of built-in string expressions (no Python per row):

1. null tokens ('', 'nan', 'null', 'none', 'n/a', 'na', '-', '--') give null;
2. currency symbols $ € £ ¥ ₹ and the codes USD EUR GBP JPY INR TL TRY (any case,
   anywhere) are removed and the text trimmed;
3. a trailing '%' is dropped and the value later divided by 100;
4. with both ',' and '.', the later one is the decimal mark; with only ',', a single
   comma followed by at most two characters is the decimal mark, otherwise commas
   group thousands;
5. digits separated by white space are joined ('1 234,50');
6. what is left must be a plain decimal number (sign, digits, optional fraction,
   optional exponent), otherwise the result is null.  '(12.00)' and '₺12,50' are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizlens.functions.text import col_, is_null_token, let

CURRENCY_SYMBOLS = "[$€£¥₹]"
CURRENCY_CODES = "(?i)(USD|EUR|GBP|JPY|INR|TL|TRY)"
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _fix_separators(u: Column) -> Column:
    has_comma, has_dot = u.contains(","), u.contains(".")
    return (
        F.when(has_comma & has_dot & u.rlike(",[^.]*$"), F.translate(F.regexp_replace(u, r"\.", ""), ",", "."))
        .when(has_comma & has_dot, F.regexp_replace(u, ",", ""))
        .when(has_comma & u.rlike("(?s)^[^,]*,[^,]{0,2}$"), F.translate(u, ",", "."))
        .when(has_comma, F.regexp_replace(u, ",", ""))
        .otherwise(u)
    )


def _finish(v: Column, is_pct: Column) -> Column:
    w = _trim(F.regexp_replace(v, r"(\d)\s+(\d)", "$1$2"))
    return let(w, lambda x: F.when(x.rlike(PLAIN_NUMBER),
                                   F.when(is_pct, x.try_cast("double") / F.lit(100.0)).otherwise(x.try_cast("double"))))


def parse_number(c: str | Column) -> Column:
    raw = col_(c)
    stripped = _trim(F.regexp_replace(F.regexp_replace(_trim(raw), CURRENCY_SYMBOLS, ""), CURRENCY_CODES, ""))

    def body(t: Column) -> Column:
        is_pct = t.endswith("%")
        no_pct = F.when(is_pct, _trim(F.regexp_replace(t, "%+$", ""))).otherwise(t)
        return let(no_pct, lambda u: let(_fix_separators(u), lambda v: _finish(v, is_pct)))

    # Most texts are plain numbers already, which the other steps would leave as they are.
    return (F.when(raw.rlike(PLAIN_NUMBER), raw.try_cast("double"))
            .when(raw.isNull() | is_null_token(raw), F.lit(None).cast("double")).otherwise(let(stripped, body)))


def looks_numeric(c: str | Column) -> Column:
    """True when the text parses as a number by ``parse_number``."""
    return parse_number(c).isNotNull()

