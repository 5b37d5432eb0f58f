"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" once trimmed and lower-cased.
NULL_TOKENS = ["", "nan", "null", "none", "n/a", "na", "-", "--"]
# A whole text that is a null token in any case, with or without white space around it.
NULL_TEXT = r"(?i)\A\s*(?:" + "|".join(t for t in NULL_TOKENS if t) + r")?\s*\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``body(x)`` with ``x`` bound to ``value`` once.

    Multi-step text rules otherwise re-inline every earlier step at each use, which
    grows the expression tree exponentially and defeats code generation."""
    return F.element_at(F.transform(F.array(value), body), 1)


def squish(c: str | Column) -> Column:
    """Trim, make every inner run of white space one space; '' becomes null.

    Case is kept, so 'Tea' and 'tea' stay two values.
    """
    return F.when(col_(c).rlike(r"\S"), F.trim(F.regexp_replace(col_(c), r"\s+", " ")))


def is_null_token(c: str | Column) -> Column:
    """True for a non-null cell whose trimmed, lower-cased text is a null token."""
    return col_(c).rlike(NULL_TEXT)


def is_empty_cell(c: str | Column) -> Column:
    """Null or a null token."""
    return col_(c).isNull() | is_null_token(c)


def normalize_name(c: str | Column) -> Column:
    """Header name key: trim, lower-case, runs of non [a-z0-9] become '_', outer '_' removed."""
    s = F.regexp_replace(F.lower(F.regexp_replace(col_(c), r"^\s+|\s+$", "")), "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def label_words(c: str | Column) -> Column:
    """'total_revenue' -> 'Total Revenue': '_' to space, each word capitalised."""
    return F.initcap(F.regexp_replace(col_(c), "_", " "))


def sheet_label(file_name: str | Column, sheet: str | Column) -> Column:
    """Lineage label of a sheet: 'file' or 'file (sheet)'."""
    f, s = col_(file_name), col_(sheet)
    return F.when(s.isNull(), f).otherwise(F.concat(f, F.lit(" ("), s, F.lit(")")))
