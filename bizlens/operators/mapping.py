"""Column mapping: header names to the 21 canonical fields, type inference per column,
greedy assignment, entity classification and the canonical typed rows.

The alias registry is a fixed-size dimension (about ninety rows); its size is checked
before it is broadcast or shipped to the similarity function.  Fuzzy scoring runs in an
Arrow-batched pandas UDF over *distinct* normalised names only; everything else is
built-in expressions, joins and windows over per-column or per-sheet aggregates.
"""

from __future__ import annotations

import difflib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.functions.dates import parse_date
from bizlens.functions.numbers import looks_numeric
from bizlens.functions.text import normalize_name
from bizlens.operators.sheets import SHEET, head_rows, join_on_sheet

CANONICAL_FIELDS = [
    "date", "invoice_id", "customer", "customer_id", "product", "product_id", "category", "quantity",
    "unit_price", "revenue", "cost", "unit_cost", "total_cost", "discount", "supplier", "stock_level",
    "reorder_level", "payment_method", "order_time", "waiter", "table_number",
]
FUZZY_THRESHOLD = 0.85
FUZZY_OVERRIDE = 0.9
MAX_ALIASES = 10000
SAMPLE_VALUES = 50


def alias_index(field_aliases: DataFrame) -> DataFrame:
    """alias -> (field, expected_type, alias_ord): for an alias listed twice the row with
    the larger alias_ord wins; ``first_ord`` keeps its smallest order for tie-breaks."""
    w = Window.partitionBy("alias").orderBy(F.col("alias_ord").desc())
    ranked = field_aliases.withColumn("rn", F.row_number().over(w))
    first = field_aliases.groupBy("alias").agg(F.min("alias_ord").alias("first_ord"))
    return ranked.where("rn = 1").drop("rn").join(first, "alias")


def alias_rows(field_aliases: DataFrame) -> list[tuple[str, int]]:
    """The registry as a small driver-side list, refusing an unexpectedly large one."""
    n = field_aliases.count()
    if n > MAX_ALIASES:
        raise ValueError(f"alias registry has {n} rows; more than {MAX_ALIASES} is not a registry")
    rows = field_aliases.select("alias", "alias_ord").collect()
    return sorted(((r["alias"], r["alias_ord"]) for r in rows), key=lambda x: (x[1], x[0]))


def candidate_names(rows: DataFrame, scan: int = 20) -> DataFrame:
    """Distinct non-null cell texts in the first ``scan`` rows of each sheet."""
    head = head_rows(rows, scan)
    return (head.select(*SHEET, F.explode("cells").alias("name")).where(F.col("name").isNotNull())
            .distinct().withColumn("normalised", normalize_name("name")))


def alias_lookup(rows: DataFrame, field_aliases: DataFrame) -> DataFrame:
    idx = alias_index(field_aliases).select(F.col("alias").alias("normalised"), "field")
    c = candidate_names(rows).where(F.col("normalised") != "")
    return c.join(F.broadcast(idx), "normalised").select(*SHEET, "name", "normalised", "field",
                                                         F.lit(1.0).alias("confidence"))


def similarity_scorer(aliases: list[tuple[str, int]], least: float = FUZZY_THRESHOLD):
    """Pandas UDF: best (alias, score) for each name by Ratcliff-Obershelp similarity
    (difflib ratio), null below ``least``; highest score wins, the smallest alias order on ties.
    Only pairs that share enough characters to reach ``least`` are compared."""
    alias_list = [a for a, _ in aliases if a]

    def overlap_bounds(names: list[str], aliases: list[str]) -> np.ndarray:
        """Upper bounds of the similarity of every name with every alias: the characters that both
        have, in whatever order."""
        letters = np.unique([ord(c) for a in aliases for c in a])

        def counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            lengths = np.array([len(t) for t in texts], dtype=np.int64)
            codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            at = np.minimum(np.searchsorted(letters, codes), len(letters) - 1)
            cell = (np.repeat(np.arange(len(texts)), lengths) * len(letters) + at)[letters[at] == codes]
            return np.bincount(cell, minlength=len(texts) * len(letters)).reshape(len(texts), -1), lengths

        (mine, size), (theirs, alias_size) = counts(names), counts(aliases)
        shared = np.stack([np.minimum(mine, a).sum(axis=1) for a in theirs], axis=1)
        return 2.0 * shared / (size[:, None] + alias_size)

    @F.pandas_udf(T.StructType([T.StructField("alias", T.StringType()), T.StructField("score", T.DoubleType())]))
    def best_alias(names: pd.Series) -> pd.DataFrame:
        out_alias, out_score = [None] * len(names), [None] * len(names)
        if alias_list and len(names):
            texts = names.tolist()
            bounds = overlap_bounds(texts, alias_list)
            # One matcher per alias keeps difflib's index of the alias between names.
            matchers = [difflib.SequenceMatcher(None, "", a, autojunk=False) for a in alias_list]
            for i, k in zip(*map(np.ndarray.tolist, np.nonzero(bounds >= least))):
                if out_score[i] is not None and bounds[i, k] <= out_score[i]:
                    continue
                matchers[k].set_seq1(texts[i])
                score = matchers[k].ratio()
                if score >= least and (out_score[i] is None or score > out_score[i]):
                    out_alias[i], out_score[i] = alias_list[k], score
        return pd.DataFrame({"alias": pd.Series(out_alias, dtype=object), "score": pd.Series(out_score, dtype="float64")})

    return best_alias


def fuzzy_scores(names: DataFrame, field_aliases: DataFrame) -> DataFrame:
    """(normalised, alias, field, expected_type, score) for distinct names without an
    exact alias whose best alias is similar enough."""
    idx = alias_index(field_aliases)
    scorer = similarity_scorer(alias_rows(field_aliases))
    todo = (names.select("normalised").where(F.col("normalised") != "").distinct()
            .join(F.broadcast(idx.select(F.col("alias").alias("normalised"))), "normalised", "left_anti"))
    best = todo.select("normalised", scorer(F.col("normalised")).alias("m")).select("normalised", "m.*")
    return best.join(F.broadcast(idx.select("alias", "field", "expected_type")), "alias")


def fuzzy_alias_match(rows: DataFrame, field_aliases: DataFrame) -> DataFrame:
    return fuzzy_scores(candidate_names(rows), field_aliases).select("normalised", "alias", "field", "score")


# --- column types -------------------------------------------------------------------------

def column_types(cells: DataFrame) -> DataFrame:
    """Semantic type per (sheet, col_pos) from kept cells ``(sheet, row_no, col_pos, value)``.

    Date if 70 % of the first 50 values parse as dates, else numeric if 70 % look
    numeric, else identifier (sample mostly distinct, short, with digits and letters),
    else categorical (whole column: distinct/count < 0.5 and fewer than 100 distinct),
    else text; unknown when the column has no value."""
    v = cells.where(F.col("value").isNotNull())
    w = Window.partitionBy(*SHEET, "col_pos").orderBy("row_no")
    sample = v.withColumn("k", F.row_number().over(w)).where(F.col("k") <= SAMPLE_VALUES)
    s = sample.groupBy(*SHEET, "col_pos").agg(
        F.count(F.lit(1)).alias("sn"),
        F.count_if(parse_date("value").isNotNull()).alias("dates"),
        F.count_if(looks_numeric("value")).alias("nums"),
        F.count_distinct("value").alias("sd"),
        F.avg(F.length("value")).alias("slen"),
        F.max(F.col("value").rlike(r"\d").cast("int")).alias("digit"),
        F.max(F.col("value").rlike("[a-zA-Z]").cast("int")).alias("letter"))
    full = cells.groupBy(*SHEET, "col_pos").agg(F.count("value").alias("n"), F.count_distinct("value").alias("nd"))
    j = join_on_sheet(full, s, "left", extra=("col_pos",))
    t = (F.when(F.col("n") == 0, "unknown")
         .when(F.col("dates") / F.col("sn") >= 0.7, "date")
         .when(F.col("nums") / F.col("sn") >= 0.7, "numeric")
         .when((F.col("sd") / F.col("sn") > 0.8) & (F.col("slen") < 30) & (F.col("digit") == 1) & (F.col("letter") == 1),
               "identifier")
         .when((F.col("nd") / F.col("n") < 0.5) & (F.col("nd") < 100), "categorical")
         .otherwise("text"))
    return j.select(*SHEET, "col_pos", t.alias("inferred_type"), F.col("n").alias("values"))


# --- greedy mapping -------------------------------------------------------------------------

def greedy_column_mapping(names: DataFrame, types: DataFrame, field_aliases: DataFrame) -> DataFrame:
    """Canonical field per (sheet, column): exact aliases first, the first column in
    column order keeping a field; then fuzzy hits (score >= 0.85) whose expected type
    agrees with the inferred type (or both are categorical/text, or score >= 0.9), again
    first column wins and fields taken by exact hits stay taken.

    names: (sheet, col_pos, name); types: (sheet, col_pos, inferred_type)."""
    idx = alias_index(field_aliases)
    n = names.withColumn("normalised", normalize_name("name"))
    exact = n.join(F.broadcast(idx.select(F.col("alias").alias("normalised"), "field")), "normalised", "left")
    w = Window.partitionBy(*SHEET, "field").orderBy("col_pos")
    exact = exact.withColumn("fr", F.when(F.col("field").isNotNull(), F.row_number().over(w)))
    exact = exact.withColumn("method", F.when(F.col("fr") == 1, "exact_alias")
                             .when(F.col("field").isNotNull(), "skipped_duplicate").otherwise("unmapped"))
    taken = exact.where(F.col("method") == "exact_alias").select(*SHEET, F.col("field").alias("ffield"))
    fz = fuzzy_scores(n, field_aliases)
    cand = exact.where(F.col("method") != "exact_alias").select(*SHEET, "col_pos", "normalised")
    cand = cand.join(F.broadcast(fz.select("normalised", F.col("field").alias("ffield"), "expected_type", "score")),
                     "normalised")
    cand = join_on_sheet(cand, types.select(*SHEET, "col_pos", "inferred_type"), extra=("col_pos",))
    et, it = F.lower("expected_type"), F.col("inferred_type")
    gate = (et == it) | (et.isin("categorical", "text") & it.isin("categorical", "text")) | (F.col("score") >= FUZZY_OVERRIDE)
    cand = join_on_sheet(cand.where(gate), taken, "left_anti", extra=("ffield",))
    wf = Window.partitionBy(*SHEET, "ffield").orderBy("col_pos")
    fuzzy = (cand.withColumn("rn", F.row_number().over(wf)).where("rn = 1")
             .select(*SHEET, "col_pos", "ffield", F.round("score", 2).alias("fscore")))
    out = join_on_sheet(exact, fuzzy, "left", extra=("col_pos",))
    is_fuzzy = F.col("ffield").isNotNull()
    canonical = F.when(F.col("method") == "exact_alias", F.col("field")).when(is_fuzzy, F.col("ffield"))
    method = F.when(is_fuzzy, "fuzzy").otherwise(F.col("method"))
    conf = F.when(F.col("method") == "exact_alias", 1.0).when(is_fuzzy, F.col("fscore")).otherwise(0.0)
    return out.select(*SHEET, "col_pos", F.col("name").alias("raw_name"), canonical.alias("canonical"),
                      conf.alias("confidence"), method.alias("method"))
