"""Data-quality checks over the sales ledger: repeats, missing values, zero/negative
amounts, constant columns, too many categories, case variants, descriptive statistics.

Checks over several columns are one wide aggregation per upload followed by an
unpivot, so the ledger is scanned once per check rather than once per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.money import dsum, rnd
from bizlens.operators.ledger import SALES_NUMERIC_COLUMNS, SALES_TEXT_COLUMNS
from bizlens.operators.quantiles import with_quantiles

KEY = "upload_id"


def _stack(df: DataFrame, columns, value_names) -> DataFrame:
    """Rows (upload_id, column_name, *value_names) from wide per-column aggregate columns
    named ``<column>__<value>``."""
    parts = []
    for c in columns:
        parts.append(F.struct(F.lit(c).alias("column_name"),
                              *[F.col(f"{c}__{v}").alias(v) for v in value_names]))
    return df.select(KEY, F.explode(F.array(*parts)).alias("s")).select(KEY, "s.*")


def duplicate_line_counts(raw_lines: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeats per upload.  Copies share their line id, so the
    distinct rows of an upload are its distinct line ids."""
    g = raw_lines.groupBy(KEY).agg(F.count(F.lit(1)).alias("row_count"),
                                   F.count_distinct("line_id").alias("distinct_rows"))
    return g.select(KEY, "row_count", "distinct_rows", (F.col("row_count") - F.col("distinct_rows")).alias("duplicates"))


def missing_profile(lines: DataFrame) -> DataFrame:
    columns = [c for c in lines.columns if c != KEY]
    string_cols = {f.name for f in lines.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        miss = F.col(c).isNull()
        if c in string_cols:
            miss = miss | (F.regexp_replace(F.col(c), r"^\s+|\s+$", "") == "")
        aggs.append(F.count_if(miss).alias(f"{c}__missing"))
    g = lines.groupBy(KEY).agg(*aggs)
    long = _stack(g.withColumns({f"{c}__rows": F.col("__rows") for c in columns}), columns, ["missing", "rows"])
    p = rnd(F.col("missing").cast("decimal(30,6)") * 100 / F.col("rows"), 1)
    return long.select(KEY, F.lower("column_name").alias("column_name"), "missing",
                       p.alias("missing_pct"), (p > 50).alias("issue"))


def zero_negative_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy(KEY).agg(F.count_if(F.col("revenue") == 0).alias("zero"),
                                  F.count_if(F.col("revenue") < 0).alias("negative"))


def no_variance_columns(lines: DataFrame, columns=SALES_NUMERIC_COLUMNS) -> DataFrame:
    aggs = []
    for c in columns:
        v = F.col(c) + F.lit(0.0)  # -0.0 + 0.0 == 0.0, so both zeros compare equal
        aggs += [F.min(v).alias(f"{c}__lo"), F.max(v).alias(f"{c}__hi"), F.count(c).alias(f"{c}__n")]
    long = _stack(lines.groupBy(KEY).agg(*aggs), columns, ["lo", "hi", "n"])
    return long.where((F.col("n") > 1) & (F.col("lo") == F.col("hi"))).select(
        KEY, "column_name", F.col("lo").alias("value"), "n")


def cardinality_check(lines: DataFrame, limit: int = 500, columns=SALES_TEXT_COLUMNS,
                      approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Text columns with more than ``limit`` distinct values.  ``approximate`` uses
    HyperLogLog++ (one small sketch per upload and column instead of a distinct shuffle)."""
    if approximate:
        aggs = [F.approx_count_distinct(c, rsd).alias(f"{c}__d") for c in columns]
    else:
        aggs = [F.count_distinct(c).alias(f"{c}__d") for c in columns]
    long = _stack(lines.groupBy(KEY).agg(*aggs), columns, ["d"])
    return long.where(F.col("d") > limit).select(KEY, "column_name", F.col("d").cast("long").alias("distinct_values"))


def case_variants(lines: DataFrame, columns=("customer", "product", "category")) -> DataFrame:
    """Distinct squished values minus distinct lower-cased ones (lines already squished)."""
    aggs = []
    for c in columns:
        aggs += [F.count_distinct(c).alias(f"{c}__a"), F.count_distinct(F.lower(c)).alias(f"{c}__b")]
    long = _stack(lines.groupBy(KEY).agg(*aggs), columns, ["a", "b"])
    return long.select(KEY, "column_name", (F.col("a") - F.col("b")).alias("variants")).where("variants > 0")


def numeric_values(lines: DataFrame, columns=SALES_NUMERIC_COLUMNS, extra=()) -> DataFrame:
    """Long (upload_id, column_name, value, *extra) of non-null numeric values."""
    parts = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    long = lines.select(KEY, *extra, F.explode(F.array(*parts)).alias("s")).select(KEY, *extra, "s.*")
    return long.where(F.col("value").isNotNull())


def describe_numeric(lines: DataFrame, exact: bool = True, accuracy: int = 100000, columns=SALES_NUMERIC_COLUMNS) -> DataFrame:
    """count, sum, mean, median, min, max, sample std (0 at n = 1), q25, q75 per column."""
    v = numeric_values(lines, columns)
    others = (
        F.count(F.lit(1)).alias("count"), dsum("value").alias("sum"),
        F.avg(F.col("value").cast("decimal(30,6)")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.stddev_samp("value").alias("std"))
    quartiles = [0.25, 0.5, 0.75]
    if exact:
        g = with_quantiles(v, [KEY, "column_name"], quartiles, *others)
    else:
        g = v.groupBy(KEY, "column_name").agg(*others, F.percentile_approx("value", quartiles, accuracy).alias("q"))
    return g.select(KEY, "column_name", "count", rnd("sum").alias("sum"), rnd("mean").alias("mean"),
                    rnd(F.col("q")[1]).alias("median"), rnd("min").alias("min"), rnd("max").alias("max"),
                    rnd(F.coalesce(F.col("std"), F.lit(0.0))).alias("std"),
                    rnd(F.col("q")[0]).alias("q25"), rnd(F.col("q")[2]).alias("q75"))


def reporting_period(sales: DataFrame, purchases: DataFrame, uploads: DataFrame) -> DataFrame:
    """Earliest and latest business date per business over its sales and purchase lines.
    Reduced to one row per upload before the join with uploads."""
    s = sales.groupBy(KEY).agg(F.min(F.to_date("sold_at")).alias("lo"), F.max(F.to_date("sold_at")).alias("hi"))
    p = purchases.groupBy(KEY).agg(F.min(F.to_date("bought_at")).alias("lo"), F.max(F.to_date("bought_at")).alias("hi"))
    per_upload = s.unionByName(p).join(uploads.select(KEY, "business_id"), KEY)
    return per_upload.groupBy("business_id").agg(F.min("lo").alias("period_start"), F.max("hi").alias("period_end"))
