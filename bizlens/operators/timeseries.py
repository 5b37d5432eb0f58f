"""Revenue and spend over time: daily / weekly / monthly totals, month-over-month change,
least-squares trend, peaks and weekday profiles.

Everything first aggregates to (upload, period) with partial (map-side) aggregation, so
the hot upload that holds a large share of all lines never reaches one task as lines;
windows then run over at most a few hundred periods per upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.money import DEC, change_pct, dsum, rnd

KEY = "upload_id"


def dated_revenue(lines: DataFrame, date_col: str = "sold_at", value_col: str = "revenue") -> DataFrame:
    """Lines that carry both a date and an amount, with their calendar ``day``."""
    return (lines.where(F.col(date_col).isNotNull() & F.col(value_col).isNotNull())
            .select(KEY, F.to_date(date_col).alias("day"), F.col(value_col).alias("value"),
                    *[c for c in lines.columns if c not in (KEY, date_col, value_col)]))


def daily_raw(lines: DataFrame, keys=(KEY,), date_col: str = "sold_at", value_col: str = "revenue") -> DataFrame:
    """Unrounded decimal daily totals per key."""
    d = lines.where(F.col(date_col).isNotNull() & F.col(value_col).isNotNull())
    return d.groupBy(*keys, F.to_date(date_col).alias("day")).agg(dsum(value_col).alias("total"))


def monthly_raw(lines: DataFrame, date_col: str = "sold_at", value_col: str = "revenue") -> DataFrame:
    d = lines.where(F.col(date_col).isNotNull() & F.col(value_col).isNotNull())
    return d.groupBy(KEY, F.date_format(date_col, "yyyy-MM").alias("month")).agg(dsum(value_col).alias("total"))


def daily_totals(lines: DataFrame) -> DataFrame:
    return daily_raw(lines).select(KEY, "day", rnd("total").alias("total"))


def weekly_totals(lines: DataFrame) -> DataFrame:
    d = lines.where(F.col("sold_at").isNotNull() & F.col("revenue").isNotNull())
    week = F.to_date(F.date_trunc("week", F.col("sold_at")))
    g = d.groupBy(KEY, week.alias("week_start")).agg(dsum("revenue").alias("total"))
    return g.select(KEY, "week_start", F.date_add("week_start", 6).alias("week_end"), rnd("total").alias("total"))


def monthly_totals(lines: DataFrame) -> DataFrame:
    return monthly_raw(lines).select(KEY, "month", rnd("total").alias("total"))


def _with_previous(monthly: DataFrame, value: str = "total") -> DataFrame:
    w = Window.partitionBy(KEY).orderBy("month")
    return (monthly.withColumn("prev_month", F.lag("month").over(w))
            .withColumn("prev_total", F.lag(value).over(w))
            .withColumn("n_months", F.count(F.lit(1)).over(Window.partitionBy(KEY)))
            .withColumn("month_idx", F.row_number().over(w)))


def mom_change(lines: DataFrame) -> DataFrame:
    """Latest month present vs. the month present just before it."""
    m = _with_previous(monthly_raw(lines))
    last = m.where((F.col("month_idx") == F.col("n_months")) & (F.col("n_months") >= 2))
    return last.select(
        KEY, F.col("month").alias("latest_month"), F.col("prev_month").alias("previous_month"),
        rnd("total").alias("latest_total"), rnd("prev_total").alias("previous_total"),
        change_pct("total", "prev_total").alias("change_pct"))


def monthly_change_table(lines: DataFrame) -> DataFrame:
    """Report table: every month present with its change against the previous listed
    month, computed on totals rounded to cents as shown."""
    m = monthly_raw(lines).select(KEY, "month", F.round("total", 2).alias("total"))
    w = Window.partitionBy(KEY).orderBy("month")
    m = m.withColumn("prev", F.lag("total").over(w))
    return m.select(KEY, "month", rnd("total").alias("total"), change_pct("total", "prev").alias("change_pct"))


def trend_anomalies(lines: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Month-over-month surges and drops beyond ``threshold`` percent (rounded totals)."""
    m = monthly_raw(lines).select(KEY, "month", F.round("total", 2).alias("total"))
    m = _with_previous(m)
    chg = (F.col("total") - F.col("prev_total")) * F.lit(100) / F.abs(F.col("prev_total"))
    hits = (m.where((F.col("n_months") >= 3) & F.col("prev_total").isNotNull() & (F.col("prev_total") > 0))
            .withColumn("chg", chg)
            .where(F.abs("chg") > threshold))
    return hits.select(
        KEY, F.col("month").alias("period"), F.col("prev_month").alias("previous_period"),
        rnd("chg", 1).alias("change_pct"),
        F.when(F.col("chg") > 0, "surge").otherwise("drop").alias("direction"),
        rnd("total").alias("value"), rnd("prev_total").alias("previous_value"))


def slope_over_days(daily: DataFrame, keys) -> DataFrame:
    """OLS slope of daily totals against 0..n-1 over the days present (gaps not counted)."""
    w = Window.partitionBy(*keys).orderBy("day")
    x = (F.row_number().over(w) - 1).cast("decimal(8,0)")
    d = daily.withColumn("x", x).withColumn("y", F.col("total").cast(DEC))
    g = d.groupBy(*keys).agg(F.sum(F.col("x") * F.col("y")).cast("decimal(32,6)").alias("xy"), F.sum("x").cast("decimal(12,0)").alias("sx"),
                             F.sum("y").cast("decimal(26,6)").alias("sy"), F.count(F.lit(1)).alias("days"))
    # Exact sums: half a cent must not fall to floating-point noise.  For x = 0 .. n-1,
    # n * sum(x^2) - sum(x)^2 is n^2 (n^2 - 1) / 12.
    n = F.col("days").cast("decimal(6,0)")
    square = (n * n).cast("decimal(12,0)")
    spread = (square * (square - 1) / 12).cast("decimal(25,0)")
    g = g.where(F.col("days") >= 3).withColumn(
        "slope_raw", (n * F.col("xy") - F.col("sx") * F.col("sy")).cast("decimal(38,6)") / spread)
    direction = (F.when(F.col("slope_raw") > 0, "increasing")
                 .when(F.col("slope_raw") < 0, "decreasing").otherwise("stable"))
    return g.select(*keys, rnd("slope_raw").alias("slope"), direction.alias("direction"), "days")


def trend_slope(lines: DataFrame) -> DataFrame:
    return slope_over_days(daily_raw(lines), [KEY])


def product_decline(lines: DataFrame) -> DataFrame:
    """Trend per (upload, product) to name products whose daily revenue declines."""
    with_product = lines.where(F.col("product").isNotNull())
    return slope_over_days(daily_raw(with_product, keys=(KEY, "product")), [KEY, "product"])


def peak_day(lines: DataFrame) -> DataFrame:
    d = daily_raw(lines)
    w = Window.partitionBy(KEY).orderBy(F.col("total").desc(), F.col("day").asc())
    top = d.withColumn("rn", F.row_number().over(w)).where("rn = 1")
    return top.select(KEY, F.col("day").alias("peak_day"), rnd("total").alias("peak_value"))


def average_daily_total(lines: DataFrame) -> DataFrame:
    d = daily_raw(lines)
    g = d.groupBy(KEY).agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("days"))
    return g.select(KEY, rnd("total").alias("total"), rnd(F.col("total") / F.col("days")).alias("avg_daily"), "days")


def weekday_raw(lines: DataFrame) -> DataFrame:
    d = lines.where(F.col("sold_at").isNotNull() & F.col("revenue").isNotNull())
    return d.groupBy(KEY, F.date_format("sold_at", "EEEE").alias("weekday")).agg(dsum("revenue").alias("total"))


def weekday_totals(lines: DataFrame) -> DataFrame:
    return weekday_raw(lines).select(KEY, "weekday", rnd("total").alias("total"))


def peak_weekday(lines: DataFrame) -> DataFrame:
    w = Window.partitionBy(KEY).orderBy(F.col("total").desc(), F.col("weekday").asc())
    top = weekday_raw(lines).withColumn("rn", F.row_number().over(w)).where("rn = 1")
    return top.select(KEY, F.col("weekday").alias("peak_weekday"), rnd("total").alias("peak_value"))


def last_30_days(lines: DataFrame, days: int = 30) -> DataFrame:
    d = daily_raw(lines)
    w = Window.partitionBy(KEY).orderBy(F.col("day").desc())
    d = (d.withColumn("rn", F.row_number().over(w))
         .withColumn("n_days", F.count(F.lit(1)).over(Window.partitionBy(KEY))))
    return d.where((F.col("rn") <= days) & (F.col("n_days") >= 2)).select(KEY, "day", rnd("total").alias("total"))


def purchase_trend(purchases: DataFrame) -> DataFrame:
    """Monthly purchase spend per purchase upload (credit notes included)."""
    m = monthly_raw(purchases, date_col="bought_at", value_col="total_cost")
    return m.select(KEY, "month", rnd("total").alias("total_cost"))
