"""Reference SQL (DuckDB dialect) stating what the ledger jobs return.

Each constant is an independent, plain-SQL statement of one job's result over the raw
tables registered as views under their own names.  The test-suite runs them in DuckDB
and compares with the Spark jobs; they are not used by the jobs themselves.
Money is summed as DECIMAL, like the jobs, so totals do not depend on summation order.
"""

from __future__ import annotations


def _squish(c: str) -> str:
    return f"nullif(trim(regexp_replace({c}, '\\s+', ' ', 'g')), '')"


# Distinct sales lines with names squished.
_SALES = f"""
sales AS (
  SELECT DISTINCT line_id, upload_id, sold_at, invoice_id, {_squish('customer')} AS customer, customer_id,
         {_squish('product')} AS product, {_squish('category')} AS category, quantity, unit_price, revenue, cost,
         unit_cost, discount, {_squish('payment_method')} AS payment_method, {_squish('waiter')} AS waiter,
         table_number, loaded_at
  FROM txn_lines)"""

_PURCHASES = f"""
purch AS (
  SELECT DISTINCT purchase_id, upload_id, bought_at, {_squish('supplier')} AS supplier,
         {_squish('product')} AS product, quantity, total_cost, loaded_at
  FROM purchase_lines)"""

_STOCK = f"""
stock AS (
  SELECT count_id, upload_id, {_squish('product')} AS product, {_squish('category')} AS category,
         stock_level, reorder_level, unit_cost, counted_at
  FROM stock_counts)"""

_VERT = """
vert AS (SELECT u.upload_id, b.vertical FROM uploads u JOIN businesses b USING (business_id))"""

_DAILY = """
daily AS (
  SELECT upload_id, CAST(sold_at AS DATE) AS day, sum(CAST(revenue AS DECIMAL(30,6))) AS total
  FROM sales WHERE sold_at IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL)"""

_MONTHLY = """
monthly AS (
  SELECT upload_id, strftime(sold_at, '%Y-%m') AS month, sum(CAST(revenue AS DECIMAL(30,6))) AS total
  FROM sales WHERE sold_at IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL)"""

_PRODUCT_SHARES = """
g AS (SELECT upload_id, product, sum(CAST(revenue AS DECIMAL(30,6))) AS total
      FROM sales WHERE product IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL),
t AS (SELECT upload_id, sum(total) AS grand, count(*) AS groups FROM g GROUP BY ALL),
r AS (SELECT g.*, t.grand, t.groups,
             row_number() OVER (PARTITION BY g.upload_id ORDER BY g.total DESC, g.product) AS rank
      FROM g JOIN t USING (upload_id))"""


def _pct(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} = 0 THEN 0.0 ELSE CAST(round({part} * 100 / {whole}, 1) AS DOUBLE) END"


def _r2(x: str) -> str:
    return f"CAST(round({x}, 2) AS DOUBLE)"


DAILY_TOTALS_SQL = f"WITH {_SALES}, {_DAILY} SELECT upload_id, day, {_r2('total')} AS total FROM daily"

WEEKLY_TOTALS_SQL = f"""WITH {_SALES}
SELECT upload_id, CAST(date_trunc('week', sold_at) AS DATE) AS week_start,
       CAST(date_trunc('week', sold_at) AS DATE) + 6 AS week_end,
       {_r2('sum(CAST(revenue AS DECIMAL(30,6)))')} AS total
FROM sales WHERE sold_at IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2, 3"""

MONTHLY_TOTALS_SQL = f"WITH {_SALES}, {_MONTHLY} SELECT upload_id, month, {_r2('total')} AS total FROM monthly"

MOM_CHANGE_SQL = f"""WITH {_SALES}, {_MONTHLY},
m AS (SELECT *, lag(month) OVER w AS pm, lag(total) OVER w AS pt,
             row_number() OVER (PARTITION BY upload_id ORDER BY month DESC) AS rd,
             count(*) OVER (PARTITION BY upload_id) AS n
      FROM monthly WINDOW w AS (PARTITION BY upload_id ORDER BY month))
SELECT upload_id, month AS latest_month, pm AS previous_month, {_r2('total')} AS latest_total,
       {_r2('pt')} AS previous_total,
       CASE WHEN pt = 0 THEN NULL ELSE CAST(round((total - pt) * 100 / abs(pt), 1) AS DOUBLE) END AS change_pct
FROM m WHERE rd = 1 AND n >= 2"""

TREND_SLOPE_SQL = f"""WITH {_SALES}, {_DAILY},
x AS (SELECT upload_id, CAST(total AS DOUBLE) AS y,
             CAST(row_number() OVER (PARTITION BY upload_id ORDER BY day) - 1 AS DOUBLE) AS x FROM daily),
s AS (SELECT upload_id, regr_slope(y, x) AS slope, count(*) AS days FROM x GROUP BY ALL)
SELECT upload_id, round(slope, 2) AS slope,
       CASE WHEN slope > 0 THEN 'increasing' WHEN slope < 0 THEN 'decreasing' ELSE 'stable' END AS direction,
       days
FROM s WHERE days >= 3"""

PEAK_DAY_SQL = f"""WITH {_SALES}, {_DAILY}
SELECT upload_id, day AS peak_day, {_r2('total')} AS peak_value FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY total DESC, day) AS rn FROM daily) WHERE rn = 1"""

AVERAGE_DAILY_TOTAL_SQL = f"""WITH {_SALES}, {_DAILY}
SELECT upload_id, {_r2('sum(total)')} AS total, {_r2('sum(total) / count(*)')} AS avg_daily, count(*) AS days
FROM daily GROUP BY ALL"""

_WEEKDAY = f"""{_SALES}, {_VERT},
wd AS (SELECT upload_id, dayname(sold_at) AS weekday, sum(CAST(revenue AS DECIMAL(30,6))) AS total
       FROM sales JOIN vert USING (upload_id)
       WHERE vertical = 'restaurant' AND sold_at IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL)"""

WEEKDAY_TOTALS_SQL = f"WITH {_WEEKDAY} SELECT upload_id, weekday, {_r2('total')} AS total FROM wd"

PEAK_WEEKDAY_SQL = f"""WITH {_WEEKDAY}
SELECT upload_id, weekday AS peak_weekday, {_r2('total')} AS peak_value FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY total DESC, weekday) AS rn FROM wd) WHERE rn = 1"""

PURCHASE_TREND_SQL = f"""WITH {_PURCHASES}
SELECT upload_id, strftime(bought_at, '%Y-%m') AS month, {_r2('sum(CAST(total_cost AS DECIMAL(30,6)))')} AS total_cost
FROM purch WHERE bought_at IS NOT NULL AND total_cost IS NOT NULL GROUP BY ALL"""

TOP_N_SHARE_SQL = f"""WITH {_SALES}, {_PRODUCT_SHARES}
SELECT upload_id, CAST(rank AS INTEGER) AS rank, product, {_r2('total')} AS value, {_pct('total', 'grand')} AS pct,
       groups, {_r2('grand')} AS grand_total
FROM r WHERE rank <= 10"""

TOP3_CONCENTRATION_SQL = f"""WITH {_SALES}, {_PRODUCT_SHARES}
SELECT upload_id, {_pct('sum(total)', 'max(grand)')} AS top3_pct
FROM r WHERE rank <= 3 GROUP BY upload_id HAVING max(groups) >= 3"""

HHI_CONCENTRATION_SQL = f"""WITH {_SALES}, {_PRODUCT_SHARES},
h AS (SELECT upload_id, sum(power(CAST(total AS DOUBLE) / CAST(grand AS DOUBLE), 2)) AS hhi
      FROM r WHERE grand <> 0 GROUP BY ALL)
SELECT upload_id, round(hhi, 4) AS hhi,
       CASE WHEN hhi > 0.25 THEN 'high' WHEN hhi > 0.15 THEN 'moderate' ELSE 'low' END AS level FROM h"""

CATEGORY_TOTALS_SQL = f"""WITH {_SALES}, {_VERT},
g AS (SELECT upload_id, category, coalesce(sum(CAST(revenue AS DECIMAL(30,6))), 0) AS total
      FROM sales JOIN vert USING (upload_id)
      WHERE vertical IN ('retail', 'restaurant') AND category IS NOT NULL GROUP BY ALL),
r AS (SELECT g.*, sum(total) OVER (PARTITION BY upload_id) AS grand,
             row_number() OVER (PARTITION BY upload_id ORDER BY total DESC, category) AS rank FROM g)
SELECT upload_id, CAST(rank AS INTEGER) AS rank, category, {_r2('total')} AS value, {_pct('total', 'grand')} AS pct
FROM r WHERE rank <= 10"""

CUSTOMER_CONCENTRATION_SQL = f"""WITH {_SALES}, {_VERT},
g AS (SELECT upload_id, customer, coalesce(sum(CAST(revenue AS DECIMAL(30,6))), 0) AS total
      FROM sales JOIN vert USING (upload_id)
      WHERE vertical = 'wholesale' AND customer IS NOT NULL GROUP BY ALL),
r AS (SELECT g.*, sum(total) OVER (PARTITION BY upload_id) AS grand, count(*) OVER (PARTITION BY upload_id) AS n,
             row_number() OVER (PARTITION BY upload_id ORDER BY total DESC, customer) AS rank FROM g),
t3 AS (SELECT upload_id, CASE WHEN max(n) >= 3 THEN {_pct('sum(total)', 'max(grand)')} END AS top3_pct
       FROM r WHERE rank <= 3 GROUP BY ALL)
SELECT upload_id, CAST(rank AS INTEGER) AS rank, customer, {_r2('total')} AS value, {_pct('total', 'grand')} AS pct,
       top3_pct,
       CASE WHEN top3_pct >= 50 THEN 'high' WHEN top3_pct >= 30 THEN 'moderate'
            WHEN top3_pct IS NOT NULL THEN 'low' END AS level
FROM r JOIN t3 USING (upload_id) WHERE rank <= 10"""

PURCHASE_SHARES_SQL = f"""WITH {_PURCHASES},
g AS (SELECT upload_id, supplier, sum(CAST(total_cost AS DECIMAL(30,6))) AS total
      FROM purch WHERE supplier IS NOT NULL AND total_cost IS NOT NULL GROUP BY ALL),
r AS (SELECT g.*, sum(total) OVER (PARTITION BY upload_id) AS grand, count(*) OVER (PARTITION BY upload_id) AS n,
             row_number() OVER (PARTITION BY upload_id ORDER BY total DESC, supplier) AS rank FROM g),
t3 AS (SELECT upload_id, CASE WHEN max(n) >= 3 THEN {_pct('sum(total)', 'max(grand)')} END AS top3_pct
       FROM r WHERE rank <= 3 GROUP BY ALL)
SELECT upload_id, CAST(rank AS INTEGER) AS rank, supplier, {_r2('total')} AS value, {_pct('total', 'grand')} AS pct,
       top3_pct
FROM r JOIN t3 USING (upload_id) WHERE rank <= 10"""

TOP8_ITEMS_SQL = f"""WITH {_SALES}, {_PRODUCT_SHARES}
SELECT upload_id, CAST(rank AS INTEGER) AS rank, substr(product, 1, 25) AS label, {_r2('total')} AS value
FROM r WHERE rank <= 8"""

RANK_TABLE_SQL = f"""WITH {_SALES}, {_PRODUCT_SHARES}
SELECT upload_id, CAST(rank AS INTEGER) AS rank, substr(product, 1, 30) AS name, {_r2('total')} AS value,
       {_pct('total', 'grand')} AS pct
FROM r WHERE rank <= 10"""

CONCENTRATION_RISK_SQL = f"""WITH {_SALES}, {_PRODUCT_SHARES},
p AS (SELECT upload_id, product, {_pct('total', 'grand')} AS pct FROM r WHERE rank <= 10)
SELECT upload_id, product, pct, CASE WHEN pct >= 35 THEN 'high' ELSE 'moderate' END AS risk FROM p WHERE pct >= 25"""

_PROFIT_BODY = """
SELECT upload_id, {r_rev} AS total_revenue, {r_cst} AS total_cost, {r_gp} AS gross_profit,
       CASE WHEN rev > 0 THEN CAST(round((rev - cst) * 100 / rev, 1) AS DOUBLE) END AS gross_margin_pct,
       '{basis}' AS cost_basis
FROM p"""

PROFITABILITY_SQL = f"""WITH {_SALES},
p AS (SELECT upload_id, sum(CAST(revenue AS DECIMAL(30,6))) AS rev, sum(CAST(cost AS DECIMAL(30,6))) AS cst
      FROM sales WHERE revenue IS NOT NULL AND cost IS NOT NULL GROUP BY ALL)
""" + _PROFIT_BODY.format(r_rev=_r2("rev"), r_cst=_r2("cst"), r_gp=_r2("rev - cst"), basis="total_cost")

UNIT_COST_PROFITABILITY_SQL = f"""WITH {_SALES},
p AS (SELECT upload_id, sum(CAST(revenue AS DECIMAL(30,6))) AS rev,
             sum(CAST(unit_cost AS DECIMAL(30,6)) * CAST(quantity AS DECIMAL(30,6))) AS cst
      FROM sales WHERE revenue IS NOT NULL AND unit_cost IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL)
""" + _PROFIT_BODY.format(r_rev=_r2("rev"), r_cst=_r2("cst"), r_gp=_r2("rev - cst"), basis="unit_cost_x_quantity")

RECORD_MARGIN_SQL = f"""WITH {_SALES}
SELECT upload_id,
       round(avg(CASE WHEN revenue > 0 THEN (revenue - cost) * 100 / revenue END), 1) AS avg_margin_pct,
       count(*) FILTER (WHERE CAST(revenue AS DECIMAL(30,6)) - CAST(cost AS DECIMAL(30,6)) < 0) AS negative_margin_count,
       count(*) AS lines
FROM sales WHERE revenue IS NOT NULL AND cost IS NOT NULL GROUP BY ALL"""

DUPLICATE_LINE_COUNTS_SQL = """
WITH d AS (SELECT upload_id, count(*) AS n FROM (SELECT DISTINCT * FROM txn_lines) GROUP BY ALL),
a AS (SELECT upload_id, count(*) AS row_count FROM txn_lines GROUP BY ALL)
SELECT upload_id, row_count, n AS distinct_rows, row_count - n AS duplicates FROM a JOIN d USING (upload_id)"""

ZERO_NEGATIVE_REVENUE_SQL = f"""WITH {_SALES}
SELECT upload_id, count(*) FILTER (WHERE revenue = 0) AS zero, count(*) FILTER (WHERE revenue < 0) AS negative
FROM sales GROUP BY ALL"""

_NUMERIC_LONG = f"""{_SALES},
v AS (UNPIVOT (SELECT line_id, upload_id, quantity, unit_price, revenue, cost, unit_cost, discount FROM sales)
      ON quantity, unit_price, revenue, cost, unit_cost, discount INTO NAME column_name VALUE value)"""

NO_VARIANCE_COLUMNS_SQL = f"""WITH {_NUMERIC_LONG}
SELECT upload_id, column_name, min(value + 0.0) AS value, count(*) AS n FROM v
GROUP BY ALL HAVING count(*) > 1 AND min(value + 0.0) = max(value + 0.0)"""

DESCRIBE_NUMERIC_SQL = f"""WITH {_NUMERIC_LONG}
SELECT upload_id, column_name, count(*) AS count, {_r2('sum(CAST(value AS DECIMAL(30,6)))')} AS sum,
       {_r2('avg(CAST(value AS DECIMAL(30,6)))')} AS mean, round(quantile_cont(value, 0.5), 2) AS median,
       round(min(value), 2) AS min, round(max(value), 2) AS max,
       round(coalesce(stddev_samp(value), 0), 2) AS std,
       round(quantile_cont(value, 0.25), 2) AS q25, round(quantile_cont(value, 0.75), 2) AS q75
FROM v GROUP BY ALL"""

IQR_OUTLIERS_SQL = f"""WITH {_NUMERIC_LONG},
b AS (SELECT upload_id, column_name, count(*) AS n,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY ALL HAVING count(*) >= 4),
bb AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM b),
h AS (SELECT v.*, lo, hi, n, count(*) OVER (PARTITION BY v.upload_id, v.column_name) AS k
      FROM v JOIN bb USING (upload_id, column_name) WHERE value < lo OR value > hi)
SELECT upload_id, column_name, line_id, round(value, 2) AS value,
       CASE WHEN value > hi THEN 'high' ELSE 'low' END AS direction, round(lo, 2) AS lower_bound,
       round(hi, 2) AS upper_bound
FROM h WHERE k <= 0.2 * n"""

CARDINALITY_CHECK_SQL = """
WITH s AS (SELECT DISTINCT * FROM txn_lines),
v AS (UNPIVOT (SELECT upload_id, invoice_id, customer, customer_id, product, category, payment_method, waiter,
                      table_number FROM s)
      ON invoice_id, customer, customer_id, product, category, payment_method, waiter, table_number
      INTO NAME column_name VALUE value)
SELECT upload_id, column_name, count(DISTINCT value) AS distinct_values FROM v GROUP BY ALL
HAVING count(DISTINCT value) > 500"""

CASE_VARIANTS_SQL = f"""WITH {_SALES},
v AS (UNPIVOT (SELECT upload_id, customer, product, category FROM sales)
      ON customer, product, category INTO NAME column_name VALUE value)
SELECT upload_id, column_name, count(DISTINCT value) - count(DISTINCT lower(value)) AS variants FROM v
GROUP BY ALL HAVING count(DISTINCT value) - count(DISTINCT lower(value)) > 0"""

REPORTING_PERIOD_SQL = """
WITH d AS (SELECT upload_id, CAST(sold_at AS DATE) AS day FROM txn_lines
           UNION ALL SELECT upload_id, CAST(bought_at AS DATE) FROM purchase_lines)
SELECT business_id, min(day) AS period_start, max(day) AS period_end
FROM d JOIN uploads USING (upload_id) GROUP BY ALL"""

STOCK_MASTER_COUNTS_SQL = f"""WITH {_STOCK}
SELECT upload_id, count(DISTINCT product) AS unique_products, count(DISTINCT category) AS unique_categories
FROM stock GROUP BY ALL"""

LOW_STOCK_SQL = f"""WITH {_STOCK}
SELECT count_id, upload_id, product, stock_level, reorder_level FROM stock
WHERE stock_level IS NOT NULL AND reorder_level IS NOT NULL AND stock_level <= reorder_level"""

LOW_STOCK_VS_MEAN_SQL = f"""WITH {_STOCK}, {_VERT},
m AS (SELECT upload_id, avg(CAST(stock_level AS DECIMAL(30,6))) AS m FROM stock JOIN vert USING (upload_id)
      WHERE vertical = 'wholesale' GROUP BY ALL HAVING count(reorder_level) = 0)
SELECT count_id, upload_id, product, stock_level, {_r2('0.3 * m')} AS reorder_level
FROM stock JOIN m USING (upload_id) WHERE stock_level IS NOT NULL AND CAST(stock_level AS DECIMAL(30,6)) < 0.3 * m"""

EXCESS_STOCK_SQL = f"""WITH {_STOCK}, {_VERT},
m AS (SELECT upload_id, avg(CAST(stock_level AS DECIMAL(30,6))) AS m FROM stock JOIN vert USING (upload_id)
      WHERE vertical = 'retail' GROUP BY ALL)
SELECT count_id, upload_id, product, stock_level, {_r2('m')} AS mean_stock
FROM stock JOIN m USING (upload_id) WHERE stock_level IS NOT NULL AND CAST(stock_level AS DECIMAL(30,6)) > 3 * m"""

MONTHLY_CHANGE_TABLE_SQL = f"""WITH {_SALES}, {_MONTHLY},
m AS (SELECT upload_id, month, round(total, 2) AS total FROM monthly),
l AS (SELECT *, lag(total) OVER (PARTITION BY upload_id ORDER BY month) AS prev FROM m)
SELECT upload_id, month, CAST(total AS DOUBLE) AS total,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE CAST(round((total - prev) * 100 / abs(prev), 1) AS DOUBLE) END
         AS change_pct
FROM l"""

LAST_30_DAYS_SQL = f"""WITH {_SALES}, {_DAILY},
r AS (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY day DESC) AS rn,
             count(*) OVER (PARTITION BY upload_id) AS n FROM daily)
SELECT upload_id, day, {_r2('total')} AS total FROM r WHERE rn <= 30 AND n >= 2"""

TREND_ANOMALIES_SQL = f"""WITH {_SALES}, {_MONTHLY},
m AS (SELECT upload_id, month, round(total, 2) AS total, count(*) OVER (PARTITION BY upload_id) AS n FROM monthly),
l AS (SELECT *, lag(month) OVER w AS pm, lag(total) OVER w AS pt FROM m
      WINDOW w AS (PARTITION BY upload_id ORDER BY month)),
c AS (SELECT *, (total - pt) * 100 / abs(pt) AS chg FROM l WHERE n >= 3 AND pt > 0)
SELECT upload_id, month AS period, pm AS previous_period, CAST(round(chg, 1) AS DOUBLE) AS change_pct,
       CASE WHEN chg > 0 THEN 'surge' ELSE 'drop' END AS direction, CAST(total AS DOUBLE) AS value,
       CAST(pt AS DOUBLE) AS previous_value
FROM c WHERE abs(chg) > 30"""

MARGIN_BAND_SQL = f"""WITH pr AS ({PROFITABILITY_SQL})
SELECT upload_id, gross_margin_pct AS margin,
       CASE WHEN gross_margin_pct < 10 THEN 'low' WHEN gross_margin_pct > 30 THEN 'strong' ELSE 'moderate' END AS band
FROM pr WHERE gross_margin_pct IS NOT NULL"""

KPIS_GENERIC_SQL = f"""WITH {_SALES},
b AS (SELECT upload_id, sum(CAST(revenue AS DECIMAL(30,6))) AS rs, avg(CAST(revenue AS DECIMAL(30,6))) AS ra,
             count(revenue) AS rn, sum(CAST(quantity AS DECIMAL(30,6))) AS qs, count(quantity) AS qn,
             count(DISTINCT invoice_id) AS inv, count(DISTINCT customer) AS cus, count(DISTINCT product) AS pro
      FROM sales GROUP BY ALL),
pr AS ({PROFITABILITY_SQL}),
w AS (SELECT b.upload_id,
        CASE WHEN rn > 0 THEN {_r2('rs')} END AS total_revenue,
        CASE WHEN rn > 0 THEN {_r2('ra')} END AS avg_transaction_value,
        CASE WHEN rn > 0 THEN CAST(rn AS DOUBLE) END AS transaction_count,
        CASE WHEN qn > 0 THEN {_r2('qs')} END AS total_units,
        CAST(inv AS DOUBLE) AS unique_invoices, CAST(cus AS DOUBLE) AS unique_customers,
        CAST(pro AS DOUBLE) AS unique_products, pr.gross_margin_pct AS gross_margin
      FROM b LEFT JOIN pr USING (upload_id))
SELECT upload_id, metric, value FROM (UNPIVOT w ON total_revenue, avg_transaction_value, transaction_count,
  total_units, unique_invoices, unique_customers, unique_products, gross_margin INTO NAME metric VALUE value)
WHERE value IS NOT NULL"""

_OF_BUSINESS = f"""{_SALES},
sold AS (SELECT u.business_id, s.* FROM sales s JOIN uploads u USING (upload_id) WHERE u.business_id IS NOT NULL)"""

CUSTOMER_ACCOUNTS_SQL = f"""WITH {_OF_BUSINESS},
spelt AS (SELECT business_id, customer, lower(customer) AS account, count(*) AS n FROM sold WHERE customer IS NOT NULL GROUP BY ALL),
usual AS (SELECT *, row_number() OVER (PARTITION BY business_id, account ORDER BY n DESC, customer) AS place FROM spelt),
totals AS (SELECT business_id, lower(customer) AS account, count(DISTINCT customer) AS spellings, count(*) AS lines,
                  {_r2('sum(CAST(revenue AS DECIMAL(30,6)))')} AS revenue,
                  CAST(min(sold_at) AS DATE) AS first_sale, CAST(max(sold_at) AS DATE) AS last_sale
           FROM sold WHERE customer IS NOT NULL GROUP BY ALL)
SELECT business_id, customer, spellings, lines, revenue, first_sale, last_sale
FROM totals JOIN usual USING (business_id, account) WHERE place = 1"""

BOUGHT_TOGETHER_SQL = f"""WITH {_OF_BUSINESS},
items AS (SELECT DISTINCT business_id, upload_id, invoice_id, lower(product) AS product FROM sold
          WHERE invoice_id IS NOT NULL AND product IS NOT NULL),
held AS (SELECT business_id, product, count(*) AS n FROM items GROUP BY ALL),
b AS (SELECT business_id, count(DISTINCT (upload_id, invoice_id)) AS baskets FROM items GROUP BY ALL),
pairs AS (SELECT x.business_id, x.product AS product_a, y.product AS product_b, count(*) AS together
          FROM items x JOIN items y ON x.upload_id = y.upload_id AND x.invoice_id = y.invoice_id AND x.product < y.product GROUP BY ALL)
SELECT p.business_id, product_a, product_b, together, ha.n AS baskets_a, hb.n AS baskets_b, baskets,
       CAST(together AS DOUBLE) * baskets / (CAST(ha.n AS DOUBLE) * hb.n) AS lift
FROM pairs p JOIN b USING (business_id)
JOIN held ha ON ha.business_id = p.business_id AND ha.product = product_a
JOIN held hb ON hb.business_id = p.business_id AND hb.product = product_b"""

STOCK_COVER_SQL = f"""WITH {_OF_BUSINESS}, {_STOCK},
counted AS (SELECT business_id, lower(product) AS product, stock_level AS stock,
                   row_number() OVER (PARTITION BY business_id, lower(product) ORDER BY counted_at DESC, count_id DESC) AS place
            FROM stock JOIN uploads USING (upload_id)
            WHERE business_id IS NOT NULL AND product IS NOT NULL AND stock_level IS NOT NULL),
last AS (SELECT business_id, CAST(max(sold_at) AS DATE) AS day FROM sold GROUP BY ALL),
recent AS (SELECT business_id, lower(product) AS product, sum(CAST(quantity AS DECIMAL(30,6))) AS units
           FROM sold JOIN last USING (business_id) WHERE CAST(sold_at AS DATE) BETWEEN day - 89 AND day GROUP BY ALL)
SELECT business_id, product, stock, coalesce(CAST(units AS DOUBLE), 0) AS units,
       CASE WHEN units > 0 THEN CAST(round(CAST(stock AS DECIMAL(30,6)) * 90 / units, 1) AS DOUBLE) END AS cover_days
FROM counted LEFT JOIN recent USING (business_id, product) WHERE place = 1"""

PEER_BENCHMARK_SQL = f"""WITH {_OF_BUSINESS},
margin AS (SELECT business_id, sum(CAST(revenue AS DECIMAL(30,6))) AS rev, sum(CAST(cost AS DECIMAL(30,6))) AS cst,
                  count(*) AS n, count_if(cost > revenue) AS losses
           FROM sold WHERE revenue IS NOT NULL AND cost IS NOT NULL GROUP BY ALL),
product AS (SELECT business_id, product, sum(CAST(revenue AS DECIMAL(30,6))) AS total
            FROM sold WHERE product IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY total DESC, product) AS place FROM product),
top3 AS (SELECT business_id, sum(total) FILTER (place <= 3) AS top, sum(total) AS grand FROM ranked GROUP BY ALL HAVING count(*) >= 3),
metrics AS (
  SELECT business_id, 'gross_margin_pct' AS metric, CAST(round((rev - cst) * 100 / rev, 1) AS DOUBLE) AS value FROM margin WHERE rev > 0
  UNION ALL SELECT business_id, 'loss_line_pct', CAST(round(losses * 100 / n, 1) AS DOUBLE) FROM margin
  UNION ALL SELECT business_id, 'top3_pct', {_pct('top', 'grand')} FROM top3)
SELECT business_id, vertical, metric, value, count(*) OVER peer AS peers, median(value) OVER peer AS median,
       CAST(round((rank() OVER (PARTITION BY vertical, metric ORDER BY value) - 1) * 100 / nullif(count(*) OVER peer - 1, 0), 1) AS DOUBLE) AS standing
FROM metrics JOIN businesses USING (business_id) WINDOW peer AS (PARTITION BY vertical, metric)"""

REFERENCE_SQL = {
    "customer_accounts": CUSTOMER_ACCOUNTS_SQL,
    "bought_together": BOUGHT_TOGETHER_SQL,
    "stock_cover": STOCK_COVER_SQL,
    "peer_benchmark": PEER_BENCHMARK_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "weekly_totals": WEEKLY_TOTALS_SQL,
    "monthly_totals": MONTHLY_TOTALS_SQL,
    "mom_change": MOM_CHANGE_SQL,
    "trend_slope": TREND_SLOPE_SQL,
    "peak_day": PEAK_DAY_SQL,
    "average_daily_total": AVERAGE_DAILY_TOTAL_SQL,
    "weekday_totals": WEEKDAY_TOTALS_SQL,
    "peak_weekday": PEAK_WEEKDAY_SQL,
    "purchase_trend": PURCHASE_TREND_SQL,
    "top_n_share": TOP_N_SHARE_SQL,
    "top3_concentration": TOP3_CONCENTRATION_SQL,
    "hhi_concentration": HHI_CONCENTRATION_SQL,
    "category_totals": CATEGORY_TOTALS_SQL,
    "customer_concentration": CUSTOMER_CONCENTRATION_SQL,
    "purchase_shares": PURCHASE_SHARES_SQL,
    "top8_items": TOP8_ITEMS_SQL,
    "rank_table": RANK_TABLE_SQL,
    "concentration_risk": CONCENTRATION_RISK_SQL,
    "profitability": PROFITABILITY_SQL,
    "unit_cost_profitability": UNIT_COST_PROFITABILITY_SQL,
    "record_margin": RECORD_MARGIN_SQL,
    "margin_band": MARGIN_BAND_SQL,
    "duplicate_line_counts": DUPLICATE_LINE_COUNTS_SQL,
    "zero_negative_revenue": ZERO_NEGATIVE_REVENUE_SQL,
    "no_variance_columns": NO_VARIANCE_COLUMNS_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "iqr_outliers": IQR_OUTLIERS_SQL,
    "cardinality_check": CARDINALITY_CHECK_SQL,
    "case_variants": CASE_VARIANTS_SQL,
    "reporting_period": REPORTING_PERIOD_SQL,
    "stock_master_counts": STOCK_MASTER_COUNTS_SQL,
    "low_stock": LOW_STOCK_SQL,
    "low_stock_vs_mean": LOW_STOCK_VS_MEAN_SQL,
    "excess_stock": EXCESS_STOCK_SQL,
    "monthly_change_table": MONTHLY_CHANGE_TABLE_SQL,
    "last_30_days": LAST_30_DAYS_SQL,
    "trend_anomalies": TREND_ANOMALIES_SQL,
    "kpis_generic": KPIS_GENERIC_SQL,
}
