"""SQL statements (DuckDB dialect) of the results of jobs that plain SQL can state.

Each statement reads the input tables registered as views under their names
(``invoice_lines``, ``export_csv_lines``, ``charge_codes``) and returns the same rows
and columns as the job, except run timestamps (``created_at``) and durations, which
no second engine can reproduce. The statements are written independently of the
Spark code: a window picks the surviving duplicate, ``strftime`` gives week numbers,
and order values are rounded with integer arithmetic on cents.
"""

from __future__ import annotations


def _k(col: str) -> str:
    return f"lower(rtrim({col}))"


def _round_cents(cents: str, n: str) -> str:
    """cents / n rounded half away from zero, as decimal(18,2); null when n is 0."""
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST(sign({cents}) * ((2 * abs({cents}) + {n}) // (2 * {n})) "
        f"AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END"
    )


# The deduplicated lines: one row per group equal in all eight columns, text compared
# lower-cased without trailing spaces; the smallest member by its text columns is kept.
MAIN_CTE = f"""
main AS (
  SELECT invoice_no, invoice_date, stock_code, description, quantity, unit_price,
         CAST(quantity * unit_price AS DECIMAL(18,2)) AS total_amount, customer_id, country
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY {_k('invoice_no')}, {_k('stock_code')}, {_k('description')}, quantity, invoice_date,
                   unit_price, {_k('customer_id')}, {_k('country')}
      ORDER BY invoice_no, stock_code, description, customer_id, country) AS rn
    FROM invoice_lines) t
  WHERE rn = 1)"""

MERCH_CTE = f"""
merch AS (
  SELECT * FROM main
  WHERE invoice_no IS NOT NULL AND lower(substr(invoice_no, 1, 1)) NOT IN ('c', 'a')
    AND stock_code IS NOT NULL AND {_k('stock_code')} NOT IN ('post', 'dot', 'm', 'b', 'amazonfee'))"""

VALID_CTE = """
valid AS (
  SELECT * FROM main
  WHERE quantity > 0 AND unit_price > 0 AND invoice_no IS NOT NULL AND lower(substr(invoice_no, 1, 1)) <> 'c')"""

CUSTOMER_LINES_CTE = """
cust AS (
  SELECT customer_id, invoice_no, invoice_date, quantity, unit_price, description FROM main
  WHERE customer_id IS NOT NULL AND quantity > 0 AND quantity * unit_price > 0)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _sales_measures(with_country: bool = True) -> str:
    rev = "sum(quantity * unit_price)"
    orders = f"count(DISTINCT {_k('invoice_no')})"
    parts = [
        f"{orders} AS total_orders",
        f"CAST({rev} AS DECIMAL(18,2)) AS total_revenue",
        f"{_round_cents(f'CAST({rev} * 100 AS BIGINT)', orders)} AS avg_order_value",
        f"count(DISTINCT {_k('customer_id')}) AS total_unique_customers",
    ]
    if with_country:
        parts.append(f"count(DISTINCT {_k('country')}) AS total_countries")
    parts += [
        "CAST(sum(quantity) AS BIGINT) AS total_quantity_sold",
        f"count(DISTINCT {_k('description')}) AS total_unique_products",
        "count(*) AS invoice_row_count",
    ]
    return ",\n  ".join(parts)


def _calendar(d: str, weekend: tuple[int, int]) -> str:
    dow = f"(dayofweek({d}) + 1)"
    return f"""CAST(strftime({d}, '%Y%m%d') AS INT) AS date_sk, {d} AS full_date, CAST(year({d}) AS INT) AS year,
  CAST(month({d}) AS INT) AS month, strftime({d}, '%B') AS month_name, CAST(quarter({d}) AS INT) AS quarter,
  CAST(strftime({d}, '%U') AS INT) + CASE WHEN dayofweek(date_trunc('year', {d})) = 0 THEN 0 ELSE 1 END AS week_of_year,
  CAST({dow} AS INT) AS day_of_week, strftime({d}, '%A') AS day_name, {dow} IN {weekend} AS is_weekend"""


MAIN_COLS = "invoice_no, invoice_date, stock_code, description, quantity, unit_price, total_amount, customer_id, country"
RAW_COLS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

DEDUPED_LINES_SQL = _with(MAIN_CTE) + f"\nSELECT {MAIN_COLS} FROM main"
VALID_SALE_LINES_SQL = _with(MAIN_CTE, VALID_CTE) + f"\nSELECT {MAIN_COLS} FROM valid"
MERCHANDISE_LINES_SQL = _with(MAIN_CTE, MERCH_CTE) + f"\nSELECT {MAIN_COLS} FROM merch"
CUSTOMER_LINES_SQL = _with(MAIN_CTE, CUSTOMER_LINES_CTE) + "\nSELECT * FROM cust"
LINE_REVENUE_SQL = _with(MAIN_CTE) + f"\nSELECT {MAIN_COLS}, CAST(quantity * unit_price AS DECIMAL(18,2)) AS line_revenue FROM main"
INVOICE_CLASS_SQL = _with(MAIN_CTE) + f"""
SELECT {MAIN_COLS},
  CASE WHEN invoice_no ILIKE 'c%' THEN 'return' WHEN invoice_no ILIKE 'a%' THEN 'finance'
       WHEN regexp_matches(invoice_no, '^[^A-Za-z]') THEN 'sale' ELSE 'undefined' END AS invoice_class
FROM main"""

STOCK_CODE_KEYS_SQL = _with(MAIN_CTE) + f"""
SELECT k AS stock_code_key, row_number() OVER (ORDER BY k NULLS FIRST) AS sk
FROM (SELECT DISTINCT {_k('stock_code')} AS k FROM main) t"""

CUSTOMER_SEGMENT_SQL = _with(MAIN_CTE, CUSTOMER_LINES_CTE) + f"""
SELECT min(customer_id) AS customer_id,
  CASE WHEN sum(quantity) >= 3000 THEN 'WholeSale' ELSE 'Retail' END AS customer_type
FROM cust GROUP BY {_k('customer_id')}"""

DIM_COUNTRY_SQL = _with(MAIN_CTE) + f"""
SELECT row_number() OVER (ORDER BY k) AS country_sk, country_name
FROM (SELECT {_k('country')} AS k, min(country) AS country_name FROM main WHERE country IS NOT NULL GROUP BY 1) t"""

DIM_CUSTOMER_SQL = _with(MAIN_CTE) + f"""
SELECT row_number() OVER (ORDER BY k) AS customer_sk, customer_id, first_purchase_date, last_purchase_date
FROM (SELECT {_k('customer_id')} AS k, min(customer_id) AS customer_id,
             min(CAST(invoice_date AS DATE)) AS first_purchase_date, max(CAST(invoice_date AS DATE)) AS last_purchase_date
      FROM main WHERE customer_id IS NOT NULL GROUP BY 1) t"""

DIM_DATE_SQL = _with(MAIN_CTE) + f"""
SELECT {_calendar('d', (6, 7))}
FROM (SELECT DISTINCT CAST(invoice_date AS DATE) AS d FROM main WHERE invoice_date IS NOT NULL) t"""

DIM_DATE_SAT_SUN_SQL = _with(MAIN_CTE) + f"""
SELECT {_calendar('d', (1, 7))}
FROM (SELECT DISTINCT CAST(invoice_date AS DATE) AS d FROM main WHERE invoice_date IS NOT NULL) t"""

DIM_PRODUCT_SQL = _with(MAIN_CTE) + f"""
SELECT row_number() OVER (ORDER BY kc NULLS FIRST, kd NULLS FIRST) AS product_sk, stock_code, product_name, first_seen_date
FROM (SELECT {_k('stock_code')} AS kc, {_k('description')} AS kd, min(stock_code) AS stock_code,
             min(description) AS product_name, min(CAST(invoice_date AS DATE)) AS first_seen_date
      FROM main GROUP BY 1, 2) t"""

_PRODUCT_DIM_CTE = f"""
dim_product AS (
  SELECT row_number() OVER (ORDER BY kc NULLS FIRST, kd NULLS FIRST) AS product_sk, kc, kd
  FROM (SELECT DISTINCT {_k('stock_code')} AS kc, {_k('description')} AS kd FROM main) t),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY k) AS customer_sk, k
  FROM (SELECT DISTINCT {_k('customer_id')} AS k FROM main WHERE customer_id IS NOT NULL) t),
dim_country AS (
  SELECT row_number() OVER (ORDER BY k) AS country_sk, k, country_name
  FROM (SELECT {_k('country')} AS k, min(country) AS country_name FROM main WHERE country IS NOT NULL GROUP BY 1) t)"""


def _fact_sql(null_safe: bool) -> str:
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    return _with(MAIN_CTE, VALID_CTE, _PRODUCT_DIM_CTE) + f"""
, rows AS (
  SELECT v.invoice_no, p.product_sk, c.customer_sk, n.country_sk,
         CAST(strftime(CAST(v.invoice_date AS DATE), '%Y%m%d') AS INT) AS date_sk, v.quantity,
         CAST(v.unit_price AS DECIMAL(18,2)) AS unit_price, CAST(v.quantity * v.unit_price AS DECIMAL(18,2)) AS line_revenue
  FROM valid v
  JOIN dim_product p ON {_k('v.stock_code')} {eq} p.kc AND {_k('v.description')} {eq} p.kd
  LEFT JOIN dim_customer c ON {_k('v.customer_id')} = c.k
  JOIN dim_country n ON {_k('v.country')} = n.k
  WHERE v.invoice_date IS NOT NULL)
SELECT row_number() OVER (ORDER BY date_sk, {_k('invoice_no')}, invoice_no, product_sk, customer_sk NULLS FIRST,
                                   country_sk, quantity, unit_price) AS sales_sk,
       invoice_no, product_sk, customer_sk, country_sk, date_sk, quantity, unit_price, line_revenue
FROM rows"""


SALES_FACT_SQL = _fact_sql(False)
SALES_FACT_NULL_SAFE_SQL = _fact_sql(True)

SALES_BY_MONTH_COUNTRY_SQL = _with(MAIN_CTE, VALID_CTE, _PRODUCT_DIM_CTE) + f"""
SELECT CAST(year(v.invoice_date) AS INT) AS year, CAST(month(v.invoice_date) AS INT) AS month, n.country_name,
  CAST(sum(v.quantity * v.unit_price) AS DECIMAL(28,2)) AS total_revenue, CAST(sum(v.quantity) AS BIGINT) AS total_quantity,
  count(DISTINCT {_k('v.invoice_no')}) AS total_orders, count(*) AS line_count
FROM valid v
JOIN dim_product p ON {_k('v.stock_code')} = p.kc AND {_k('v.description')} = p.kd
JOIN dim_country n ON {_k('v.country')} = n.k
WHERE v.invoice_date IS NOT NULL
GROUP BY 1, 2, 3"""

SALES_DAILY_SQL = _with(MAIN_CTE, MERCH_CTE) + f"""
SELECT strftime(invoice_date, '%m-%d') AS month_day, CAST(month(invoice_date) AS INT) AS month,
  CAST(day(invoice_date) AS INT) AS day,
  {_sales_measures()}
FROM merch GROUP BY 1, 2, 3"""

SALES_DAILY_BY_YEAR_SQL = _with(MAIN_CTE, MERCH_CTE) + f"""
SELECT CAST(invoice_date AS DATE) AS full_date, CAST(year(invoice_date) AS INT) AS year,
  CAST(month(invoice_date) AS INT) AS month, CAST(day(invoice_date) AS INT) AS day,
  {_sales_measures()}
FROM merch GROUP BY 1, 2, 3, 4"""

SALES_MONTHLY_SQL = _with(MAIN_CTE, MERCH_CTE) + f"""
SELECT strftime(invoice_date, '%Y-%m') AS year_month, CAST(year(invoice_date) AS INT) AS year,
  CAST(month(invoice_date) AS INT) AS month,
  {_sales_measures()}
FROM merch GROUP BY 1, 2, 3"""

SALES_MONTHLY_STRICT_SQL = SALES_MONTHLY_SQL.replace("FROM merch GROUP BY", "FROM merch WHERE quantity * unit_price > 0 GROUP BY")

MART_READBACK_SQL = SALES_MONTHLY_SQL + "\nORDER BY year NULLS FIRST, month NULLS FIRST"

SALES_COUNTRY_SQL = _with(MAIN_CTE, MERCH_CTE) + f"""
SELECT min(country) AS country,
  {_sales_measures(with_country=False)}
FROM merch GROUP BY {_k('country')}"""


def _customer_sql(fractional: bool) -> str:
    orders = f"count(DISTINCT {_k('invoice_no')})"
    if fractional:
        basket = _round_cents("CAST(sum(quantity) * 100 AS BIGINT)", orders)
    else:
        basket = f"CASE WHEN {orders} = 0 THEN NULL ELSE CAST(CAST(sum(quantity) AS BIGINT) // {orders} AS DECIMAL(18,2)) END"
    return _with(MAIN_CTE, CUSTOMER_LINES_CTE) + f"""
, g AS (
  SELECT {_k('customer_id')} AS k, min(customer_id) AS customer_id,
    CASE WHEN sum(quantity) >= 3000 THEN 'WholeSale' ELSE 'Retail' END AS customer_type,
    {orders} AS total_orders,
    CAST(sum(quantity * unit_price) AS DECIMAL(18,2)) AS total_spend,
    CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
    count(DISTINCT {_k('description')}) AS total_unique_products,
    {_round_cents('CAST(sum(quantity * unit_price) * 100 AS BIGINT)', orders)} AS average_order_value,
    {basket} AS average_basket_size,
    min(invoice_date) AS first_purchase_date, max(invoice_date) AS last_purchase_date,
    CAST(date_diff('day', CAST(min(invoice_date) AS DATE), CAST(max(invoice_date) AS DATE)) AS INT) AS customer_tenure_days
  FROM cust GROUP BY 1)
SELECT row_number() OVER (ORDER BY k) AS customer_sk, customer_id, customer_type, total_orders, total_spend,
  total_quantity_sold, total_unique_products, average_order_value, average_basket_size,
  first_purchase_date, last_purchase_date, customer_tenure_days
FROM g"""


CUSTOMER_MART_SQL = _customer_sql(False)
CUSTOMER_MART_FRACTIONAL_SQL = _customer_sql(True)

TOP_CUSTOMERS_SQL = f"""WITH c AS ({CUSTOMER_MART_SQL})
SELECT customer_id, customer_type, total_orders, total_spend, CAST(spend_rank AS INT) AS spend_rank
FROM (SELECT *, rank() OVER (ORDER BY total_spend DESC) AS spend_rank FROM c) t WHERE spend_rank <= 10"""

PRODUCT_SALES_SQL = _with(MAIN_CTE, MERCH_CTE) + f"""
, g AS (
  SELECT min(stock_code) AS stock_code, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
    sum(quantity * unit_price) AS rev, sum(unit_price) AS psum, count(unit_price) AS pn, count(*) AS line_count
  FROM merch WHERE stock_code IS NOT NULL GROUP BY {_k('stock_code')}),
t AS (SELECT sum(quantity * unit_price) AS total FROM merch)
SELECT stock_code, total_quantity_sold, CAST(rev AS DECIMAL(18,2)) AS total_revenue,
  {_round_cents('CAST(psum * 100 AS BIGINT)', 'pn')} AS avg_unit_price, line_count,
  CASE WHEN total = 0 THEN NULL ELSE CAST(
    CAST(sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) * 1000000 // CAST(total * 100 AS HUGEINT) + 1) // 2) AS DECIMAL(18,0))
    * 0.0001 AS DECIMAL(9,4)) END AS revenue_pct
FROM g, t"""

TOP_PRODUCTS_SQL = f"""WITH p AS ({PRODUCT_SALES_SQL})
SELECT stock_code, total_quantity_sold, total_revenue, revenue_pct, CAST(revenue_rank AS INT) AS revenue_rank
FROM (SELECT *, rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank FROM p) t WHERE revenue_rank <= 10"""

GOLD_DIM_PRODUCT_SQL = _with(MAIN_CTE, MERCH_CTE) + f"""
, codes AS (
  SELECT {_k('stock_code')} AS kc, min(stock_code) AS stock_code, min(CAST(invoice_date AS DATE)) AS first_seen_date
  FROM merch WHERE stock_code IS NOT NULL GROUP BY 1),
descs AS (
  SELECT {_k('stock_code')} AS kc, {_k('description')} AS kd, count(*) AS n, min(description) AS name
  FROM merch WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2),
best AS (
  SELECT kc, name FROM (SELECT *, row_number() OVER (PARTITION BY kc ORDER BY n DESC, kd) AS r FROM descs) t WHERE r = 1)
SELECT c.stock_code, b.name AS product_name, c.first_seen_date FROM codes c LEFT JOIN best b ON c.kc = b.kc"""

GOLD_DIM_DATE_SQL = _with(MAIN_CTE) + f"""
SELECT {_calendar('d', (6, 7))}
FROM (SELECT CAST(unnest(generate_series(min(CAST(invoice_date AS DATE)), max(CAST(invoice_date AS DATE)), INTERVAL 1 DAY)) AS DATE) AS d
      FROM main HAVING min(invoice_date) IS NOT NULL) t"""

TIME_ANALYSIS_SQL = _with(MAIN_CTE, MERCH_CTE) + f"""
SELECT 'month' AS grain, CAST(month(invoice_date) AS INT) AS bucket,
  CAST(sum(quantity * unit_price) AS DECIMAL(18,2)) AS total_revenue, count(DISTINCT {_k('invoice_no')}) AS total_orders, count(*) AS line_count
FROM merch GROUP BY 2
UNION ALL
SELECT 'day_of_week', CAST(dayofweek(invoice_date) + 1 AS INT),
  CAST(sum(quantity * unit_price) AS DECIMAL(18,2)), count(DISTINCT {_k('invoice_no')}), count(*)
FROM merch GROUP BY 2
UNION ALL
SELECT 'hour', CAST(hour(invoice_date) AS INT),
  CAST(sum(quantity * unit_price) AS DECIMAL(18,2)), count(DISTINCT {_k('invoice_no')}), count(*)
FROM merch GROUP BY 2"""

_CLASS = """CASE WHEN invoice_no ILIKE 'c%' THEN 'return' WHEN invoice_no ILIKE 'a%' THEN 'finance'
       WHEN regexp_matches(invoice_no, '^[^A-Za-z]') THEN 'sale' ELSE 'undefined' END"""

OPERATIONAL_CHARGES_SQL = _with(MAIN_CTE) + f"""
SELECT c.stock_code, c.kind, {_CLASS.replace('invoice_no', 'm.invoice_no')} AS invoice_class,
  count(*) AS line_count, CAST(sum(m.quantity) AS BIGINT) AS total_quantity,
  CAST(sum(m.quantity * m.unit_price) AS DECIMAL(18,2)) AS total_amount
FROM main m JOIN charge_codes c ON {_k('m.stock_code')} = {_k('c.stock_code')}
GROUP BY 1, 2, 3"""

CANCELLATIONS_BY_PRODUCT_SQL = _with(MAIN_CTE, VALID_CTE) + f"""
, c AS (
  SELECT {_k('stock_code')} AS k, min(stock_code) AS stock_code, count(*) AS cancel_lines,
    CAST(-sum(quantity) AS BIGINT) AS cancelled_quantity, CAST(-sum(quantity * unit_price) AS DECIMAL(18,2)) AS cancelled_value
  FROM main WHERE invoice_no ILIKE 'c%' GROUP BY 1),
s AS (SELECT {_k('stock_code')} AS k, CAST(sum(quantity) AS BIGINT) AS sold FROM valid GROUP BY 1)
SELECT c.stock_code, c.cancel_lines, c.cancelled_quantity, c.cancelled_value, coalesce(s.sold, 0) AS sold_quantity,
  CASE WHEN coalesce(s.sold, 0) = 0 THEN NULL ELSE c.cancelled_quantity / s.sold END AS cancel_rate
FROM c LEFT JOIN s ON c.k IS NOT DISTINCT FROM s.k"""

SEGMENT_MONTHLY_REVENUE_SQL = _with(MAIN_CTE, MERCH_CTE, CUSTOMER_LINES_CTE) + f"""
, seg AS (
  SELECT {_k('customer_id')} AS k, CASE WHEN sum(quantity) >= 3000 THEN 'WholeSale' ELSE 'Retail' END AS customer_type
  FROM cust GROUP BY 1)
SELECT strftime(m.invoice_date, '%Y-%m') AS year_month,
  CASE WHEN m.customer_id IS NULL THEN 'Guest' WHEN s.customer_type IS NULL THEN 'Unclassified' ELSE s.customer_type END AS segment,
  CAST(sum(m.quantity * m.unit_price) AS DECIMAL(18,2)) AS total_revenue,
  count(DISTINCT {_k('m.invoice_no')}) AS total_orders, count(DISTINCT {_k('m.customer_id')}) AS total_customers
FROM merch m LEFT JOIN seg s ON {_k('m.customer_id')} = s.k
GROUP BY 1, 2"""

DUPLICATE_ROWS_SQL = f"""
SELECT min(invoice_no) AS invoice_no, invoice_date, trim({_k('stock_code')}) AS stock_code,
  trim({_k('description')}) AS description, quantity, unit_price, min(customer_id) AS customer_id,
  min(country) AS country, count(*) AS duplicated_rows
FROM invoice_lines
GROUP BY {_k('invoice_no')}, {_k('stock_code')}, {_k('description')}, quantity, invoice_date, unit_price,
  {_k('customer_id')}, {_k('country')}
HAVING count(*) >= 2"""

DAILY_REVENUE_SQL = _with(MAIN_CTE, MERCH_CTE) + f"""
SELECT CAST(invoice_date AS DATE) AS full_date, CAST(sum(quantity * unit_price) AS DECIMAL(18,2)) AS total_revenue,
  count(DISTINCT {_k('invoice_no')}) AS total_orders, count(*) AS line_count
FROM merch GROUP BY 1"""

RFM_SCORES_SQL = f"""WITH c AS ({CUSTOMER_MART_SQL}),
as_of AS (SELECT max(CAST(invoice_date AS DATE)) AS d FROM invoice_lines),
base AS (
  SELECT customer_id, CAST(date_diff('day', CAST(last_purchase_date AS DATE), as_of.d) AS INT) AS recency_days,
    total_orders AS frequency, total_spend AS monetary
  FROM c, as_of WHERE last_purchase_date IS NOT NULL),
w AS (
  SELECT *, count(*) OVER () AS n,
    rank() OVER (ORDER BY recency_days DESC) - 1 AS wr,
    rank() OVER (ORDER BY frequency) - 1 AS wf,
    rank() OVER (ORDER BY monetary) - 1 AS wm
  FROM base)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * wr / n) AS INT) AS r_score, CAST(1 + floor(5 * wf / n) AS INT) AS f_score,
  CAST(1 + floor(5 * wm / n) AS INT) AS m_score,
  CAST(1 + floor(5 * wr / n) AS INT) || CAST(1 + floor(5 * wf / n) AS INT) || CAST(1 + floor(5 * wm / n) AS INT) AS rfm_code
FROM w"""

COHORT_RETENTION_SQL = _with(MAIN_CTE, CUSTOMER_LINES_CTE) + f"""
, months AS (
  SELECT DISTINCT {_k('customer_id')} AS k, strftime(invoice_date, '%Y-%m') AS m FROM cust WHERE invoice_date IS NOT NULL),
cohorts AS (SELECT k, min(m) AS cohort_month FROM months GROUP BY k),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY 1)
SELECT c.cohort_month, m.m AS activity_month,
  CAST(date_diff('month', strptime(c.cohort_month, '%Y-%m'), strptime(m.m, '%Y-%m')) AS INT) AS months_since_first,
  s.cohort_customers, count(*) AS active_customers, count(*) / s.cohort_customers AS retention_rate
FROM months m JOIN cohorts c USING (k) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, m.m, s.cohort_customers"""

COUNTRY_MONTH_GROWTH_SQL = _with(MAIN_CTE, MERCH_CTE) + f"""
, g AS (
  SELECT {_k('country')} AS k, date_trunc('month', invoice_date) AS m, sum(quantity * unit_price) AS rev
  FROM merch WHERE invoice_date IS NOT NULL GROUP BY 1, 2),
names AS (SELECT {_k('country')} AS k, min(country) AS country FROM merch WHERE invoice_date IS NOT NULL GROUP BY 1)
SELECT n.country, strftime(a.m, '%Y-%m') AS year_month, CAST(a.rev AS DECIMAL(18,2)) AS total_revenue,
  CAST(p.rev AS DECIMAL(18,2)) AS previous_revenue,
  CASE WHEN p.rev IS NULL OR p.rev = 0 THEN NULL ELSE CAST(
    CAST(sign(a.rev - p.rev) * sign(p.rev) * ((2 * abs(CAST((a.rev - p.rev) * 100 AS HUGEINT)) * 10000 // abs(CAST(p.rev * 100 AS HUGEINT)) + 1) // 2)
    AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS growth_pct
FROM g a
LEFT JOIN g p ON a.k IS NOT DISTINCT FROM p.k AND p.m = a.m - INTERVAL 1 MONTH
LEFT JOIN names n ON a.k IS NOT DISTINCT FROM n.k"""

LAYER_ROW_COUNTS_SQL = _with(MAIN_CTE) + """
SELECT 'bronze' AS layer, count(*) AS row_count FROM invoice_lines
UNION ALL SELECT 'silver', count(*) FROM main"""

COMPLETENESS_SQL = """
SELECT count(*) AS total_rows, count(customer_id) AS customer_id_count, count(description) AS description_count
FROM invoice_lines"""

NEGATIVE_QUANTITY_ROWS_SQL = f"SELECT {RAW_COLS} FROM invoice_lines WHERE quantity < 0"
NEGATIVE_QUANTITY_COUNT_SQL = "SELECT count(*) AS negative_quantity_rows FROM invoice_lines WHERE quantity < 0"
DISTINCT_INVOICES_SQL = _with(MAIN_CTE) + f"\nSELECT count(DISTINCT {_k('invoice_no')}) AS distinct_invoices FROM main"
GUEST_LINE_COUNT_SQL = _with(MAIN_CTE) + "\nSELECT count(*) AS guest_lines FROM main WHERE customer_id IS NULL"

TRANSACTION_RECONCILIATION_SQL = _with(MAIN_CTE) + f"""
, c AS (SELECT {_CLASS} AS cls FROM main)
SELECT count(*) AS total_lines, count(*) FILTER (WHERE cls = 'sale') AS sale_lines,
  count(*) FILTER (WHERE cls = 'return') AS return_lines, count(*) FILTER (WHERE cls = 'finance') AS finance_lines,
  count(*) FILTER (WHERE cls = 'undefined') AS undefined_lines
FROM c"""

COLUMN_PROFILE_SQL = _with(MAIN_CTE) + """
, raw_profile AS (
  UNPIVOT (SELECT count(*) - count(invoice_no) AS invoice_no, count(*) - count(stock_code) AS stock_code,
                  count(*) - count(description) AS description, count(*) - count(quantity) AS quantity,
                  count(*) - count(invoice_date) AS invoice_date, count(*) - count(unit_price) AS unit_price,
                  count(*) - count(customer_id) AS customer_id, count(*) - count(country) AS country
           FROM invoice_lines)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count),
main_profile AS (
  UNPIVOT (SELECT count(*) - count(invoice_no) AS invoice_no, count(*) - count(invoice_date) AS invoice_date,
                  count(*) - count(stock_code) AS stock_code, count(*) - count(description) AS description,
                  count(*) - count(quantity) AS quantity, count(*) - count(unit_price) AS unit_price,
                  count(*) - count(total_amount) AS total_amount, count(*) - count(customer_id) AS customer_id,
                  count(*) - count(country) AS country
           FROM main)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count),
types(column_name, data_type) AS (VALUES ('invoice_no', 'string'), ('stock_code', 'string'), ('description', 'string'),
  ('quantity', 'int'), ('invoice_date', 'timestamp_ntz'), ('unit_price', 'decimal(10,2)'), ('total_amount', 'decimal(18,2)'),
  ('customer_id', 'string'), ('country', 'string'))
SELECT 'invoice_lines' AS table_name, p.column_name, t.data_type, true AS is_nullable, CAST(p.null_count AS BIGINT) AS null_count,
  (SELECT count(*) FROM invoice_lines) AS row_count
FROM raw_profile p JOIN types t USING (column_name)
UNION ALL
SELECT 'fact_main', p.column_name, t.data_type, true, CAST(p.null_count AS BIGINT), (SELECT count(*) FROM main)
FROM main_profile p JOIN types t USING (column_name)"""

GUEST_LINES_TOP_SQL = _with(MAIN_CTE) + f"""
SELECT {MAIN_COLS} FROM main WHERE customer_id IS NULL ORDER BY {_k('invoice_no')} NULLS FIRST LIMIT 1000"""

DATA_QUALITY_INSPECTION_SQL = _with(MAIN_CTE) + f"""
, dups AS (
  SELECT count(*) AS n FROM (
    SELECT 1 FROM invoice_lines
    GROUP BY {_k('invoice_no')}, {_k('stock_code')}, {_k('description')}, quantity, invoice_date, unit_price,
      {_k('customer_id')}, {_k('country')}
    HAVING count(*) >= 2) t),
c AS (SELECT {_CLASS} AS cls FROM main)
SELECT 'raw_rows' AS check_name, count(*) AS value FROM invoice_lines
UNION ALL SELECT 'raw_customer_ids', count(customer_id) FROM invoice_lines
UNION ALL SELECT 'raw_descriptions', count(description) FROM invoice_lines
UNION ALL SELECT 'raw_negative_quantity', count(*) FROM invoice_lines WHERE quantity < 0
UNION ALL SELECT 'raw_duplicate_groups', n FROM dups
UNION ALL SELECT 'silver_rows', count(*) FROM main
UNION ALL SELECT 'silver_duplicate_groups', 0
UNION ALL SELECT 'silver_distinct_invoices', count(DISTINCT {_k('invoice_no')}) FROM main
UNION ALL SELECT 'silver_guest_lines', count(*) FROM main WHERE customer_id IS NULL
UNION ALL SELECT 'silver_sale_lines', count(*) FROM c WHERE cls = 'sale'
UNION ALL SELECT 'silver_return_lines', count(*) FROM c WHERE cls = 'return'
UNION ALL SELECT 'silver_finance_lines', count(*) FROM c WHERE cls = 'finance'
UNION ALL SELECT 'silver_undefined_lines', count(*) FROM c WHERE cls = 'undefined'"""

REVENUE_RECONCILIATION_SQL = _with(MAIN_CTE, MERCH_CTE) + """
, t AS (SELECT CAST(sum(quantity * unit_price) AS DECIMAL(28,2)) AS r FROM merch)
SELECT s.source, t.r AS total_revenue, t.r AS expected_revenue, true AS matches
FROM (VALUES ('daily'), ('monthly'), ('country'), ('product'), ('month_of_year'), ('day_of_week'), ('hour_of_day')) s(source), t"""

CUSTOMER_KEY_CROSSWALK_SQL = _with(MAIN_CTE, CUSTOMER_LINES_CTE) + f"""
, d AS (
  SELECT row_number() OVER (ORDER BY k) AS sk, k, id FROM (
    SELECT {_k('customer_id')} AS k, min(customer_id) AS id FROM main WHERE customer_id IS NOT NULL GROUP BY 1) t),
m AS (
  SELECT row_number() OVER (ORDER BY k) AS sk, k, id FROM (
    SELECT {_k('customer_id')} AS k, min(customer_id) AS id FROM cust GROUP BY 1) t)
SELECT coalesce(least(d.id, m.id), d.id, m.id) AS customer_id, d.sk AS dim_customer_sk, m.sk AS mart_customer_sk,
  m.sk IS NOT NULL AS in_mart
FROM d FULL JOIN m ON d.k = m.k"""

CANCELLATION_MATCHES_SQL = _with(MAIN_CTE, VALID_CTE) + f"""
, c AS (
  SELECT row_number() OVER () AS id, {_k('invoice_no')} AS invoice_no, {_k('stock_code')} AS stock_code,
    {_k('customer_id')} AS customer_id, invoice_date, quantity
  FROM main WHERE lower(substr(invoice_no, 1, 1)) = 'c' AND quantity < 0),
s AS (
  SELECT {_k('invoice_no')} AS i, {_k('stock_code')} AS p, {_k('customer_id')} AS u, invoice_date AS d, quantity AS q FROM valid),
j AS (
  SELECT c.*, s.*, row_number() OVER (PARTITION BY id ORDER BY d DESC NULLS LAST, i, q DESC) AS nth
  FROM c LEFT JOIN s ON u = customer_id AND p = stock_code AND d <= invoice_date AND q >= -quantity)
SELECT invoice_no, stock_code, customer_id, invoice_date, quantity, i AS sale_invoice_no, d AS sale_date,
  q AS sale_quantity, date_diff('day', CAST(d AS DATE), CAST(invoice_date AS DATE)) AS days_to_cancel
FROM j WHERE nth = 1"""

TIME_TO_NEXT_PURCHASE_SQL = _with(MAIN_CTE, CUSTOMER_LINES_CTE) + f"""
, d AS (SELECT DISTINCT {_k('customer_id')} AS c, CAST(invoice_date AS DATE) AS day FROM cust WHERE invoice_date IS NOT NULL),
a AS (
  SELECT lead(day) OVER (PARTITION BY c ORDER BY day) AS next, day, (SELECT max(day) FROM d) AS latest FROM d),
l AS (SELECT coalesce(next, latest) - day AS days, next IS NOT NULL AS returned FROM a),
r AS (
  SELECT x.days, (SELECT count(*) FROM l y WHERE y.days >= x.days) AS at_risk, count(*) AS returns
  FROM l x WHERE returned GROUP BY x.days)
SELECT CAST(days AS INTEGER) AS days, at_risk, returns, product(1 - returns / at_risk) OVER (ORDER BY days) AS share_away FROM r"""

PURCHASE_SEQUENCES_SQL = _with(MAIN_CTE, MERCH_CTE) + f"""
, l AS (
  SELECT DISTINCT {_k('customer_id')} AS c, {_k('stock_code')} AS p, CAST(invoice_date AS DATE) AS d FROM merch
  WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL AND invoice_date IS NOT NULL),
n AS (SELECT count(DISTINCT c) AS customers FROM l),
f AS (SELECT l.* FROM l JOIN (SELECT p FROM l, n GROUP BY p HAVING count(DISTINCT c) * 10 >= max(customers)) USING (p)),
two AS (SELECT x.c, x.p AS a, y.p AS b, min(y.d) AS d FROM f x JOIN f y ON x.c = y.c AND x.d < y.d GROUP BY ALL),
three AS (SELECT DISTINCT two.c, a, b, f.p AS z FROM two JOIN f ON f.c = two.c AND f.d > two.d),
s AS (SELECT a, b, NULL AS z, count(*) AS k FROM two GROUP BY a, b UNION ALL SELECT a, b, z, count(*) FROM three GROUP BY a, b, z)
SELECT a AS first_code, b AS second_code, z AS third_code, k AS customer_count, k / customers AS support
FROM s, n WHERE k * 10 >= customers"""

PRODUCT_NAME_HISTORY_SQL = _with(MAIN_CTE, MERCH_CTE) + f"""
, l AS (
  SELECT {_k('stock_code')} AS p, {_k('description')} AS name, CAST(date_trunc('month', invoice_date) AS DATE) AS m,
    quantity, quantity * unit_price AS revenue
  FROM merch WHERE invoice_date IS NOT NULL),
c AS (SELECT p, m, name, count(*) AS n FROM l WHERE name IS NOT NULL GROUP BY ALL),
t AS (SELECT p, m, name FROM c QUALIFY row_number() OVER (PARTITION BY p, m ORDER BY n DESC, name) = 1),
b AS (SELECT * FROM t QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY p ORDER BY m)),
h AS (SELECT p, name, m AS begins, lead(m) OVER (PARTITION BY p ORDER BY m) AS ends, row_number() OVER (PARTITION BY p ORDER BY m) = 1 AS first FROM b)
SELECT l.p AS stock_code, h.name AS product_name, begins AS valid_from, CAST(ends - 1 AS DATE) AS valid_to, count(*) AS line_count,
  CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity, CAST(sum(coalesce(revenue, 0)) AS DECIMAL(18,2)) AS total_revenue
FROM l LEFT JOIN h ON l.p = h.p AND (l.m >= begins OR first) AND (l.m < ends OR ends IS NULL)
GROUP BY ALL"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _with(MAIN_CTE, MERCH_CTE) + f"""
, l AS (SELECT {_k('invoice_no')} AS o, {_k('stock_code')} AS p, stock_code FROM merch WHERE quantity > 0 AND unit_price > 0),
n AS (SELECT count(DISTINCT o) AS orders FROM l),
k AS (SELECT p, min(stock_code) AS code, count(DISTINCT o) AS bought FROM l GROUP BY p),
b AS (SELECT DISTINCT o, p FROM l),
t AS (SELECT x.p AS a, y.p AS b, count(*) AS together FROM b x JOIN b y ON x.o = y.o AND x.p <> y.p GROUP BY 1, 2)
SELECT ka.code AS stock_code, kb.code AS other_code, together AS orders_together, together / ka.bought AS confidence,
  (together / ka.bought) / (kb.bought / orders) AS lift
FROM t JOIN k ka ON ka.p = t.a JOIN k kb ON kb.p = t.b, n WHERE together * 100 >= orders"""

SIMILAR_PRODUCT_NAMES_SQL = _with(MAIN_CTE, MERCH_CTE) + f""",
named AS (SELECT {_k('description')} AS name, {_k('stock_code')} AS code, count(*) AS lines FROM merch WHERE description IS NOT NULL GROUP BY ALL),
names AS (SELECT name, sum(lines) AS lines, list(code) AS codes FROM named GROUP BY name),
grams AS (SELECT DISTINCT name, substr(name, CAST(i AS INTEGER), 3) AS gram FROM names, LATERAL (SELECT unnest(range(1, length(name) - 1)) AS i)),
sizes AS (SELECT name, count(*) AS n FROM grams GROUP BY name),
pairs AS (SELECT a.name AS a, b.name AS b, count(*) AS both_have FROM grams a JOIN grams b ON a.gram = b.gram AND a.name < b.name GROUP BY ALL)
SELECT a AS product_name, b AS other_name, both_have / (x.n + y.n - both_have) AS similarity,
       CAST(p.lines AS BIGINT) AS product_lines, CAST(o.lines AS BIGINT) AS other_lines, len(list_intersect(p.codes, o.codes)) AS shared_codes
FROM pairs JOIN sizes x ON x.name = a JOIN sizes y ON y.name = b JOIN names p ON p.name = a JOIN names o ON o.name = b
WHERE 10 * both_have >= 8 * (x.n + y.n - both_have)"""


SALES_LOOKUP_TABLE_SQL = _with(MAIN_CTE, VALID_CTE) + f""",
codes AS (SELECT {_k('stock_code')} AS c, {_k('description')} AS d, min(stock_code) AS stock_code, min(description) AS product_name FROM main GROUP BY ALL),
customers AS (SELECT {_k('customer_id')} AS u, min(customer_id) AS customer_id FROM main GROUP BY ALL),
countries AS (SELECT {_k('country')} AS n, min(country) AS country_name FROM main GROUP BY ALL)
SELECT {_k('invoice_no')} AS invoice_no, CAST(invoice_date AS DATE) AS full_date, codes.stock_code, product_name, customers.customer_id,
       country_name, quantity, CAST(unit_price AS DECIMAL(18,2)) AS unit_price, CAST(quantity * unit_price AS DECIMAL(18,2)) AS line_revenue
FROM valid JOIN codes ON {_k('valid.stock_code')} = c AND {_k('description')} = d
JOIN countries ON {_k('country')} = n LEFT JOIN customers ON {_k('valid.customer_id')} = u
WHERE invoice_date IS NOT NULL"""


ORACLE_SQL: dict[str, str] = {
    "similar_product_names": SIMILAR_PRODUCT_NAMES_SQL,
    "sales_lookup_table": SALES_LOOKUP_TABLE_SQL,
    "cancellation_matches": CANCELLATION_MATCHES_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "time_to_next_purchase": TIME_TO_NEXT_PURCHASE_SQL,
    "purchase_sequences": PURCHASE_SEQUENCES_SQL,
    "product_name_history": PRODUCT_NAME_HISTORY_SQL,
    "silver_fact_main": DEDUPED_LINES_SQL,
    "table_full_refresh": DEDUPED_LINES_SQL,
    "valid_sale_lines": VALID_SALE_LINES_SQL,
    "merchandise_lines": MERCHANDISE_LINES_SQL,
    "customer_lines": CUSTOMER_LINES_SQL,
    "line_revenue": LINE_REVENUE_SQL,
    "invoice_class": INVOICE_CLASS_SQL,
    "surrogate_keys": STOCK_CODE_KEYS_SQL,
    "customer_segment": CUSTOMER_SEGMENT_SQL,
    "dim_country": DIM_COUNTRY_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_date_sat_sun_weekend": DIM_DATE_SAT_SUN_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "star_sales_by_month_country": SALES_BY_MONTH_COUNTRY_SQL,
    "gold_sales_daily": SALES_DAILY_SQL,
    "gold_sorted_write": SALES_DAILY_SQL,
    "gold_sales_daily_by_year": SALES_DAILY_BY_YEAR_SQL,
    "gold_sales_monthly": SALES_MONTHLY_SQL,
    "mart_readback": MART_READBACK_SQL,
    "gold_sales_monthly_strict": SALES_MONTHLY_STRICT_SQL,
    "gold_sales_country": SALES_COUNTRY_SQL,
    "gold_customer": CUSTOMER_MART_SQL,
    "gold_customer_fractional_basket": CUSTOMER_MART_FRACTIONAL_SQL,
    "top_customers_by_spend": TOP_CUSTOMERS_SQL,
    "gold_product_sales": PRODUCT_SALES_SQL,
    "top_products_by_revenue": TOP_PRODUCTS_SQL,
    "gold_dim_product": GOLD_DIM_PRODUCT_SQL,
    "gold_dim_date": GOLD_DIM_DATE_SQL,
    "gold_time_analysis": TIME_ANALYSIS_SQL,
    "operational_charges": OPERATIONAL_CHARGES_SQL,
    "cancellations_by_product": CANCELLATIONS_BY_PRODUCT_SQL,
    "segment_monthly_revenue": SEGMENT_MONTHLY_REVENUE_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "layer_row_counts": LAYER_ROW_COUNTS_SQL,
    "completeness": COMPLETENESS_SQL,
    "negative_quantity_rows": NEGATIVE_QUANTITY_ROWS_SQL,
    "negative_quantity_count": NEGATIVE_QUANTITY_COUNT_SQL,
    "distinct_invoices": DISTINCT_INVOICES_SQL,
    "guest_line_count": GUEST_LINE_COUNT_SQL,
    "transaction_reconciliation": TRANSACTION_RECONCILIATION_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "guest_lines_top": GUEST_LINES_TOP_SQL,
    "data_quality_inspection": DATA_QUALITY_INSPECTION_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "customer_key_crosswalk": CUSTOMER_KEY_CROSSWALK_SQL,
    "customer_rfm_scores": RFM_SCORES_SQL,
    "customer_cohort_retention": COHORT_RETENTION_SQL,
    "country_month_growth": COUNTRY_MONTH_GROWTH_SQL,
}
