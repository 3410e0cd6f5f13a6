"""Reference SQL (DuckDB dialect) for the sales queries at their default parameters."""

from __future__ import annotations

from stratus.plans.sales import APPEND_CUTOFF, AS_OF_DATE


def _half_up_mean(s: str, n: str) -> str:
    cents = f"CAST(({s}) * 100 AS HUGEINT)"
    q = f"((abs({cents}) * 2 + ({n})) // (({n}) * 2))"
    return (f"CASE WHEN ({n}) > 0 THEN CAST(CASE WHEN {cents} < 0 THEN -{q} ELSE {q} END AS DECIMAL(38,0)) "
            f"/ 100 END::DECIMAL(38,2)")


SALES_SUMMARY_SQL = f"""
WITH t AS (SELECT product_type, sum(total_sale) rev FROM transformer_sales GROUP BY product_type)
SELECT round(sum(total_sale), 2)::DECIMAL(38,2) AS total_revenue,
  {_half_up_mean('sum(unit_price)', 'count(unit_price)')} AS avg_unit_price,
  (SELECT product_type FROM t WHERE product_type IS NOT NULL ORDER BY rev DESC, product_type LIMIT 1)
    AS top_product_type
FROM transformer_sales"""

SALES_BY_REGION_SQL = """
SELECT region, round(sum(total_sale), 2)::DECIMAL(38,2) AS revenue
FROM transformer_sales GROUP BY region ORDER BY revenue DESC NULLS LAST, region NULLS LAST"""

_DAY = f"DATE '{AS_OF_DATE}'"
SALES_WINDOW_SUMMARY_SQL = f"""
SELECT
  round(sum(total_sale) FILTER (WHERE sale_date = {_DAY}), 2)::DECIMAL(38,2) AS today_revenue,
  {_half_up_mean(f'sum(unit_price) FILTER (WHERE sale_date = {_DAY})',
                 f'count(unit_price) FILTER (WHERE sale_date = {_DAY})')} AS today_avg_price,
  count(*) FILTER (WHERE sale_date = {_DAY}) AS today_count,
  round(sum(total_sale) FILTER (WHERE sale_date >= date_trunc('month', {_DAY})), 2)::DECIMAL(38,2)
    AS month_revenue,
  {_half_up_mean(f"sum(unit_price) FILTER (WHERE sale_date >= date_trunc('month', {_DAY}))",
                 f"count(unit_price) FILTER (WHERE sale_date >= date_trunc('month', {_DAY}))")}
    AS month_avg_price,
  count(*) FILTER (WHERE sale_date >= date_trunc('month', {_DAY})) AS month_count
FROM transformer_sales"""

TOP_REPS_SQL = f"""
SELECT sales_rep, count(*) AS num_sales, CAST(sum(units_sold) AS BIGINT) AS total_units,
  round(sum(total_sale), 2)::DECIMAL(38,2) AS total_sales
FROM transformer_sales WHERE sale_date >= date_trunc('year', {_DAY})
GROUP BY sales_rep
ORDER BY sales_rep IS NULL, total_sales DESC, sales_rep
LIMIT 5"""

EXPORT_TOP_REPS_CSV_SQL = f"""
SELECT sales_rep, CAST(num_sales AS VARCHAR) AS num_sales, CAST(total_units AS VARCHAR) AS total_units,
  CAST(total_sales AS VARCHAR) AS total_sales
FROM ({TOP_REPS_SQL})"""

APPEND_SALES_ORDERS_SQL = f"""
WITH target AS (SELECT * FROM transformer_sales WHERE sale_timestamp < TIMESTAMPTZ '{APPEND_CUTOFF}'),
batch AS (SELECT sale_timestamp, sales_rep, region, product_type, units_sold, unit_price
          FROM transformer_sales WHERE sale_timestamp >= TIMESTAMPTZ '{APPEND_CUTOFF}')
SELECT CAST((SELECT coalesce(max(order_id), 0) FROM target)
            + row_number() OVER (ORDER BY sale_timestamp, sales_rep, region, product_type, units_sold,
                                          unit_price) AS BIGINT) AS order_id,
  sale_timestamp, CAST(timezone('UTC', sale_timestamp) AS DATE) AS sale_date, sales_rep, region,
  product_type, units_sold, unit_price, round(units_sold * unit_price, 2)::DECIMAL(18,2) AS total_sale
FROM batch"""
