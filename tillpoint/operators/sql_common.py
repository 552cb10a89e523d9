"""Reference SQL fragments (DuckDB dialect) for the cleaned views.

Queries' reference SQL is composed from these, so every check states the
same rules as the Spark operators: current order record, lines with exact
repeats once, the dense daily series.
"""

CURRENT_ORDERS = """
co AS (
  SELECT order_id, customer_id, store_id, zip, order_date, lower(trim(order_status)) AS order_status,
         payment_method, device_type, order_source
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn_ FROM purchases)
  WHERE rn_ = 1)"""

LINES = """
ln AS (SELECT DISTINCT * FROM basket_lines)"""

ORDER_VALUES = LINES + """,
ov AS (
  SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS order_value,
         CAST(sum(discount_amount) AS DECIMAL(38,2)) AS total_discount,
         count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS n_units
  FROM ln GROUP BY order_id)"""

DAILY = CURRENT_ORDERS + "," + LINES + """,
dl AS (
  SELECT o.store_id, o.order_date AS date, sum(l.quantity * l.unit_price) AS revenue,
         sum(coalesce(l.quantity * c.cogs, 0)) AS cogs
  FROM ln l JOIN co o USING (order_id) LEFT JOIN catalog c USING (product_id)
  GROUP BY 1, 2),
grid AS (
  SELECT s.store_id, CAST(d.date AS DATE) AS date
  FROM (SELECT DISTINCT store_id FROM co) s,
       (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS date FROM co) d),
daily AS (
  SELECT g.store_id, g.date, CAST(coalesce(d.revenue, 0) AS DECIMAL(38,2)) AS revenue,
         CAST(coalesce(d.cogs, 0) AS DECIMAL(38,2)) AS cogs
  FROM grid g LEFT JOIN dl d USING (store_id, date))"""
