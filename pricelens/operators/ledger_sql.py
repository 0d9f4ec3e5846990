"""Reference SQL (DuckDB dialect) for the ledger queries, used to test them.

Each constant states what the matching job in ``pricelens.jobs`` returns when
the stored tables are registered as views under their own names; the as-of
date is the default run date, 2024-09-09.
"""

CURRENT_OPERATIONS_SQL = """
WITH ops AS (
  SELECT DISTINCT op_id, op_type_id, partner_id, op_date, entered_at FROM operations
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY op_id ORDER BY entered_at DESC NULLS LAST,
           op_type_id DESC NULLS LAST, op_date DESC NULLS LAST, partner_id DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY op_id) AS versions
  FROM ops
)
SELECT op_id, op_type_id, partner_id, op_date, entered_at, versions FROM ranked WHERE rn = 1
"""

CURRENT_LINES_SQL = """
SELECT DISTINCT ON (op_id, line_no) op_id, line_no, product_id, qty, unit_net_price
FROM operation_lines
ORDER BY op_id, line_no, product_id, qty NULLS FIRST, unit_net_price NULLS FIRST
"""

LEDGER_LOAD_SQL = f"""
WITH cur_ops AS ({CURRENT_OPERATIONS_SQL}), cur_lines AS ({CURRENT_LINES_SQL}),
good AS (
  SELECT op_id, count(*) AS lines FROM cur_lines
  WHERE product_id IN (SELECT product_id FROM products) GROUP BY op_id
)
SELECT o.op_id, o.op_type_id, o.partner_id, o.op_date, o.entered_at,
       CAST(o.versions AS INTEGER) AS versions, CAST(coalesce(g.lines, 0) AS BIGINT) AS lines
FROM cur_ops o LEFT JOIN good g USING (op_id)
"""

SALES_FACTS_SQL = f"""
WITH cur_ops AS ({CURRENT_OPERATIONS_SQL}), cur_lines AS ({CURRENT_LINES_SQL})
SELECT l.op_id, l.line_no, l.product_id, p.sku, p.name, o.op_type_id, o.partner_id, o.op_date,
       l.qty, l.unit_net_price
FROM cur_lines l JOIN cur_ops o USING (op_id) JOIN products p USING (product_id)
WHERE o.op_type_id IN (SELECT op_type_id FROM operation_types)
  AND o.partner_id IN (SELECT partner_id FROM partners)
"""

_NET_COLUMNS = """
  product_id, any_value(sku) AS sku, any_value(name) AS name,
  CAST(sum(CASE WHEN op_type_id IN (50, 45, 61, 67, 68) THEN qty ELSE 0 END)
     - sum(CASE WHEN op_type_id IN (64, 73) THEN qty ELSE 0 END) AS DECIMAL(38, 3)) AS net_qty,
  CAST(sum(CASE WHEN op_type_id IN (50, 45, 61, 67, 68) THEN qty * unit_net_price ELSE 0 END)
     - sum(CASE WHEN op_type_id IN (64, 73) THEN qty * unit_net_price ELSE 0 END)
     AS DECIMAL(38, 7)) AS net_revenue
"""

NET_SALES_SQL = f"""
WITH facts AS ({SALES_FACTS_SQL})
SELECT {_NET_COLUMNS} FROM facts GROUP BY product_id
"""

WEEKLY_NET_SALES_SQL = f"""
WITH facts AS ({SALES_FACTS_SQL}), net AS (
  SELECT {_NET_COLUMNS}, CAST(date_trunc('week', op_date) AS DATE) AS week_start
  FROM facts WHERE op_date IS NOT NULL
  GROUP BY product_id, CAST(date_trunc('week', op_date) AS DATE)
)
SELECT product_id, sku, name, week_start, net_qty, net_revenue FROM net
"""

YEAR_TO_DATE_OPERATIONS_SQL = f"""
WITH cur_ops AS ({CURRENT_OPERATIONS_SQL})
SELECT op_id, op_type_id, partner_id, op_date, entered_at FROM cur_ops
WHERE op_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-09-09 00:00:00'
"""

YTD_NET_SALES_SQL = f"""
WITH facts AS ({SALES_FACTS_SQL}), net AS (
  SELECT {_NET_COLUMNS} FROM facts
  WHERE op_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-09-09 00:00:00'
  GROUP BY product_id
)
SELECT *, CAST(row_number() OVER (ORDER BY net_revenue DESC NULLS LAST, product_id) AS INTEGER)
       AS row_number
FROM net
"""

WAREHOUSE_RANGE_SQL = """
SELECT op_id, op_type_id, partner_id, op_date, entered_at FROM operations
WHERE op_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-09-09 00:00:00'
"""
