"""Result SQL (DuckDB dialect) for the order jobs, over views named like the input tables.

Each statement states a job's result directly and plainly, without any
concern for scale; tests compare the Spark jobs with them.
"""

CURRENT_ORDERS_SQL = """
SELECT transaction_id, customer_id, transaction_status, payment_method, shipping_fee, discount, currency,
       created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY updated_at DESC, received_at DESC, transaction_status,
                                            customer_id NULLS LAST, payment_method NULLS LAST, shipping_fee NULLS LAST,
                                            discount NULLS LAST, currency NULLS LAST, created_at NULLS LAST) AS rn
      FROM (SELECT DISTINCT * FROM purchases))
WHERE rn = 1
"""

PRICE_LINES_SQL = """
SELECT l.transaction_id, l.line_no, l.product_id, l.quantity, p.product_name, p.category,
       p.price AS unit_price, CAST(l.quantity * p.price AS DECIMAL(18,2)) AS total_price
FROM (SELECT DISTINCT transaction_id, line_no, product_id, quantity FROM purchase_lines) l
LEFT JOIN products p USING (product_id)
"""

_BASE = f"WITH cur AS ({CURRENT_ORDERS_SQL}), pl AS ({PRICE_LINES_SQL})"

ORDER_TOTALS_SQL = _BASE + """
, agg AS (SELECT transaction_id, count(*) AS n, sum(total_price) AS s, count(*) - count(total_price) AS nulls
          FROM pl GROUP BY transaction_id)
SELECT c.transaction_id, coalesce(a.n, 0) AS line_count,
       CAST(CASE WHEN a.n IS NULL THEN 0 WHEN a.nulls > 0 THEN NULL ELSE a.s END AS DECIMAL(18,2)) AS subtotal,
       c.shipping_fee, c.discount,
       CAST(CASE WHEN a.n IS NULL THEN 0 WHEN a.nulls > 0 THEN NULL ELSE a.s END + c.shipping_fee - c.discount
            AS DECIMAL(18,2)) AS total_amount
FROM cur c LEFT JOIN agg a USING (transaction_id)
"""

FLATTEN_DETAILS_SQL = _BASE + """
, items AS (
  SELECT transaction_id, string_agg(
      coalesce(product_name, '') || ' (ID: ' || coalesce(CAST(product_id AS VARCHAR), '') || '), Quantity: '
      || coalesce(CAST(quantity AS VARCHAR), '') || ', Total: '
      || coalesce(regexp_replace(CAST(total_price AS VARCHAR), '0$', ''), ''),
      '; ' ORDER BY line_no, product_id, quantity NULLS FIRST) AS d
  FROM pl GROUP BY transaction_id)
SELECT c.transaction_id, coalesce(i.d, '') AS transaction_details FROM cur c LEFT JOIN items i USING (transaction_id)
"""

DEPLETE_STOCK_SQL = """
WITH l AS (SELECT DISTINCT transaction_id, line_no, product_id, quantity FROM purchase_lines),
     j AS (SELECT l.*, p.available_stock FROM l JOIN products p USING (product_id)),
     r AS (SELECT *, sum(coalesce(quantity, 0)) OVER (PARTITION BY product_id
                 ORDER BY transaction_id, line_no, quantity NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run FROM j)
SELECT transaction_id, line_no, product_id, quantity, greatest(0, available_stock - run) AS stock_after FROM r
"""

STOCKOUT_ALERTS_SQL = f"""
WITH d AS ({DEPLETE_STOCK_SQL}),
     z AS (SELECT product_id, arg_min(transaction_id, (transaction_id, line_no)) AS t,
                  arg_min(line_no, (transaction_id, line_no)) AS ln
           FROM d WHERE stock_after = 0 GROUP BY product_id),
     u AS (SELECT product_id, sum(coalesce(quantity, 0)) AS units FROM d GROUP BY product_id)
SELECT p.product_id, p.product_name, p.available_stock, z.t AS first_zero_transaction_id,
       z.ln AS first_zero_line_no, u.units AS units_ordered, greatest(0, u.units - p.available_stock) AS units_short
FROM z JOIN u USING (product_id) JOIN products p USING (product_id)
"""

_COMPLETED_LINES = _BASE + """
, cl AS (SELECT pl.*, cur.created_at FROM pl JOIN cur USING (transaction_id)
         WHERE cur.transaction_status = 'Completed' AND pl.unit_price IS NOT NULL)
"""

DAILY_REVENUE_BY_CATEGORY_SQL = _COMPLETED_LINES + """
SELECT CAST(created_at AS DATE) AS day, category, count(DISTINCT transaction_id) AS orders,
       coalesce(sum(quantity), 0) AS units, CAST(coalesce(sum(total_price), 0) AS DECIMAL(18,2)) AS revenue
FROM cl GROUP BY ALL
"""

REVENUE_BY_PAYMENT_METHOD_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}), t AS ({ORDER_TOTALS_SQL})
SELECT cur.payment_method, cur.transaction_status, count(*) AS orders, count(t.total_amount) AS priced_orders,
       CAST(coalesce(sum(t.total_amount), 0) AS DECIMAL(18,2)) AS revenue,
       CASE WHEN count(t.total_amount) > 0 THEN CAST(sum(t.total_amount) AS DOUBLE) / count(t.total_amount) END AS avg_total
FROM cur LEFT JOIN t USING (transaction_id) GROUP BY ALL
"""

_PRODUCT_SALES = _COMPLETED_LINES + """
, ps AS (SELECT product_id, min(product_name) AS product_name, min(category) AS category,
                coalesce(sum(quantity), 0) AS units, CAST(coalesce(sum(total_price), 0) AS DECIMAL(18,2)) AS revenue
         FROM cl GROUP BY product_id)
"""

TOP_PRODUCTS_BY_REVENUE_SQL = _PRODUCT_SALES + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, product_name, units, revenue
FROM ps ORDER BY revenue DESC, product_id LIMIT 20
"""

CATEGORY_PRODUCT_RANK_SQL = _PRODUCT_SALES + """
SELECT category, product_id, units, revenue,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY units DESC) AS INTEGER) AS rank_in_category
FROM ps WHERE units > 0
"""

_CUR_TOTALS = f"WITH cur AS ({CURRENT_ORDERS_SQL}), t AS ({ORDER_TOTALS_SQL}), ct AS (SELECT cur.*, t.total_amount FROM cur LEFT JOIN t USING (transaction_id))"

CUSTOMER_LIFETIME_VALUE_SQL = _CUR_TOTALS + """
SELECT customer_id,
       count(*) FILTER (WHERE transaction_status = 'Completed') AS completed_orders,
       count(*) FILTER (WHERE transaction_status = 'Cancelled') AS cancelled_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE transaction_status = 'Completed'), 0) AS DECIMAL(18,2)) AS revenue,
       min(created_at) FILTER (WHERE transaction_status = 'Completed') AS first_order_at,
       max(created_at) FILTER (WHERE transaction_status = 'Completed') AS last_order_at,
       CAST(sum(total_amount) FILTER (WHERE transaction_status = 'Completed') AS DOUBLE)
         / nullif(count(total_amount) FILTER (WHERE transaction_status = 'Completed'), 0) AS avg_order_value
FROM ct GROUP BY customer_id HAVING count(*) FILTER (WHERE transaction_status = 'Completed') > 0
"""

RFM_SEGMENTS_SQL = _CUR_TOTALS + """
, m AS (SELECT customer_id,
               CAST(floor(date_diff('microsecond', max(created_at), (SELECT max(created_at) FROM cur)) / 86400000000) AS INTEGER) AS recency_days,
               count(*) AS frequency, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS monetary
        FROM ct WHERE transaction_status = 'Completed' GROUP BY customer_id),
  n AS (SELECT count(*) AS n FROM m),
  s AS (SELECT m.*,
          CAST(1 + floor(5 * (SELECT count(*) FROM m m2 WHERE m2.recency_days > m.recency_days) / n.n) AS INTEGER) AS r_score,
          CAST(1 + floor(5 * (SELECT count(*) FROM m m2 WHERE m2.frequency < m.frequency) / n.n) AS INTEGER) AS f_score,
          CAST(1 + floor(5 * (SELECT count(*) FROM m m2 WHERE m2.monetary < m.monetary) / n.n) AS INTEGER) AS m_score
        FROM m, n)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment FROM s
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
     b AS (SELECT transaction_id, count(DISTINCT product_id) AS k FROM purchase_lines GROUP BY transaction_id),
     o AS (SELECT CAST(coalesce(b.k, 0) AS INTEGER) AS basket_size FROM cur LEFT JOIN b USING (transaction_id))
SELECT basket_size, count(*) AS orders, count(*) / (SELECT count(*) FROM cur) AS share FROM o GROUP BY basket_size
"""

CANCELLATION_RATE_BY_CUSTOMER_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT customer_id, count(*) AS orders,
       count(*) FILTER (WHERE transaction_status = 'Completed') AS completed,
       count(*) FILTER (WHERE transaction_status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE transaction_status NOT IN ('Completed', 'Cancelled')) AS pending,
       count(*) FILTER (WHERE transaction_status = 'Cancelled') / count(*) AS cancel_rate
FROM cur GROUP BY customer_id
"""

ORDER_STATUS_DURATIONS_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT c.transaction_id, c.transaction_status AS final_status, c.created_at, min(p.updated_at) AS final_at,
       CAST(floor(date_diff('microsecond', c.created_at, min(p.updated_at)) / 1000000) AS BIGINT) AS seconds_to_final
FROM cur c JOIN purchases p ON p.transaction_id = c.transaction_id AND p.transaction_status = c.transaction_status
WHERE c.transaction_status IN ('Completed', 'Cancelled')
GROUP BY c.transaction_id, c.transaction_status, c.created_at
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
     o AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM cur),
     c AS (SELECT customer_id, min(month) AS cohort_month FROM o GROUP BY customer_id),
     g AS (SELECT c.cohort_month,
                  CAST((year(o.month) - year(c.cohort_month)) * 12 + month(o.month) - month(c.cohort_month) AS INTEGER) AS months_since,
                  count(*) AS customers
           FROM o JOIN c USING (customer_id) GROUP BY ALL),
     sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT g.cohort_month, g.months_since, g.customers, sz.cohort_size, g.customers / sz.cohort_size AS retention
FROM g JOIN sz USING (cohort_month)
"""

CUSTOMER_PURCHASE_GAPS_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT transaction_id, customer_id, created_at,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       lag(transaction_id) OVER w AS previous_transaction_id,
       CAST(floor(date_diff('microsecond', lag(created_at) OVER w, created_at) / 1000000) AS BIGINT) AS gap_seconds
FROM cur WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, transaction_id)
"""

NEGATIVE_TOTAL_ORDERS_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}), t AS ({ORDER_TOTALS_SQL})
SELECT t.transaction_id, cur.transaction_status, t.subtotal, t.shipping_fee, t.discount, t.total_amount
FROM t JOIN cur USING (transaction_id) WHERE t.total_amount < 0
"""

ORPHAN_REFERENCES_REPORT_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT 'order_unknown_customer' AS kind, transaction_id, customer_id AS ref_id FROM cur
  WHERE customer_id NOT IN (SELECT customer_id FROM customer_profiles)
UNION ALL
SELECT DISTINCT 'line_unknown_product', transaction_id, product_id FROM purchase_lines
  WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT 'order_without_lines', transaction_id, NULL FROM cur
  WHERE transaction_id NOT IN (SELECT transaction_id FROM purchase_lines)
UNION ALL
SELECT DISTINCT 'lines_without_order', transaction_id, NULL FROM purchase_lines
  WHERE transaction_id NOT IN (SELECT transaction_id FROM purchases)
"""

APPROX_DISTINCT_BUYERS_EXACT_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
     b AS (SELECT DISTINCT l.transaction_id, l.product_id, cur.customer_id
           FROM purchase_lines l JOIN cur USING (transaction_id))
SELECT product_id, count(*) AS orders, count(DISTINCT customer_id) AS buyers FROM b GROUP BY product_id
"""

PRODUCT_PAIR_COOCCURRENCE_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
     b AS (SELECT DISTINCT l.transaction_id, l.product_id FROM purchase_lines l JOIN cur USING (transaction_id)),
     n AS (SELECT count(*) AS n FROM cur),
     s AS (SELECT product_id, count(*) / (SELECT n FROM n) AS s FROM b GROUP BY product_id),
     p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
           FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.product_id < y.product_id
           GROUP BY ALL HAVING count(*) >= 5)
SELECT product_a, product_b, orders, orders / (SELECT n FROM n) AS support,
       (orders / (SELECT n FROM n)) / (sa.s * sb.s) AS lift
FROM p JOIN s sa ON sa.product_id = product_a JOIN s sb ON sb.product_id = product_b
"""

_CURRENT_CUSTOMERS = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, email NULLS LAST,
               phone NULLS LAST, address NULLS LAST, first_name NULLS LAST, last_name NULLS LAST) AS rn
               FROM customer_profiles) WHERE rn = 1
"""

NEST_LINE_ITEMS_SQL = _BASE + """
, items AS (SELECT transaction_id, list({'product_id': product_id, 'product_name': product_name, 'category': category,
                   'quantity': quantity, 'unit_price': unit_price, 'total_price': total_price}
                   ORDER BY line_no, product_id, quantity NULLS FIRST) AS items FROM pl GROUP BY transaction_id)
SELECT c.transaction_id, coalesce(i.items, []) AS items FROM cur c LEFT JOIN items i USING (transaction_id)
"""

ASSEMBLE_TRANSACTIONS_SQL = f"""
WITH n AS ({NEST_LINE_ITEMS_SQL}), t AS ({ORDER_TOTALS_SQL}), cur AS ({CURRENT_ORDERS_SQL}),
     cc AS ({_CURRENT_CUSTOMERS})
SELECT c.transaction_id, c.customer_id,
       CASE WHEN cc.first_name IS NOT NULL AND cc.last_name IS NOT NULL THEN cc.first_name || ' ' || cc.last_name END
         AS customer_name,
       cc.email, cc.phone, replace(cc.address, chr(10), ', ') AS address, c.transaction_status, c.payment_method,
       t.total_amount, 'USD' AS currency, c.shipping_fee, c.discount, n.items AS transaction_details
FROM cur c JOIN t USING (transaction_id) JOIN n USING (transaction_id) LEFT JOIN cc USING (customer_id)
"""

_EXPORT_ROWS = f"""
WITH a AS ({ASSEMBLE_TRANSACTIONS_SQL}), d AS ({FLATTEN_DETAILS_SQL}), cur AS ({CURRENT_ORDERS_SQL})
SELECT strftime(cur.created_at, '%Y-%m-%d_%H') AS hour,
       CAST(a.transaction_id AS VARCHAR) AS transaction_id, CAST(a.customer_id AS VARCHAR) AS customer_id,
       nullif(a.customer_name, '') AS customer_name, nullif(a.email, '') AS email, nullif(a.phone, '') AS phone,
       nullif(a.address, '') AS address, nullif(a.transaction_status, '') AS transaction_status,
       nullif(a.payment_method, '') AS payment_method,
       regexp_replace(CAST(a.total_amount AS VARCHAR), '0$', '') AS total_amount, a.currency,
       regexp_replace(CAST(a.shipping_fee AS VARCHAR), '0$', '') AS shipping_fee,
       regexp_replace(CAST(a.discount AS VARCHAR), '0$', '') AS discount,
       nullif(d.transaction_details, '') AS transaction_details
FROM a JOIN d USING (transaction_id) JOIN cur USING (transaction_id)
"""

EXPORT_TRANSACTIONS_CSV_SQL = _EXPORT_ROWS

STAGED_ORDERS_FIRST_100_SQL = f"""
SELECT * EXCLUDE (hour) FROM ({_EXPORT_ROWS}) ORDER BY CAST(transaction_id AS DECIMAL(38,0)) LIMIT 100
"""
