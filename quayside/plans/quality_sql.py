"""Result SQL (DuckDB dialect) for the data-quality jobs."""

EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in ["landed_files", "posts", "customer_profiles", "products", "purchases", "purchase_lines",
              "transaction_exports"])

PRODUCT_NAME_CONFLICTS_SQL = """
SELECT lower(trim(product_name)) AS name_key, list_sort(list(DISTINCT product_id)) AS product_ids,
       count(DISTINCT product_id) AS products, list_sort(list(DISTINCT product_name)) AS spellings,
       min(price) AS price_min, max(price) AS price_max
FROM products GROUP BY 1 HAVING count(DISTINCT product_id) >= 2
"""

_AMOUNT = "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST(trim({c}) AS DECIMAL(18,2)) END"
_ID = "CASE WHEN regexp_full_match(trim({c}), '[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"
_STATUS = ("CASE lower(trim(transaction_status)) WHEN 'completed' THEN 'Completed' WHEN 'pending' THEN 'Pending' "
           "WHEN 'cancelled' THEN 'Cancelled' END")
_METHOD = ("CASE lower(trim(payment_method)) WHEN 'credit card' THEN 'Credit Card' WHEN 'paypal' THEN 'PayPal' "
           "WHEN 'bank transfer' THEN 'Bank Transfer' END")

CAST_TRANSACTION_EXPORTS_SQL = f"""
WITH t AS (SELECT source_file, {_ID.format(c='transaction_id')} AS transaction_id, {_ID.format(c='customer_id')} AS customer_id,
                  customer_name, email, phone, address, {_STATUS} AS transaction_status, {_METHOD} AS payment_method,
                  {_AMOUNT.format(c='total_amount')} AS total_amount, upper(trim(currency)) AS currency,
                  {_AMOUNT.format(c='shipping_fee')} AS shipping_fee, {_AMOUNT.format(c='discount')} AS discount,
                  transaction_details
           FROM (SELECT DISTINCT * FROM transaction_exports))
SELECT * FROM t WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL
  AND shipping_fee IS NOT NULL AND discount IS NOT NULL AND transaction_status IS NOT NULL AND payment_method IS NOT NULL
"""

_ITEM = "^(.*) \\(ID: ([0-9]+)\\), Quantity: ([0-9]+), Total: (-?[0-9]+(\\.[0-9]{1,2})?)$"

PARSE_TRANSACTION_DETAILS_SQL = f"""
WITH r AS (SELECT source_file, transaction_id, transaction_details FROM (SELECT DISTINCT * FROM transaction_exports)
           WHERE transaction_details IS NOT NULL AND transaction_details <> ''),
     i AS (SELECT source_file, transaction_id, CAST(generate_subscripts(string_split(transaction_details, '; '), 1) AS INTEGER) AS item_no,
                  unnest(string_split(transaction_details, '; ')) AS t FROM r),
     p AS (SELECT *, regexp_matches(t, '{_ITEM}') AS ok FROM i)
SELECT source_file, transaction_id, item_no,
       CASE WHEN ok THEN regexp_extract(t, '{_ITEM}', 1) END AS product_name,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(t, '{_ITEM}', 2) AS BIGINT) END AS product_id,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(t, '{_ITEM}', 3) AS BIGINT) END AS quantity,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(t, '{_ITEM}', 4) AS DECIMAL(18,2)) END AS total,
       ok AS parsed
FROM p
"""

RECONCILE_EXPORT_TOTALS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM transaction_exports),
     x AS (SELECT r.*, {_AMOUNT.format(c='total_amount')} AS stated,
                  CASE WHEN transaction_details IS NULL OR transaction_details = '' THEN NULL
                       WHEN NOT list_bool_and(list_transform(string_split(transaction_details, '; '), lambda s: regexp_matches(s, '{_ITEM}'))) THEN NULL
                       ELSE CAST(list_sum(list_transform(string_split(transaction_details, '; '),
                              lambda s: CAST(regexp_extract(s, '{_ITEM}', 4) AS DECIMAL(18,2))))
                            + {_AMOUNT.format(c='shipping_fee')} - {_AMOUNT.format(c='discount')} AS DECIMAL(18,2)) END AS computed
           FROM r)
SELECT source_file, transaction_id, stated AS stated_total, computed AS computed_total,
       CAST(stated - computed AS DECIMAL(18,2)) AS difference,
       CASE WHEN stated IS NULL OR computed IS NULL THEN 'unknown' WHEN stated = computed THEN 'ok' ELSE 'mismatch' END AS status
FROM x
"""
