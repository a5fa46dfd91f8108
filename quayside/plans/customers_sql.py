"""Result SQL (DuckDB dialect) for the customer jobs."""

CURRENT_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, email, phone, address, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, email NULLS LAST,
             phone NULLS LAST, address NULLS LAST, first_name NULLS LAST, last_name NULLS LAST) AS rn
      FROM customer_profiles)
WHERE rn = 1
"""

CUSTOMER_HISTORY_SCD2_SQL = """
WITH v AS (SELECT DISTINCT customer_id, first_name, last_name, email, phone, address, updated_at FROM customer_profiles)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version_no, first_name, last_name, email, phone, address,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at, email NULLS LAST, phone NULLS LAST,
                    address NULLS LAST, first_name NULLS LAST, last_name NULLS LAST)
"""

_PHONE_BARE = "regexp_replace(replace(phone, '(0)', ''), '[ .\\-]', '', 'g')"
_PHONE_NATIONAL = (f"CASE WHEN {_PHONE_BARE} LIKE '+33%' THEN substr({_PHONE_BARE}, 4) "
                   f"WHEN {_PHONE_BARE} LIKE '0033%' THEN substr({_PHONE_BARE}, 5) "
                   f"WHEN {_PHONE_BARE} LIKE '0%' THEN substr({_PHONE_BARE}, 2) ELSE {_PHONE_BARE} END")
PHONE_E164_SQL_EXPR = f"CASE WHEN regexp_full_match({_PHONE_NATIONAL}, '[1-9][0-9]{{8}}') THEN '+33' || {_PHONE_NATIONAL} END"

NORMALIZE_PHONE_NUMBERS_SQL = f"""
SELECT customer_id, phone, {PHONE_E164_SQL_EXPR} AS phone_e164 FROM ({CURRENT_CUSTOMERS_SQL})
"""

VALIDATE_CUSTOMER_CONTACTS_SQL = f"""
WITH c AS ({CURRENT_CUSTOMERS_SQL}),
     f AS (SELECT customer_id, lower(trim(email)) AS email_normalized,
                  coalesce(regexp_full_match(lower(trim(email)), '[^@\\s]+@[^@\\s.]+(\\.[^@\\s.]+)+'), false) AS email_valid,
                  {PHONE_E164_SQL_EXPR} IS NOT NULL AS phone_valid,
                  email IS NULL OR trim(email) = '' AS em, phone IS NULL OR trim(phone) = '' AS pm
           FROM c)
SELECT customer_id, email_normalized, email_valid, phone_valid,
       list_filter(['email_invalid', 'email_missing', 'phone_invalid', 'phone_missing'],
         lambda x: (x = 'email_invalid' AND NOT em AND NOT email_valid) OR (x = 'email_missing' AND em)
           OR (x = 'phone_invalid' AND NOT pm AND NOT phone_valid) OR (x = 'phone_missing' AND pm)) AS issues
FROM f
"""

CUSTOMER_DUPLICATES_BY_EMAIL_SQL = f"""
WITH c AS (SELECT customer_id, lower(trim(email)) AS email_key FROM ({CURRENT_CUSTOMERS_SQL})
           WHERE email IS NOT NULL AND trim(email) <> ''),
     g AS (SELECT email_key, count(DISTINCT customer_id) AS group_size, min(customer_id) AS survivor_id
           FROM c GROUP BY email_key HAVING count(DISTINCT customer_id) >= 2)
SELECT email_key, customer_id, group_size, survivor_id FROM c JOIN g USING (email_key)
"""
