"""Result SQL (DuckDB dialect) for the post jobs."""

# Platform spellings and sentiment labels, as in quayside.operators.posts.
_PLATFORM = ("CASE lower(trim(platform)) WHEN 'twitter' THEN 'Twitter' WHEN 'facebook' THEN 'Facebook' "
             "WHEN 'instagram' THEN 'Instagram' WHEN 'linkedin' THEN 'LinkedIn' WHEN 'reddit' THEN 'Reddit' "
             "WHEN 'twitch' THEN 'Twitch' END")
_SENTIMENT = ("CASE WHEN lower(trim(sentiment)) IN ('positive', 'negative', 'neutral') "
              "THEN lower(trim(sentiment)) END")
_POSTED = ("CASE WHEN regexp_full_match(posted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
           "THEN TRY_CAST(posted_at AS TIMESTAMP) END")
_STEM = "regexp_replace(source_file, '\\.[^./]*$', '')"

CLEAN_POSTS_SQL = f"""
SELECT feed, source_file,
       CASE WHEN regexp_full_match(trim(post_id), '[0-9]+') THEN TRY_CAST(trim(post_id) AS BIGINT) END AS post_id,
       trim(username) AS username, {_PLATFORM} AS platform, {_POSTED} AS posted_at, content,
       {_SENTIMENT} AS sentiment, likes, comments, shares, coalesce(tags, []) AS tags, ingested_at
FROM (SELECT DISTINCT * FROM posts)
"""

DEDUPE_POSTS_SQL = f"""
WITH c AS (SELECT {_STEM} AS source_stem, post_id, feed, ingested_at, trim(username) AS username,
                  {_PLATFORM} AS platform, {_POSTED} AS posted_at, content, {_SENTIMENT} AS sentiment,
                  likes, comments, shares, coalesce(tags, []) AS tags FROM posts),
     r AS (SELECT *, row_number() OVER (PARTITION BY source_stem, post_id ORDER BY feed <> 'json', ingested_at,
             username NULLS FIRST, platform NULLS FIRST, posted_at NULLS FIRST, content NULLS FIRST,
             sentiment NULLS FIRST, likes NULLS FIRST, comments NULLS FIRST, shares NULLS FIRST, tags NULLS FIRST) AS rn,
             min(ingested_at) OVER (PARTITION BY source_stem, post_id) AS first_ingested_at,
             count(*) OVER (PARTITION BY source_stem, post_id) AS copies,
             list_sort(list_distinct(list(feed) OVER (PARTITION BY source_stem, post_id))) AS feeds
           FROM c)
SELECT source_stem, post_id, username, platform, posted_at, content, sentiment, likes, comments, shares, tags,
       first_ingested_at, copies, feeds
FROM r WHERE rn = 1
"""

FLATTEN_TAGS_SQL = """
SELECT feed, source_file, post_id, array_to_string(list_filter(tags, lambda x: x IS NOT NULL), ', ') AS tags_text FROM posts
"""

HASHTAG_COUNTS_SQL = f"""
WITH d AS ({DEDUPE_POSTS_SQL}),
     h AS (SELECT CAST(posted_at AS DATE) AS day,
                  unnest(list_distinct(list_transform(regexp_extract_all(content, '#([A-Za-z0-9_]+)', 1), lambda x: lower(x)))) AS hashtag
           FROM d WHERE posted_at IS NOT NULL)
SELECT day, hashtag, count(*) AS posts FROM h GROUP BY ALL
"""

MENTION_EDGES_SQL = f"""
WITH d AS ({DEDUPE_POSTS_SQL}),
     m AS (SELECT lower(trim(username)) AS source_user,
                  unnest(list_distinct(list_transform(regexp_extract_all(content, '@([A-Za-z0-9_]+)', 1), lambda x: lower(x)))) AS target_user
           FROM d WHERE username IS NOT NULL)
SELECT source_user, target_user, count(*) AS posts FROM m WHERE source_user <> target_user GROUP BY ALL
"""

ENGAGEMENT_BY_PLATFORM_DAILY_SQL = f"""
WITH d AS ({DEDUPE_POSTS_SQL})
SELECT CAST(posted_at AS DATE) AS day, platform, count(*) AS posts,
       coalesce(sum(likes), 0) AS likes, coalesce(sum(comments), 0) AS comments, coalesce(sum(shares), 0) AS shares,
       coalesce(sum(likes), 0) + coalesce(sum(comments), 0) + coalesce(sum(shares), 0) AS engagement,
       (coalesce(sum(likes), 0) + coalesce(sum(comments), 0) + coalesce(sum(shares), 0)) / count(*) AS avg_engagement
FROM d WHERE platform IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL
"""

TOP_USERS_BY_ENGAGEMENT_SQL = f"""
WITH d AS ({DEDUPE_POSTS_SQL}),
     u AS (SELECT lower(trim(username)) AS username, count(*) AS posts,
                  sum(coalesce(likes, 0) + coalesce(comments, 0) + coalesce(shares, 0)) AS engagement
           FROM d WHERE username IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY engagement DESC, username) AS INTEGER) AS rank, username, posts, engagement
FROM u ORDER BY engagement DESC, username LIMIT 10
"""

LATE_POST_ARRIVALS_SQL = """
WITH s AS (SELECT feed, source_file,
                  TRY_CAST(regexp_extract(source_file, 'social_media_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})', 1) || ' ' ||
                           regexp_extract(source_file, 'social_media_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})', 2) || ':00:00'
                           AS TIMESTAMP) AS h, ingested_at FROM posts),
     d AS (SELECT feed, source_file, date_diff('microsecond', h, ingested_at) AS delay FROM s WHERE h IS NOT NULL)
SELECT feed, source_file, count(*) AS rows, count(*) FILTER (WHERE delay > 7200000000) AS late_rows,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY ALL HAVING count(*) FILTER (WHERE delay > 7200000000) > 0
"""

RECONCILE_POST_FEEDS_SQL = f"""
WITH r AS (SELECT DISTINCT *, {_STEM} AS source_stem FROM posts),
     j AS (SELECT * FROM r WHERE feed = 'json'), t AS (SELECT * FROM r WHERE feed = 'txt'),
     k AS (SELECT source_stem, post_id, count(*) FILTER (WHERE feed = 'json') AS json_rows,
                  count(*) FILTER (WHERE feed = 'txt') AS txt_rows FROM r GROUP BY ALL),
     x AS (SELECT k.*, list_filter(['comments', 'content', 'likes', 'platform', 'posted_at', 'sentiment', 'shares', 'tags', 'username'],
             lambda c: CASE c WHEN 'comments' THEN j.comments IS DISTINCT FROM t.comments WHEN 'content' THEN j.content IS DISTINCT FROM t.content
                  WHEN 'likes' THEN j.likes IS DISTINCT FROM t.likes WHEN 'platform' THEN j.platform IS DISTINCT FROM t.platform
                  WHEN 'posted_at' THEN j.posted_at IS DISTINCT FROM t.posted_at WHEN 'sentiment' THEN j.sentiment IS DISTINCT FROM t.sentiment
                  WHEN 'shares' THEN j.shares IS DISTINCT FROM t.shares WHEN 'tags' THEN j.tags IS DISTINCT FROM t.tags
                  ELSE j.username IS DISTINCT FROM t.username END) AS diff
           FROM k LEFT JOIN j USING (source_stem, post_id) LEFT JOIN t USING (source_stem, post_id)
           WHERE k.json_rows <= 1 AND k.txt_rows <= 1
           UNION ALL SELECT k.*, [] FROM k WHERE k.json_rows > 1 OR k.txt_rows > 1)
SELECT source_stem, post_id, json_rows, txt_rows,
       CASE WHEN json_rows = 0 THEN 'txt_only' WHEN txt_rows = 0 THEN 'json_only'
            WHEN json_rows > 1 OR txt_rows > 1 THEN 'conflict' WHEN len(diff) = 0 THEN 'match' ELSE 'mismatch' END AS status,
       CASE WHEN json_rows = 1 AND txt_rows = 1 THEN diff ELSE [] END AS differing
FROM x
"""

SENTIMENT_BY_PRODUCT_SQL = f"""
WITH d AS ({DEDUPE_POSTS_SQL}),
     n AS (SELECT DISTINCT lower(trim(product_name)) AS product_name FROM products WHERE trim(product_name) <> ''),
     m AS (SELECT DISTINCT d.source_stem, d.post_id, n.product_name, d.sentiment FROM d, n
           WHERE d.sentiment IS NOT NULL
             AND regexp_matches(lower(d.content), '(^|[^\\p{{L}}\\p{{N}}])' || regexp_escape(n.product_name) || '($|[^\\p{{L}}\\p{{N}}])')),
     c AS (SELECT product_name, sentiment, count(*) AS posts FROM m GROUP BY ALL)
SELECT product_name, sentiment, posts, posts / sum(posts) OVER (PARTITION BY product_name) AS share FROM c
"""

BUZZ_VS_SALES_DAILY_SQL = f"""
WITH d AS ({DEDUPE_POSTS_SQL}),
     n AS (SELECT DISTINCT lower(trim(product_name)) AS product_name FROM products WHERE trim(product_name) <> ''),
     m AS (SELECT CAST(d.posted_at AS DATE) AS day, n.product_name, count(DISTINCT (d.source_stem, d.post_id)) AS mentions
           FROM d, n WHERE d.posted_at IS NOT NULL
             AND regexp_matches(lower(d.content), '(^|[^\\p{{L}}\\p{{N}}])' || regexp_escape(n.product_name) || '($|[^\\p{{L}}\\p{{N}}])')
           GROUP BY ALL),
     cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC,
               received_at DESC, transaction_status, customer_id NULLS LAST, payment_method NULLS LAST,
               shipping_fee NULLS LAST, discount NULLS LAST, currency NULLS LAST, created_at NULLS LAST) AS rn
             FROM (SELECT DISTINCT * FROM purchases)) WHERE rn = 1),
     l AS (SELECT DISTINCT transaction_id, line_no, product_id, quantity FROM purchase_lines),
     s AS (SELECT CAST(cur.created_at AS DATE) AS day, lower(trim(p.product_name)) AS product_name,
                  coalesce(sum(l.quantity), 0) AS units_sold,
                  CAST(coalesce(sum(CAST(l.quantity * p.price AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue
           FROM l JOIN products p USING (product_id) JOIN cur USING (transaction_id)
           WHERE cur.transaction_status <> 'Cancelled' GROUP BY ALL)
SELECT coalesce(m.day, s.day) AS day, coalesce(m.product_name, s.product_name) AS product_name,
       coalesce(m.mentions, 0) AS mentions, coalesce(s.units_sold, 0) AS units_sold,
       coalesce(s.revenue, 0) AS revenue
FROM m FULL JOIN s ON m.day = s.day AND m.product_name = s.product_name
WHERE coalesce(m.mentions, 0) > 0 OR coalesce(s.units_sold, 0) > 0
"""

EXPORT_POSTS_TXT_SQL = """
SELECT strftime(ingested_at, '%Y-%m-%d_%H') AS hour, nullif(post_id, '') AS post_id, nullif(username, '') AS username,
       nullif(platform, '') AS platform, nullif(posted_at, '') AS timestamp, nullif(content, '') AS content,
       nullif(sentiment, '') AS sentiment, CAST(likes AS VARCHAR) AS likes, CAST(comments AS VARCHAR) AS comments,
       CAST(shares AS VARCHAR) AS shares, nullif(array_to_string(list_filter(tags, lambda x: x IS NOT NULL), ', '), '') AS tags
FROM posts WHERE feed = 'json'
"""

EXPORT_POSTS_JSON_SQL = """
SELECT strftime(ingested_at, '%Y-%m-%d_%H') AS hour, post_id, username, platform, posted_at AS timestamp, content,
       sentiment, likes, comments, shares, tags
FROM posts WHERE feed = 'json'
"""
