"""Reference SQL (DuckDB dialect) for the item, browse, reading and audit jobs.

Views are named after the feeds: ``item_feed``, ``browse_events``,
``keyed_values``, ``order_lines``, ``text_lines``, ``timed_lines``.
"""

ITEM_PARITY_SPLIT = """
SELECT item_id, name, make_timestamp(epoch_us(emitted_at)) AS emitted_at,
       CASE WHEN item_id % 2 = 0 THEN 'even' ELSE 'main' END AS branch
FROM item_feed
"""

ITEM_NAME_JOIN = """
SELECT o.item_id AS odd_id, o.name AS odd_name, e.item_id AS even_id, e.name AS even_name
FROM item_feed o JOIN item_feed e ON o.name = e.name
WHERE o.item_id % 2 <> 0 AND e.item_id % 2 = 0
"""

ITEM_NAME_JOIN_WITHIN = """
SELECT o.item_id AS odd_id, o.name AS odd_name, e.item_id AS even_id, e.name AS even_name,
       make_timestamp(epoch_us(o.emitted_at)) AS odd_emitted_at,
       make_timestamp(epoch_us(e.emitted_at)) AS even_emitted_at
FROM item_feed o JOIN item_feed e ON o.name = e.name
WHERE o.item_id % 2 <> 0 AND e.item_id % 2 = 0
  AND abs(epoch_us(o.emitted_at) - epoch_us(e.emitted_at)) <= 60000000
"""

ITEM_JOIN_PAIR_COUNTS = """
SELECT name, count(*) FILTER (WHERE item_id % 2 <> 0) AS odd_items,
       count(*) FILTER (WHERE item_id % 2 = 0) AS even_items,
       count(*) FILTER (WHERE item_id % 2 <> 0) * count(*) FILTER (WHERE item_id % 2 = 0) AS pairs
FROM item_feed GROUP BY name
"""

_GLOBAL_PREV = """
prev AS (
  SELECT *, lag(seq) OVER w AS prev_seq, lag(product) OVER w AS prev_product
  FROM browse_events WINDOW w AS (ORDER BY received_at, seq)
)
"""

_USER_PREV = """
prev AS (
  SELECT *, lag(seq) OVER w AS prev_seq, lag(product) OVER w AS prev_product
  FROM browse_events WINDOW w AS (PARTITION BY user_name ORDER BY received_at, seq)
)
"""

_ALERT = "user_name || ':' || coalesce(CAST(n AS VARCHAR), 'null') || ' 连续搜索两次帽子' AS alert"

HAT_PAIRS = "WITH " + _GLOBAL_PREV + f"""
SELECT prev_seq AS first_seq, seq AS second_seq, user_name, n, {_ALERT}
FROM prev WHERE product = '帽子' AND prev_product = '帽子'
"""

HAT_PAIRS_BY_USER = "WITH " + _USER_PREV + f"""
SELECT user_name, prev_seq AS first_seq, seq AS second_seq, n, {_ALERT}
FROM prev WHERE product = '帽子' AND prev_product = '帽子'
"""

HAT_PAIR_COUNTS_BY_USER = "WITH " + _USER_PREV + """
SELECT user_name, count(*) AS matches, min(seq) AS first_match_seq, max(seq) AS last_match_seq
FROM prev WHERE product = '帽子' AND prev_product = '帽子' GROUP BY user_name
"""

REPEAT_VIEW_PAIRS_BY_PRODUCT = "WITH " + _USER_PREV + """
SELECT product, count(*) AS pairs, count(DISTINCT user_name) AS users
FROM prev WHERE product = prev_product GROUP BY product
"""

_NUMBERED = """
present AS (SELECT * FROM keyed_values WHERE value IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY received_at, seq) AS rn FROM present
)
"""

_PAIRS_SELECT = """
SELECT key_id, arg_max(seq, rn) AS seq, count(*) AS n,
       CAST(sum(CAST(value AS HUGEINT)) // 2 AS BIGINT) AS average
FROM grouped GROUP BY key_id, run, grp HAVING count(*) = 2
"""

COUNT_WINDOW_AVERAGE = "WITH " + _NUMBERED + """,
grouped AS (SELECT *, 0 AS run, (rn - 1) // 2 AS grp FROM numbered)
""" + _PAIRS_SELECT

COUNT_WINDOW_AVERAGE_TTL = "WITH " + _NUMBERED + """,
gaps AS (
  SELECT *, CASE WHEN lag(received_at) OVER w IS NULL
                   OR epoch_us(received_at) - epoch_us(lag(received_at) OVER w) >= 10000000
                 THEN rn END AS start_rn
  FROM numbered WINDOW w AS (PARTITION BY key_id ORDER BY received_at, seq)
),
runs AS (
  SELECT *, max(start_rn) OVER (PARTITION BY key_id ORDER BY received_at, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM gaps
),
grouped AS (SELECT *, (rn - run) // 2 AS grp FROM runs)
""" + _PAIRS_SELECT

PENDING_PARTIALS = """
WITH present AS (SELECT * FROM keyed_values WHERE value IS NOT NULL),
per_key AS (
  SELECT key_id, count(*) AS cnt, arg_max(seq, (received_at, seq)) AS seq,
         arg_max(value, (received_at, seq)) AS value, arg_max(received_at, (received_at, seq)) AS received_at
  FROM present GROUP BY key_id
)
SELECT key_id, seq, value, make_timestamp(epoch_us(received_at)) AS received_at FROM per_key WHERE cnt % 2 = 1
"""

_AUDIT_ONE = """
SELECT '{name}' AS source, line_id, count(*) AS copies,
       count(DISTINCT (line_id, received_at, line)) = 1 AS identical
FROM {name} GROUP BY line_id HAVING count(*) > 1
"""

REDELIVERY_AUDIT = " UNION ALL ".join(_AUDIT_ONE.format(name=n) for n in
                                      ("order_lines", "text_lines", "timed_lines"))

ITEM_SPLIT_JOIN_STREAM = """
SELECT o.item_id AS odd_id, o.name AS odd_name, e.item_id AS even_id, e.name AS even_name, true AS is_insert
FROM item_feed o JOIN item_feed e ON o.name = e.name
WHERE o.item_id % 2 <> 0 AND e.item_id % 2 = 0
"""

HAT_PAIR_ALERT_STREAM = HAT_PAIRS
HAT_PAIRS_BY_USER_STREAM = HAT_PAIRS_BY_USER
COUNT_WINDOW_AVERAGE_STREAM = COUNT_WINDOW_AVERAGE_TTL

_VISIT_PRODUCTS = """
gaps AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER w < INTERVAL 30 MINUTE, false) AS continues
  FROM browse_events WINDOW w AS (PARTITION BY user_name ORDER BY received_at, seq)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT continues) OVER (PARTITION BY user_name ORDER BY received_at, seq
                                                        ROWS UNBOUNDED PRECEDING) AS visit
  FROM gaps
),
by_product AS (
  SELECT user_name, visit, product, count(*) AS seen, min(received_at) AS first, max(received_at) AS last
  FROM numbered GROUP BY ALL
)
"""

BROWSE_VISITS = "WITH " + _VISIT_PRODUCTS + """
SELECT user_name, make_timestamp(epoch_us(min(first))) AS visit_start, make_timestamp(epoch_us(max(last))) AS visit_end,
       CAST(sum(seen) AS BIGINT) AS views, count(product) AS products,
       CAST(coalesce(sum(seen) FILTER (WHERE product = '帽子'), 0) AS BIGINT) AS hat_views,
       coalesce(max(seen) FILTER (WHERE product IS NOT NULL), 0) AS most_views
FROM by_product GROUP BY user_name, visit
"""

PRODUCTS_VIEWED_TOGETHER = "WITH " + _VISIT_PRODUCTS + """,
held AS (SELECT product, count(*) AS visits FROM by_product WHERE product IS NOT NULL GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS visits
  FROM by_product a JOIN by_product b ON a.user_name = b.user_name AND a.visit = b.visit AND a.product < b.product
  GROUP BY ALL
)
SELECT product_a, product_b, pairs.visits, a.visits AS visits_a, b.visits AS visits_b,
       pairs.visits::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT user_name, visit FROM by_product))
         / (a.visits::DOUBLE * b.visits) AS lift
FROM pairs JOIN held a ON product_a = a.product JOIN held b ON product_b = b.product
"""

READING_OUTLIERS = """
WITH present AS (SELECT * FROM keyed_values WHERE value IS NOT NULL),
levels AS (SELECT key_id, median(value) AS median FROM present GROUP BY key_id),
apart AS (SELECT *, abs(value - median) AS apart FROM present JOIN levels USING (key_id)),
usual AS (SELECT key_id, median(apart) AS mad FROM apart GROUP BY key_id)
SELECT seq, key_id, value, make_timestamp(epoch_us(received_at)) AS received_at, median, mad
FROM apart JOIN usual USING (key_id) WHERE apart > 5 * mad
"""
