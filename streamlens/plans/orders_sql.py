"""Reference SQL (DuckDB dialect) for the order feed jobs.

Each constant states what one job returns, written independently of the
Spark plan, over the raw feed registered as a view named ``order_lines``.
Window functions over the whole feed are fine here: these are for checking
results on small tables, not for running at scale.
"""

_ORDERS = r"""
deliveries AS (
  SELECT line_id, any_value(received_at) AS received_at, any_value(line) AS line
  FROM order_lines GROUP BY line_id
),
pieces AS (
  SELECT line_id, received_at, line, string_split(line, ',') AS p FROM deliveries
),
checked AS (
  SELECT line_id, received_at, line, len(p) AS n, p[1] AS user_id, p[2] AS amount_text,
         CASE WHEN len(p) >= 3 AND regexp_full_match(p[3], '-?[0-9]+')
              THEN TRY_CAST(p[3] AS BIGINT) END AS secs
  FROM pieces
),
parsed AS (
  SELECT *, CASE
      WHEN n < 3 THEN 'too_few_fields'
      WHEN NOT regexp_full_match(amount_text, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_amount'
      WHEN secs IS NULL OR secs < -62135596800 OR secs > 253402300799 THEN 'bad_time'
    END AS reason
  FROM checked
),
orders AS (
  SELECT line_id, make_timestamp(epoch_us(received_at)) AS received_at, user_id,
         CAST(amount_text AS DOUBLE) AS amt, CAST(amount_text AS DECIMAL(38,18)) AS amt_exact,
         secs AS event_seconds, make_timestamp(secs * 1000000) AS event_time
  FROM parsed WHERE reason IS NULL
)
"""

_TOTALS = _ORDERS + r""",
windowed AS (
  SELECT o.*, (event_seconds - ((event_seconds % 5) + 5) % 5) - k * 5 AS ws
  FROM orders o CROSS JOIN (VALUES (0), (1)) AS shifts(k)
),
totals AS (
  SELECT ws, user_id, sum(amt_exact) AS amt_exact, count(*) AS orders,
         first(event_seconds ORDER BY received_at, line_id) AS time
  FROM windowed GROUP BY ws, user_id
)
"""

_TOP_TWO = _TOTALS + r""",
collapsed AS (
  SELECT ws, amt_exact, min(user_id) AS user_id, arg_min(time, user_id) AS time
  FROM totals GROUP BY ws, amt_exact
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY amt_exact DESC) AS rnk FROM collapsed
),
top_two AS (
  SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
         CAST(rnk AS INTEGER) AS rank, user_id, CAST(amt_exact AS DOUBLE) AS amt, time,
         make_timestamp((ws + 5) * 1000000) AS label_start, make_timestamp((ws + 10) * 1000000) AS label_end
  FROM ranked WHERE rnk <= 2
)
"""

ORDER_LINE_INGEST = "WITH " + _ORDERS + """
SELECT line_id, received_at, user_id, amt, event_seconds, event_time FROM orders
"""

ORDER_LINE_REJECTS = "WITH " + _ORDERS + """
SELECT line_id, make_timestamp(epoch_us(received_at)) AS received_at, line, reason
FROM parsed WHERE reason IS NOT NULL
"""

SLIDING_USER_TOTALS = "WITH " + _TOTALS + """
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       user_id, CAST(amt_exact AS DOUBLE) AS amt, orders, time
FROM totals
"""

SLIDING_TOP_TWO = "WITH " + _TOP_TWO + """
SELECT * FROM top_two
"""

SLIDING_TOP_TWO_ROWS = "WITH " + _TOTALS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY amt_exact DESC, user_id) AS rnk FROM totals
)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       CAST(rnk AS INTEGER) AS rank, user_id, CAST(amt_exact AS DOUBLE) AS amt, time,
       make_timestamp((ws + 5) * 1000000) AS label_start, make_timestamp((ws + 10) * 1000000) AS label_end
FROM ranked WHERE rnk <= 2
"""

TOP_TWO_WINDOW_LABELS = "WITH " + _TOP_TWO + """
SELECT window_start, rank,
       user_id || ' TimeWindow{start=' || CAST(epoch_ms(label_start) AS VARCHAR)
               || ', end=' || CAST(epoch_ms(label_end) AS VARCHAR) || '}' AS label
FROM top_two
"""

TOP_SPENDER_WINDOW_COUNTS = "WITH " + _TOP_TWO + """
SELECT user_id, count(*) AS windows, count(*) FILTER (WHERE rank = 1) AS first_places, max(amt) AS best_amt
FROM top_two GROUP BY user_id
"""

_MARKED = _ORDERS + r""",
marked AS (
  SELECT *, max(event_seconds * 1000) OVER (ORDER BY received_at, line_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before_ms
  FROM orders
)
"""

LATE_ORDER_LINES = "WITH " + _MARKED + """,
windowed AS (
  SELECT m.*, (event_seconds - ((event_seconds % 5) + 5) % 5) - k * 5 AS ws, max_before_ms - 5000000 AS watermark_ms
  FROM marked m CROSS JOIN (VALUES (0), (1)) AS shifts(k)
)
SELECT line_id, user_id, event_seconds, make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 10) * 1000000) AS window_end, watermark_ms
FROM windowed WHERE (ws + 10) * 1000 <= watermark_ms
"""

LATE_SHARE_BY_HOUR = "WITH " + _MARKED + """,
flagged AS (
  SELECT *, (event_seconds - ((event_seconds % 5) + 5) % 5 + 5) * 1000 AS first_end_ms,
         epoch_us(received_at) - ((epoch_us(received_at) % 3600000000) + 3600000000) % 3600000000 AS hour_us
  FROM marked
)
SELECT make_timestamp(hour_us) AS hour, count(*) AS deliveries,
       count(*) FILTER (WHERE first_end_ms <= max_before_ms - 5000) AS late_5s,
       count(*) FILTER (WHERE first_end_ms <= max_before_ms - 5000000) AS late_5000s
FROM flagged GROUP BY hour_us
"""


def _counted_top_two(delay_ms: int) -> str:
    """Top two over the (delivery, window) pairs a watermark with this delay keeps."""
    return "WITH " + _MARKED + f""",
windowed AS (
  SELECT m.*, (event_seconds - ((event_seconds % 5) + 5) % 5) - k * 5 AS ws
  FROM marked m CROSS JOIN (VALUES (0), (1)) AS shifts(k)
),
counted AS (
  SELECT * FROM windowed
  WHERE max_before_ms IS NULL OR (ws + 10) * 1000 > max_before_ms - {delay_ms}
),
totals AS (
  SELECT ws, user_id, sum(amt_exact) AS amt_exact, count(*) AS orders,
         first(event_seconds ORDER BY received_at, line_id) AS time
  FROM counted GROUP BY ws, user_id
),
collapsed AS (
  SELECT ws, amt_exact, min(user_id) AS user_id, arg_min(time, user_id) AS time
  FROM totals GROUP BY ws, amt_exact
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY amt_exact DESC) AS rnk FROM collapsed
)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       CAST(rnk AS INTEGER) AS rank, user_id, CAST(amt_exact AS DOUBLE) AS amt, time,
       make_timestamp((ws + 5) * 1000000) AS label_start, make_timestamp((ws + 10) * 1000000) AS label_end
FROM ranked WHERE rnk <= 2
"""


TOP_SPENDERS_STREAM = _counted_top_two(5000000)
TOP_SPENDERS_STREAM_SHORT_DELAY = _counted_top_two(5000)
TOP_SPENDERS_RESUME = TOP_SPENDERS_STREAM

SLIDING_USER_TOTALS_STREAM = "WITH " + _MARKED + """,
windowed AS (
  SELECT m.*, (event_seconds - ((event_seconds % 5) + 5) % 5) - k * 5 AS ws
  FROM marked m CROSS JOIN (VALUES (0), (1)) AS shifts(k)
),
counted AS (
  SELECT * FROM windowed
  WHERE max_before_ms IS NULL OR (ws + 10) * 1000 > max_before_ms - 5000000
)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       user_id, CAST(sum(amt_exact) AS DOUBLE) AS amt, count(*) AS orders,
       first(event_seconds ORDER BY received_at, line_id) AS time
FROM counted GROUP BY ws, user_id
"""

ORDER_LINE_INGEST_STREAM = ORDER_LINE_INGEST

ORDER_REJECTS_BY_HOUR = "WITH " + _ORDERS + """
SELECT make_timestamp(epoch_us(received_at) - ((epoch_us(received_at) % 3600000000) + 3600000000) % 3600000000)
         AS hour, reason, count(*) AS deliveries
FROM parsed WHERE reason IS NOT NULL GROUP BY ALL
"""

TOP_SPENDERS_BY_HOUR = "WITH " + _TOP_TWO + """
SELECT make_timestamp(epoch_us(window_start) - ((epoch_us(window_start) % 3600000000) + 3600000000) % 3600000000)
         AS hour, count(DISTINCT window_start) AS windows, count(DISTINCT user_id) AS buyers
FROM top_two GROUP BY ALL
"""

ORDER_LATENESS_BY_BUYER = "WITH " + _MARKED + """
SELECT user_id, count(*) AS deliveries,
       count(*) FILTER (WHERE (event_seconds - ((event_seconds % 5) + 5) % 5 + 5) * 1000
                              <= max_before_ms - 5000000) AS late
FROM marked GROUP BY user_id
"""

ORDER_VIEW_ATTRIBUTION = "WITH " + _ORDERS + """,
viewed AS (
  SELECT o.line_id, arg_max(struct_pack(seq := b.seq, product := b.product),
                            struct_pack(at := b.received_at, seq := b.seq)) AS last
  FROM orders o JOIN browse_events b
    ON b.user_name = o.user_id AND b.product IS NOT NULL
   AND epoch_us(b.received_at) <= epoch_us(o.event_time)
   AND epoch_us(b.received_at) > epoch_us(o.event_time) - 1800000000
  GROUP BY o.line_id
)
SELECT line_id, user_id, event_time, amt, last.seq AS view_seq, last.product AS product
FROM orders LEFT JOIN viewed USING (line_id)
"""

LIVE_REVENUE_STREAM = "WITH " + _ORDERS + """
SELECT make_timestamp((event_seconds - ((event_seconds % 60) + 60) % 60) * 1000000) AS minute,
       count(*) AS orders, CAST(sum(amt_exact) AS DOUBLE) AS revenue
FROM orders GROUP BY ALL
"""

_TIMED_OK = r"""len(string_split(line, ',')) >= 2 AND regexp_full_match(string_split(line, ',')[2], '-?[0-9]+')
  AND coalesce(TRY_CAST(string_split(line, ',')[2] AS BIGINT) BETWEEN -62135596800 AND 253402300799, false)"""

NIGHTLY_FEED_LOAD = "WITH " + _ORDERS + f""",
received AS (
  SELECT 'order_lines' AS source, line_id, received_at, line_id IN (SELECT line_id FROM orders) AS ok FROM order_lines
  UNION ALL SELECT 'timed_lines', line_id, received_at, {_TIMED_OK} FROM timed_lines
  UNION ALL SELECT 'text_lines', line_id, received_at, line IS NOT NULL FROM text_lines
)
SELECT source, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS arrival_date, count(*) AS raw_rows,
       count(*) - count(DISTINCT line_id) AS copies, count(DISTINCT line_id) FILTER (WHERE ok) AS loaded,
       count(DISTINCT line_id) FILTER (WHERE NOT ok) AS rejected
FROM received GROUP BY ALL
"""

REFUND_MATCHING = "WITH " + _ORDERS + """,
stepped AS (
  SELECT *, abs(amt_exact) AS size, sign(amt_exact) AS step,
         sum(sign(amt_exact)) OVER (PARTITION BY user_id, abs(amt_exact) ORDER BY event_seconds, line_id
                                    ROWS UNBOUNDED PRECEDING) AS open
  FROM orders WHERE amt_exact <> 0
),
matched AS (
  SELECT r.line_id, arg_max(struct_pack(id := s.line_id, at := s.event_time),
                            struct_pack(at := s.event_seconds, id := s.line_id)) AS sale
  FROM stepped r JOIN stepped s
    ON r.step < 0 AND s.step > 0 AND s.user_id = r.user_id AND s.size = r.size AND s.open = r.open + 1
   AND (s.event_seconds, s.line_id) < (r.event_seconds, r.line_id)
  GROUP BY r.line_id
)
SELECT line_id, user_id, event_time, amt, sale.id AS sale_line_id, sale.at AS sale_time
FROM stepped LEFT JOIN matched USING (line_id) WHERE step < 0
"""

BUYER_REVENUE_SHARE = "WITH " + _ORDERS + """,
buyers AS (
  SELECT user_id, count(*) AS orders, sum(amt_exact) AS total FROM orders GROUP BY user_id
)
SELECT user_id, orders, CAST(total AS DOUBLE) AS revenue,
       row_number() OVER (ORDER BY total DESC, user_id) AS rank,
       CAST(sum(total) OVER (ORDER BY total DESC, user_id ROWS UNBOUNDED PRECEDING) AS DOUBLE)
         / nullif(CAST(sum(total) OVER () AS DOUBLE), 0) AS running_share
FROM buyers
"""

TOP_TWO_CORRECTIONS = f"""
SELECT coalesce(p.window_start, c.window_start) AS window_start, coalesce(p.rank, c.rank) AS rank,
       p.user_id AS published_user, p.amt AS published_amt, c.user_id AS complete_user, c.amt AS complete_amt
FROM ({TOP_SPENDERS_STREAM}) AS p FULL JOIN ({SLIDING_TOP_TWO}) AS c
  ON p.window_start = c.window_start AND p.rank = c.rank
WHERE p.user_id IS DISTINCT FROM c.user_id OR p.amt IS DISTINCT FROM c.amt
"""
