"""Reference SQL (DuckDB dialect) for the timed event jobs, over a view ``timed_lines``."""

_EVENTS = r"""
deliveries AS (
  SELECT line_id, any_value(received_at) AS received_at, any_value(line) AS line
  FROM timed_lines GROUP BY line_id
),
checked AS (
  SELECT line_id, received_at, line, string_split(line, ',') AS p FROM deliveries
),
parsed AS (
  SELECT line_id, received_at, line, p[1] AS key,
         CASE WHEN len(p) >= 2 AND regexp_full_match(p[2], '-?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS secs,
         len(p) AS n
  FROM checked
),
flagged AS (
  SELECT *, CASE WHEN n < 2 THEN 'too_few_fields'
                 WHEN secs IS NULL OR secs < -62135596800 OR secs > 253402300799 THEN 'bad_time' END AS reason
  FROM parsed
),
events AS (
  SELECT line_id, make_timestamp(epoch_us(received_at)) AS received_at, key, secs AS event_seconds,
         make_timestamp(secs * 1000000) AS event_time,
         secs - ((secs % 5) + 5) % 5 AS ws
  FROM flagged WHERE reason IS NULL
)
"""

TIMED_LINE_INGEST = "WITH " + _EVENTS + """
SELECT line_id, received_at, key, event_seconds, event_time FROM events
"""

TIMED_LINE_REJECTS = "WITH " + _EVENTS + """
SELECT line_id, make_timestamp(epoch_us(received_at)) AS received_at, line, reason
FROM flagged WHERE reason IS NOT NULL
"""

WATERMARK_TRACE = "WITH " + _EVENTS + """
SELECT line_id, key, event_seconds * 1000 AS event_ms,
       greatest(0, max(event_seconds * 1000) OVER (ORDER BY received_at, line_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 5000
         AS watermark_ms
FROM events
"""

LATE_TIMED_EVENTS = "WITH " + _EVENTS + """,
marked AS (
  SELECT *, greatest(0, max(event_seconds * 1000) OVER (ORDER BY received_at, line_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 5000 AS watermark_ms,
         count(*) OVER (ORDER BY received_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM events
)
SELECT line_id, key, event_seconds, make_timestamp(ws * 1000000) AS window_start, watermark_ms
FROM marked WHERE earlier > 0 AND (ws + 5) * 1000 <= watermark_ms
"""

TIMER_FIRINGS = "WITH " + _EVENTS + """
SELECT key, make_timestamp((epoch_us(received_at) // 1000) * 1000 + 1000000) AS fire_at, count(*) AS registrations
FROM events GROUP BY ALL
"""

TUMBLING_MIN_ROW = "WITH " + _EVENTS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key, ws ORDER BY event_seconds, received_at, line_id) AS rnk
  FROM events
)
SELECT key, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end,
       line_id, event_seconds
FROM ranked WHERE rnk = 1
"""

TUMBLING_MIN_VALUE = "WITH " + _EVENTS + """
SELECT key, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end,
       min(event_seconds) AS min_seconds
FROM events GROUP BY key, ws
"""

TUMBLING_MIN_SUMMARY = "WITH " + _EVENTS + """
SELECT key, make_timestamp(ws * 1000000) AS window_start,
       'Key :' || key || ' Window :TimeWindow{start=' || CAST(ws * 1000 AS VARCHAR) || ', end='
         || CAST((ws + 5) * 1000 AS VARCHAR) || '} elements :(' || key || ',' || CAST(min(event_seconds) AS VARCHAR)
         || ')' AS summary
FROM events GROUP BY key, ws
"""

TUMBLING_ELEMENT_SUMMARY = "WITH " + _EVENTS + """
SELECT key, make_timestamp(ws * 1000000) AS window_start, count(*) AS elements,
       'Key :' || key || ' Window :TimeWindow{start=' || CAST(ws * 1000 AS VARCHAR) || ', end='
         || CAST((ws + 5) * 1000 AS VARCHAR) || '} elements :'
         || string_agg('(' || key || ',' || CAST(event_seconds AS VARCHAR) || ')', ',' ORDER BY received_at, line_id)
         AS summary
FROM events GROUP BY key, ws
"""

TIMED_EVENT_TIMER_STREAM = "WITH " + _EVENTS + """
SELECT line_id, key, event_seconds FROM events
"""

TIMED_WINDOW_MIN_STREAM = "WITH " + _EVENTS + """,
marked AS (
  SELECT *, greatest(0, max(event_seconds * 1000) OVER (ORDER BY received_at, line_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 5000 AS watermark_ms,
         count(*) OVER (ORDER BY received_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM events
),
counted AS (SELECT * FROM marked WHERE earlier = 0 OR (ws + 5) * 1000 > watermark_ms)
SELECT key, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end,
       min(event_seconds) AS min_seconds,
       'Key :' || key || ' Window :TimeWindow{start=' || CAST(ws * 1000 AS VARCHAR) || ', end='
         || CAST((ws + 5) * 1000 AS VARCHAR) || '} elements :(' || key || ',' || CAST(min(event_seconds) AS VARCHAR)
         || ')' AS summary
FROM counted GROUP BY key, ws
"""

LATE_TIMED_SHARE_BY_KEY = "WITH " + _EVENTS + """,
marked AS (
  SELECT *, greatest(0, max(event_seconds * 1000) OVER (ORDER BY received_at, line_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 5000 AS watermark_ms,
         count(*) OVER (ORDER BY received_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM events
)
SELECT key, count(*) AS deliveries, count(*) FILTER (WHERE earlier > 0 AND (ws + 5) * 1000 <= watermark_ms) AS late
FROM marked GROUP BY key
"""
