"""Reference SQL (DuckDB dialect) for the word count jobs, over a view ``text_lines``.

DuckDB's ``lower`` and Spark's agree on the feed's Latin and Cyrillic text;
both keep precomposed and decomposed accents apart.
"""

_LINES = r"""
lines AS (
  SELECT line_id, any_value(received_at) AS received_at, any_value(line) AS line
  FROM text_lines GROUP BY line_id HAVING any_value(line) IS NOT NULL
),
toks AS (
  SELECT line_id, received_at, unnest(string_split(line, ' ')) AS token FROM lines
)
"""

WORD_COUNT_JOB = "WITH " + _LINES + """
SELECT lower(token) AS word, count(*) AS frequency FROM toks GROUP BY lower(token)
"""

WORD_COUNT_SQL_JOB = "WITH " + _LINES + """
SELECT token AS word, count(*) AS frequency FROM toks GROUP BY token
"""

LINE_TOKENS = "WITH " + _LINES + r""",
posed AS (
  SELECT line_id, string_split(line, ' ') AS parts FROM lines
)
SELECT line_id, CAST(i AS INTEGER) AS position, parts[i] AS token
FROM posed, range(1, len(parts) + 1) AS r(i)
"""

_WINDOWED = _LINES + r""",
counts AS (
  SELECT epoch_us(received_at) - ((epoch_us(received_at) % 30000000) + 30000000) % 30000000 AS ws,
         token AS word, count(*) AS frequency
  FROM toks GROUP BY ALL
)
"""

ARRIVAL_WINDOW_WORD_COUNT = "WITH " + _WINDOWED + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end, word, frequency
FROM counts
"""

WINDOW_TOP_WORDS = "WITH " + _WINDOWED + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY frequency DESC, word) AS rnk FROM counts
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end,
       CAST(rnk AS INTEGER) AS rank, word, frequency
FROM ranked WHERE rnk <= 2
"""

ARRIVAL_WINDOW_WORD_COUNT_STREAM = ARRIVAL_WINDOW_WORD_COUNT

HOURLY_KEYWORDS = "WITH " + _LINES + r""",
words AS (
  SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour, lower(token) AS word,
         count(*)::DOUBLE AS a
  FROM toks WHERE token <> '' GROUP BY ALL
),
counted AS (
  SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY hour) AS c,
         sum(a) OVER () - sum(a) OVER (PARTITION BY hour) AS d
  FROM words
),
scored AS (
  SELECT *, 2 * (a * ln(a / (c * (a + b) / (c + d)))
                 + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (d * (a + b) / (c + d))) END) AS score
  FROM counted WHERE a * d > b * c
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY score DESC, word) AS rank FROM scored)
SELECT hour, CAST(rank AS INTEGER) AS rank, word, CAST(a AS BIGINT) AS frequency, score FROM ranked WHERE rank <= 10
"""
