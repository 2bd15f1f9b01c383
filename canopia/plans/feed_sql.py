"""Reference SQL (DuckDB dialect) for the tick-feed, text, quality and canopy
jobs, over tables registered under their own names."""

# Tick messages with normalised symbols, one row per tick_id, and the
# current (last received) message of each trade.
TRADES = """
msgs AS (
  SELECT DISTINCT ON (tick_id) tick_id, upper(trim(symbol)) AS symbol, exchange, trade_ts, price, volume,
         received_at, feed
  FROM price_ticks
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_ts ORDER BY received_at DESC, tick_id DESC) AS r,
         count(*) OVER (PARTITION BY symbol, trade_ts) AS messages
  FROM msgs
),
cur AS (SELECT * FROM ranked WHERE r = 1),
valid AS (SELECT *, CAST(trade_ts AS DATE) AS trade_date FROM cur WHERE price > 0),
daily AS (
  SELECT symbol, trade_date, arg_max(price, (trade_ts, tick_id)) AS close, max(price) AS high,
         min(price) AS low, count(*) AS trades, coalesce(sum(volume), 0) AS volume
  FROM valid GROUP BY symbol, trade_date
),
days AS (
  SELECT CAST(d AS DATE) AS trade_date, row_number() OVER (ORDER BY d) AS i
  FROM generate_series(TIMESTAMP '2026-02-02', TIMESTAMP '2026-03-13', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5
)"""

DEDUPE_TICKS_SQL = "WITH " + TRADES + """
SELECT symbol, trade_ts, tick_id, exchange, price, volume, received_at, feed, messages - 1 AS superseded FROM cur"""

DAILY_CLOSE_SQL = "WITH " + TRADES + """
SELECT * FROM daily"""

BUILD_SERIES_VECTORS_SQL = "WITH " + TRADES + """,
closes AS (SELECT d.symbol, dy.i, d.close FROM daily d JOIN days dy USING (trade_date)),
complete AS (SELECT symbol FROM closes GROUP BY symbol HAVING count(*) = 30),
scaled AS (
  SELECT symbol, i, close, min(close) OVER (PARTITION BY symbol) AS lo, max(close) OVER (PARTITION BY symbol) AS hi
  FROM closes WHERE symbol IN (SELECT symbol FROM complete)
)
SELECT symbol, list(CASE WHEN hi = lo THEN 0.0 ELSE 100.0 * (close - lo) / (hi - lo) END ORDER BY i) AS features
FROM scaled GROUP BY symbol"""

MISSING_TRADING_DAYS_SQL = "WITH " + TRADES + """,
have AS (SELECT DISTINCT symbol, trade_date FROM daily WHERE trade_date IN (SELECT trade_date FROM days)),
syms AS (SELECT DISTINCT symbol FROM valid),
per AS (
  SELECT s.symbol,
         (SELECT count(*) FROM have h WHERE h.symbol = s.symbol) AS days_with_close,
         (SELECT min(d.trade_date) FROM days d
          WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.symbol = s.symbol AND h.trade_date = d.trade_date))
           AS first_missing
  FROM syms s
)
SELECT * FROM per WHERE days_with_close < 30"""

BAD_PRICE_TICKS_SQL = """
SELECT DISTINCT ON (tick_id) tick_id, symbol, trade_ts, price,
       CASE WHEN price IS NULL THEN 'null_price' ELSE 'non_positive' END AS reason
FROM price_ticks WHERE price IS NULL OR price <= 0"""

LATE_TICKS_SQL = """
SELECT DISTINCT ON (tick_id) tick_id, upper(trim(symbol)) AS symbol, trade_ts, received_at,
       date_diff('microsecond', trade_ts, received_at) / 1e6 AS delay_seconds, feed
FROM price_ticks WHERE date_diff('microsecond', trade_ts, received_at) > 3600000000"""

SYMBOL_ACTIVITY_SQL = "WITH " + TRADES + """,
per AS (SELECT symbol, count(*) AS trades FROM valid GROUP BY symbol)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY trades DESC, symbol) AS rank, symbol, trades,
         trades / sum(trades) OVER () AS share
  FROM per)
WHERE rank <= 20"""

TICK_CORRECTION_AUDIT_SQL = "WITH " + TRADES + """
SELECT symbol, trade_ts, count(*) AS messages,
       arg_min_null(price, (received_at, tick_id)) AS first_price,
       arg_max_null(price, (received_at, tick_id)) AS final_price,
       arg_max(tick_id, (received_at, tick_id)) AS final_tick_id
FROM msgs GROUP BY symbol, trade_ts HAVING count(*) >= 2"""

# Exported lines: one row per (file, line_no), tokens, the first failing rule.
NUMBER = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
LINES = f"""
d AS (SELECT DISTINCT ON (file, line_no) file, line_no, line FROM vector_lines),
t AS (SELECT *, regexp_extract_all(line, '[^ \\t\\r\\n\\f]+') AS toks FROM d),
r AS (
  SELECT file, line_no, line, toks, toks[2:] AS nums,
         CASE WHEN len(toks) = 0 THEN 'blank'
              WHEN len(toks) = 1 THEN 'no_numbers'
              WHEN list_bool_or(list_transform(toks[2:], lambda x: x IN ('NaN', 'Infinity', '+Infinity', '-Infinity')
                     OR (regexp_full_match(x, '{NUMBER}')
                         AND (TRY_CAST(x AS DOUBLE) IS NULL OR NOT isfinite(TRY_CAST(x AS DOUBLE))))))
                THEN 'not_finite'
              WHEN list_bool_or(list_transform(toks[2:], lambda x: NOT regexp_full_match(x, '{NUMBER}')))
                THEN 'bad_number'
              WHEN len(toks) - 1 <> 30 THEN 'wrong_length'
         END AS reason
  FROM t
)"""

REJECT_BAD_LINES_SQL = "WITH " + LINES + """
SELECT file, line_no, line, reason FROM r WHERE reason IS NOT NULL"""

INGEST_VECTOR_LINES_SQL = "WITH " + LINES + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY file, line_no) - 1 AS point_id, file, line_no, toks[1] AS name,
         list_transform(nums, lambda x: CAST(x AS DOUBLE)) AS features, reason
  FROM r)
WHERE reason IS NULL"""

INGEST_FILE_REPORT_SQL = "WITH " + LINES + """,
raw AS (SELECT file, count(*) AS rows FROM vector_lines GROUP BY file),
texts AS (SELECT *, count(*) OVER (PARTITION BY file, line) AS same_text FROM r)
SELECT file, any_value(raw.rows) AS rows, count(*) AS lines, any_value(raw.rows) - count(*) AS reloaded,
       count(*) FILTER (WHERE reason IS NULL) AS valid, count(*) FILTER (WHERE reason IS NOT NULL) AS invalid,
       max(line_no) AS longest, count(*) FILTER (WHERE reason IS NULL AND same_text > 1) AS copied_text
FROM texts JOIN raw USING (file) GROUP BY file"""

VALID_POINTS = """
pts AS (
  SELECT point_id, name, features FROM stock_vectors
  WHERE len(features) = 30
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
)"""

VECTOR_QUALITY_REPORT_SQL = """
SELECT reason, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS null_names FROM (
  SELECT name,
         CASE WHEN features IS NULL THEN 'null_features'
              WHEN len(features) = 0 THEN 'empty'
              WHEN len(features) <> 30 THEN 'wrong_length'
              WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_value'
              WHEN list_bool_or(list_transform(features, lambda x: NOT isfinite(x))) THEN 'not_finite'
              ELSE 'valid' END AS reason
  FROM stock_vectors)
GROUP BY reason"""

DUPLICATE_VECTORS_SQL = "WITH " + VALID_POINTS + """
SELECT min(point_id) AS first_id, name, count(*) AS copies, features
FROM pts GROUP BY name, features HAVING count(*) >= 2"""

SHARED_NAMES_SQL = "WITH " + VALID_POINTS + """
SELECT name, count(*) AS points, count(DISTINCT features) AS variants, min(point_id) AS first_id,
       max(point_id) AS last_id
FROM pts WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT features) >= 2"""

DEFAULT_RADIUS_SQL = """
SELECT count(features) AS n, count(*) FILTER (WHERE features IS NULL) AS null_rows,
       min(len(features)) AS min_dim, max(len(features)) AS max_dim,
       min(len(features)) = max(len(features)) AS uniform,
       CASE WHEN min(len(features)) = max(len(features)) THEN ceil(max(len(features)) / 10) * 400.0 END AS radius
FROM stock_vectors"""


def quota_sql(k: int) -> str:
    """Raw share and capped quota of every stored canopy under budget k."""
    return f"""
WITH t AS (
  SELECT canopy_id, leader_id, center, weight,
         CAST(floor(CAST(CAST(CAST(CAST(weight AS FLOAT) / CAST(sum(weight) OVER () AS FLOAT) AS FLOAT)
                                   * CAST({k} AS FLOAT) AS FLOAT) AS DOUBLE) + 0.5) AS INTEGER) AS raw
  FROM saved_canopies
)
SELECT canopy_id, leader_id, center, weight, raw,
       CAST(least(c, {k}) - least(c - raw, {k}) AS INTEGER) AS quota
FROM (SELECT *, sum(raw) OVER (ORDER BY canopy_id) AS c FROM t)"""


ALLOCATE_CENTROIDS_SQL = f"SELECT canopy_id, weight, raw, quota FROM ({quota_sql(8)})"

PRUNE_CANOPIES_SQL = f"SELECT canopy_id, leader_id, center, weight, quota FROM ({quota_sql(4)}) WHERE quota > 0"

K_SWEEP_SQL = """
WITH ks AS (SELECT range AS k FROM range(1, 21)),
t AS (
  SELECT k, canopy_id,
         CAST(floor(CAST(CAST(CAST(CAST(weight AS FLOAT) / CAST(sum(weight) OVER (PARTITION BY k) AS FLOAT) AS FLOAT)
                                   * CAST(k AS FLOAT) AS FLOAT) AS DOUBLE) + 0.5) AS INTEGER) AS raw
  FROM saved_canopies, ks
),
q AS (
  SELECT k, least(c, k) - least(c - raw, k) AS quota
  FROM (SELECT *, sum(raw) OVER (PARTITION BY k ORDER BY canopy_id) AS c FROM t)
)
SELECT k, count(*) FILTER (WHERE quota > 0) AS survivors, sum(quota) AS centroids, max(quota) AS largest_quota
FROM q GROUP BY k"""

SEED_CENTROIDS_SQL = """
WITH s AS (
  SELECT canopy_id, unnest(generate_series(1, quota)) AS slot, len(center) AS dim
  FROM saved_canopies WHERE quota > 0
)
SELECT row_number() OVER (ORDER BY canopy_id, slot) AS centroid_id, canopy_id, slot,
       list_transform(generate_series(0, dim - 1),
         lambda i: CAST(CAST(('0x' || substr(md5('42:' || canopy_id || ':' || slot || ':' || i), 1, 8)) AS BIGINT)
                        % 101 AS DOUBLE)) AS centroid
FROM s"""

STREAM_DEDUPE_TICKS_SQL = """
SELECT DISTINCT ON (tick_id) tick_id, symbol, exchange, trade_ts, price, volume, received_at, feed
FROM price_ticks"""

STREAM_LATE_TICK_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT ON (tick_id) * FROM price_ticks)
SELECT CAST(trade_ts AS DATE) AS trade_date, count(*) AS messages,
       count(*) FILTER (WHERE date_diff('microsecond', trade_ts, received_at) > 3600000000) AS late,
       max(date_diff('microsecond', trade_ts, received_at) / 1e6) AS worst_delay_seconds
FROM m GROUP BY 1"""

STREAM_DAILY_CLOSE_SQL = """
WITH m AS (
  SELECT DISTINCT ON (tick_id) tick_id, upper(trim(symbol)) AS symbol, trade_ts, price, volume, received_at
  FROM price_ticks
),
accepted AS (SELECT * FROM m WHERE date_diff('microsecond', trade_ts, received_at) <= 86400000000),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_ts ORDER BY received_at DESC, tick_id DESC) AS r
    FROM accepted)
  WHERE r = 1
)
SELECT symbol, CAST(trade_ts AS DATE) AS trade_date, arg_max(price, (trade_ts, tick_id)) AS close,
       count(*) AS trades, coalesce(sum(volume), 0) AS volume
FROM cur WHERE price > 0 GROUP BY 1, 2"""

STREAM_INGEST_LINES_SQL = "WITH " + LINES + """
SELECT file, line_no, toks[1] AS name, list_transform(nums, lambda x: CAST(x AS DOUBLE)) AS features
FROM r WHERE reason IS NULL"""


def _labelled(source_cte: str, source: str, key: str, cols: str) -> str:
    from canopia.plans.model_sql import assign_keyed

    return "WITH " + source_cte + "," + assign_keyed(source, key) + f"\nSELECT {cols} FROM ka"


LABEL_LINES_WITH_SAVED_MODEL_SQL = _labelled(
    LINES + """,
lp AS (
  SELECT file || chr(0) || CAST(line_no AS VARCHAR) AS k, file, line_no, toks[1] AS name,
         list_transform(nums, lambda x: CAST(x AS DOUBLE)) AS features
  FROM r WHERE reason IS NULL
)""",
    "lp",
    "k",
    "split_part(k, chr(0), 1) AS file, CAST(split_part(k, chr(0), 2) AS BIGINT) AS line_no, name, canopy_id, "
    "centroid_id, distance",
)

LABEL_TICK_SERIES_WITH_SAVED_MODEL_SQL = _labelled(
    TRADES + """,
closes AS (SELECT d.symbol, dy.i, d.close FROM daily d JOIN days dy USING (trade_date)),
complete AS (SELECT symbol FROM closes GROUP BY symbol HAVING count(*) = 30),
scaled AS (
  SELECT symbol, i, close, min(close) OVER (PARTITION BY symbol) AS lo, max(close) OVER (PARTITION BY symbol) AS hi
  FROM closes WHERE symbol IN (SELECT symbol FROM complete)
),
series AS (
  SELECT symbol, symbol AS name,
         list(CASE WHEN hi = lo THEN 0.0 ELSE 100.0 * (close - lo) / (hi - lo) END ORDER BY i) AS features
  FROM scaled GROUP BY symbol
)""",
    "series",
    "symbol",
    "symbol, canopy_id, centroid_id, distance",
)

CLOSE_RESTATEMENTS_SQL = """
WITH msgs AS (
  SELECT DISTINCT ON (tick_id) tick_id, upper(trim(symbol)) AS symbol, trade_ts, CAST(trade_ts AS DATE) AS trade_date,
         price, received_at
  FROM price_ticks
),
final_trades AS (
  SELECT * FROM msgs QUALIFY row_number() OVER (PARTITION BY symbol, trade_ts ORDER BY received_at DESC, tick_id DESC) = 1
),
first_trades AS (
  SELECT * FROM msgs WHERE received_at < trade_date + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_ts ORDER BY received_at DESC, tick_id DESC) = 1
),
final_closes AS (
  SELECT * FROM final_trades WHERE price > 0
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY trade_ts DESC, tick_id DESC) = 1
),
first_closes AS (
  SELECT * FROM first_trades WHERE price > 0
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY trade_ts DESC, tick_id DESC) = 1
)
SELECT symbol, trade_date, a.price AS first_close, b.price AS final_close, b.received_at AS close_received_at
FROM first_closes a FULL JOIN final_closes b USING (symbol, trade_date)
WHERE a.price IS DISTINCT FROM b.price"""

PRICE_SPIKES_SQL = "WITH " + TRADES + """,
usual AS (SELECT symbol, median(price) AS median_price FROM valid GROUP BY symbol),
closing AS (SELECT arg_max(tick_id, (trade_ts, tick_id)) AS tick_id FROM valid GROUP BY symbol, trade_date)
SELECT tick_id, symbol, trade_ts, price, median_price, tick_id IN (SELECT tick_id FROM closing) AS sets_close
FROM valid JOIN usual USING (symbol)
WHERE price > 10 * median_price OR price * 10 < median_price"""

PEER_BREAKS_SQL = "WITH stocks AS (" + LABEL_TICK_SERIES_WITH_SAVED_MODEL_SQL + "),\n" + TRADES + """,
closes AS (
  SELECT symbol, centroid_id, trade_date, close, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS before
  FROM daily JOIN days USING (trade_date) JOIN stocks USING (symbol)
),
moves AS (SELECT symbol, centroid_id, trade_date, close / before - 1 AS move FROM closes WHERE before IS NOT NULL),
middle AS (SELECT *, median(move) OVER (PARTITION BY centroid_id, trade_date) AS cluster_move FROM moves),
usual AS (SELECT *, median(abs(move - cluster_move)) OVER (PARTITION BY centroid_id, trade_date) AS typical FROM middle)
SELECT symbol, trade_date, centroid_id, move, cluster_move, typical FROM usual WHERE abs(move - cluster_move) > 5 * typical"""
