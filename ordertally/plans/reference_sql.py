"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a complete query over the stored tables, registered as views
under their table names. The tests run both engines on the same tables and
compare the rows; the SQL is an independent statement of each result, not
the plan Spark runs.
"""

# Distinct envelopes of the order topic, decoded by the documented rules.
DECODED_MESSAGES_CTE = r"""
env AS (SELECT DISTINCT * FROM order_messages),
txt AS (
  SELECT "partition", "offset", "timestamp" AS arrival, value,
         CASE WHEN value IS NULL THEN NULL ELSE TRY(decode(value)) END AS t
  FROM env
),
valid AS (SELECT *, CASE WHEN json_valid(t) THEN t END AS j FROM txt),
obj AS (SELECT "partition", "offset", arrival, j AS t, coalesce(json_type(j) = 'OBJECT', FALSE) AS is_obj FROM valid),
fields AS (
  SELECT "partition", "offset", arrival, is_obj,
    CASE WHEN is_obj AND json_type(t, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
         THEN json_extract_string(t, '$.id') END AS f_id,
    CASE WHEN is_obj AND json_type(t, '$.revenue') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(t, '$.revenue') AS BIGINT)
         WHEN is_obj AND json_type(t, '$.revenue') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(t, '$.revenue'), '-?[0-9]+')
           THEN TRY_CAST(json_extract_string(t, '$.revenue') AS BIGINT) END AS f_revenue,
    CASE WHEN is_obj AND json_type(t, '$.revenue_counted') = 'BOOLEAN'
           THEN json_extract_string(t, '$.revenue_counted') = 'true'
         WHEN is_obj AND json_type(t, '$.revenue_counted') = 'VARCHAR'
              AND json_extract_string(t, '$.revenue_counted') IN ('True', 'true') THEN TRUE
         WHEN is_obj AND json_type(t, '$.revenue_counted') = 'VARCHAR'
              AND json_extract_string(t, '$.revenue_counted') IN ('False', 'false') THEN FALSE END AS f_flag,
    CASE WHEN is_obj AND json_type(t, '$.timestamp') = 'VARCHAR'
         THEN try_strptime(json_extract_string(t, '$.timestamp'), '%Y-%m-%d %H:%M:%S') END AS f_time
  FROM obj
),
decoded AS (
  SELECT "partition", "offset", arrival,
    CASE WHEN NOT is_obj THEN 'corrupt_message'
         WHEN f_id IS NULL OR f_id = '' THEN 'missing_id'
         WHEN f_revenue IS NULL THEN 'bad_revenue'
         WHEN f_flag IS NULL THEN 'bad_flag' END AS reject_reason,
    f_id, f_revenue, f_flag, f_time
  FROM fields
),
messages AS (
  SELECT "partition", "offset", arrival, f_id AS id, f_revenue AS revenue, f_flag AS revenue_counted,
         f_time AS event_time
  FROM decoded WHERE reject_reason IS NULL
)
"""

DECODE_ORDERS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT "partition", "offset", arrival,
  CASE WHEN reject_reason IS NULL THEN f_id END AS id,
  CASE WHEN reject_reason IS NULL THEN f_revenue END AS revenue,
  CASE WHEN reject_reason IS NULL THEN f_flag END AS revenue_counted,
  CASE WHEN reject_reason IS NULL THEN f_time END AS event_time,
  reject_reason
FROM decoded
"""

REJECT_SUMMARY = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT date_trunc('hour', arrival) AS hour, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS messages
FROM decoded GROUP BY ALL
"""

LATE_EVENTS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT "partition", "offset", id, event_time, arrival,
  floor((epoch_us(arrival) - epoch_us(event_time)) / 1000000)::BIGINT AS lag_seconds
FROM messages
WHERE event_time IS NOT NULL AND floor((epoch_us(arrival) - epoch_us(event_time)) / 1000000) > 60
"""

HOT_ORDER_IDS = f"""
WITH {DECODED_MESSAGES_CTE},
counts AS (SELECT id, count(*) AS versions FROM messages GROUP BY id)
SELECT id, versions, position FROM (
  SELECT id, versions, row_number() OVER (ORDER BY versions DESC, id::BLOB ASC)::INTEGER AS position FROM counts
) WHERE position <= 10
"""

REVISION_PROFILE = f"""
WITH {DECODED_MESSAGES_CTE},
ordered AS (
  SELECT *, lag(revenue_counted) OVER w AS prev_flag, row_number() OVER w AS n
  FROM messages WINDOW w AS (PARTITION BY id ORDER BY arrival, "partition", "offset")
)
SELECT id, count(*) AS versions, min(arrival) AS first_arrival, max(arrival) AS last_arrival,
  count(*) FILTER (WHERE n > 1 AND prev_flag IS DISTINCT FROM revenue_counted) AS flag_changes,
  arg_max(revenue, (arrival, "partition", "offset")) AS final_revenue,
  arg_max(revenue_counted, (arrival, "partition", "offset")) AS final_counted
FROM ordered GROUP BY id
"""

STREAM_CHANGES = f"""
WITH {DECODED_MESSAGES_CTE},
ordered AS (
  SELECT *, lag(revenue) OVER w AS prev_revenue, lag(revenue_counted) OVER w AS prev_flag,
         row_number() OVER w AS n
  FROM messages WINDOW w AS (PARTITION BY id ORDER BY arrival, "partition", "offset")
)
SELECT "partition", "offset", id,
  CASE WHEN n = 1 THEN 'create' ELSE 'update' END AS change,
  (CASE WHEN revenue_counted THEN 1 ELSE 0 END - CASE WHEN n > 1 AND prev_flag THEN 1 ELSE 0 END)::BIGINT AS orders_delta,
  (CASE WHEN revenue_counted THEN revenue ELSE 0 END - CASE WHEN n > 1 AND prev_flag THEN prev_revenue ELSE 0 END)::BIGINT
    AS revenue_delta
FROM ordered
"""

STREAM_LATEST = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT id, "partition", "offset", revenue, revenue_counted, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival DESC, "partition" DESC, "offset" DESC) AS n
  FROM messages
) WHERE n = 1
"""

STREAM_TOTALS = f"""
WITH {DECODED_MESSAGES_CTE},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival DESC, "partition" DESC, "offset" DESC) AS n
    FROM messages
  ) WHERE n = 1
)
SELECT count(*) FILTER (WHERE revenue_counted)::BIGINT AS total_orders,
       coalesce(sum(revenue) FILTER (WHERE revenue_counted), 0)::BIGINT AS total_revenue
FROM latest
"""

BATCH_ANALYTICS_JOB = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT date_trunc('second', arrival) AS batch_start,
  count(*) FILTER (WHERE revenue_counted)::BIGINT AS counted_count,
  count(*) FILTER (WHERE NOT revenue_counted)::BIGINT AS uncounted_count,
  sum(revenue) FILTER (WHERE revenue_counted)::BIGINT AS counted_revenue,
  sum(revenue) FILTER (WHERE NOT revenue_counted)::BIGINT AS uncounted_revenue,
  (coalesce(sum(revenue) FILTER (WHERE revenue_counted), 0)
   - coalesce(sum(revenue) FILTER (WHERE NOT revenue_counted), 0))::BIGINT AS net_revenue
FROM messages GROUP BY 1
"""

DAILY_REVENUE_MOVEMENT = f"""
WITH {DECODED_MESSAGES_CTE},
ordered AS (
  SELECT *, lag(revenue) OVER w AS prev_revenue, lag(revenue_counted) OVER w AS prev_flag,
         row_number() OVER w AS n
  FROM messages WINDOW w AS (PARTITION BY id ORDER BY arrival, "partition", "offset")
),
changes AS (
  SELECT arrival,
    CASE WHEN revenue_counted THEN 1 ELSE 0 END - CASE WHEN n > 1 AND prev_flag THEN 1 ELSE 0 END AS od,
    CASE WHEN revenue_counted THEN revenue ELSE 0 END - CASE WHEN n > 1 AND prev_flag THEN prev_revenue ELSE 0 END AS rd
  FROM ordered
)
SELECT CAST(arrival AS DATE) AS day,
  coalesce(sum(rd) FILTER (WHERE rd > 0), 0)::BIGINT AS added_revenue,
  coalesce(-sum(rd) FILTER (WHERE rd < 0), 0)::BIGINT AS retracted_revenue,
  (coalesce(sum(rd) FILTER (WHERE rd > 0), 0) + coalesce(sum(rd) FILTER (WHERE rd < 0), 0))::BIGINT AS net_revenue,
  sum(od)::BIGINT AS net_orders
FROM changes GROUP BY 1
"""

PROJECT_REVENUE = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT "partition", "offset", f_revenue AS revenue FROM fields WHERE is_obj
"""

LOOKALIKE_IDS = f"""
WITH {DECODED_MESSAGES_CTE},
ids AS (SELECT id FROM messages UNION SELECT id FROM order_history),
digits AS (
  SELECT id, CASE WHEN ltrim(id, '0') = '' THEN '0' ELSE ltrim(id, '0') END AS canonical
  FROM ids WHERE regexp_full_match(id, '[0-9]+')
)
SELECT id, canonical, variants FROM (
  SELECT id, canonical, count(*) OVER (PARTITION BY canonical) AS variants FROM digits
) WHERE variants >= 2
"""

ABSOLUTE_TOTALS = """
WITH h AS (SELECT DISTINCT * FROM order_history),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS n FROM h) WHERE n = 1)
SELECT count(*) FILTER (WHERE revenue_counted)::BIGINT AS total_orders,
       coalesce(sum(revenue) FILTER (WHERE revenue_counted), 0)::BIGINT AS total_revenue
FROM latest
"""

LATEST_ORDERS = """
WITH h AS (SELECT DISTINCT * FROM order_history)
SELECT seq, batch_id, id, revenue, revenue_counted, event_time
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS n FROM h) WHERE n = 1
"""

PREVIOUS_VERSION = """
WITH h AS (SELECT DISTINCT * FROM order_history)
SELECT seq, id, lag(seq) OVER w AS prev_seq, lag(revenue) OVER w AS prev_revenue,
       lag(revenue_counted) OVER w AS prev_revenue_counted
FROM h WINDOW w AS (PARTITION BY id ORDER BY seq)
"""

_HISTORY_DELTAS_CTE = """
h AS (SELECT DISTINCT * FROM order_history),
ordered AS (
  SELECT *, lag(revenue) OVER w AS prev_revenue, lag(revenue_counted) OVER w AS prev_flag, row_number() OVER w AS n
  FROM h WINDOW w AS (PARTITION BY id ORDER BY seq)
),
deltas AS (
  SELECT seq, batch_id, id, CASE WHEN n = 1 THEN 'create' ELSE 'update' END AS change,
    (CASE WHEN revenue_counted THEN 1 ELSE 0 END - CASE WHEN n > 1 AND prev_flag THEN 1 ELSE 0 END)::BIGINT
      AS orders_delta,
    (CASE WHEN revenue_counted THEN revenue ELSE 0 END - CASE WHEN n > 1 AND prev_flag THEN prev_revenue ELSE 0 END)::BIGINT
      AS revenue_delta
  FROM ordered
)
"""

CREATE_DELTAS = f"WITH {_HISTORY_DELTAS_CTE} SELECT * FROM deltas WHERE change = 'create'"

UPDATE_DELTAS = f"WITH {_HISTORY_DELTAS_CTE} SELECT * FROM deltas WHERE change = 'update'"

TOTALS_HISTORY = f"""
WITH {_HISTORY_DELTAS_CTE},
per_batch AS (SELECT batch_id, sum(orders_delta) AS o, sum(revenue_delta) AS r FROM deltas GROUP BY batch_id)
SELECT batch_id, (sum(o) OVER (ORDER BY batch_id))::BIGINT AS total_orders,
       (sum(r) OVER (ORDER BY batch_id))::BIGINT AS total_revenue
FROM per_batch
"""

COUNTED_COUNT = """
SELECT batch_id, count(*) FILTER (WHERE revenue_counted)::BIGINT AS counted_count
FROM (SELECT DISTINCT * FROM order_history) GROUP BY batch_id
"""

UNCOUNTED_COUNT = """
SELECT batch_id, count(*) FILTER (WHERE NOT revenue_counted)::BIGINT AS uncounted_count
FROM (SELECT DISTINCT * FROM order_history) GROUP BY batch_id
"""

COUNTED_REVENUE = """
SELECT batch_id, sum(revenue)::BIGINT AS counted_revenue
FROM (SELECT DISTINCT * FROM order_history) WHERE revenue_counted GROUP BY batch_id
"""

UNCOUNTED_REVENUE = """
SELECT batch_id, sum(revenue)::BIGINT AS uncounted_revenue
FROM (SELECT DISTINCT * FROM order_history) WHERE NOT revenue_counted GROUP BY batch_id
"""

NET_REVENUE = """
SELECT batch_id, sum(CASE WHEN revenue_counted THEN revenue ELSE -revenue END)::BIGINT AS net_revenue
FROM (SELECT DISTINCT * FROM order_history) WHERE revenue_counted IS NOT NULL GROUP BY batch_id
"""

HEAD_PER_BATCH = """
SELECT batch_id, seq, position FROM (
  SELECT batch_id, seq, row_number() OVER (PARTITION BY batch_id ORDER BY seq)::INTEGER AS position
  FROM (SELECT DISTINCT * FROM order_history)
) WHERE position <= 10
"""

FILTER_COUNTED = "SELECT DISTINCT * FROM order_history WHERE revenue_counted"

FILTER_UNCOUNTED = "SELECT DISTINCT * FROM order_history WHERE NOT revenue_counted"

PROJECT_IDS = """
SELECT seq, CASE WHEN regexp_full_match(id, '-?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS id_number
FROM (SELECT DISTINCT * FROM order_history)
"""

FORMAT_EVENT_TIME = """
SELECT seq, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_text FROM (SELECT DISTINCT * FROM order_history)
"""

EXPORT_COUNTED_REVENUE = """
SELECT batch_id, CAST(sum(revenue) AS VARCHAR) AS line
FROM (SELECT DISTINCT * FROM order_history) WHERE revenue_counted GROUP BY batch_id
"""

EVENTS_FEED_TOTALS = """
WITH v AS (
  SELECT DISTINCT event_id AS seq, CAST(user_id AS VARCHAR) AS id, CAST(round(value * 100) AS BIGINT) AS revenue,
         coalesce(event_type IN ('purchase', 'signup'), FALSE) AS counted
  FROM events WHERE user_id IS NOT NULL AND value IS NOT NULL
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, counted DESC, revenue DESC) AS n FROM v
  ) WHERE n = 1
)
SELECT count(*) FILTER (WHERE counted)::BIGINT AS total_orders,
       coalesce(sum(revenue) FILTER (WHERE counted), 0)::BIGINT AS total_revenue
FROM latest
"""

ORDERS_FEED_TOTALS = """
SELECT count(*) FILTER (WHERE o_orderstatus = 'F')::BIGINT AS total_orders,
       coalesce(sum(CAST(round(o_totalprice * 100) AS BIGINT)) FILTER (WHERE o_orderstatus = 'F'), 0)::BIGINT
         AS total_revenue
FROM orders WHERE o_totalprice IS NOT NULL
"""

CONSUMER_LAG = """
WITH c AS (SELECT DISTINCT * FROM offset_commits),
latest AS (
  SELECT group_id, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, "partition" ORDER BY committed_at DESC, committed_offset DESC) AS n
    FROM c
  ) WHERE n = 1
),
ends AS (SELECT "partition", max("offset") + 1 AS end_offset FROM order_messages GROUP BY 1)
SELECT l.group_id, l."partition", l.committed_offset, coalesce(e.end_offset, 0)::BIGINT AS end_offset,
       (coalesce(e.end_offset, 0) - l.committed_offset)::BIGINT AS lag
FROM latest l LEFT JOIN ends e USING ("partition")
"""

COMMIT_REWINDS = """
WITH c AS (SELECT DISTINCT * FROM offset_commits),
o AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, "partition" ORDER BY committed_at, committed_offset) AS prev
  FROM c
)
SELECT group_id, "partition", committed_at, committed_offset, prev AS previous_offset, prev - committed_offset AS replayed
FROM o WHERE prev IS NOT NULL AND committed_offset < prev
"""

RESUME_FROM_COMMITS = """
WITH c AS (SELECT DISTINCT * FROM offset_commits WHERE group_id = 'totals-job'),
points AS (
  SELECT "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY committed_at DESC, committed_offset DESC) AS n FROM c
  ) WHERE n = 1
),
env AS (SELECT DISTINCT "partition", "offset" FROM order_messages)
SELECT env."partition", env."offset" FROM env LEFT JOIN points USING ("partition")
WHERE env."offset" >= coalesce(points.committed_offset, 0)
"""

ENVELOPE_INTEGRITY = """
WITH counts AS (SELECT "partition", count(*) AS rows FROM order_messages GROUP BY 1),
env AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM order_messages),
o AS (SELECT *, lag("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev_ts FROM env),
agg AS (
  SELECT "partition", count(*) AS envelopes, min("offset") AS min_offset, max("offset") AS max_offset,
         count(*) FILTER (WHERE prev_ts IS NOT NULL AND "timestamp" < prev_ts) AS time_reversals
  FROM o GROUP BY 1
)
SELECT "partition", rows::BIGINT AS rows, envelopes::BIGINT AS envelopes, (rows - envelopes)::BIGINT AS copies,
       min_offset, max_offset, (max_offset - min_offset + 1 - envelopes)::BIGINT AS missing,
       time_reversals::BIGINT AS time_reversals
FROM counts JOIN agg USING ("partition")
"""

DUPLICATE_DELIVERIES = """
WITH env AS (SELECT DISTINCT * FROM order_messages)
SELECT key, value, count(*)::BIGINT AS deliveries, min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM env WHERE value IS NOT NULL GROUP BY key, value HAVING count(*) >= 2
"""

MICRO_BATCHES = """
SELECT "partition", "offset", date_trunc('second', "timestamp") AS batch_start,
       CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) AS batch_id, key, value
FROM (SELECT DISTINCT * FROM order_messages)
"""

READ_REPLAY_ORDERS = """
SELECT "partition", "offset", "timestamp" AS arrival, key, value FROM (SELECT DISTINCT * FROM order_messages)
"""

DECODE_PAYLOADS = """
SELECT "partition", "offset", CASE WHEN value IS NULL THEN NULL ELSE TRY(decode(value)) END AS text
FROM result_messages
"""

REFERENCE_SQL = {
    "absolute_totals": ABSOLUTE_TOTALS,
    "batch_analytics_job": BATCH_ANALYTICS_JOB,
    "commit_rewinds": COMMIT_REWINDS,
    "consumer_lag": CONSUMER_LAG,
    "counted_count": COUNTED_COUNT,
    "counted_revenue": COUNTED_REVENUE,
    "create_deltas": CREATE_DELTAS,
    "daily_revenue_movement": DAILY_REVENUE_MOVEMENT,
    "decode_orders": DECODE_ORDERS,
    "decode_payloads": DECODE_PAYLOADS,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "envelope_integrity": ENVELOPE_INTEGRITY,
    "events_feed_totals": EVENTS_FEED_TOTALS,
    "export_counted_revenue": EXPORT_COUNTED_REVENUE,
    "filter_counted": FILTER_COUNTED,
    "filter_uncounted": FILTER_UNCOUNTED,
    "format_event_time": FORMAT_EVENT_TIME,
    "head_per_batch": HEAD_PER_BATCH,
    "hot_order_ids": HOT_ORDER_IDS,
    "late_events": LATE_EVENTS,
    "latest_orders": LATEST_ORDERS,
    "lookalike_ids": LOOKALIKE_IDS,
    "micro_batches": MICRO_BATCHES,
    "net_revenue": NET_REVENUE,
    "orders_feed_totals": ORDERS_FEED_TOTALS,
    "previous_version": PREVIOUS_VERSION,
    "project_ids": PROJECT_IDS,
    "project_revenue": PROJECT_REVENUE,
    "read_replay_orders": READ_REPLAY_ORDERS,
    "reject_summary": REJECT_SUMMARY,
    "resume_from_commits": RESUME_FROM_COMMITS,
    "revision_profile": REVISION_PROFILE,
    "stream_changes": STREAM_CHANGES,
    "stream_latest": STREAM_LATEST,
    "stream_totals": STREAM_TOTALS,
    "totals_history": TOTALS_HISTORY,
    "uncounted_count": UNCOUNTED_COUNT,
    "uncounted_revenue": UNCOUNTED_REVENUE,
    "update_deltas": UPDATE_DELTAS,
}
