"""DuckDB reference SQL that computes the final output of each exact streaming query in batch."""

from flowguard.queries.features_sql import VOCABULARY
from flowguard.queries.sql_parts import (
    FEED,
    IS_ATTACK,
    MESSAGE,
    MESSAGES,
    NEWEST,
    OLDEST,
    SIGNATURE,
    cells,
    names,
    with_votes_sql,
)
from flowguard.schema import CATEGORICAL, FIELDS

_WITH_PREDICTIONS = f"""{with_votes_sql(MESSAGES, "message_id")},
judged AS (
    SELECT *, score > 0.5 AS flagged, coalesce(captured_at, received_at) AS happened_at
    FROM scored WHERE model_version = {NEWEST})"""

DELIVERY_ALERTS = f"""{_WITH_PREDICTIONS}
SELECT message_id, sensor_id, captured_at, {SIGNATURE}, {MESSAGE} AS message
FROM judged JOIN (SELECT message_id FROM feed_lines) USING (message_id) WHERE flagged"""

DELIVERY_LOG = f"""{_WITH_PREDICTIONS}
SELECT message_id, sensor_id, {MESSAGE} AS message,
       CASE WHEN message_id % 100 = 0 THEN 'failed' ELSE 'sent' END AS status,
       CASE WHEN message_id % 100 = 0 THEN 3 WHEN message_id % 10 = 0 THEN 2 ELSE 1 END AS attempts,
       CASE WHEN status = 'sent' THEN message END AS delivered
FROM judged WHERE flagged"""

ALERT_STORE = f"""{_WITH_PREDICTIONS}
SELECT received_at::DATE AS received_date, sensor_id,
       CASE WHEN received_at::DATE > latest - 7 THEN message_id END AS message_id,
       count(*) AS alerts, max(score) AS max_score
FROM judged JOIN (SELECT message_id, max(received_at) OVER ()::DATE AS latest FROM {FEED})
     USING (message_id)
WHERE flagged GROUP BY 1, 2, 3"""

TYPED_MESSAGES = f"""
SELECT message_id, sensor_id, captured_at, received_at, {names(FIELDS)} FROM {MESSAGES}"""

FAMILY_ALERTS = f"""{_WITH_PREDICTIONS}
SELECT message_id, sensor_id, captured_at, {SIGNATURE},
       predicted_family AS family, votes::INT AS votes
FROM named WHERE model_version = {NEWEST} AND predicted_family <> 'normal'"""

ROLLOVER_ALERTS = f"""{_WITH_PREDICTIONS}
SELECT message_id, received_at, model_version, score FROM scored
WHERE score > 0.5
  AND model_version = CASE WHEN received_at < TIMESTAMP '2025-03-10'
                           THEN {OLDEST} ELSE {NEWEST} END"""

HOURLY_COUNTS = f"""{_WITH_PREDICTIONS}
SELECT sensor_id, date_trunc('hour', happened_at) AS hour_start, count(*) AS messages,
       count(*) FILTER (flagged) AS alerts, alerts / messages AS alert_rate
FROM judged GROUP BY sensor_id, hour_start"""

INCIDENTS = f"""{_WITH_PREDICTIONS},
marked AS (
    SELECT *, happened_at > lag(happened_at) OVER (PARTITION BY sensor_id ORDER BY happened_at)
                            + INTERVAL 300 SECOND AS opens
    FROM judged WHERE flagged),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY happened_at) AS burst
    FROM marked)
SELECT sensor_id, min(happened_at) AS burst_start, max(happened_at) AS burst_end,
       count(*) AS alerts,
       count(DISTINCT service) AS services
FROM numbered GROUP BY sensor_id, burst"""

CURRENT_THREATS = f"""{_WITH_PREDICTIONS}
SELECT sensor_id, {SIGNATURE}, count(*) AS alerts,
       min(happened_at) AS first_at, max(happened_at) AS last_at,
       last(message_id ORDER BY happened_at, message_id) AS last_message_id
FROM judged WHERE flagged GROUP BY sensor_id, {SIGNATURE}"""

DAILY_ACCURACY = f"""{_WITH_PREDICTIONS}
SELECT received_at::DATE AS received_date,
       count(*) FILTER (flagged AND {IS_ATTACK}) AS tp,
       count(*) FILTER (flagged AND NOT {IS_ATTACK}) AS fp,
       count(*) FILTER (NOT flagged AND NOT {IS_ATTACK}) AS tn,
       count(*) FILTER (NOT flagged AND {IS_ATTACK}) AS fn,
       tp / nullif(tp + fn, 0) AS detection_rate, fp / nullif(fp + tn, 0) AS false_alarm_rate
FROM judged WHERE field_count >= 42 GROUP BY received_date"""

UNSEEN_CATEGORIES = f"""
SELECT feature AS column_name, category AS value, count(*) AS messages,
       count(DISTINCT sensor_id) AS sensors,
       min(received_at) AS first_received_at
FROM {cells(MESSAGES, "sensor_id, received_at", CATEGORICAL)} c
ANTI JOIN ({VOCABULARY}) v ON v.column_name = c.feature AND v.value = c.category
GROUP BY feature, category"""
