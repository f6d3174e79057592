"""DuckDB reference SQL for the ingestion queries."""

from flowguard.queries.sql_parts import (
    FEED,
    IS_ATTACK,
    both,
    names,
    parsed_lines_sql,
    valid_lines_sql,
)
from flowguard.schema import FIELDS

CONNECTION_TABLE = f"SELECT data_set, line_id, {names(FIELDS)} FROM {valid_lines_sql(both('lines'), 42)}"

_ALL_LINES = f"""(
    SELECT data_set, line_id AS row_id, line FROM {both("lines")}
    UNION ALL SELECT 'feed', message_id, line FROM feed_lines)"""

BAD_LINES = f"""
SELECT data_set, row_id, reason, field_count::INT AS field_count,
       CASE WHEN reason = 'bad_number' THEN bad_field END AS bad_field, line
FROM {parsed_lines_sql(_ALL_LINES, "CASE WHEN data_set = 'feed' THEN 41 ELSE 42 END")}
WHERE reason IS NOT NULL"""

FILE_AUDIT = f"""
SELECT data_set, file_name, count(*) AS total_lines,
       count(*) FILTER (reason IS NULL) AS valid_lines,
       count(*) FILTER (reason IS NULL AND field_count > 42) AS surplus_lines,
       count(*) FILTER (reason IS NULL AND {IS_ATTACK}) AS attack_lines,
       count(*) FILTER (reason IS NULL AND family IS NULL) AS unlisted_lines,
       min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id
FROM {parsed_lines_sql(both("lines"), "42")} LEFT JOIN attack_families ON labels = label
GROUP BY data_set, file_name"""

SENSOR_AUDIT = f"""
SELECT sensor_id, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (reason IS NOT NULL) AS invalid_messages,
       count(DISTINCT message_id) FILTER (captured_at IS NULL) AS undated_messages,
       count(DISTINCT message_id) FILTER (received_at > captured_at + INTERVAL 1 HOUR)
           AS late_messages,
       max(received_at) AS last_received_at
FROM {parsed_lines_sql(FEED, "41")} GROUP BY sensor_id"""
