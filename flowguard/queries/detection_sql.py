"""DuckDB reference SQL for the detection queries."""

from flowguard.queries.sql_parts import (
    BINARY_CLASS,
    IS_ATTACK,
    MESSAGE,
    MESSAGES,
    NEWEST,
    OLDEST,
    SIGNATURE,
    complete,
    margins_sql,
    valid_lines_sql,
    with_votes_sql,
)

_PREDICTED_CLASS = (
    "CASE WHEN score > 0.5 THEN 'attack' WHEN score <= 0.5 THEN 'normal' END"
)

CAPTURE_ALERTS = f"""{with_votes_sql(valid_lines_sql("test_lines", 41), "line_id")}
SELECT line_id, {SIGNATURE}, score, {MESSAGE} AS message
FROM scored WHERE model_version = {NEWEST} AND score > 0.5"""

_FIRST_LINES = (
    f"(SELECT * FROM {valid_lines_sql('test_lines', 42)} ORDER BY line_id LIMIT 1000)"
)

PREVIEW_PREDICTIONS = f"""{with_votes_sql(_FIRST_LINES, "line_id")}
SELECT line_id, labels, {BINARY_CLASS} AS actual, score, {_PREDICTED_CLASS} AS predicted
FROM scored WHERE model_version = {NEWEST}"""

FOREST_PREDICTIONS = f"""{with_votes_sql(complete("test_records"), "record_id")}
SELECT record_id, {NEWEST} AS model_version, score, {_PREDICTED_CLASS} AS predicted, predicted_family
FROM test_records
LEFT JOIN (SELECT record_id, score FROM scored WHERE model_version = {NEWEST}) USING (record_id)
LEFT JOIN (SELECT record_id, predicted_family FROM named WHERE model_version = {NEWEST})
    USING (record_id)"""

LINEAR_PREDICTIONS = f"""
SELECT record_id, margin,
       CASE WHEN margin > 0 THEN 'attack' WHEN margin <= 0 THEN 'normal' END AS predicted
FROM test_records LEFT JOIN {margins_sql(complete("test_records"), "record_id")} USING (record_id)"""

RESCORED_ALERTS = f"""{with_votes_sql(MESSAGES, "message_id")}
SELECT message_id, sensor_id, max(score) FILTER (model_version = {OLDEST}) AS old_score,
       max(score) FILTER (model_version = {NEWEST}) AS new_score,
       CASE WHEN new_score <= 0.5 THEN 'withdrawn' WHEN old_score <= 0.5 THEN 'added'
            ELSE 'confirmed' END AS status
FROM scored GROUP BY message_id, sensor_id HAVING greatest(old_score, new_score) > 0.5"""

# Isotonic regression by the max-min formula: a margin's probability is the maximum, over interval
# starts at or before it, of the minimum attack rate over interval ends at or after it.
CALIBRATED_MARGINS = f"""
WITH points AS (
    SELECT margin, count(*) AS n, count(*) FILTER ({IS_ATTACK}) AS hits,
           sum(n) OVER (ORDER BY margin)::BIGINT AS all_n,
           sum(hits) OVER (ORDER BY margin)::BIGINT AS all_hits
    FROM {margins_sql(complete("train_records"), "record_id")} GROUP BY margin),
rises AS (
    SELECT *, hits / n > coalesce(lag(hits / n) OVER (ORDER BY margin), -1) AS may_start,
           hits / n < coalesce(lead(hits / n) OVER (ORDER BY margin), 2) AS may_end
    FROM points),
ends AS (
    SELECT margin, max(least) AS chance FROM (
        SELECT b.margin, min((b.all_hits - a.all_hits + a.hits) / (b.all_n - a.all_n + a.n))
                             OVER (PARTITION BY a.margin ORDER BY b.margin DESC) AS least
        FROM rises a JOIN rises b ON a.margin <= b.margin WHERE a.may_start AND b.may_end)
    GROUP BY margin),
knots AS (SELECT p.margin, chance FROM points p ASOF JOIN ends e ON p.margin <= e.margin)
SELECT record_id, {BINARY_CLASS} AS actual, t.margin,
       coalesce(a.chance + (b.chance - a.chance) * (t.margin - a.margin)
                           / nullif(b.margin - a.margin, 0), a.chance, b.chance) AS probability
FROM {margins_sql(complete("test_records"), "record_id")} t
ASOF LEFT JOIN knots a ON t.margin >= a.margin ASOF LEFT JOIN knots b ON t.margin <= b.margin"""
