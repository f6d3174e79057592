"""DuckDB reference SQL for the exact feature queries."""

from flowguard.queries.sql_parts import (
    IS_ATTACK,
    MESSAGES,
    SIGNATURE,
    both,
    cells,
    complete,
    quoted_list,
    names,
)
from flowguard.schema import (
    BINARY,
    CATEGORICAL,
    FEATURES,
    NUMBER_FEATURES,
    NUMERICAL,
    SCREENED_FEATURES,
)

_TRAIN = complete("train_records")
_ALL_FEATURES = f"(SELECT unnest([{quoted_list(FEATURES)}]) AS feature)"

FEATURE_PROFILE = f"""
SELECT feature, list_position([{quoted_list(FEATURES)}], feature)::INT AS field_no,
       CASE WHEN feature IN ({quoted_list(CATEGORICAL)}) THEN 'categorical'
            WHEN feature IN ({quoted_list(BINARY)}) THEN 'binary' ELSE 'numerical' END AS role,
       count(record_id) FILTER (number IS NULL AND category IS NULL) AS null_count,
       count(record_id) FILTER (NOT isfinite(number)) AS non_finite_count,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
       stddev_samp(finite) AS stddev_value
FROM {_ALL_FEATURES} LEFT JOIN (
    SELECT *, CASE WHEN isfinite(number) THEN number END AS finite
    FROM {cells("train_records", "record_id")}) USING (feature)
GROUP BY feature"""

RANGE_VIOLATIONS = f"""
SELECT data_set, record_id, feature, number AS value,
       CASE WHEN feature IN ({quoted_list(BINARY)})
                THEN CASE WHEN number NOT IN (0, 1) THEN 'not_binary' END
            WHEN suffix(feature, '_rate')
                THEN CASE WHEN number NOT BETWEEN 0 AND 1 THEN 'rate_out_of_range' END
            WHEN number < 0 THEN 'negative' END AS violation
FROM {cells(both("records"), "data_set, record_id", NUMBER_FEATURES)}
WHERE isfinite(number) AND violation IS NOT NULL"""

SIGNATURE_ATTACK_RATES = f"""
WITH voted AS (
    SELECT *, CASE WHEN {IS_ATTACK} THEN family END AS attack_family,
           count(attack_family) OVER (PARTITION BY {SIGNATURE}, attack_family) AS votes
    FROM train_records LEFT JOIN attack_families ON labels = label)
SELECT {SIGNATURE}, count(*) AS records, count(*) FILTER ({IS_ATTACK}) AS attacks,
       attacks / records AS attack_rate,
       first(attack_family ORDER BY votes DESC, attack_family) AS top_family
FROM voted GROUP BY {SIGNATURE}"""

FEATURE_DRIFT = f"""
WITH sides AS MATERIALIZED (
    SELECT true AS in_train, {names(FEATURES)} FROM {_TRAIN}
    UNION ALL SELECT false, {names(FEATURES)} FROM {MESSAGES}),
sizes AS (
    SELECT count(*) FILTER (in_train) AS train_count,
           count(*) FILTER (NOT in_train) AS feed_count FROM sides),
counts AS (
    SELECT feature, number, category,
           count(*) FILTER (in_train) AS a, count(*) FILTER (NOT in_train) AS b
    FROM {cells("sides", "in_train")} GROUP BY ALL),
gaps AS (
    SELECT feature, abs(a / nullif(train_count, 0) - b / nullif(feed_count, 0)) AS here,
           abs(sum(a) OVER w / nullif(train_count, 0)
               - sum(b) OVER w / nullif(feed_count, 0)) AS so_far
    FROM counts, sizes WINDOW w AS (PARTITION BY feature ORDER BY number))
SELECT feature,
       CASE WHEN feature IN ({quoted_list(CATEGORICAL)}) THEN sum(here) / 2
            ELSE max(so_far) END AS distance,
       train_count, feed_count
FROM {_ALL_FEATURES} LEFT JOIN gaps USING (feature), sizes
GROUP BY feature, train_count, feed_count"""

VOCABULARY = f"""
SELECT feature AS column_name, category AS value,
       (row_number() OVER (ORDER BY list_position([{quoted_list(CATEGORICAL)}], feature), category)
           - 1)::INT AS slot,
       count(*) AS records
FROM {cells(_TRAIN, "record_id", CATEGORICAL)} GROUP BY feature, category"""

ACTIVE_SLOTS = f"""
WITH vocabulary AS ({VOCABULARY})
SELECT record_id, (SELECT count(*) FROM vocabulary)::INT AS width,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_slots,
       (3 - count(slot))::INT AS unseen_values
FROM {cells(complete("test_records"), "record_id", CATEGORICAL)}
LEFT JOIN vocabulary ON column_name = feature AND value = category GROUP BY record_id"""

EXCLUSIVE_CATEGORIES = f"""
SELECT feature AS column_name, category AS value, min(data_set) AS only_in,
       count(*) AS records, count(*) FILTER ({IS_ATTACK}) AS attacks
FROM {cells(complete(both("records")), "data_set, labels", CATEGORICAL)}
GROUP BY feature, category HAVING count(DISTINCT data_set) = 1"""

INDICATOR_TOTALS = f"""
SELECT column_name || '_' || value AS indicator, column_name, records AS ones,
       (sum(records) OVER (PARTITION BY column_name) - records)::BIGINT AS zeros
FROM ({VOCABULARY})"""

TRAINING_EXAMPLES = f"""
SELECT record_id,
       list(CASE column_name WHEN 'protocol_type' THEN protocol_type = value
                             WHEN 'service' THEN service = value
                             ELSE flag = value END::DOUBLE ORDER BY slot)
           || any_value([{names([*BINARY, *NUMERICAL])}]) AS features,
       any_value({IS_ATTACK}::DOUBLE) AS label
FROM {_TRAIN}, ({VOCABULARY}) GROUP BY record_id"""


def _frequency_rank_sql(column: str) -> str:
    return f"(dense_rank() OVER (ORDER BY {column}_records DESC, {column}) - 1)::DOUBLE"


_ORDINAL_SLOTS = (
    _frequency_rank_sql(name) if name in CATEGORICAL else f'"{name}"'
    for name in SCREENED_FEATURES
)
_VALUE_COUNTS = (
    f"count(*) OVER (PARTITION BY {name}) AS {name}_records"
    for name in (*CATEGORICAL, "family")
)

ORDINAL_EXAMPLES = f"""
SELECT record_id, [{", ".join(_ORDINAL_SLOTS)}] AS features, {_frequency_rank_sql("family")} AS label
FROM (SELECT *, {", ".join(_VALUE_COUNTS)}
      FROM {_TRAIN} JOIN attack_families ON labels = label)"""
