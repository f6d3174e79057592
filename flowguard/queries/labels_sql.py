"""DuckDB reference SQL for the label queries."""

from flowguard.queries.sql_parts import BINARY_CLASS, both


def _with_labels_sql(records: str) -> str:
    return f"""(SELECT *, {BINARY_CLASS} AS label_binary, family AS label_family
                FROM {records} LEFT JOIN attack_families ON labels = label)"""


ATTACK_LABELS = f"""
SELECT data_set, record_id, labels, label_binary, label_family FROM {_with_labels_sql(both("records"))}"""

CLASS_SIZES = f"""
SELECT target, class_name,
       (row_number() OVER (PARTITION BY target ORDER BY count(*) DESC, class_name) - 1)::INT
           AS class_index,
       count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY target) AS share
FROM (SELECT unnest(['binary', 'family']) AS target,
             unnest([label_binary, label_family]) AS class_name
      FROM {_with_labels_sql("train_records")})
WHERE class_name IS NOT NULL GROUP BY target, class_name"""

INDEXED_TEST_LABELS = f"""
WITH classes AS ({CLASS_SIZES})
SELECT record_id, label_binary, label_family,
       coalesce(b.class_index, (SELECT count(*) FROM classes WHERE target = 'binary'))::INT
           AS binary_index,
       coalesce(f.class_index, (SELECT count(*) FROM classes WHERE target = 'family'))::INT
           AS family_index
FROM {_with_labels_sql("test_records")}
LEFT JOIN classes b ON b.target = 'binary' AND b.class_name = label_binary
LEFT JOIN classes f ON f.target = 'family' AND f.class_name = label_family"""

LABEL_COVERAGE = f"""
SELECT *, CASE WHEN family IS NULL THEN 'unlisted' WHEN train_count > 0 THEN 'trained'
               WHEN test_count > 0 THEN 'test_only' ELSE 'absent' END AS status
FROM (SELECT label, any_value(family) AS family,
             count(*) FILTER (data_set = 'train') AS train_count,
             count(*) FILTER (data_set = 'test') AS test_count
      FROM (SELECT data_set, labels AS label FROM {both("records")})
      FULL JOIN attack_families USING (label)
      WHERE label IS NOT NULL GROUP BY label)"""

LABELS_WITH_TOTAL_BYTES = f"""
SELECT record_id, labels, label_binary, label_family,
       CASE WHEN isfinite(src_bytes) AND isfinite(dst_bytes) THEN src_bytes + dst_bytes END
           AS total_bytes
FROM {_with_labels_sql("test_records")}"""
