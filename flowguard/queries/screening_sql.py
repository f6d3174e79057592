"""DuckDB reference SQL for the feature screening queries."""

from flowguard.queries.sql_parts import (
    BINARY_CLASS,
    IS_ATTACK,
    auc,
    cells,
    chi_square_sql,
    complete,
    quoted_list,
    valid_lines_sql,
)
from flowguard.schema import CATEGORICAL, NUMBER_FEATURES, SCREENED_FEATURES

_TRAIN = complete("train_records")

ATTACK_CHI_SQUARE = chi_square_sql(
    cells(
        valid_lines_sql("train_lines", 42),
        f"{BINARY_CLASS} AS class",
        SCREENED_FEATURES,
    )
)

_FAMILY_CELLS = cells(
    f"{_TRAIN} JOIN attack_families ON labels = label",
    "family AS class",
    SCREENED_FEATURES,
)

FAMILY_CHI_SQUARE = chi_square_sql(f"""(
    SELECT * REPLACE (
        CASE WHEN feature NOT IN ('duration', 'src_bytes', 'dst_bytes') THEN number
             WHEN number < 1 THEN 0
             ELSE length(floor(least(number, 1000000))::BIGINT::VARCHAR) END AS number)
    FROM {_FAMILY_CELLS})""")

TOP_INDICATORS = f"""
WITH counts AS (
    SELECT feature AS column_name, category AS value, count(*) AS records,
           count(*) FILTER ({IS_ATTACK}) AS attacks
    FROM {cells(_TRAIN, "labels", CATEGORICAL)} GROUP BY ALL),
squares AS (
    SELECT *, attacks::DOUBLE AS a, records - a AS b,
           sum(attacks) OVER w - a AS c, sum(records - attacks) OVER w - b AS d
    FROM counts WINDOW w AS (PARTITION BY column_name)),
tested AS (
    SELECT column_name, value,
           coalesce((a + b + c + d) * (a * d - b * c) ** 2
                    / nullif((a + b) * (c + d) * (a + c) * (b + d), 0), 0) AS statistic,
           records, attacks
    FROM squares)
SELECT row_number() OVER (ORDER BY round(statistic, 6) DESC, column_name, value)::INT AS place, *
FROM tested QUALIFY place <= 20"""

_NUMBER_COUNTS = f"""(
    SELECT feature, number AS score, count(*) FILTER ({IS_ATTACK}) AS attacks,
           count(*) FILTER (NOT {IS_ATTACK}) AS normals
    FROM {cells(_TRAIN, "labels", NUMBER_FEATURES)} GROUP BY ALL)"""

FEATURE_AUCS = f"""
SELECT feature, auc, coalesce(attacks, 0) AS attacks, coalesce(normals, 0) AS normals
FROM (SELECT unnest([{quoted_list(NUMBER_FEATURES)}]) AS feature)
LEFT JOIN {auc(_NUMBER_COUNTS, "feature")} USING (feature)"""

BEST_SPLITS = f"""
WITH counts AS (
    SELECT feature, number AS threshold, category, count(*) AS n, count(*) FILTER ({IS_ATTACK}) AS a
    FROM {cells(_TRAIN, "labels")} GROUP BY ALL),
sides AS (
    SELECT *, sum(n) OVER whole AS all_n, sum(a) OVER whole AS all_a,
           sum(n) OVER holding AS true_n, sum(a) OVER holding AS true_a
    FROM counts WINDOW whole AS (PARTITION BY feature),
                       holding AS (PARTITION BY feature, category ORDER BY threshold)),
gains AS (
    SELECT feature, threshold, category,
           2 * all_a / all_n * (1 - all_a / all_n)
             - 2 * true_a / all_n * (1 - true_a / true_n)
             - 2 * (all_a - true_a) / all_n * (1 - (all_a - true_a) / (all_n - true_n)) AS gain,
           true_n::BIGINT AS records_true, true_a::BIGINT AS attacks_true
    FROM sides WHERE true_n < all_n)
SELECT * FROM (SELECT * FROM gains QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-12)
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold, category) = 1"""
