"""Shared SQL fragments for the DuckDB reference queries that the tests compare Spark results with.

They share no logic with the Spark code: numbers are validated with a regex, trees are traversed
with a recursive CTE, and cumulative sums use plain window functions.
"""

from collections.abc import Sequence

from flowguard.schema import CATEGORICAL, FEATURES, FIELDS, NUMBER_FEATURES

SIGNATURE = ", ".join(CATEGORICAL)
IS_ATTACK = "(labels IS DISTINCT FROM 'normal')"
BINARY_CLASS = f"CASE WHEN {IS_ATTACK} THEN 'attack' ELSE 'normal' END"
MESSAGE = (
    "'ALARM! ALARM! ALARM!' || chr(10) || 'Attack on network: ' || chr(10) || ' protocol_type: ' "
    "|| protocol_type || ' ' || chr(10) || ' service: ' || service || ' ' || chr(10) || ' flag: ' "
    "|| flag"
)
VERSIONS = "(SELECT DISTINCT model_version FROM forest_nodes WHERE node_no = 1)"
NEWEST = f"(SELECT max(model_version) FROM {VERSIONS})"
OLDEST = f"(SELECT min(model_version) FROM {VERSIONS})"

_DECIMAL = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def names(columns: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


def quoted_list(values: Sequence[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def both(table_suffix: str) -> str:
    """Union the training and test 'lines' or 'records' tables, adding a ``data_set`` column."""
    return (
        f"(SELECT 'train' AS data_set, * FROM train_{table_suffix} "
        f"UNION ALL SELECT 'test', * FROM test_{table_suffix})"
    )


def complete(table: str) -> str:
    predicates = (
        f"{name} IS NOT NULL" if name in CATEGORICAL else f'isfinite("{name}")'
        for name in FEATURES
    )
    return f"(SELECT * FROM {table} WHERE {' AND '.join(predicates)})"


def parsed_lines_sql(lines: str, min_fields: str) -> str:
    """Parse each line into typed fields, adding ``field_count``, ``bad_field`` and ``reason``."""
    field_exprs = ", ".join(
        (
            f"CASE WHEN regexp_full_match(parts[{position}], '{_DECIMAL}') "
            f'THEN TRY_CAST(trim(parts[{position}]) AS DOUBLE) END AS "{name}"'
            if name in NUMBER_FEATURES
            else f"parts[{position}] AS {name}"
        )
        for position, name in enumerate(FIELDS, 1)
    )
    bad_field_cases = " ".join(
        f"WHEN isfinite(\"{name}\") IS NOT TRUE THEN '{name}'"
        for name in NUMBER_FEATURES
    )
    return f"""(
        SELECT *, CASE WHEN line IS NULL OR regexp_full_match(line, ' *') THEN 'blank'
                       WHEN field_count < {min_fields} THEN 'too_few_fields'
                       WHEN bad_field IS NOT NULL THEN 'bad_number' END AS reason
        FROM (SELECT *, CASE {bad_field_cases} END AS bad_field
              FROM (SELECT * EXCLUDE (parts), {field_exprs}, coalesce(len(parts), 0) AS field_count
                    FROM (SELECT *, string_split(line, ',') AS parts FROM {lines}))))"""


def valid_lines_sql(lines: str, min_fields: int) -> str:
    return f"(SELECT * FROM {parsed_lines_sql(lines, str(min_fields))} WHERE reason IS NULL)"


# FEED converts times to naive UTC timestamps; MESSAGES keeps its valid rows, deduplicated.
FEED = """(SELECT * REPLACE (make_timestamp(epoch_us(captured_at)) AS captured_at,
                             make_timestamp(epoch_us(received_at)) AS received_at)
          FROM feed_lines)"""
MESSAGES = valid_lines_sql(f"(SELECT DISTINCT * FROM {FEED})", 41)


def cells(
    records: str, passthrough_cols: str, features: Sequence[str] = FEATURES
) -> str:
    """Unpivot to one row per record and feature.

    Each row has ``passthrough_cols``, ``feature``, and a value in ``number`` or ``category``.
    """
    numeric_exprs = ", ".join(
        "NULL" if name in CATEGORICAL else f'"{name}"' for name in features
    )
    category_exprs = ", ".join(
        name if name in CATEGORICAL else "NULL" for name in features
    )
    return f"""(SELECT {passthrough_cols}, unnest([{quoted_list(features)}]) AS feature,
                       unnest([{numeric_exprs}]::DOUBLE[]) AS number,
                       unnest([{category_exprs}]::VARCHAR[]) AS category
                FROM {records})"""


def with_votes_sql(records: str, key: str) -> str:
    """Build a ``WITH`` clause that scores each record with every forest version.

    Defines the CTEs ``walk`` (the nodes visited), ``scored`` (the record with ``attack_votes`` and
    ``score``) and ``named`` (the record with ``predicted_family`` and its ``votes``).
    """
    return f"""
    WITH RECURSIVE records AS MATERIALIZED (SELECT * FROM {records}),
    cells AS MATERIALIZED (SELECT * FROM {cells("records", f"{key} AS id")}),
    walk AS (
        SELECT r.{key} AS id, n.* FROM records r, forest_nodes n WHERE n.node_no = 1
        UNION ALL
        SELECT w.id, n.* FROM walk w
        LEFT JOIN cells c ON c.id = w.id AND c.feature = w.feature
        JOIN forest_nodes n ON n.model_version = w.model_version AND n.tree_no = w.tree_no
            AND n.node_no = 2 * w.node_no + CASE
                WHEN c.number <= w.threshold AND NOT isnan(w.threshold) THEN 0
                WHEN c.category = w.category THEN 0 ELSE 1 END
        WHERE w.feature IS NOT NULL),
    ballots AS (
        SELECT id, model_version, arg_max(vote, node_no) AS vote
        FROM walk GROUP BY id, model_version, tree_no),
    scored AS (
        SELECT r.*, b.* EXCLUDE (id) FROM records r JOIN (
            SELECT id, model_version, count(*) FILTER (vote <> 'normal') AS attack_votes,
                   attack_votes / count(*) AS score
            FROM ballots GROUP BY id, model_version) b ON b.id = r.{key}),
    named AS (
        SELECT r.*, b.* EXCLUDE (id) FROM records r JOIN (
            SELECT id, model_version, vote AS predicted_family, count(*) AS votes
            FROM ballots GROUP BY id, model_version, vote
            QUALIFY row_number() OVER (PARTITION BY id, model_version ORDER BY votes DESC, vote) = 1
        ) b ON b.id = r.{key})"""


def margins_sql(records: str, key: str) -> str:
    """Add the linear model's ``margin`` to each record."""
    return f"""(
        SELECT r.*, (SELECT coalesce(sum(weight), 0) FROM svm_terms
                     WHERE feature IS NULL AND isfinite(weight))
                    + coalesce(m.part, 0) AS margin
        FROM {records} r LEFT JOIN (
            SELECT id, list_sum(list(t.weight * coalesce(c.number, 1) ORDER BY t.term_id)) AS part
            FROM {cells(records, f"{key} AS id")} c JOIN svm_terms t ON t.feature = c.feature
            WHERE isfinite(t.weight) AND (c.number IS NOT NULL OR c.category = t.category)
            GROUP BY id) m ON m.id = r.{key})"""


def auc(counts: str, group_col: str) -> str:
    """Compute ROC AUC per ``group_col`` from ``attacks`` and ``normals`` per distinct ``score``."""
    return f"""(
        SELECT {group_col},
               sum(attacks * (below - normals / 2)) / nullif(sum(attacks) * sum(normals), 0) AS auc,
               sum(attacks)::BIGINT AS attacks, sum(normals)::BIGINT AS normals
        FROM (SELECT *, sum(normals) OVER (PARTITION BY {group_col} ORDER BY score) AS below
              FROM {counts})
        GROUP BY {group_col})"""


def chi_square_sql(observations: str) -> str:
    """Run Pearson's chi-square test per ``feature`` of ``number``/``category`` vs. ``class``."""
    return f"""
    WITH observed AS (
        SELECT feature, {{'n': number + 0, 'c': category}} AS value, class, count(*) AS n
        FROM {observations} GROUP BY ALL),
    value_totals AS (SELECT feature, value, sum(n) AS value_n FROM observed GROUP BY ALL),
    class_totals AS (
        SELECT feature, class, sum(n) / sum(sum(n)) OVER (PARTITION BY feature) AS share
        FROM observed GROUP BY feature, class),
    tests AS (
        SELECT feature, (count(DISTINCT value) - 1) * (count(DISTINCT class) - 1) AS dof,
               sum((coalesce(n, 0) - value_n * share) ** 2 / (value_n * share)) AS raw
        FROM value_totals JOIN class_totals USING (feature)
        LEFT JOIN observed USING (feature, value, class) GROUP BY feature)
    SELECT feature, CASE WHEN dof = 0 THEN 0 ELSE raw END AS statistic, dof,
           CASE WHEN dof = 0 OR raw = 0 THEN 1
                WHEN raw > dof + 20 * sqrt(dof) + 100 THEN 0
                ELSE greatest(0, 1 - (
                    SELECT sum(exp((dof / 2 + k) * ln(raw / 2) - raw / 2 - lgamma(dof / 2 + k + 1)))
                    FROM range(40 * ceil(sqrt(dof))::INT + 400) terms(k))) END::DOUBLE AS p_value
    FROM tests"""
