"""DuckDB reference SQL for the exact evaluation queries."""

from flowguard.queries.sql_parts import (
    IS_ATTACK,
    NEWEST,
    OLDEST,
    SIGNATURE,
    VERSIONS,
    auc,
    complete,
    quoted_list,
    margins_sql,
    with_votes_sql,
)
from flowguard.schema import FEATURES

_TEST = complete("test_records")
_WITH_VOTES = with_votes_sql(_TEST, "record_id")

VERSION_METRICS = f"""{_WITH_VOTES},
counts AS (
    SELECT model_version, score, count(*) FILTER ({IS_ATTACK}) AS attacks,
           count(*) FILTER (NOT {IS_ATTACK}) AS normals
    FROM scored GROUP BY ALL),
confusion AS (
    SELECT model_version,
           coalesce(sum(attacks) FILTER (score > 0.5), 0)::BIGINT AS tp,
           coalesce(sum(normals) FILTER (score > 0.5), 0)::BIGINT AS fp,
           coalesce(sum(normals) FILTER (score <= 0.5), 0)::BIGINT AS tn,
           coalesce(sum(attacks) FILTER (score <= 0.5), 0)::BIGINT AS fn
    FROM {VERSIONS} LEFT JOIN counts USING (model_version) GROUP BY model_version)
SELECT confusion.*, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
       ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1)
        + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1))
           / nullif(tp + fp + tn + fn, 0) AS weighted_f1,
       auc
FROM confusion LEFT JOIN {auc("counts", "model_version")} USING (model_version)"""

FAMILY_SCORES = f"""{_WITH_VOTES},
judged AS (
    SELECT family AS actual, predicted_family AS predicted
    FROM named JOIN attack_families ON labels = label WHERE model_version = {NEWEST}),
counts AS (
    SELECT family, count(*) FILTER (actual = family) AS support,
           count(*) FILTER (predicted = family) AS predicted_count,
           count(*) FILTER (actual = family AND predicted = family) AS hits
    FROM (SELECT actual AS family FROM judged UNION SELECT predicted FROM judged), judged
    GROUP BY family),
rates AS (
    SELECT *, hits / greatest(predicted_count, 1) AS precision_rate,
           hits / greatest(support, 1) AS recall_rate,
           CASE WHEN hits = 0 THEN 0 ELSE 2 / (1 / precision_rate + 1 / recall_rate) END AS f1
    FROM counts)
SELECT *, sum(f1 * support) OVER () / sum(support) OVER () AS weighted_f1 FROM rates"""

FAMILY_CONFUSION = f"""{_WITH_VOTES}
SELECT family AS actual_family, predicted_family, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY family) AS share
FROM named LEFT JOIN attack_families ON labels = label
WHERE model_version = {NEWEST} GROUP BY family, predicted_family"""

ROC_POINTS = f"""{_WITH_VOTES},
counts AS (
    SELECT attack_votes::INT AS min_votes, count(*) FILTER ({IS_ATTACK}) AS attacks,
           count(*) FILTER (NOT {IS_ATTACK}) AS normals
    FROM scored WHERE model_version = {NEWEST} GROUP BY ALL),
points AS (
    SELECT min_votes, (sum(attacks) OVER w)::BIGINT AS tp, (sum(normals) OVER w)::BIGINT AS fp
    FROM counts WINDOW w AS (ORDER BY min_votes DESC))
SELECT *, tp / nullif(max(tp) OVER (), 0) AS true_positive_rate,
       fp / nullif(max(fp) OVER (), 0) AS false_positive_rate, tp / (tp + fp) AS precision_rate
FROM points"""

DETECTION_RATES = f"""{_WITH_VOTES}
SELECT labels AS label, family,
       labels IN (SELECT labels FROM train_records WHERE labels IS NOT NULL) AS in_training,
       count(*) AS records, count(*) FILTER (score > 0.5) AS detected,
       detected / count(*) AS detection_rate
FROM scored LEFT JOIN attack_families f ON labels = f.label
WHERE model_version = {NEWEST} AND labels <> 'normal' GROUP BY labels, family"""

NOISY_SIGNATURES = f"""{_WITH_VOTES}
SELECT {SIGNATURE}, count(*) AS alerts, count(*) FILTER (labels = 'normal') AS false_alarms,
       1 - false_alarms / alerts AS precision_rate,
       rank() OVER (ORDER BY false_alarms DESC)::INT AS noise_rank
FROM scored WHERE model_version = {NEWEST} AND score > 0.5 GROUP BY {SIGNATURE}"""

VERSION_CHANGES = f"""{_WITH_VOTES},
judged AS (
    SELECT record_id, labels,
           bool_or((score > 0.5) = {IS_ATTACK}) FILTER (model_version = {OLDEST}) AS old_right,
           bool_or((score > 0.5) = {IS_ATTACK}) FILTER (model_version = {NEWEST}) AS new_right
    FROM scored GROUP BY record_id, labels)
SELECT family, count(*) AS records, count(*) FILTER (old_right AND new_right) AS both_right,
       count(*) FILTER (old_right AND NOT new_right) AS only_old_right,
       count(*) FILTER (new_right AND NOT old_right) AS only_new_right,
       count(*) FILTER (NOT old_right AND NOT new_right) AS both_wrong
FROM judged LEFT JOIN attack_families ON labels = label GROUP BY family"""

FEATURE_IMPORTANCE = f"""{with_votes_sql(complete("train_records"), "record_id")},
reached AS (
    SELECT tree_no, node_no, avg({IS_ATTACK}::INT) AS p, 2 * count(*) * p * (1 - p) AS mass
    FROM walk JOIN records ON id = record_id
    WHERE model_version = {NEWEST} GROUP BY tree_no, node_no),
nodes AS (
    SELECT tree_no, node_no, feature, coalesce(mass, 0) AS mass
    FROM forest_nodes LEFT JOIN reached USING (tree_no, node_no) WHERE model_version = {NEWEST}),
splits AS (
    SELECT n.feature, n.mass - a.mass - b.mass AS decrease FROM nodes n
    JOIN nodes a ON a.tree_no = n.tree_no AND a.node_no = 2 * n.node_no
    JOIN nodes b ON b.tree_no = n.tree_no AND b.node_no = 2 * n.node_no + 1)
SELECT feature, count(decrease) AS splits,
       coalesce(sum(decrease) / nullif(sum(sum(decrease)) OVER (), 0), 0) AS importance
FROM (SELECT unnest([{quoted_list(FEATURES)}]) AS feature)
LEFT JOIN splits USING (feature) GROUP BY feature"""

BUDGET_THRESHOLDS = f"""
WITH scored AS MATERIALIZED (
    SELECT margin, {IS_ATTACK} AS attack FROM {margins_sql(_TEST, "record_id")}),
normals AS (
    SELECT margin, row_number() OVER (ORDER BY margin DESC) AS place, count(*) OVER () AS n
    FROM scored WHERE NOT attack),
chosen AS (
    SELECT budget_per_mille, margin AS threshold
    FROM normals, (VALUES (1), (10), (50)) budgets(budget_per_mille)
    WHERE place = n * budget_per_mille // 1000 + 1)
SELECT budget_per_mille, threshold,
       count(*) FILTER (NOT attack AND margin > threshold) AS false_alarms,
       count(*) FILTER (attack AND margin > threshold) AS detected,
       detected / nullif(count(*) FILTER (attack), 0) AS detection_rate
FROM chosen, scored GROUP BY budget_per_mille, threshold"""
