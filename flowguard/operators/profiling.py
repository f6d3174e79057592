"""Profile typed records: summary statistics, data quality checks and drift between datasets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    lit,
    posexplode_outer,
    stddev_samp,
    struct,
    when,
)

from flowguard.functions.literals import string_array_literal
from flowguard.functions.planning import with_column_no_codegen
from flowguard.functions.records import (
    class_name,
    lookup_attack_family,
    finite_or_null,
    is_finite_sql,
    is_attack,
)
from flowguard.functions.statistics import safe_divide, total
from flowguard.operators.counting import (
    feature_name,
    unpivot_features,
    fill_missing_features,
    running_totals,
    value_counts,
)
from flowguard.operators.sketches import (
    DISTINCT_SKETCH_BITS,
    merge_group,
    merged_quantile_sketch,
    quantile_sketch,
    sketch_percentiles,
)
from flowguard.schema import (
    BINARY,
    CATEGORICAL,
    FEATURES,
    NUMBER_FEATURES,
    get_feature_role,
)
from flowguard.sources.dataset import union_datasets
from flowguard.sources.workspace import create_local_dataframe


def profile_features(records: DataFrame) -> DataFrame:
    """Return each feature's role, null and non-finite counts, and statistics of finite values."""
    finite_value = finite_or_null("number")
    stats_df = (
        unpivot_features(records, FEATURES)
        .groupBy("position")
        .agg(
            count_if(expr("number IS NULL AND category IS NULL")).alias("null_count"),
            count_if(~expr(is_finite_sql("number"))).alias("non_finite_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
            stddev_samp(finite_value).alias("stddev_value"),
        )
        .select(feature_name(FEATURES), "*")
        .drop("position")
    )
    roles_df = create_local_dataframe(
        records.sparkSession,
        [
            (name, field_no, get_feature_role(name))
            for field_no, name in enumerate(FEATURES, 1)
        ],
        "feature string, field_no int, role string",
    )
    profile_df = roles_df.join(broadcast(stats_df), "feature", "left")
    return profile_df.fillna(0, ["null_count", "non_finite_count"])


def _range_rule(feature: str) -> tuple[str, str]:
    """Return a numeric feature's violation name and the SQL predicate that detects it."""
    if feature in BINARY:
        return "not_binary", f"`{feature}` != 0 AND `{feature}` != 1"
    if feature.endswith("_rate"):
        return "rate_out_of_range", f"`{feature}` < 0 OR `{feature}` > 1"
    return "negative", f"`{feature}` < 0"


def range_violations(records: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per finite value outside the valid range for its feature."""
    violation_names, predicates = zip(*map(_range_rule, NUMBER_FEATURES), strict=True)
    violations_sql = ", ".join(
        f"if({predicate}, struct({position} AS position, `{name}` AS value), NULL)"
        for position, (name, predicate) in enumerate(
            zip(NUMBER_FEATURES, predicates, strict=True)
        )
    )
    candidates_df = records.filter(
        " OR ".join(f"({predicate})" for predicate in predicates)
    )
    return (
        with_column_no_codegen(
            candidates_df, "offenders", expr(f"array_compact(array({violations_sql}))")
        )
        .select(*key_cols, inline("offenders"))
        .filter(is_finite_sql("value"))
        .select(
            *key_cols,
            feature_name(NUMBER_FEATURES),
            "value",
            string_array_literal(violation_names)[col("position")].alias("violation"),
        )
    )


def class_quantiles(records: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return approximate percentiles of each numeric feature by class (attack or normal)."""
    class_col = class_name(is_attack()).alias("class_name")
    partial_df = records.groupBy(class_col, merge_group()).agg(
        count("*").alias("records"),
        array(*map(quantile_sketch, NUMBER_FEATURES)).alias("sketches"),
    )
    sketches_df = (
        partial_df.select("class_name", "records", posexplode_outer("sketches"))
        .groupBy("class_name", col("pos").alias("position"))
        .agg(
            F.sum("records").alias("records"),
            merged_quantile_sketch("col").alias("sketch"),
        )
    )
    percentiles = sketch_percentiles("sketch", percents, "value")
    return sketches_df.select(
        "class_name", feature_name(NUMBER_FEATURES), percentiles, "records"
    )


def _distinct_summary_sql(feature: str) -> str:
    """Build SQL that aggregates a feature's valid values into a count and an HLL sketch."""
    if feature in CATEGORICAL:
        is_valid_sql = f"`{feature}` IS NOT NULL"
        value_sql = f"`{feature}`"
    else:
        # Adding 0 normalizes -0.0 to 0.0, so both count as the same value.
        is_valid_sql = is_finite_sql(feature)
        value_sql = f"`{feature}` + 0"
    sketch_sql = f"hll_sketch_agg(if({is_valid_sql}, xxhash64({value_sql}), NULL), {DISTINCT_SKETCH_BITS})"
    return f"struct('{feature}' AS feature, count_if({is_valid_sql}) AS value_count, {sketch_sql} AS sketch)"


def distinct_estimates(**datasets: DataFrame) -> DataFrame:
    """Return each feature's value count and approximate distinct count per dataset.

    The union of the datasets is reported as 'both'. Null, NaN and infinite values are skipped.
    Each dataset is scanned once, because the union is estimated by merging their sketches.
    """
    summaries_sql = ", ".join(map(_distinct_summary_sql, FEATURES))
    sketches_df = (
        union_datasets(**datasets)
        .groupBy("data_set", merge_group())
        .agg(expr(f"array({summaries_sql})").alias("summaries"))
        .select("data_set", inline_outer("summaries"))
    )
    estimates_df = (
        sketches_df.withColumn("data_set", explode(array("data_set", lit("both"))))
        .groupBy("data_set", "feature")
        .agg(
            F.sum("value_count").alias("value_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    all_keys_df = create_local_dataframe(
        estimates_df.sparkSession,
        [(name, feature) for name in (*datasets, "both") for feature in FEATURES],
        "data_set string, feature string",
    )
    return all_keys_df.join(
        broadcast(estimates_df), all_keys_df.columns, "left"
    ).fillna(0)


def signature_attack_rates(
    records: DataFrame, taxonomy: Mapping[str, str]
) -> DataFrame:
    """Return the attack rate and most frequent attack family per protocol, service and flag."""
    attack_family = when(is_attack(), lookup_attack_family(taxonomy)).alias("family")
    family_counts_df = records.groupBy(*CATEGORICAL, attack_family).agg(
        count("*").alias("records"), count_if(is_attack()).alias("attacks")
    )
    sort_key = when(col("family").isNotNull(), struct(-col("records"), "family"))
    return family_counts_df.groupBy(*CATEGORICAL).agg(
        F.sum("records").alias("records"),
        F.sum("attacks").alias("attacks"),
        safe_divide(F.sum("attacks"), F.sum("records")).alias("attack_rate"),
        F.min(sort_key)["family"].alias("top_family"),
    )


def feature_drift(train_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Compute each feature's exact distribution distance between two sets of complete records.

    Numeric features use the Kolmogorov-Smirnov distance, and categoricals use total variation.
    """
    combined_df = union_datasets(
        train=train_df.select(*FEATURES), feed=feed_df.select(*FEATURES)
    )
    counts_df = value_counts(
        combined_df,
        FEATURES,
        train=col("data_set") == "train",
        feed=col("data_set") == "feed",
    )
    cumulative_df = running_totals(
        counts_df, ["feature"], ["number", "category"], ["train", "feed"]
    )

    def abs_proportion_diff(prefix: str) -> Column:
        train_proportion = safe_divide(f"{prefix}train", "total_train")
        return F.abs(train_proportion - safe_divide(f"{prefix}feed", "total_feed"))

    total_variation = F.sum(abs_proportion_diff("")) / 2
    distance = when(col("feature").isin(*CATEGORICAL), total_variation).otherwise(
        F.max(abs_proportion_diff("running_"))
    )
    distances_df = cumulative_df.groupBy("feature").agg(
        # Clamp to 1: accumulated rounding error can push disjoint distributions just above it.
        when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        total("train").alias("train_count"),
        total("feed").alias("feed_count"),
    )
    return fill_missing_features(distances_df, FEATURES).fillna(
        0, ["train_count", "feed_count"]
    )
