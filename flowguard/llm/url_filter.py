"""Allow or block URLs using rules, falling back to boosted trees when no rule matches.

The model uses lexical features and a target encoding of each URL suffix, such as the host or the
top-level domain. The encoding is based on a table of exact label counts. To prevent target leakage
and teach the model to handle unseen suffixes, training uses out-of-fold counts: each example is
emitted once per suffix kind, with all URLs that share that suffix excluded from the counts.

Implemented entirely with DataFrame and SQL expressions, so no Python runs on the executors.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from flowguard.functions.literals import number_literal, text_literal
from flowguard.functions.planning import with_column_no_pushdown
from flowguard.llm.boosting import BoostedTrees, fit_boosted_trees
from flowguard.llm.corpus import scratch, store
from flowguard.operators import lookup

ALLOW, BLOCK = "allow", "block"
# Capped because the rules are inlined into the query plan.
MAX_RULES = 10_000
_NUM_BINS = 32
_PRIOR_URL_COUNT = 2
# Suffixes are hashed into folds, and each fold is held out as a whole.
_NUM_FOLDS = 4
_BYTES_PER_COUNT = 8

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"


def _regexp_count_sql(pattern: str, text_expr: str = "address") -> str:
    return f"regexp_count({text_expr}, '{pattern}')"


def _log_scale_sql(value_expr: str) -> str:
    return f"8 * log2(1 + {value_expr})"


_CHAR_FREQUENCIES_SQL = (
    "transform(array_distinct(split(address, '')), "
    "c -> (length(address) - length(replace(address, c))) / greatest(length(address), 1))"
)
# Each feature is truncated to an integer no larger than a few hundred.
_LEXICAL_FEATURES = {
    "url_length": _log_scale_sql("length(address)"),
    "host_length": _log_scale_sql("length(host)"),
    "host_depth": _log_scale_sql(_regexp_count_sql("[.]", "host")),
    "host_hyphens": _log_scale_sql(_regexp_count_sql("-", "host")),
    "path_depth": _log_scale_sql(_regexp_count_sql("/[^/]", "path")),
    "digit_ratio": f"{_NUM_BINS} * {_regexp_count_sql('[0-9]')} / greatest(length(address), 1)",
    "entropy": f"8 * aggregate({_CHAR_FREQUENCIES_SQL}, 0D, (h, p) -> h - if(p > 0, p * log2(p), 0))",
    "parameters": _log_scale_sql(
        _regexp_count_sql("[^&]+", "regexp_extract(address, '^[^?#]*[?]([^#]*)')")
    ),
}
_SUFFIX_EXPRESSIONS = {
    "top_domain": "substring_index(host, '.', -1)",
    "site": "substring_index(host, '.', -2)",
    "full_host": "host",
    "section": "concat(substring_index(host, '.', -1), substring_index(path, '/', 2))",
    "extension": "regexp_extract(path, '[.]([^./]*)$')",
}
FEATURES = (*_LEXICAL_FEATURES, *(f"{name}_evidence" for name in _SUFFIX_EXPRESSIONS))


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A trained URL classifier.

    ``suffixes`` holds the ``allowed`` and ``blocked`` URL counts per ``kind`` and ``suffix``.
    ``weights`` are the per-URL class weights that balance the two classes.
    """

    suffixes: DataFrame
    weights: tuple[float, float]
    trees: BoostedTrees


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``, which are empty for a null URL or one without ``://``."""
    url = coalesce(col("url").cast("string"), lit(""))
    host = regexp_extract(url, _URL_PARTS_PATTERN, 1)
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns(
        {"host": lowercase_host, "path": regexp_extract(url, _URL_PARTS_PATTERN, 2)}
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    if len(rules) > MAX_RULES or any(
        rule.verdict not in (ALLOW, BLOCK) for rule in rules
    ):
        raise ValueError(
            f"give at most {MAX_RULES:,} rules, each to {ALLOW} or {BLOCK}"
        )
    cases = [
        f"WHEN endswith(concat('.', host), {text_literal('.' + rule.host)}) "
        f"AND startswith(path, {text_literal(rule.path)}) "
        f"THEN array({text_literal(rule.name)}, '{rule.verdict}')"
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule)
        )
    ]
    return expr(
        f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS array<string>)"
    )


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path extends from there to the next ``?`` or ``#``. Block rules take precedence
    over allow rules of the same length.
    """
    matched = with_column_no_pushdown(
        _with_host_and_path(urls), "rule", _match_longest_rule(rules)
    )
    return matched.withColumns({"verdict": col("rule")[1], "rule": col("rule")[0]})


def _with_features(urls: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Derive the lexical features and suffix columns from ``url``, ``host`` and ``path``."""
    with_address = urls.withColumn(
        "address", coalesce(col("url").cast("string"), lit(""))
    )
    lexical_exprs = (f"int({sql}) AS {name}" for name, sql in _LEXICAL_FEATURES.items())
    return with_address.selectExpr(
        *passthrough_cols,
        *lexical_exprs,
        *(f"{sql} AS {kind}" for kind, sql in _SUFFIX_EXPRESSIONS.items()),
    )


def _holdout_ids_sql() -> str:
    """Return SQL for the IDs of the holdout folds that a row belongs to, one per suffix kind."""
    id_exprs = (
        f"{i * _NUM_FOLDS} + pmod(hash({kind}), {_NUM_FOLDS})"
        for i, kind in enumerate(_SUFFIX_EXPRESSIONS)
    )
    return f"array({', '.join(id_exprs)})"


def _count_suffixes(examples: DataFrame) -> DataFrame:
    """Count URLs per suffix and class, with each holdout's out-of-fold count in ``*_outside``."""
    with_holdout_ids = examples.withColumn("own", expr(_holdout_ids_sql()))
    agg_exprs = []
    for label in ("allowed", "blocked"):
        out_of_fold_sums = (
            f"sum(if(own[{holdout_id // _NUM_FOLDS}] = {holdout_id}, 0, {label}))"
            for holdout_id in range(len(_SUFFIX_EXPRESSIONS) * _NUM_FOLDS)
        )
        agg_exprs += [
            f"sum({label}) AS {label}",
            f"array({', '.join(out_of_fold_sums)}) AS {label}_outside",
        ]
    suffixes = with_holdout_ids.unpivot(
        ["own", "allowed", "blocked"], list(_SUFFIX_EXPRESSIONS), "kind", "suffix"
    )
    return suffixes.groupBy("kind", "suffix").agg(*map(expr, agg_exprs))


def _join_suffix_counts(
    df: DataFrame, suffix_counts: DataFrame, numbers: int
) -> DataFrame:
    """Left-join a ``<kind>_counts`` struct for each suffix kind, null for unseen suffixes.

    ``numbers`` is the number of counts per lookup row, used to estimate each kind's size. Kinds
    that are small enough are broadcast. The rest use a salted join to spread skewed suffixes across
    partitions, whether or not they appear in the lookup table.
    """
    size_expr = F.sum(octet_length("suffix") + _BYTES_PER_COUNT * (numbers + 4))
    bytes_by_kind = dict(suffix_counts.groupBy("kind").agg(size_expr).collect())
    joined = salted = lookup.with_salt(df, "identity")
    for kind in _SUFFIX_EXPRESSIONS:
        counts = struct(*suffix_counts.columns[2:]).alias(f"{kind}_counts")
        lookup_df = suffix_counts.filter(col("kind") == kind).select(
            col("suffix").alias(kind), counts
        )
        if bytes_by_kind.get(kind, 0) <= lookup.MAX_BROADCAST_BYTES:
            joined = joined.join(broadcast(lookup_df), kind, "left")
        else:
            salted_lookup_df = lookup.replicate_by_salt(salted, lookup_df, kind)
            joined = joined.join(salted_lookup_df, [kind, lookup.SALT], "left")
    return joined


def _with_suffix_log_odds(
    df: DataFrame, class_weights: tuple[float, float], field_suffix: str = ""
) -> DataFrame:
    """Add each suffix's smoothed log-odds of being blocked: 0 if unseen, shrunk toward 0 if rare."""

    def compute_log_odds(kind: str) -> Column:
        allowed, blocked = (
            f"({_PRIOR_URL_COUNT} + {number_literal(weight)} * nvl({kind}_counts.{label}{field_suffix}, 0))"
            for label, weight in zip(("allowed", "blocked"), class_weights)
        )
        return expr(f"int(2 * log2({blocked} / {allowed}))")

    return df.withColumns(
        {f"{kind}_evidence": compute_log_odds(kind) for kind in _SUFFIX_EXPRESSIONS}
    )


def _build_holdout_examples(
    label_counts: DataFrame, suffix_counts: DataFrame, class_weights: tuple
) -> DataFrame:
    """Emit each example once per holdout fold it belongs to, then aggregate by feature vector."""
    keyed = label_counts.withColumn("identity", xxhash64(*label_counts.columns))
    examples = _join_suffix_counts(
        keyed, suffix_counts, 2 + 2 * len(_SUFFIX_EXPRESSIONS) * _NUM_FOLDS
    )
    examples = examples.withColumn("hold_out", explode(expr(_holdout_ids_sql())))
    allowed, blocked = (
        (F.sum(label) * weight / len(_SUFFIX_EXPRESSIONS)).cast("decimal(24, 6)")
        for label, weight in zip(("allowed", "blocked"), class_weights)
    )
    grouped = _with_suffix_log_odds(
        examples, class_weights, "_outside[hold_out]"
    ).groupBy(*FEATURES)
    return grouped.agg((allowed + blocked).alias("size"), blocked.alias("positives"))


def train(
    labelled: DataFrame, trees: int = 8, depth: int = 3, learning_rate: float = 0.5
) -> UrlModel:
    """Train a model on ``url`` and ``verdict``, ignoring verdicts other than allow and block.

    Duplicate rows are counted each time, and the classes are balanced to have equal total weight.
    """
    valid_rows = labelled.select("url", "verdict").filter(
        col("verdict").isin(ALLOW, BLOCK)
    )
    grouped = _with_features(_with_host_and_path(valid_rows), "verdict").groupBy(
        *_LEXICAL_FEATURES, *_SUFFIX_EXPRESSIONS
    )
    is_blocked = col("verdict") == BLOCK
    with scratch(labelled.sparkSession, "url-examples") as materialize:
        label_counts = materialize(
            grouped.agg(
                count_if(~is_blocked).alias("allowed"),
                count_if(is_blocked).alias("blocked"),
            )
        )
        class_sizes = [
            size or 0
            for size in label_counts.agg(F.sum("allowed"), F.sum("blocked")).first()
        ]
        class_weights = tuple(
            sum(class_sizes) / 2 / size if all(class_sizes) else 1.0
            for size in class_sizes
        )
        suffix_counts = store(_count_suffixes(label_counts), "url-suffixes")
        examples = materialize(
            _build_holdout_examples(label_counts, suffix_counts, class_weights)
        )
        ensemble = fit_boosted_trees(examples, FEATURES, trees, depth, learning_rate)
    return UrlModel(
        suffix_counts.select("kind", "suffix", "allowed", "blocked"),
        class_weights,
        ensemble,
    )


def features(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Return the ``FEATURES`` of each ``url``, with the input columns in a ``row`` struct."""
    parsed_urls = _with_host_and_path(urls.select(struct("*").alias("row"), "url"))
    featurized = _with_features(parsed_urls, "row", "url AS identity")
    with_counts = _join_suffix_counts(featurized, model.suffixes, 2)
    return _with_suffix_log_odds(with_counts, model.weights).select("row", *FEATURES)


def judge(
    urls: DataFrame, model: UrlModel, rules: Sequence[Rule] = (), threshold: float = 0.5
) -> DataFrame:
    """Classify URLs, adding the ``apply_rules`` columns and the model's ``block_chance``.

    If no rule matches, the ``verdict`` is block when that probability exceeds ``threshold``. Rows
    are classified independently, and a null URL is treated as an empty string.
    """
    featurized = features(apply_rules(urls, rules).drop("block_chance"), model)
    scored = featurized.select("row.*", model.trees.probability().alias("block_chance"))
    prediction = when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", prediction))
