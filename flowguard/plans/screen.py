"""Run chi-square feature screening on raw training lines against the attack label."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.concurrency import run_concurrently
from flowguard.operators.parsing import split_lines
from flowguard.operators.screening import attack_chi_square, with_size_buckets
from flowguard.plans.load import quarantine
from flowguard.sources.lines import LineSource
from flowguard.sources.workspace import scratch_folder, write_table


def screen_features(
    spark: SparkSession,
    source: LineSource | str,
    output_dir: str,
    bucket_sizes: bool = False,
) -> DataFrame:
    """Write and return ``<output_dir>/chi_square``, with one test of independence per feature.

    Every distinct value is a category, unless ``bucket_sizes`` groups durations and byte counts
    by order of magnitude. Invalid lines go to ``<output_dir>/quarantine``.
    """
    with scratch_folder(spark, "screened-lines") as scratch_dir:
        records, rejected_df = split_lines(
            LineSource.of(source).read(spark), scratch_dir
        )
        results_df = attack_chi_square(
            with_size_buckets(records) if bucket_sizes else records
        )
        written_df, _ = run_concurrently(
            spark,
            lambda: write_table(results_df, f"{output_dir}/chi_square"),
            lambda: quarantine(rejected_df, output_dir),
        )
    return written_df
