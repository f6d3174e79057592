"""Read a dataset: a directory containing the project's tables as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowguard.functions.records import is_complete
from flowguard.schema import RECORD_SCHEMA
from flowguard.sources.lines import CAPTURE_SCHEMA, FEED_SCHEMA, LineSource
from flowguard.sources.workspace import collect_bounded

MAX_TAXONOMY_LABELS = 10_000

_LINE_SCHEMAS = {
    "train_lines": CAPTURE_SCHEMA,
    "test_lines": CAPTURE_SCHEMA,
    "feed_lines": FEED_SCHEMA,
}


def read_taxonomy(spark: SparkSession, path: str) -> dict[str, str]:
    """Load the ``label`` to ``family`` mapping from a Parquet table."""
    taxonomy_df = (
        spark.read.schema("label string, family string").parquet(path).dropna()
    )
    return dict(
        sorted(collect_bounded(taxonomy_df, MAX_TAXONOMY_LABELS, "the taxonomy"))
    )


def union_datasets(**named_dfs: DataFrame) -> DataFrame:
    """Union DataFrames with the same schema, tagging each row with its source in ``data_set``."""
    union_df, *other_dfs = (
        df.select(lit(name).alias("data_set"), "*") for name, df in named_dfs.items()
    )
    for df in other_dfs:
        union_df = union_df.unionByName(df)
    return union_df


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a table of raw lines or typed records."""
        if table_name in _LINE_SCHEMAS:
            return LineSource(
                self.path(table_name), schema=_LINE_SCHEMAS[table_name]
            ).read(self.spark)
        return self.spark.read.schema(f"record_id bigint, {RECORD_SCHEMA}").parquet(
            self.path(table_name)
        )

    def complete(self, table_name: str) -> DataFrame:
        """Read a table, dropping records with a null, NaN or infinite feature."""
        return self.table(table_name).filter(is_complete())

    def both(self, table_type: str) -> DataFrame:
        """Union the training and test tables of 'lines' or 'records', tagged by ``data_set``."""
        return union_datasets(
            train=self.table(f"train_{table_type}"),
            test=self.table(f"test_{table_type}"),
        )

    def taxonomy(self) -> dict[str, str]:
        return read_taxonomy(self.spark, self.path("attack_families"))
