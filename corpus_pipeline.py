"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the session, the previous stage's output and the dataset directory, which
contains the ``labels`` and ``benchmark`` tables. All stages but the last preserve the input
columns. See ``flowguard.llm`` for how null texts, null ids and duplicate ids are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from flowguard.llm import bpe, decontamination, line_dedup, near_dedup, quality
from flowguard.llm.corpus import store
from flowguard.llm.queries import quality_labels, read_table
from flowguard.sources.lines import repartition_if_needed


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    docs = repartition_if_needed(docs)
    return quality.filter_by_score(
        docs, quality.train(docs, quality_labels(spark, sf_dir))
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that occur in five or more documents, and recompute ``n_chars``."""
    deduped_df = line_dedup.drop_lines(docs, line_dedup.build_keep_bitmaps(docs))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% five-word shingle similarity)."""
    return near_dedup.drop_near_duplicates(docs, width=5, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids``; ``round_trips`` is true if they decode to its text."""
    encoded_df = bpe.encode(
        docs.select("doc_id", "text"), bpe.load_tokenizer(), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality", filter_by_quality),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
