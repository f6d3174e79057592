"""Queries that run each operator on a full dataset, replacing long outputs with digests.

A dataset is a directory of ``<table>.parquet`` tables: ``documents`` (``doc_id``, ``text``,
``lang``, ``source``), ``labels`` (``doc_id``, ``quality``), ``benchmark`` (``item_id``, ``text``)
and ``pages`` (``page_id``, ``url``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from flowguard.llm import (
    bpe,
    decontamination,
    divergence,
    fill_in_middle,
    language_model,
    line_dedup,
    near_dedup,
    pieces,
    quality,
    search,
    substring_dedup,
    suffix_dedup,
    url_filter,
)
from flowguard.llm.url_filter import ALLOW, BLOCK, Rule
from flowguard.sources.lines import repartition_if_needed

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Test fold membership by the CRC-32 of the id string, which other tools can reproduce."""
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == fold


def _sha256_column(value: Column | str, name: str) -> Column:
    return sha2(value, 256).alias(f"{name}_sha256")


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, holding out a fifth of the documents for evaluation."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~_in_fold(0, 5)).select(
        "doc_id", col("quality").alias("label")
    )


def most_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 hits over all documents, using every 100th document as a query."""
    docs = _documents(spark, data_dir)
    queries = docs.filter("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id")
    return search.search(search.build_index(docs), queries, k=10)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and summarise per document."""
    result = suffix_dedup.remove_repeated_bytes(_documents(spark, data_dir), length=100)
    n_spans = size("spans").cast("bigint").alias("n_spans")
    return result.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _sha256_column("kept", "kept")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicated 35-word passages and summarise per document."""
    result = substring_dedup.remove_repeated_passages(
        _documents(spark, data_dir), width=35
    )
    return result.select(
        "doc_id", "n_words", "n_removed", _sha256_column("kept", "kept")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. URLs matched by a rule train the model that classifies the rest.

    Rule-derived labels generalise poorly to other sites, so the model blocks only at a probability
    above 0.8.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train(url_filter.apply_rules(pages, URL_RULES))
    classified = url_filter.judge(pages, model, URL_RULES, threshold=0.8)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs that share 85% of their 3-word shingles."""
    return near_dedup.find_near_duplicate_groups(
        _documents(spark, data_dir), width=3, similarity=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = _documents(spark, data_dir)
    scored = quality.score(docs, quality.train(docs, quality_labels(spark, data_dir)))
    predicted = (col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by benchmark 10-grams, and the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = decontamination.find_contamination(
        _documents(spark, data_dir), benchmark, width=10
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _sha256_column(array_join("item_ids", ","), "items"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs = _documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents, keeping them only in the last one."""
    docs = _documents(spark, data_dir)
    bitmaps = line_dedup.build_keep_bitmaps(
        docs, min_chars=40, min_documents=5, keeper="largest"
    )
    result = line_dedup.get_kept_lines(docs, bitmaps)
    return result.select(
        "doc_id", "n_lines", "n_dropped", _sha256_column("kept", "kept")
    )


def _hash_tokens(encoded: DataFrame, separator: str) -> DataFrame:
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256_column(
            array_join(col("token_ids").cast("array<string>"), separator), "ids"
        ),
        _sha256_column("decoded", "decoded"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to BPE tokens and decode them back to text."""
    encoded = bpe.encode(
        _documents(spark, data_dir), bpe.load_tokenizer(), round_trip=True
    )
    return _hash_tokens(encoded, ",")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distance to same-language sources and top 50 overrepresented terms."""
    docs = repartition_if_needed(
        read_table(spark, data_dir, "documents").select("lang", "source", "text")
    )
    return divergence.audit_sources(docs, min_documents=30, smoothing=5, top_terms=50)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids with an EOS id and decode them back to text."""
    docs = _documents(spark, data_dir)
    tokenizer = pieces.load_tokenizer()
    return _hash_tokens(
        pieces.encode(docs, tokenizer, add_end=True, round_trip=True), " "
    )


def middle_filling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fill-in-the-middle transform to half of the documents, then restore the text."""
    docs = _documents(spark, data_dir)
    return fill_in_middle.transform(docs, seed=42, percent=50, spm_percent=80).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        _sha256_column("output", "output"),
        _sha256_column(fill_in_middle.restore_text(), "restored"),
    )
