"""Builders for small test corpora. All text is synthetic."""

import hashlib
import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowguard.sources.workspace import create_local_dataframe

_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "té", "vö", "zi", "pa", "do", "fe")


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic random text that shares no long passages with other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_corpus() -> dict[int, str | None]:
    """Build a corpus of exact and near duplicates, shared passages and lines, and boundary cases."""
    passage = generate_text(1, 60)
    line = "This Made-Up Notice Is Repeated In Many Of The Documents."
    docs = {-7: generate_text(2, 150), 0: None, 1: "", 2: " \t\n\x0b\x0c\r "}
    docs |= {3: "one", 4: "ONE", 5: "one two"}
    docs |= {
        6: docs[-7],
        7: mutate_text(docs[-7], 1, 1),
        8: mutate_text(docs[-7], 2, 40),
        2**62: docs[-7],
    }
    docs |= {
        9: "a" * 3_000,
        10: "echo " * 500,
        11: f"{generate_text(3, 45)} " * 4,
        12: "É" * 70 + "😀" * 60,
    }
    docs |= {13: "no break here\x1c\x00\x85 <|endoftext|> it's 12,5\r\n\r\n  end  "}
    docs |= {
        14: generate_text(4, 40_000),
        15: f"{generate_text(5, 9)}\t{passage.replace(' ', '  ')}",
    }
    for doc_id in range(20, 32):
        line_variant = [line, line.upper(), f"  {line}\t", f"{line}\n{line}"][
            doc_id % 4
        ]
        docs[doc_id] = (
            f"{generate_text(doc_id, doc_id)} {passage}\n{line_variant}\n{generate_text(-doc_id, 12)}\n"
        )
    return docs


def make_docs_df(spark: SparkSession, docs: dict, partitions: int = 3) -> DataFrame:
    return create_local_dataframe(
        spark, docs.items(), "doc_id bigint, text string"
    ).repartition(partitions)


def make_dirty_docs_df(
    spark: SparkSession, docs: dict, *conflicting_cols: str
) -> DataFrame:
    """Build a DataFrame of ``docs`` plus a null ID, duplicate IDs and columns that collide with an operator's."""
    duplicate_id = max(
        docs, key=lambda doc_id: len(docs[doc_id] or "") < 1_000 and docs[doc_id] or ""
    )
    rows = [
        *docs.items(),
        (None, docs[duplicate_id]),
        (duplicate_id, docs[duplicate_id]),
        (duplicate_id, None),
    ]
    extra_cols = dict.fromkeys(("row", "n", "count", "a.b", *conflicting_cols))
    schema = ", ".join(
        ["doc_id bigint", "text string", *(f"`{name}` string" for name in extra_cols)]
    )
    return create_local_dataframe(
        spark, [(*row, *extra_cols) for row in rows], schema
    ).repartition(3)


def collect_by_id(df: DataFrame, *columns) -> dict:
    rows = df.select("doc_id", *columns).collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_table_as_dict(data_dir: str, table: str, key_col: str, value_col: str) -> dict:
    columns = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=[key_col, value_col]
    ).to_pydict()
    return dict(zip(columns[key_col], columns[value_col]))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
