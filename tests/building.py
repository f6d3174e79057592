"""Builders for small test datasets. All traffic, including malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowguard.schema import (
    DEFAULT_TAXONOMY,
    FEATURES,
    FIELDS,
    NUMBER_FEATURES,
    RECORD_SCHEMA,
)
from flowguard.sources.workspace import create_local_dataframe

NAN, INFINITY = float("nan"), float("inf")
START_TIME = datetime(2025, 3, 9, 23, tzinfo=timezone.utc)

# The last two values are in code point order; UTF-16 ordering would reverse them.
EDGE_CASE_SERVICES = (
    "",
    " http",
    '"http"',
    "IRC",
    "irc",
    "a.b`c",
    "it's ${x}\\",
    "ｈ",
    "\U0001f310",
)
EDGE_CASE_LABELS = ("Normal", "normal.", "", "zero_day")

_LONG = pa.int64()
_REAL = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_LINE_COLUMNS = {"line_id": _LONG, "file_name": _TEXT, "line": _TEXT}
_RECORD_COLUMNS = {
    "record_id": _LONG,
    **{name: _REAL if name in NUMBER_FEATURES else _TEXT for name in FIELDS},
}
_TABLE_COLUMNS = {
    "train_lines": _LINE_COLUMNS,
    "test_lines": _LINE_COLUMNS,
    "train_records": _RECORD_COLUMNS,
    "test_records": _RECORD_COLUMNS,
    "feed_lines": {
        "message_id": _LONG,
        "sensor_id": _LONG,
        "captured_at": _TIME,
        "received_at": _TIME,
        "line": _TEXT,
    },
    "attack_families": {"label": _TEXT, "family": _TEXT},
    "forest_nodes": {
        "model_version": _LONG,
        "tree_no": _LONG,
        "node_no": _LONG,
        "feature": _TEXT,
        "threshold": _REAL,
        "category": _TEXT,
        "vote": _TEXT,
    },
    "svm_terms": {
        "term_id": _LONG,
        "feature": _TEXT,
        "category": _TEXT,
        "weight": _REAL,
    },
}

FOREST_NODES = [
    # Version 1 has two trees, so a single attack vote is a tie rather than a majority.
    (1, 1, 1, "serror_rate", 0.5, None, "normal"),
    (1, 1, 2, None, None, None, "normal"),
    (1, 1, 3, None, None, None, "DoS"),
    (1, 2, 1, "flag", None, "SF", "normal"),
    (1, 2, 2, None, None, None, "normal"),
    (1, 2, 3, None, None, None, "Probe"),
    # Node 3 has no left child, so some traversals stop there.
    (2, 1, 1, "serror_rate", 0.4, None, "normal"),
    (2, 1, 2, "hot", 0.0, None, "normal"),
    (2, 1, 3, "service", None, "it's ${x}\\", "U2R"),
    (2, 1, 4, None, None, None, "normal"),
    (2, 1, 5, None, None, None, "R2L"),
    (2, 1, 7, None, None, None, "DoS"),
    # Split conditions that are always false: a NaN threshold, an unknown feature and a null category.
    (2, 2, 1, "duration", NAN, None, "normal"),
    (2, 2, 2, None, None, None, "U2R"),
    (2, 2, 3, "labels", None, "normal", "normal"),
    (2, 2, 7, "flag", None, None, "normal"),
    (2, 2, 14, None, None, None, "U2R"),
    (2, 2, 15, "count", 100.0, None, "normal"),
    (2, 2, 30, None, None, None, "normal"),
    (2, 2, 31, None, None, None, "DoS"),
    (2, 3, 1, "src_bytes", INFINITY, None, "normal"),
    (2, 3, 2, "flag", None, "SF", "normal"),
    (2, 3, 3, None, None, None, "U2R"),
    (2, 3, 4, None, None, None, "normal"),
    (2, 3, 5, None, None, None, "Probe"),
    # A version without a root node has no trees.
    (3, 1, 2, None, None, None, "DoS"),
]

SVM_TERMS = [
    (1, None, None, -1.0),
    (2, None, "ignored", 0.25),
    (3, "serror_rate", None, 2.0),
    (4, "hot", "ignored", 0.5),
    (5, "src_bytes", None, -(2.0**-12)),
    (6, "flag", "S0", 0.5),
    (7, "flag", "S0", 0.25),
    (8, "service", "", 0.125),
    (9, "service", None, 9.0),
    (10, "colour", None, 9.0),
    (11, "count", None, NAN),
    (12, None, None, INFINITY),
]


def record(**overrides) -> dict:
    """Build a benign HTTP connection record with the given field overrides."""
    defaults = {
        "protocol_type": "tcp",
        "service": "http",
        "flag": "SF",
        "labels": "normal",
    }
    return {name: {**defaults, **overrides}.get(name, 0.0) for name in FIELDS}


def line(labelled: bool = True, **overrides) -> str:
    fields = record(**overrides)
    return ",".join(str(fields[name]) for name in (FIELDS if labelled else FEATURES))


def make_attack_line(**overrides) -> str:
    """Build a line that is flagged by both model versions in ``FOREST_NODES``."""
    return line(
        **{
            "serror_rate": 1,
            "flag": "S0",
            "count": 300,
            "labels": "neptune",
            **overrides,
        }
    )


def traffic(count: int, seed: int) -> list[dict]:
    """Generate complete records whose features predict the class, with a little label noise."""
    rng = random.Random(seed)
    feature_generators = {
        "normal": lambda: {},
        "neptune": lambda: {
            "flag": "S0",
            "serror_rate": rng.randint(4, 8) / 8,
            "count": 300.0,
        },
        "satan": lambda: {
            "flag": "REJ",
            "protocol_type": "icmp",
            "rerror_rate": rng.random(),
        },
        "guess_passwd": lambda: {"hot": float(rng.randint(1, 4)), "service": "ftp"},
    }
    records = []
    for _ in range(count):
        label = rng.choices(list(feature_generators), weights=(5, 3, 1, 1))[0]
        feature_class = (
            label if rng.random() > 0.04 else rng.choice(list(feature_generators))
        )
        base_features = {
            "service": rng.choice(EDGE_CASE_SERVICES) if rng.random() < 0.2 else "http",
            "src_bytes": float(int(10 ** rng.uniform(0, 7))),
            "duration": float(rng.choice((0, 0, 1, 10, 99))),
            "count": float(rng.randint(1, 150)),
        }
        records.append(
            record(
                **{
                    **base_features,
                    **feature_generators[feature_class](),
                    "labels": label,
                }
            )
        )
    return records


def make_records_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    rows = [(record_id, *fields.values()) for record_id, fields in enumerate(records)]
    return create_local_dataframe(spark, rows, f"record_id bigint, {RECORD_SCHEMA}")


def _make_edge_case_records(seed: int, **split_overrides: str) -> list[dict]:
    return [
        *traffic(200, seed),
        *(record(labels=label) for label in (*EDGE_CASE_LABELS, None)),
        record(**split_overrides),
        record(**split_overrides),
        record(service=None, labels="neptune"),
        record(src_bytes=None),
        record(dst_bytes=NAN),
        record(src_bytes=-INFINITY, labels="smurf"),
        record(duration=-0.0, land=-0.0),
        record(
            land=2.0, su_attempted=-1.0, serror_rate=1.5, src_bytes=-5.0, dst_bytes=4e9
        ),
    ]


def _make_edge_case_lines(seed: int) -> list[str]:
    return [
        *(line(**fields) for fields in traffic(200, seed)),
        *(make_attack_line(labels=label) for label in EDGE_CASE_LABELS),
        make_attack_line(),
        make_attack_line(),
        make_attack_line(labelled=False),
        make_attack_line(
            duration=" 7 ", src_bytes="+7.", dst_bytes="-.25", urgent="1.5e3"
        ),
        make_attack_line() + ",21",
        make_attack_line() + "," + "note, " * 2_000,
        *(
            make_attack_line(src_bytes=invalid, hot="x")
            for invalid in ("", "12kb", "NaN", "1e999", "1_0")
        ),
        make_attack_line(service="a,b"),
        make_attack_line().replace(",", ";"),
        ",".join(FIELDS),
        "0,tcp,http",
        "",
        "   ",
    ]


def _make_edge_case_feed() -> list[tuple]:
    rng = random.Random(3)
    messages = []
    for message_id, text in enumerate(
        [*_make_edge_case_lines(4), None, make_attack_line(service="gopher")]
    ):
        if text and message_id % 3 == 0:
            text = ",".join(text.split(",")[: len(FEATURES)])
        captured_at = START_TIME + timedelta(seconds=rng.randrange(0, 7_200, 20))
        delay_seconds = rng.choice((0, 2, 2, 2, -5, 3_600, 3_600.000001, 200_000))
        received_at = captured_at + timedelta(seconds=delay_seconds)
        sensor_id = rng.choice((1, 1, 1, 2, 3, None))
        messages.append(
            (
                message_id,
                sensor_id,
                None if message_id % 17 == 0 else captured_at,
                received_at,
                text,
            )
        )
    return messages + rng.sample(messages, 30) + messages[-1:] * 100


def make_edge_case_tables() -> dict[str, list[tuple]]:
    def make_line_rows(seed: int) -> list[tuple]:
        lines = [
            (3 * n, f"part-{n % 3}", text)
            for n, text in enumerate(_make_edge_case_lines(seed))
        ]
        return [*lines, (9_999, "unreadable", "?")]

    def make_record_rows(seed: int, **split_overrides: str) -> list[tuple]:
        return [
            (n, *fields.values())
            for n, fields in enumerate(_make_edge_case_records(seed, **split_overrides))
        ]

    return {
        "train_lines": make_line_rows(1),
        "test_lines": make_line_rows(2),
        "feed_lines": _make_edge_case_feed(),
        "train_records": make_record_rows(1, service="aol"),
        "test_records": make_record_rows(
            2, protocol_type="sctp", service="tftp", flag="OTH", labels="rootkit"
        ),
        "attack_families": list(DEFAULT_TAXONOMY.items()),
        "forest_nodes": FOREST_NODES,
        "svm_terms": SVM_TERMS,
    }


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> str:
    """Write rows to a single Parquet file using the schema of the named table."""
    columns = _TABLE_COLUMNS[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    row_dicts = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(row_dicts, pa.schema(columns)), path)
    return str(path)


def write_dataset(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)
