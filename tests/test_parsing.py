import pytest

from flowguard.operators.parsing import parse_lines
from flowguard.schema import FIELDS
from flowguard.sources.lines import LineSource
from flowguard.sources.workspace import create_local_dataframe
from tests.building import line, record


def parse(spark, lines, labelled=True):
    lines_df = create_local_dataframe(
        spark, enumerate(lines), "line_id bigint, line string"
    )
    return parse_lines(lines_df, labelled).orderBy("line_id").collect()


def test_parses_decimal_and_scientific_notation(spark):
    cases = {
        "7": 7,
        "+7": 7,
        "7.": 7,
        " 7 ": 7,
        "-.25": -0.25,
        "1.5e3": 1500,
        "1E-2": 0.01,
    }
    rows = parse(spark, [line(src_bytes=text) for text in cases])
    assert [(row.src_bytes, row.reason) for row in rows] == [
        (v, None) for v in cases.values()
    ]


def test_reports_first_invalid_numeric_field(spark):
    invalid_values = [
        "",
        " ",
        "abc",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1.2.3",
        "1 2",
        "-",
        ".",
    ]
    rows = parse(
        spark, [line(src_bytes=text, hot="also bad") for text in invalid_values]
    )
    assert {(row.reason, row.bad_field) for row in rows} == {
        ("bad_number", "src_bytes")
    }


def test_reports_first_applicable_rejection_reason(spark):
    rows = parse(spark, [None, "", "   ", ",,", "x,tcp", line(labelled=False)])
    assert [(row.reason, row.field_count, row.bad_field) for row in rows] == [
        ("blank", 0, None),
        ("blank", 1, None),
        ("blank", 1, None),
        ("too_few_fields", 3, None),
        ("too_few_fields", 2, None),
        ("too_few_fields", 41, None),
    ]


def test_preserves_text_verbatim_and_ignores_extra_fields(spark):
    (row,) = parse(spark, [line(service=' "http" ', flag="", labels="") + ",21,a note"])
    assert {name: row[name] for name in FIELDS} == record(
        service=' "http" ', flag="", labels=""
    )
    assert (row.reason, row.field_count) == (None, 44)


def test_label_is_optional_for_scoring(spark):
    rows = parse(spark, [line(labelled=False), line(labels="smurf")], labelled=False)
    assert [(row.reason, row.labels) for row in rows] == [(None, None), (None, "smurf")]


@pytest.fixture
def captures(tmp_path):
    folder = tmp_path / "captures"
    folder.mkdir()
    (folder / "monday.txt").write_text(f"{line()}\n\n{line()}\n")
    (folder / "tuesday.txt").write_bytes(
        f"{line(labels='smurf')}\r\n0,tcp\r\n".encode()
    )
    return str(folder)


def test_line_ids_are_independent_of_input_splits(spark, tmp_path):
    (tmp_path / "capture").write_text("".join(f"{number}\n" for number in range(3_000)))
    unsplit_rows = sorted(LineSource(str(tmp_path)).read(spark).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        split_rows = sorted(LineSource(str(tmp_path)).read(spark).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert split_rows == unsplit_rows
    assert [row.line_id - unsplit_rows[0].line_id for row in unsplit_rows] == [
        int(row.line) for row in unsplit_rows
    ]


def test_rejects_unknown_format():
    with pytest.raises(ValueError, match="unknown format"):
        LineSource("captures", "csv")
