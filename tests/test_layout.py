"""Tests for custom record layouts: parsing, training, and detection using only the saved model."""

import json
import random

import pytest

from flowguard.cli import main
from flowguard.layout import CONNECTION_LAYOUT, Field, Layout
from flowguard.models.store import get_model_layout, load_model
from flowguard.operators.parsing import parse_lines
from flowguard.queries.training import custom_layout_job
from flowguard.sources.workspace import create_local_dataframe
from tests.comparing import run_sql

# Synthetic login log: the label is the last field, and the first and fourth fields are unused.
LOGIN_LAYOUT = Layout(
    [
        Field(6, "label", "label"),
        Field(2, "value", "categorical"),
        Field(3, "service", "numerical"),
        Field(5, "order", "binary"),
    ],
    normal="ok",
    separator="|",
)


def test_validates_only_fields_declared_in_layout(spark):
    lines = ["x|a,b| 2 |NaN|1|ok", "x|web|2||1", "x|web|2|3|yes|ok", "x|web|2|3", " "]
    lines_df = create_local_dataframe(
        spark, enumerate(lines), "line_id bigint, line string"
    )
    unlabelled, labelled = (
        parse_lines(lines_df, needs_label, LOGIN_LAYOUT).orderBy("line_id").collect()
        for needs_label in (False, True)
    )
    assert [labelled[0][name] for name in LOGIN_LAYOUT.names] == ["a,b", 2.0, 1.0, "ok"]
    reasons = [row.reason for row in unlabelled]
    assert reasons == [None, None, "bad_number", "too_few_fields", "blank"]
    assert (labelled[1].reason, labelled[2].bad_field) == ("too_few_fields", "order")
    text_only_layout = Layout(
        [Field(1, "label", "label"), Field(4, "kind", "categorical")], separator="|"
    )
    assert (
        parse_lines(lines_df, True, text_only_layout).filter("reason IS NULL").count()
        == 4
    )


@pytest.mark.parametrize(
    ("extra", "complaint"),
    [
        (Field(0, "early", "binary"), "from 1"),
        (Field(1, "colour", "text"), "unknown role"),
        (Field(1, "Score", "numerical"), "reserved"),
        (Field(1, "a.b", "numerical"), "plain name"),
        (Field(1, "VALUE", "numerical"), "differ"),
        (Field(1, "second", "label"), "exactly one label"),
        (Field(6, "leak", "categorical"), "cannot also be a feature"),
    ],
)
def test_rejects_invalid_layout(extra, complaint):
    with pytest.raises(ValueError, match=complaint):
        Layout([*LOGIN_LAYOUT.fields, extra])


def test_custom_layout_supports_training_reload_and_detection(spark, tmp_path, capsys):
    def run_cli(command: str) -> str:
        assert main(command.format(tmp_path).split()) == 0
        return capsys.readouterr().out

    rng, lines = random.Random(0), ["broken"]
    for user_id in range(300):
        client = rng.choice(["web", "app", "script"])
        failures = rng.randrange(10)
        label = "normal" if client == "script" or failures > 6 else "ok"
        lines.append(f"user {user_id}|{client}|{failures}|?|{user_id % 2}|{label}")
    (tmp_path / "logins").write_text("\n".join(lines))
    (tmp_path / "layout.json").write_text(json.dumps(LOGIN_LAYOUT.to_dict()))
    (tmp_path / "today").write_text(
        "a|web|1||0\nb|script|1||0\nc|new|9||1\nd|web|many||1"
    )

    report = run_cli(
        "train rf binary --train {0}/logins --test {0}/logins --layout {0}/layout.json "
        "--model {0}/model --output {0}/training --no-tuning"
    )
    run_cli("detect --model {0}/model --input {0}/today --output {0}/batch")
    run_cli(
        "follow alerts --model {0}/model --input {0}/today --output {0}/live --checkpoint {0}/c"
    )

    assert (
        json.loads(report)["training_rows"] == 300 and json.loads(report)["auc"] > 0.99
    )
    assert (
        get_model_layout(load_model(spark, f"{tmp_path}/model"))
        == LOGIN_LAYOUT
        != CONNECTION_LAYOUT
    )
    for job in ("batch", "live"):
        alerts = (
            spark.read.parquet(f"{tmp_path}/{job}/alerts").orderBy("line_id").collect()
        )
        assert [row.value for row in alerts] == ["script", "new"]
        assert alerts[0].message.endswith("Attack on network: \n value: script")
        assert (
            spark.read.parquet(f"{tmp_path}/{job}/quarantine").first().bad_field
            == "service"
        )


def test_custom_layout_job_scores_every_line_with_valid_header_fields(
    spark, sample_data
):
    def valid_lines_sql(table: str, min_fields: int) -> str:
        numeric_checks = (
            f"isfinite(TRY_CAST(f[{n}] AS DOUBLE))" for n in (1, 5, 6, *range(23, 32))
        )
        split_sql = f"SELECT line_id, string_split(line, ',') AS f FROM {table}"
        return f"SELECT * FROM ({split_sql}) WHERE len(f) >= {min_fields} AND {' AND '.join(numeric_checks)}"

    result_df = custom_layout_job(spark, sample_data)

    assert result_df.columns[:5] == ["line_id", "proto", "app", "state", "fragments"]
    assert result_df.columns[5:] == ["score", "predicted", "training_rows"]
    rows = result_df.collect()
    fields_by_line = dict(
        zip(
            *run_sql(valid_lines_sql("test_lines", 31), sample_data)
            .to_pydict()
            .values()
        )
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (n, *f[1:4], f[7]) for n, f in fields_by_line.items()
    )
    expected_training_rows = len(
        run_sql(valid_lines_sql("train_lines", 42), sample_data)
    )
    assert {row.training_rows for row in rows} == {expected_training_rows}
    scores_and_labels = [
        (row.score, fields_by_line[row.line_id][41:42]) for row in rows
    ]
    attack_scores = [
        score for score, label in scores_and_labels if label not in ([], ["normal"])
    ]
    normal_scores = [score for score, label in scores_and_labels if label == ["normal"]]
    u_statistic = sum(
        (a > n) + (a == n) / 2 for a in attack_scores for n in normal_scores
    )
    assert u_statistic / len(attack_scores) / len(normal_scores) >= 0.88
