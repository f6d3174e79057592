import inspect
import json

import pytest

from flowguard.cli import main, get_builtin_queries
from tests import building


def test_train_detect_and_follow(spark, tmp_path, capsys):
    def run_cli(command: str) -> str:
        assert main(command.format(tmp_path).split()) == 0
        return capsys.readouterr().out

    (tmp_path / "captures").mkdir()
    lines = [building.line(**fields) for fields in building.traffic(300, seed=1)]
    (tmp_path / "captures" / "monday").write_text("\n".join(lines))

    report = run_cli(
        "train dt families --train {0}/captures --test {0}/captures --model {0}/model "
        '--output {0}/training --partitions 3 --grid {{"max_depth":[1,4]}}'
    )
    assert json.loads(report)["settings"] == {"max_depth": 4}
    assert json.loads(report)["partitions"] == 3
    run_cli("detect --model {0}/model --input {0}/captures --output {0}/batch")
    run_cli(
        "detect --model {0}/model --input {0}/captures --output {0}/trial --limit 40"
    )
    run_cli(
        "follow alerts --model {0}/model --input {0}/captures --output {0}/live --checkpoint {0}/c"
    )
    run_cli("load --train {0}/captures --output {0}/loaded --strict")
    run_cli(
        "score --model {0}/model --input {0}/loaded/lines/*/route=records --output {0}/scored"
    )
    assert "serror_rate" in run_cli(
        "screen --input {0}/captures --output {0}/screen --bucket-sizes"
    )

    batch_df, streaming_df, scored_df = (
        spark.read.parquet(f"{tmp_path}/{table}").filter("predicted != 'normal'")
        for table in ("batch/alerts", "live/alerts", "scored/predictions")
    )
    predictions = [
        sorted(df.select("line_id", "predicted").collect())
        for df in (batch_df, streaming_df, scored_df)
    ]
    assert predictions[0] == predictions[1] == predictions[2]
    preview_df = spark.read.parquet(f"{tmp_path}/trial/alerts")
    preview_rows = sorted(preview_df.select("line_id", "predicted").collect())
    assert (
        0 < len(preview_rows) < 40
        and preview_rows == predictions[0][: len(preview_rows)]
    )
    assert {family for _, family in predictions[0]} == {"DoS", "Probe", "R2L"}


def test_builtin_query_writes_result(spark, odd_data, tmp_path):
    main(
        [
            "query",
            "label_coverage_report",
            "--data",
            odd_data,
            "--output",
            f"{tmp_path}/report",
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert report_df.filter("label = 'rootkit'").first().status == "test_only"


def test_builtin_queries_accept_spark_and_data_dir():
    for query in get_builtin_queries().values():
        assert list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]
        assert query.__doc__


def test_unknown_model_type_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main("train knn binary --train a --model b --output c".split())
    assert "invalid choice" in capsys.readouterr().err


def test_existing_model_path_prints_one_line_error_and_exits_nonzero(
    spark, tmp_path, capsys
):
    assert main(f"train rf binary --train a --model {tmp_path} --output b".split()) == 1
    assert capsys.readouterr().err == f"flowguard: {tmp_path} already exists\n"
