"""Command-line interface. See ``python -m flowguard <command> --help`` for usage."""

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flowguard.layout import CONNECTION_LAYOUT, Layout
from flowguard.models.calibration import read_calibration
from flowguard.models.examples import DEFAULT_SEED
from flowguard.models.forest import read_latest_forest
from flowguard.models.kinds import CLASSIFIER_SPECS
from flowguard.models.store import load_model
from flowguard.plans.calibrate import calibrate
from flowguard.plans.detect import detect, score_records
from flowguard.plans.load import load_connections
from flowguard.plans.publish import copy_node_table, publish_forest
from flowguard.plans.screen import screen_features
from flowguard.plans.selection import CONTENDERS, select_classifier
from flowguard.plans.train import train
from flowguard.queries import (
    detection,
    evaluation,
    features,
    ingest,
    labels,
    live,
    screening,
    training,
)
from flowguard.schema import DEFAULT_TAXONOMY
from flowguard.session import build_session
from flowguard.sources.dataset import read_taxonomy
from flowguard.sources.lines import CAPTURE_SCHEMA, FEED_SCHEMA, FORMATS, LineSource
from flowguard.streaming import delivery, detectors, monitors, retention
from flowguard.streaming.job import DEFAULT_FILES_PER_BATCH, Stream, StreamJob

_MODEL_MONITORS = {
    "counts": monitors.HourlyCounts,
    "incidents": monitors.Incidents,
    "threats": monitors.CurrentThreats,
    "accuracy": monitors.LiveAccuracy,
    "quantiles": monitors.ScoreQuantiles,
}
_STREAM_JOBS = (
    "alerts",
    "deliver",
    "store",
    "families",
    *_MODEL_MONITORS,
    "load",
    "unseen",
)
_QUERY_OPTIONS = {
    "journal": (str, "a search's finished candidates; name it again to resume"),
    "report": (str, "a folder for the query's side tables"),
    "seed": (int, "the seed of a recorded run"),
    "partitions": (int, "the training partitions of a recorded run"),
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    modules = (
        ingest,
        labels,
        features,
        screening,
        training,
        evaluation,
        detection,
        live,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_source(
    options: argparse.Namespace, path: str | None, schema: str = CAPTURE_SCHEMA
):
    return LineSource(path, options.format, schema) if path else None


def _layout(path: str) -> Layout:
    return Layout.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))


def _load_taxonomy(spark: SparkSession, options: argparse.Namespace) -> dict[str, str]:
    return (
        read_taxonomy(spark, options.taxonomy) if options.taxonomy else DEFAULT_TAXONOMY
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = {"train": options.train, "test": options.test}
    sources = {
        name: _build_source(options, path) for name, path in paths.items() if path
    }
    load_connections(spark, sources, options.output, options.strict, options.layout)


def _screen(spark: SparkSession, options: argparse.Namespace) -> None:
    source = _build_source(options, options.input)
    results_df = screen_features(spark, source, options.output, options.bucket_sizes)
    results_df.orderBy("p_value", -results_df.statistic).show(50, truncate=False)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    run = train(
        spark,
        options.kind,
        options.target,
        _build_source(options, options.train),
        _build_source(options, options.test),
        options.model,
        options.output,
        taxonomy=_load_taxonomy(spark, options),
        tune=not options.no_tuning,
        grid=options.grid,
        labelled_feed=options.feed and LineSource(options.feed, "parquet", FEED_SCHEMA),
        seed=options.seed,
        partitions=options.partitions,
        layout=options.layout,
    )
    print(
        json.dumps({"settings": run.search and run.search.best.settings, **run.metrics})
    )


def _select(spark: SparkSession, options: argparse.Namespace) -> None:
    select_classifier(
        spark,
        _build_source(options, options.train),
        _build_source(options, options.test),
        options.model,
        options.output,
        model_names=options.kinds,
        grids=options.grids,
        seed=options.seed,
        layout=options.layout,
    ).show(truncate=False)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.copy_of:
        copy_node_table(spark, options.copy_of, options.nodes)
    version, weighted_f1, _ = publish_forest(
        spark,
        options.train,
        options.test,
        options.nodes,
        options.output,
        num_trees=options.trees,
        max_depth=options.depth,
        taxonomy=_load_taxonomy(spark, options),
        seed=options.seed,
    )
    print(json.dumps({"model_version": version, "weighted_f1": weighted_f1}))


def _calibrate(spark: SparkSession, options: argparse.Namespace) -> None:
    calibrate(
        spark.read.parquet(options.input),
        load_model(spark, options.model),
        options.output,
    )


def _detect(spark: SparkSession, options: argparse.Namespace) -> None:
    source = _build_source(options, options.input)
    alerts_df = detect(
        spark, options.model, source, options.output, limit=options.limit
    )
    print(f"{alerts_df.count():,} alerts in {options.output}/alerts")


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    records_df = spark.read.parquet(options.input)
    calibration = options.calibration and read_calibration(spark, options.calibration)
    score_records(
        records_df, load_model(spark, options.model), options.output, calibration
    )


def _build_sender(spark: SparkSession, options: argparse.Namespace) -> delivery.Sender:
    if options.sender:
        return pkgutil.resolve_name(options.sender)
    return delivery.SpoolSender(spark, f"{options.output}/spool")


def _build_stream_job(config: Stream, options: argparse.Namespace) -> StreamJob:
    name, model_path = options.job, options.model
    if name == "load":
        return detectors.FeedLoader(config)
    if not model_path:
        raise ValueError(f"the job {name!r} needs --model")
    if name == "alerts":
        return detectors.Detector(config, model_path)
    if name == "deliver":
        sender = _build_sender(config.spark, options)
        return delivery.AlertDispatcher(
            config, model_path, sender, options.tries, options.pause
        )
    if name == "store":
        return retention.AlertStore(config, model_path, options.keep_days)
    if name == "families":
        return detectors.FamilyDetector(
            config, read_latest_forest(config.spark, model_path)
        )
    if name == "unseen":
        return monitors.UnseenCategories(config, config.spark.read.parquet(model_path))
    return _MODEL_MONITORS[name](config, load_model(config.spark, model_path))


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    source = _build_source(options, options.input, FEED_SCHEMA)
    config = Stream(spark, source, options.output, options.checkpoint)
    job = _build_stream_job(config, options)
    job.start(options.interval, options.files_per_batch).awaitTermination()
    if options.superseded:
        sys.stdout.writelines(f"{path}\n" for path in job.superseded())
    else:
        job.result().show()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = get_builtin_queries()[options.name]
    kwargs = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := vars(options)[name]) is not None
    }
    if unsupported := kwargs.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{options.name} takes no --{min(unsupported)}")
    result_df = query(spark, options.data, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(50)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "flowguard", description="Network intrusion detection."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, help_text: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for path in path_args:
            subparser.add_argument(f"--{path}", required=True, metavar="PATH")
        return subparser

    load_cmd = add_command(
        "load", _load, "Parse labelled text into a typed table.", "train", "output"
    )
    load_cmd.add_argument("--test", metavar="PATH")
    load_cmd.add_argument(
        "--strict", action="store_true", help="fail if any line is invalid"
    )

    screen_cmd = add_command(
        "screen", _screen, "Test each feature against the label.", "input", "output"
    )
    screen_cmd.add_argument(
        "--bucket-sizes", action="store_true", help="group sizes by magnitude"
    )

    train_cmd = add_command(
        "train", _train, "Tune, save and judge a model.", "train", "model", "output"
    )
    train_cmd.add_argument("kind", choices=CLASSIFIER_SPECS)
    train_cmd.add_argument(
        "target", help="'binary' for normal or attack; any other word for families"
    )
    train_cmd.add_argument(
        "--test", metavar="PATH", help="held-out lines to judge the model on"
    )
    train_cmd.add_argument(
        "--feed", metavar="PATH", help="a feed whose labelled messages are added"
    )
    train_cmd.add_argument(
        "--grid", type=json.loads, help='such as {"num_trees": [10, 50]}'
    )
    train_cmd.add_argument(
        "--no-tuning", action="store_true", help="fit the starting settings"
    )
    train_cmd.add_argument(
        "--partitions", type=int, help="of the training set; default: by its size"
    )

    training_args = "train", "test", "output"
    select_cmd = add_command(
        "select",
        _select,
        "Tune several kinds and save the best.",
        "model",
        *training_args,
    )
    select_cmd.add_argument(
        "--kinds", nargs="+", choices=CLASSIFIER_SPECS, default=CONTENDERS
    )
    select_cmd.add_argument(
        "--grids", type=json.loads, help='such as {"rf": {"num_trees": [10, 50]}}'
    )

    publish_cmd = add_command(
        "publish", _publish, "Add a forest to a node table.", "nodes", *training_args
    )
    publish_cmd.add_argument(
        "--copy-of", metavar="PATH", help="start --nodes as a copy of this table"
    )
    publish_cmd.add_argument("--trees", type=int, default=40)
    publish_cmd.add_argument("--depth", type=int, default=30)

    scoring_args = "model", "input", "output"
    add_command(
        "calibrate",
        _calibrate,
        "Learn a model's probabilities from records.",
        *scoring_args,
    )
    detect_cmd = add_command(
        "detect", _detect, "Raise alerts on a capture.", *scoring_args
    )
    detect_cmd.add_argument(
        "--limit", type=int, help="judge only so many lines, as a trial"
    )
    score_cmd = add_command(
        "score", _score, "Score a Parquet table of typed records.", *scoring_args
    )
    score_cmd.add_argument(
        "--calibration", metavar="PATH", help="add probabilities by this one"
    )

    follow_cmd = add_command(
        "follow", _follow, "Run a streaming job.", "input", "output", "checkpoint"
    )
    follow_cmd.add_argument("job", choices=_STREAM_JOBS)
    follow_cmd.add_argument(
        "--model", metavar="PATH", help="a saved model; for 'unseen', a vocabulary"
    )
    follow_cmd.add_argument(
        "--interval", help="such as '1 minute'; without it, stop after the backlog"
    )
    follow_cmd.add_argument(
        "--files-per-batch", type=int, default=DEFAULT_FILES_PER_BATCH
    )
    follow_cmd.add_argument(
        "--sender", metavar="MODULE:NAME", help="default: files in <output>/spool"
    )
    follow_cmd.add_argument(
        "--tries", type=int, default=delivery.MAX_ATTEMPTS, help="for each alert"
    )
    follow_cmd.add_argument(
        "--pause", type=float, default=1.0, help="seconds before a second try"
    )
    follow_cmd.add_argument(
        "--keep-days", type=int, default=retention.KEEP_DAYS, help="in detail"
    )
    follow_cmd.add_argument(
        "--superseded", action="store_true", help="list the paths that may expire"
    )

    query_cmd = add_command(
        "query", _query, "Run a ready-made query on a data set.", "data"
    )
    query_cmd.add_argument(
        "name", choices=get_builtin_queries(), metavar="name", help="%(choices)s"
    )
    query_cmd.add_argument(
        "--output", metavar="PATH", help="write Parquet here instead of printing"
    )
    for name, (value_type, help_text) in _QUERY_OPTIONS.items():
        query_cmd.add_argument(f"--{name}", type=value_type, help=help_text)

    for cmd in (train_cmd, select_cmd, publish_cmd):
        cmd.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for cmd in (train_cmd, publish_cmd):
        cmd.add_argument(
            "--taxonomy", metavar="PATH", help="a Parquet table of label and family"
        )
    for cmd in (load_cmd, train_cmd, select_cmd):
        cmd.add_argument(
            "--layout",
            type=_layout,
            default=CONNECTION_LAYOUT,
            help="a JSON file that names the fields",
        )
    for cmd in (load_cmd, screen_cmd, train_cmd, select_cmd, detect_cmd, follow_cmd):
        cmd.add_argument(
            "--format",
            choices=FORMATS,
            help="default: parquet if the path ends so, else text",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flowguard").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (ValueError, FileExistsError) as error:
        print(f"flowguard: {error}", file=sys.stderr)
        return 1
    return 0
