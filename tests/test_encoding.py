import pytest
from pyspark.ml import PipelineModel

from flowguard.models.store import load_pipeline, save_model
from flowguard.operators.encoding import (
    FeatureEncoder,
    Term,
    collect_vocabulary,
    indicator_names,
)
from flowguard.operators.labels import class_indexer, build_label_pipeline
from flowguard.operators.vocabulary import with_active_slots
from flowguard.plans.encode import (
    write_examples,
    write_indicator_table,
    write_vocabulary,
)
from flowguard.queries.labels import TotalBytes
from flowguard.schema import BINARY, CATEGORICAL, DEFAULT_TAXONOMY, NUMERICAL
from flowguard.sources.dataset import Dataset
from tests.building import NAN, EDGE_CASE_SERVICES, record, make_records_df


@pytest.fixture
def odd_services(spark):
    return make_records_df(
        spark, [record(service=service) for service in reversed(EDGE_CASE_SERVICES)]
    )


def test_default_taxonomy_matches_dataset(spark, sample_data):
    assert DEFAULT_TAXONOMY == Dataset(spark, sample_data).taxonomy()


def test_feature_order_is_indicators_then_binary_then_numerical(odd_services):
    terms = FeatureEncoder(collect_vocabulary(odd_services)).terms
    assert terms == [
        Term("protocol_type", "tcp"),
        *(Term("service", service) for service in sorted(EDGE_CASE_SERVICES)),
        Term("flag", "SF"),
        *map(Term, (*BINARY, *NUMERICAL)),
    ]


def test_feature_vector_indices_match_vocabulary_table(spark, odd_services, tmp_path):
    unseen_records = [
        record(service="gopher"),
        record(protocol_type="?", service="?", flag="?"),
    ]
    records_df = odd_services.unionByName(make_records_df(spark, unseen_records))
    encoded_df = FeatureEncoder(collect_vocabulary(odd_services)).transform(records_df)

    rows = with_active_slots(
        encoded_df, write_vocabulary(odd_services, str(tmp_path))
    ).collect()

    for row in rows:
        assert row.features.size == row.width + len(BINARY) + len(NUMERICAL)
        assert list(row.features.toArray().nonzero()[0]) == row.active_slots
    assert sorted(row.unseen_values for row in rows) == [0] * len(
        EDGE_CASE_SERVICES
    ) + [1, 3]


def test_saved_encoder_preserves_edge_case_values(spark, odd_services, tmp_path):
    encoder = FeatureEncoder(collect_vocabulary(odd_services))
    path = str(tmp_path / "encoder")
    save_model(spark, PipelineModel([encoder]), path)
    assert load_pipeline(spark, path).stages[0].terms == encoder.terms


def test_oversized_vocabulary_raises_instead_of_truncating(odd_services):
    with pytest.raises(ValueError, match="more than 5 rows"):
        collect_vocabulary(odd_services, limit=5)


def test_indicator_names_are_unique_ignoring_case():
    values = ["IRC", "irc", "a b", "a_b", "a_b__2", "http", "x" * 500, "x" * 501]
    terms_by_name = indicator_names({"service": values})
    assert [term.category for term in terms_by_name.values()] == values
    assert len({name.lower() for name in terms_by_name}) == len(values)
    assert terms_by_name["service_http"] == Term("service", "http")


@pytest.mark.parametrize("keep_source", [False, True])
def test_indicator_table_can_be_decoded_from_column_metadata(
    spark, odd_services, tmp_path, keep_source
):
    write_indicator_table(odd_services, str(tmp_path), keep_source)
    indicators_df = spark.read.parquet(str(tmp_path / "indicators"))
    assert all((name in indicators_df.columns) == keep_source for name in CATEGORICAL)

    service_by_column = {
        field.name: field.metadata["value"]
        for field in indicators_df.schema
        if field.metadata.get("column_name") == "service"
    }
    service_by_id = dict(odd_services.select("record_id", "service").collect())
    for row in indicators_df.collect():
        assert [value for name, value in service_by_column.items() if row[name]] == [
            service_by_id[row.record_id]
        ]


def test_incomplete_records_are_counted_and_excluded_from_vocabulary(spark, tmp_path):
    records = [
        record(),
        record(labels=None),
        record(service="ftp", hot=NAN),
        record(flag=None),
    ]
    examples_df, dropped_count = write_examples(
        make_records_df(spark, records), "record_id", str(tmp_path)
    )
    assert dropped_count == 2
    labels_and_sizes = sorted(
        (row.label, row.features.size) for row in examples_df.collect()
    )
    assert labels_and_sizes == [(0, 41), (1, 41)]


def test_class_indexer_breaks_frequency_ties_by_name(spark):
    records_df = make_records_df(spark, [record(), record(labels="smurf")])
    pipeline_model = build_label_pipeline(DEFAULT_TAXONOMY, [class_indexer()]).fit(
        records_df
    )
    indexed_df = pipeline_model.transform(
        make_records_df(spark, [record(), record(labels="nmap")])
    )
    assert indexed_df.select("binary_index", "family_index").collect() == [
        (1, 1),
        (0, 2),
    ]


def test_pipeline_with_custom_stage_returns_same_rows_after_reload(
    spark, odd_data, tmp_path
):
    records_df = Dataset(spark, odd_data).table("test_records")
    path = str(tmp_path / "chain")
    pipeline_model = build_label_pipeline({"neptune": "Flood"}, [TotalBytes()]).fit(
        records_df
    )
    save_model(spark, pipeline_model, path)
    expected_df = pipeline_model.transform(records_df)
    actual_df = load_pipeline(spark, path).transform(records_df)
    assert (
        actual_df.columns == expected_df.columns
        and actual_df.exceptAll(expected_df).isEmpty()
    )
    assert {row.label_family for row in actual_df.collect()} == {"Flood", None}
