"""Test the corpus pipeline stage by stage and end to end."""

import pytest

import corpus_pipeline
from flowguard.llm.chunks import CHUNK_BYTES
from flowguard.llm.corpus import store
from flowguard.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.building import (
    collect_by_id,
    generate_text,
    read_table_as_dict,
    make_dirty_docs_df,
)


def texts_of(docs) -> dict:
    return {doc_id: text for doc_id, (text,) in collect_by_id(docs, "text").items()}


def test_each_stage_consumes_previous_stage_output(spark, sample_data, monkeypatch):
    stage_dfs = []

    def store_and_capture(df, purpose):
        stage_dfs.append(store(df, purpose))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "store", store_and_capture)
    tokens = collect_by_id(
        corpus_pipeline.run(spark, sample_data), "n_tokens", "round_trips"
    )
    schema = spark.read.parquet(f"{sample_data}/documents.parquet").dtypes
    assert [df.dtypes for df in stage_dfs[:-1]] == [schema] * 4
    filtered, line_deduped, doc_deduped, decontaminated = map(texts_of, stage_dfs[:-1])

    labels = read_table_as_dict(sample_data, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in filtered) != label for doc_id, label in labels.items()
    ) <= 0.02 * len(labels)
    assert line_deduped == {
        n: row[2] for n, row in brute_force.deduplicate_lines(filtered, 40, 5).items()
    }
    assert stage_dfs[1].filter("n_chars != length(text)").isEmpty()
    clusters = brute_force.cluster_near_duplicates(line_deduped, 5, 80)
    assert doc_deduped == {
        n: text for n, text in line_deduped.items() if clusters[n][1] == n
    }
    benchmark_items = list(
        read_table_as_dict(sample_data, "benchmark", "item_id", "text").items()
    )
    matches = brute_force.contamination(doc_deduped, benchmark_items, 10)
    assert decontaminated == {
        n: text for n, text in doc_deduped.items() if not matches[n][1]
    }
    assert (
        len(filtered) > len(doc_deduped) > len(decontaminated)
        and line_deduped != filtered
    )
    assert tokens.keys() == decontaminated.keys() and all(
        round_trips for _, round_trips in tokens.values()
    )


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd", "empty"])
def test_all_stages_handle_edge_cases_and_empty_tables(
    spark, odd_docs, tmp_path, is_empty
):
    create_local_dataframe(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = create_local_dataframe(
        spark, [(1, "one two"), (None, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    odd_docs = odd_docs | {99: generate_text(9, 9_000) * 90}
    assert len(odd_docs[99]) > CHUNK_BYTES
    docs_df = make_dirty_docs_df(
        spark, odd_docs, "score", "kept", "component_id", "spans", "decoded"
    )
    docs_df = store(docs_df.filter(f"NOT {is_empty}"), "documents")
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = store(stage(spark, docs_df, str(tmp_path)), "stage")
    expected_ids = set() if is_empty else odd_docs.keys() - {4, 5, 6, 7, 2**62}
    assert collect_by_id(docs_df, "round_trips") == dict.fromkeys(expected_ids, (True,))
