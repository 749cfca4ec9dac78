"""Test the named corpus datasets on sample tables and the pipeline on synthetic documents."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from hirescope.llm import datasets, datasets_sql
from hirescope.llm.__main__ import main
from hirescope.llm.documents import read_documents
from tests.comparison import assert_same_rows, run_query
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


@pytest.mark.parametrize(
    ("dataset", "sql"),
    [
        (datasets.line_dedup, datasets_sql.LINE_DEDUP),
        (datasets.quality_rules, datasets_sql.QUALITY_RULES),
        (datasets.exact_dedup, datasets_sql.EXACT_DEDUP),
    ],
    ids=["line_dedup", "quality_rules", "exact_dedup"],
)
def test_datasets_match_reference_sql(spark, sample_tables, dataset, sql):
    data_dir = sample_tables / "sf0.01"
    connection = duckdb.connect()
    connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
        "documents"
    )
    assert_same_rows(
        dataset(spark, str(data_dir)).toArrow(), run_query(connection, sql)
    )


def test_standard_policy_agrees_with_labels(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    labelled_df = datasets.quality_rules(spark, str(data_dir)).join(labels_df, "doc_id")
    confusion_matrix = collect_row_counts(labelled_df, "quality", "kept")
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]


@pytest.mark.parametrize(
    "name",
    ["token_store", "token_counts", "source_mix", "length_buckets", "balanced_shards"],
)
def test_cli_output_is_unchanged_by_shuffle_output_loss(
    request, spark, sample_tables, tmp_path, name
):
    data_dir = str(sample_tables / "sf0.001")
    expected = collect_row_counts(getattr(datasets, name)(spark, data_dir))
    request.getfixturevalue("losing_shuffle_outputs")
    main([name, "--tables", data_dir, "--save", str(tmp_path / name)])
    assert (
        collect_row_counts(spark.read.parquet(str(tmp_path / name))) == expected != {}
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, plain_ids):
    clean_rows = [
        (n, generate_text(n, 100), "web" if n % 10 else "books") for n in range(200)
    ]
    # Synthetic spam and duplicates.
    dirty_rows = [
        (300, "buy now " * 60, "web"),
        (301, clean_rows[1][1].replace(" ", "  "), "web"),
        (302, clean_rows[2][1] + " and a new ending", "books"),
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, *dirty_rows, *make_edge_case_rows()]
    )
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage_input_df = docs_df
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in docs_df.select("doc_id").collect()
        )

    valid_ids = Counter([*range(200), 9004, 9005, None, None])
    assert ids_by_stage["quality_rules"] == valid_ids + Counter([301, 302, 9005, 9005])
    assert ids_by_stage["exact_dedup"] == valid_ids + Counter([301, 302]) - Counter([1])
    assert ids_by_stage["near_dedup"] == ids_by_stage["exact_dedup"] - Counter([302])
    assert set(ids_by_stage["source_mix"]) < set(ids_by_stage["near_dedup"])
    assert sum(ids_by_stage["source_mix"][n] for n in range(0, 200, 10)) > 40
    expected_tokens = sum(
        len(plain_ids(row.text)) + 1 for row in stage_input_df.collect()
    )
    assert docs_df.groupBy().sum("n_tokens").first()[0] == expected_tokens


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert read_documents(spark, str(tmp_path)).isEmpty()
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
