"""Tests for the corpus pipeline, checking each stage against the output of the previous one."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.helpers import documents, prose

LONG_TEXT = prose(1000, 30_000)
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "a"),
    (3, "twice", "a"),
    (3, "twice", "a"),
    (None, "unnamed", "a"),
]
EDGE_CASE_ROWS += [(4, LONG_TEXT, None), (5, LONG_TEXT, "a")]


def run(spark, data_dir, rows, labels):
    docs_df = documents(spark, rows)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]

    assert all(df.columns == docs_df.columns for df in stage_dfs[:-1])
    return [
        Counter(row.doc_id for row in df.collect())
        for df in [*stage_dfs[:-1], stage_dfs[-1].where("piece = 0")]
    ]


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    # The toxic text is synthetic test data.
    labelled_rows = [
        (i, prose(i, 30) + " idiot scum" * (i % 5 == 0), f"source{i % 3}")
        for i in range(100)
    ]
    injected_rows = [
        (100, LONG_TEXT, None),
        (101, LONG_TEXT.replace(" ", "\n"), "a"),
        (102, LONG_TEXT + " more", "a"),
    ]
    injected_rows.append((103, "idiot scum", "a"))
    edge_case_rows = [
        (104, None, "a"),
        (105, "", "a"),
        (106, " ", "a"),
        (None, "unnamed", "a"),
        labelled_rows[1],
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(100)]
    filtered, exact_deduped, near_deduped, mixed, packed = run(
        spark, tmp_path, [*labelled_rows, *injected_rows, *edge_case_rows], labels
    )

    non_toxic_ids = [i for i in range(100) if i % 5]
    assert filtered == Counter([*non_toxic_ids, 1, 100, 101, 102, 104, 105, 106, None])
    assert exact_deduped == Counter([*non_toxic_ids, 100, 102, 104, 106])
    assert near_deduped == Counter([*non_toxic_ids, 100, 104])
    assert mixed.keys() <= near_deduped.keys() and max(mixed.values()) == 2
    assert packed == mixed


@pytest.mark.parametrize(
    "stage, expected",
    [
        (corpus_pipeline.drop_toxic, [1, 2, 3, 3, None, 4, 5]),
        (corpus_pipeline.drop_exact_copies, [1, 3, 4]),
        (corpus_pipeline.drop_near_copies, [1, 3, 4]),
        (corpus_pipeline.mix_sources, [1, 2, 2, 3, 3, 4, 5, 5]),
    ],
)
def test_stage_passes_through_or_drops_edge_case_rows(
    spark, small_sample, stage, expected
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, docs_df, small_sample)
    input_rows_by_id = {row.doc_id: row for row in docs_df.collect()}

    assert result_df.dtypes == docs_df.dtypes
    assert Counter(result_df.collect()) == Counter(
        input_rows_by_id[doc_id] for doc_id in expected
    )


def test_packing_assigns_unique_position_to_every_edge_case_row(spark, small_sample):
    chunks = corpus_pipeline.pack_sequences(
        spark, documents(spark, EDGE_CASE_ROWS), small_sample
    ).collect()

    assert Counter(row.doc_id for row in chunks if row.piece == 0) == Counter(
        doc_id for doc_id, *_ in EDGE_CASE_ROWS
    )
    assert len({(row.sequence_id, row.offset) for row in chunks}) == len(chunks)


def test_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == [Counter()] * 5
