"""Tests for each corpus pipeline stage on synthetic data with low-quality, duplicate and contaminated documents."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, prose
from tests.llm.test_quality import LABELS_SCHEMA, junk
from tests.llm.test_sharding import assert_contiguous_slots
from tests.support import to_multiset, final_plan, session_settings, table
from tillhouse.sources.scratch import materialize

BENCHMARK_PASSAGE = prose(30, "benchmark")
CLEAN_DOCS = [(n, prose(80 + n, n), ["a", "b", None][n % 3]) for n in range(150)]
LOW_QUALITY_DOCS = [
    *((n, junk(100, n), "a") for n in range(200, 240)),
    (240, None, "a"),
    (241, "", "a"),
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[1][1], "b"),
    (301, CLEAN_DOCS[2][1] + " Again.", "a"),
    CLEAN_DOCS[3],
]
CONTAMINATED_DOCS = [(400, f"{prose(90, 400)}\n{BENCHMARK_PASSAGE}", "a")]


def doc_id_multiset(rows):
    return to_multiset([row[:1] for row in rows])


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(row[0], 1) for row in CLEAN_DOCS[::2]] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS[10:]
    ]
    table(spark, LABELS_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, "item_id bigint; text string", [(1, BENCHMARK_PASSAGE)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    df = input_df = documents(
        spark,
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        clashing=["size", "identity", "document", "slot"],
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, folder))
        assert name == "sharding" or df.columns == input_df.columns
        outputs[name] = df.collect()
    assert doc_id_multiset(outputs["quality"]) == doc_id_multiset(
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert doc_id_multiset(outputs["near_duplicates"]) == doc_id_multiset(
        CLEAN_DOCS + CONTAMINATED_DOCS
    )
    assert doc_id_multiset(outputs["decontamination"]) == doc_id_multiset(CLEAN_DOCS)

    word_counts = Counter(
        row.source for row in outputs["mixing"] for _ in row.text.split()
    )
    base_target = sum(len(text.split()) for _, text, _ in CLEAN_DOCS) / 6
    assert dict(word_counts) == pytest.approx(
        {"a": base_target, "b": 2 * base_target, None: 3 * base_target}, abs=115
    )

    assert to_multiset([row[:-2] for row in outputs["sharding"]]) == to_multiset(
        [row[:-1] for row in outputs["mixing"]]
    )
    assert_contiguous_slots(outputs["sharding"])
    ordered_ids = [
        row.doc_id
        for row in sorted(outputs["sharding"], key=lambda row: (row.shard, row.slot))
    ]
    assert (
        sum(first == second for first, second in zip(ordered_ids, ordered_ids[1:])) <= 3
    )


@pytest.mark.parametrize(
    ("name", "staying", "going"),
    [
        ("quality", {0, 1, 2}, {500, 501}),
        ("near_duplicates", {0, 1, 2, 500, 502, None}, {501, 503}),
        ("decontamination", {0, 1, 2, 500, 501, 502, None}, {503}),
        ("mixing", {1, 2}, {500, 501}),
        ("sharding", {0, 1, 2, 500, 501, 502, 503, None}, set()),
    ],
)
def test_each_stage_handles_null_empty_and_very_long_texts(
    spark, folder, name, staying, going
):
    long_text = prose(100_000, "book")
    edge_cases = [
        (500, None, None),
        (501, "", "a"),
        (502, long_text, "a"),
        (503, f"{long_text}\n{BENCHMARK_PASSAGE}", "a"),
    ]
    input_df = documents(
        spark,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS[:-2],
            *edge_cases,
            (None, prose(90, "no id"), "b"),
        ],
        clashing=["words", "score"],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, materialize(input_df.coalesce(2)), folder
    )
    assert result_df.columns[: len(input_df.columns)] == input_df.columns
    assert {row.doc_id for row in result_df.select("doc_id").collect()} & (
        staying | going
    ) == staying


def test_sharding_shuffles_once_and_spreads_heavily_duplicated_row(spark):
    rows = [*CLEAN_DOCS, *[CLEAN_DOCS[0]] * 75, (None, None, None)]
    input_df = documents(spark, rows, clashing=["_metadata"])
    sharded_df = corpus_pipeline.cut_into_shards(spark, materialize(input_df), "")
    assert final_plan(sharded_df).count("Exchange") == 1
    actual = sharded_df.collect()
    assert to_multiset([row[:-2] for row in actual]) == to_multiset(
        [(*row, "mine") for row in rows]
    )
    assert_contiguous_slots(actual)
    assert len({row.shard for row in actual if row.doc_id == 0}) >= 18

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        assert to_multiset(
            corpus_pipeline.cut_into_shards(spark, input_df, "")
        ) == to_multiset(actual)


def test_empty_corpus_produces_no_shards(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    shards = corpus_pipeline.run(spark, folder)
    assert (
        shards.columns == ["doc_id", "text", "source", "shard", "slot"]
        and shards.collect() == []
    )
