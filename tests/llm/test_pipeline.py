from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm import corpus
from tickloom.llm import frames
from tickloom.sources.scratch import owning_scratch


def write_corpus(spark, data_dir, rows, label_rows):
    corpus.documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(label_rows, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_rows = [(n, corpus.generate_text(n, 300)) for n in range(30)] + [
        (30, corpus.generate_text(30, 20_000))
    ]
    low_quality_rows = [
        (40 + n, corpus.generate_text(40 + n, 300).replace(" ", "### "))
        for n in range(10)
    ]
    passage = clean_rows[5][1][200:700]
    duplicate_rows = [
        (60, clean_rows[3][1] + "\n"),
        (61, clean_rows[30][1] + " tu"),
        (62, f"{corpus.generate_text(62, 300)}\t{passage}"),
        (63, passage),
    ]
    edge_case_rows = [
        (70, None),
        (71, ""),
        (None, corpus.generate_text(72, 300)),
        clean_rows[7],
    ]
    label_rows = [
        (doc_id, int(doc_id < 40)) for doc_id, _ in clean_rows + low_quality_rows
    ]
    sf_dir = write_corpus(
        spark,
        tmp_path,
        clean_rows + low_quality_rows + duplicate_rows + edge_case_rows,
        label_rows,
    )

    docs, dropped_ids = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, docs = {row.doc_id for row in docs.collect()}, frames.store(
            stage(spark, docs, sf_dir), None
        )
        assert (
            docs.schema.simpleString()
            == spark.createDataFrame([], corpus.SCHEMA).schema.simpleString()
        )
        dropped_ids.append(input_ids - {row.doc_id for row in docs.collect()})
    assert dropped_ids == [{*range(40, 50), 70, 71, None}, {3}, {61}, {63}]
    trimmed_doc = docs.filter("doc_id = 62").first()
    assert trimmed_doc.text == corpus.generate_text(
        62, 300
    ) + "\t" and trimmed_doc.n_chars == len(trimmed_doc.text)

    packed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir).collect()
    assert sorted(row.doc_id for row in packed_rows if row.piece == 0) == sorted(
        {*range(31), 60, 62} - {3}
    )


def test_handles_empty_input_and_removes_intermediate_outputs(spark, tmp_path):
    with owning_scratch(spark) as scratch:
        assert (
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
            == []
        )
        assert [
            path.name.partition("-")[0] for path in Path(scratch.path()).iterdir()
        ] == ["best_fit_packing"]


@pytest.mark.parametrize(
    "stage, gone",
    [
        (corpus_pipeline.drop_exact_copies, {-2, -1, 4, None}),
        (corpus_pipeline.drop_near_copies, {-1, 0, 4, None}),
        (corpus_pipeline.cut_repeated_passages, {4, None}),
        (corpus_pipeline.pack_sequences, set()),
    ],
)
def test_downstream_stages_handle_edge_case_rows_in_isolation(
    spark, tmp_path, stage, gone
):
    rows = [row for row in corpus.awkward() if row[0] != 10]
    result = stage(spark, corpus.documents(spark, rows), str(tmp_path))
    assert {doc_id for doc_id, _ in rows} - {
        row.doc_id for row in result.collect()
    } == gone
    assert (
        stage is corpus_pipeline.pack_sequences
        or tuple(result.columns) == corpus_pipeline.COLUMNS
    )
