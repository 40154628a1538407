from pyspark.sql.functions import length, lit

import corpus_pipeline
from footfall.sources.scratch import Scratch
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    create_df,
    prose,
    write_corpus,
)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = [(doc_id, prose(doc_id, 150), "ab"[doc_id % 2]) for doc_id in range(60)]
    spam = [
        (n, prose(n, 150).upper().replace(" ", "$$$ "), "a") for n in range(100, 115)
    ]
    essay = prose("essay", 4000)
    question = prose("question", 30)
    stage_cases = [
        (200, clean[0][1], "a"),
        (201, f"{prose(201, 90)}\n{clean[1][1]}", "a"),
        (202, essay, "a"),
        (203, essay + " more", "b"),
        (204, f"{prose(204, 150)} {question}", "b"),
    ]
    input_rows = clean + spam + stage_cases + EDGE_CASE_DOCUMENTS
    labels = [(row[0], 1) for row in clean] + [(row[0], 0) for row in spam]
    data_dir = write_corpus(
        tmp_path, documents=input_rows, labels=labels, benchmark=[(1, question)]
    )

    conflicting_cols = dict.fromkeys(
        ("predicted", "contaminated", "n_removed_lines"), lit("own")
    )
    docs_df = create_df(spark, input_rows).withColumns(
        conflicting_cols | {"n_chars": length("text")}
    )
    input_dtypes = docs_df.dtypes
    remaining_ids = {row[0] for row in input_rows}
    removed_by_stage = []
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs_df = scratch.save(stage(spark, docs_df, data_dir))
            rows = docs_df.collect()
            assert docs_df.dtypes == input_dtypes
            assert all(
                row[name] == name for row in rows for name in CONFLICTING_COLUMNS
            )
            assert all(row.text is None or row.n_chars == len(row.text) for row in rows)
            removed_by_stage.append(remaining_ids - {row.doc_id for row in rows})
            remaining_ids -= removed_by_stage[-1]
        segments = mix_stage(spark, docs_df, data_dir).collect()

    near_empty_ids = {9001, 9002, 9003, 9004, 9005}
    assert [ids - near_empty_ids for ids in removed_by_stage] == [
        set(range(100, 115)),
        {200},
        {203},
        {204},
    ]
    assert [row.text for row in rows if row.doc_id == 201] == [prose(201, 90)]
    assert [row.doc_id for row in rows].count(9007) == 1
    assert (
        {row[0] for row in clean[::2]}
        <= {segment.doc_id for segment in segments}
        <= remaining_ids
    )
    total_words = sum(len((row.text or "").encode().split()) for row in rows)
    assert abs(sum(segment.n_words for segment in segments) - total_words) <= 2


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
