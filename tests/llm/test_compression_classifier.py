from statistics import mean
from zlib import crc32

import pytest

from footfall.llm import queries
from footfall.llm.compression_classifier import score_quality, train_classifier
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    prose,
    read_rows,
    collect_and_check_rows,
    write_corpus,
)


def spam(seed, words):
    return prose(seed, words).upper().replace(" ", "$$$ ")


def labels(spark, rows):
    return create_df(spark, rows, "labels").withColumnRenamed("quality", "label")


def test_scores_held_out_documents_accurately(spark, sample_dir):
    true_labels = dict(read_rows(sample_dir, "labels"))
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        mean(row.predicted == true_labels[row.doc_id] for row in held_out_rows) >= 0.95
    )
    assert (
        mean((row.score - true_labels[row.doc_id]) ** 2 for row in held_out_rows)
        <= 0.04
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_labels = [
        (doc_id, label ^ (crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, label in read_rows(sample_dir, "labels")
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=read_rows(sample_dir, "documents"), labels=flipped_labels
    )
    assert queries.train_quality_model(
        spark, corpus_dir
    ) == queries.train_quality_model(spark, sample_dir)


def test_trains_on_edge_case_rows_and_scores_full_text(spark):
    training_rows = [(n, (prose if n % 4 else spam)(n, 150), "a") for n in range(120)]
    label_rows = [(n, int(n % 4 > 0)) for n in range(120)]
    label_rows += [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (777, 0),
        (9001, 1),
        (9007, 1),
        (9008, 1),
    ]
    model = train_classifier(
        create_df(spark, training_rows + EDGE_CASE_DOCUMENTS),
        labels(spark, label_rows),
        50,
    )

    input_rows = [
        (1, prose("new", 200), "a"),
        (2, prose("new", 200) + spam("new", 9000), "a"),
    ]
    input_rows += EDGE_CASE_DOCUMENTS
    scored_by_id = {
        row.doc_id: row
        for row in collect_and_check_rows(
            score_quality(create_df(spark, input_rows), model), input_rows
        )
    }
    assert [scored_by_id[doc_id].predicted for doc_id in (1, 2, 9008)] == [1, 0, 1]
    assert (
        scored_by_id[9001].gain
        == scored_by_id[9002].gain
        == pytest.approx(model.typical_gain)
    )


@pytest.mark.parametrize(
    ("marks", "score"),
    [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0), ([(1, 0), (1, 1)], 0.5)],
)
def test_too_few_labels_yield_constant_score(spark, marks, score):
    docs_df = create_df(spark, [(1, "tiny", "a"), (2, None, "a")])
    scored_df = score_quality(docs_df, train_classifier(docs_df, labels(spark, marks)))
    assert [row.score for row in scored_df.collect()] == [score, score]


def test_empty_corpus_returns_no_scores(spark, tmp_path):
    assert queries.quality_scores(spark, write_corpus(tmp_path)).collect() == []
