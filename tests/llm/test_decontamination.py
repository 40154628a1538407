import random
from fractions import Fraction

from footfall.llm import decontamination, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    create_df,
    prose,
    collect_and_check_rows,
    write_corpus,
)

ITEM = prose("item", 30).split()
BENCHMARK = [
    (10, " ".join(ITEM)),
    (9, " ".join(ITEM[:13])),
    (9, "Éa b"),
    (2, "solo"),
    (3, None),
    (4, "?!"),
    (None, "nameless item here"),
]
DOCUMENTS = [
    (1, "-".join(ITEM).upper(), "a"),
    (2, " ".join(ITEM[1:13]), "a"),
    (3, " ".join(ITEM[5:18]) + " " + prose(3, 247), "a"),
    (4, " ".join(ITEM[5:18]) + " " + prose(4, 248), "a"),
    (5, "ÉA, B and éa b, SOLO", "a"),
    (6, "a nameless item here", "a"),
    (7, prose(7, 30_000) + " " + " ".join(ITEM[17:]), "a"),
]


def test_counts_hits_and_flags_contaminated_documents(spark):
    input_rows = DOCUMENTS + DOCUMENTS[:1] + EDGE_CASE_DOCUMENTS
    benchmark_df = create_df(spark, BENCHMARK * 2, "benchmark")
    rows = collect_and_check_rows(
        decontamination.flag_contamination(create_df(spark, input_rows), benchmark_df),
        input_rows,
    )
    assert {
        r.doc_id: (r.n_hit, r.item_ids, r.contaminated) for r in rows if r.n_hit
    } == {
        1: (30, [9, 10], True),
        3: (13, [10], True),
        4: (13, [10], False),
        5: (3, [2, 9], True),
        6: (3, [], True),
        7: (13, [10], False),
    }
    assert not any(row.contaminated or row.item_ids for row in rows if not row.n_hit)


def test_find_passages_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", 0)
    rng = random.Random(3)
    items = [rng.choices("abcde", k=rng.randint(2, 12)) for _ in range(15)]
    texts = [rng.choices("abcdef", k=rng.randint(1, 40)) for _ in range(60)]
    expected = set()
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            item_shingles = set(zip(item, item[1:]))
            for start in range(max(len(text) - len(item), 0) + 1):
                window = text[start : start + len(item)]
                overlap = len(item_shingles & set(zip(window, window[1:])))
                if 5 * overlap >= 3 * len(item_shingles):
                    expected.add(
                        (
                            doc_id,
                            item_id,
                            start,
                            overlap / len(item_shingles),
                            window == item,
                        )
                    )
    passages_df = decontamination.find_passages(
        create_df(
            spark, [(doc_id, " ".join(text), "a") for doc_id, text in enumerate(texts)]
        ),
        create_df(
            spark,
            [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
            "benchmark",
        ),
        threshold=Fraction(3, 5),
        shingle=2,
    ).select("document.doc_id", "item_id", "first_word", "containment", "verbatim")
    assert len(expected) > 100 and sorted(map(tuple, passages_df.collect())) == sorted(
        expected
    )


def test_query_matches_sql(spark, sample_dir, tmp_path):
    for data_dir in (
        sample_dir,
        write_corpus(tmp_path, documents=DOCUMENTS, benchmark=BENCHMARK),
    ):
        result_df = queries.decontamination(spark, data_dir)
        assert_matches_sql(result_df, data_dir, queries.CONTAMINATION_SQL)


def test_empty_benchmark_produces_no_hits(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=DOCUMENTS[:1])
    (row,) = queries.decontamination(spark, data_dir).collect()
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (30, 0, 0, False)
