from pyspark.sql.functions import lit

from footfall.llm import queries
from footfall.llm.line_frequency import METRICS, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    create_df,
    prose,
    collect_and_check_rows,
    write_corpus,
)

BANNER = prose("banner", 50)
SHOP = [
    (1, f"Page 1 of 9\n{prose(1, 60)}\n\npage 2  OF 9", "shop"),
    (2, f"page 3 of 9\n{prose(2, 54)}\n{BANNER}", "shop"),
    (3, f"PAGE 4 OF 9\n{prose(3, 53)}\n{BANNER}", "shop"),
    (4, f"{BANNER}\nonly twice", "shop"),
    (5, "only twice", "shop"),
    (5, "only twice", "shop"),
    (6, BANNER, "blog"),
    (7, "a b c\nx # é\na b c\n\n\n<p>", None),
]


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    input_rows = SHOP + EDGE_CASE_DOCUMENTS
    docs_df = create_df(spark, input_rows).withColumn("kept", lit("replaced"))
    rows = collect_and_check_rows(
        apply_quality_rules(docs_df, "source", max_documents=2), input_rows
    )
    rows_by_id = {row.doc_id: row for row in rows}
    assert (rows_by_id[1].text, rows_by_id[1].n_removed_lines) == (
        prose(1, 60) + "\n",
        2,
    )
    assert (rows_by_id[2].text, rows_by_id[2].n_removed_words) == (prose(2, 54), 54)
    assert [rows_by_id[doc_id].kept for doc_id in (1, 2, 3, 4, 6)] == [
        True,
        True,
        False,
        False,
        True,
    ]
    assert rows_by_id[4].text == rows_by_id[5].text == "only twice"
    assert [rows_by_id[7][name] for name in METRICS] == [10, 12, 3, 1, 6]
    assert (
        rows_by_id[9001].text,
        rows_by_id[9001].n_words,
        rows_by_id[9001].base_failed,
    ) == (None, 0, True)
    assert (rows_by_id[9008].n_words, rows_by_id[9008].kept) == (100_000, True)


def test_removes_footer_found_in_under_one_percent_of_large_host(spark, tmp_path):
    footers = ["All rights reserved."] * 6 + ["Just at the limit."] * 5 + [""] * 989
    input_rows = [
        (n, f"{prose(n, 60)}\n{footer}", "large") for n, footer in enumerate(footers)
    ]
    rows = collect_and_check_rows(
        apply_quality_rules(create_df(spark, input_rows), "source"), input_rows
    )
    changed = {
        row.doc_id: row.text for row in rows if row.text != input_rows[row.doc_id][1]
    }
    assert changed == {n: prose(n, 60) for n in range(6)}
    data_dir = write_corpus(tmp_path, documents=input_rows)
    assert_matches_sql(
        queries.quality_rules(spark, data_dir), data_dir, queries.QUALITY_RULES_SQL
    )


def test_query_matches_sql(spark, sample_dir, tmp_path):
    documents = [
        (doc_id, *row[1:]) for doc_id, row in enumerate(SHOP * 3 + EDGE_CASE_DOCUMENTS)
    ]
    for data_dir in (sample_dir, write_corpus(tmp_path, documents=documents)):
        assert_matches_sql(
            queries.quality_rules(spark, data_dir), data_dir, queries.QUALITY_RULES_SQL
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert queries.quality_rules(spark, write_corpus(tmp_path)).collect() == []
