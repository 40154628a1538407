"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "document",
    "key",
    "found",
    "copy",
    "fields",
    "line",
    "count",
    "size",
    "row",
    "a.b",
)


def prose(seed, words):
    """Generate text from random pseudo-words, so that different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = (
        "ta",
        "ri",
        "mon",
        "el",
        "su",
        "ka",
        "ne",
        "dor",
        "vi",
        "lu",
        "pe",
        "an",
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


EDGE_CASE_DOCUMENTS = [
    (9001, None, "a"),
    (9002, "", "a"),
    (9003, " \t\r\n\x0b\x0c \n", None),
    (9004, "one", None),
    (9005, "Ünï ÇØDE ΣΑΣ İ \U0001f600 x\x1cy\x00z two", "é"),
    (None, prose("no id", 60), "a"),
    (None, None, None),
    (9006, prose("same id", 55), "a"),
    (9006, prose("same id, other text", 70), "b"),
    (9007, prose("repeated row", 80), "b"),
    (9007, prose("repeated row", 80), "b"),
    (9008, "\n".join(prose(f"long {line}", 40) for line in range(2500)), "b"),
]


def table(name, rows):
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, name="documents"):
    """Create a DataFrame for a table, adding each conflicting column with its name as its value."""
    extra_columns = {column: lit(column) for column in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table(name, rows))
        .repartition(2)
        .withColumns(extra_columns)
    )


def collect_and_check_rows(result_df, input_rows):
    """Collect the result and assert that the input ids and extra columns are preserved."""
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in input_rows)
    assert all(row[column] == column for row in rows for column in CONFLICTING_COLUMNS)
    return rows


def write_corpus(folder, **tables):
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), f"{folder}/{name}.parquet")
    return str(folder)


def read_rows(folder, name):
    rows = pq.read_table(
        f"{folder}/{name}.parquet", columns=list(SCHEMAS[name])
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_matches_sql(result_df, folder, sql):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = conn.sql(sql)
        assert result_df.columns == expected.columns
        assert Counter(map(tuple, result_df.collect())) == Counter(expected.fetchall())
