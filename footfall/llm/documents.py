"""The input contract for document operators, and helpers for joining results back to documents.

A documents DataFrame has an integer ``doc_id``, a ``text`` column and any number of other columns.

- Null text is treated as empty, and text is never truncated.
- Rows with the same id and text are one document: it counts once in corpus statistics, and all its
  rows get the same result. Rows with the same id but different text are different documents.
- Documents are ordered by id, nulls last, with a hash of the text as the tiebreaker.
- Other columns are preserved, unless an output column of the same name overwrites them.
- Empty input returns an empty result with the usual schema.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key(*extra_cols: Column | str) -> Column:
    """Build a non-null ``document`` key that sorts in document order.

    Any ``extra_cols`` are included in the hash, so rows that differ in them get different keys.
    """
    digest = xxhash64(text_or_empty(), *extra_cols).alias("digest")
    return struct(isnull("doc_id").alias("unnumbered"), "doc_id", digest).alias(
        "document"
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = _unique_column_name(docs, "fields")
    with_struct = docs.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def annotate(
    docs: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    join_key: Column | None = None,
    once: bool = False,
) -> DataFrame:
    """Join ``annotations`` to ``docs`` and add the columns returned by ``build_columns``.

    ``annotations`` must have at most one row per ``document`` key. ``build_columns`` receives that
    row as a struct, or null for an unmatched document. With ``once``, unmatched documents are
    dropped and the rest are deduplicated to one row per key, using the other columns as tiebreakers.

    Annotations are never broadcast because they grow with the corpus and contain arrays that are
    much larger in memory than on disk. Documents are shuffled once, with unused columns pruned.
    """
    key_col, annotation_col, row_number_col = (
        _unique_column_name(docs, name) for name in ("key", "found", "copy")
    )
    # Cast up front: an implicit cast would stop the window below from reusing the join's partitioning.
    join_key = (document_key() if join_key is None else join_key).cast(
        annotations.schema["document"].dataType
    )
    joined = docs.withColumn(key_col, join_key).join(
        annotations.select(struct("*").alias(annotation_col)).hint("merge"),
        col(key_col) == col(annotation_col)["document"],
        "inner" if once else "left",
    )
    if once:
        tiebreaker = struct(key_col, *_get_metadata_columns(docs)).cast("string")
        row_number = F.row_number().over(
            Window.partitionBy(key_col).orderBy(tiebreaker)
        )
        joined = joined.withColumn(row_number_col, row_number).filter(
            col(row_number_col) == 1
        )
    return joined.withColumns(build_columns(col(annotation_col))).drop(
        key_col, annotation_col, row_number_col
    )


def _get_metadata_columns(docs: DataFrame) -> list[str]:
    """Return backtick-quoted column names, excluding ``text`` and any ambiguous names."""
    lowercase_names = [name.lower() for name in docs.columns]
    metadata_cols = (
        name
        for name in docs.columns
        if name != "text" and lowercase_names.count(name.lower()) == 1
    )
    return ["`" + name.replace("`", "``") + "`" for name in metadata_cols]


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
