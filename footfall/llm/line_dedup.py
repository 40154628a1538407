"""Deduplicate runs of consecutive lines across a corpus. No Python code runs on executors.

Each document is encoded as a sequence of line ids, and a suffix array over all sequences makes the
occurrences of each run adjacent. Lines are compared with surrounding whitespace trimmed. A blank
line counts as part of the preceding line and is kept or removed with it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    lag,
    least,
    lit,
    md5,
    min_by,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    unhex,
    when,
    zeroifnull,
)

from footfall.llm.documents import annotate, document_key, text_or_empty
from footfall.llm.ordering import with_unique_id, with_exclusive_prefix_sum
from footfall.llm.suffix_array import sqrt_block_index, build_suffix_array
from footfall.llm.words import WHITESPACE, count_words, remove_lines
from footfall.operators.frames import skew_join
from footfall.sources.scratch import Scratch

# Matches a line feed that is followed by a non-blank line.
_LINE_BREAK = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\n])"
_RUN = ("first_line", "n_lines", "origin_id", "origin_line")


def remove_duplicate_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove from ``text`` every line in a long run that also starts earlier in the corpus.

    A run of consecutive lines is long if it has at least ``min_lines`` lines or ``min_words``
    words. The earlier occurrence may be in the same document, and the first occurrence of every
    line is always kept. Adds ``n_removed_lines`` and ``removed_runs`` (see
    :func:`find_duplicate_runs`).

    Null or empty text is unchanged, and text with all its lines removed becomes empty. Documents
    are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text. Duplicate rows
    count as one document and are all kept. Other columns pass through unless named above, and empty
    input produces empty output.
    """
    runs = find_duplicate_runs(docs, min_lines, min_words)
    last_line = col("first_line") + col("n_lines") - 1
    annotations = runs.groupBy("document").agg(
        sort_array(collect_list(struct(*_RUN))).alias("runs"),
        flatten(collect_list(sequence("first_new_line", last_line))).alias("lines"),
    )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        return {
            "text": remove_lines(col("text"), _LINE_BREAK, annotation["lines"]),
            "n_removed_lines": zeroifnull(array_size(annotation["lines"])).cast("long"),
            "removed_runs": coalesce(annotation["runs"], array()),
        }

    return annotate(docs, annotations, build_output_columns)


def find_duplicate_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Find long runs that duplicate an earlier run, excluding those nested in another duplicate.

    Each row has the ``document``, the run's zero-based ``first_line`` and ``n_lines``, and its
    first occurrence as ``origin_id`` and ``origin_line``. Runs may overlap: ``first_new_line`` is
    the first line not covered by preceding runs.
    """
    if min_lines < 1:
        raise ValueError(f"a run needs at least one line: {min_lines}")
    with Scratch(docs.sparkSession) as scratch:
        sequences = _build_candidate_sequences(
            _find_duplicate_lines(docs, scratch), min_lines, min_words
        )
        symbols, metrics = scratch.save_and_measure(sequences, size=count("*"))
        suffixes = build_suffix_array(symbols, metrics["size"], scratch).join(
            symbols, "position"
        )
        duplicates = _find_lcp_interval_duplicates(
            suffixes, min_lines, metrics["size"], scratch
        )
        return Scratch(docs.sparkSession).save(_drop_nested_runs(duplicates))


def _find_duplicate_lines(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return lines that occur more than once, with one ``symbol`` id per 128-bit digest."""
    exploded_lines = posexplode(split(text_or_empty(), _LINE_BREAK)).alias(
        "line", "content"
    )
    lines = scratch.save(
        docs.select(document_key(), "text")
        .select("document", exploded_lines)
        .select(
            "document",
            "line",
            unhex(md5(btrim("content", lit(WHITESPACE)))).alias("digest"),
            count_words(col("content")).alias("words"),
        )
    ).filter(col("words") > 0)
    duplicate_digests = (
        lines.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    symbols = scratch.save(with_unique_id(duplicate_digests, "symbol", "digest"))
    return lines.join(symbols, "digest").drop("digest")


def _build_candidate_sequences(
    lines: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Build the input sequences for the suffix array, with positions in corpus order.

    A duplicate run cannot contain a unique line, so documents are split into segments at unique
    lines. ``needed`` is the number of lines a run starting at this position needs to count as long.
    """
    lines = lines.repartitionByRange("document").distinct()
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("line"))
    segment_window = Window.partitionBy("document", "stretch")
    ordered_window = segment_window.orderBy("line")
    qualifying_lengths = (
        when(
            F.sum("words").over(ordered_window.rowsBetween(0, length - 1)) >= min_words,
            length,
        )
        for length in range(1, min_lines)
    )
    is_long = (count("*").over(segment_window) >= min_lines) | (
        F.sum("words").over(segment_window) >= min_words
    )
    segments = lines.withColumn("stretch", col("line") - row_number).withColumns(
        {
            "previous": lag("symbol").over(ordered_window),
            "offset": F.row_number().over(ordered_window) - 1,
            "remaining": F.max("line").over(segment_window) - col("line") + 1,
            "needed": coalesce(*qualifying_lengths, lit(min_lines)),
            "is_long": is_long,
        }
    )
    long_segments = segments.filter("is_long").drop("stretch", "is_long", "words")
    return with_unique_id(long_segments, "position", "document", "line")


def _find_lcp_interval_duplicates(
    suffixes: DataFrame, min_lines: int, n_suffixes: int, scratch: Scratch
) -> DataFrame:
    """Return all but the earliest occurrence in each longest common prefix (LCP) interval.

    An interval at a given depth spans consecutive ranks whose suffixes share at least that many
    lines. The common prefix of its members is a run that cannot be extended. Depths beyond
    ``min_lines`` would cover no more lines, since the tail of a longer run is itself a long run.
    """
    max_depth = least("remaining", lit(min_lines))
    members = scratch.save(
        suffixes.filter(col("needed") <= max_depth)
        .withColumn("depth", explode(sequence("needed", max_depth)))
        .withColumn("opens", (col("lcp") < col("depth")).cast("int"))
        .select("document", "line", "position", "rank", "lcp", "depth", "opens")
    )
    block = sqrt_block_index("rank", n_suffixes)
    members = with_exclusive_prefix_sum(
        members, "opens", "interval", "depth", block, "rank"
    )
    members = scratch.save(
        members.withColumn("interval", col("interval") + col("opens"))
    )
    intervals = members.groupBy("depth", "interval").agg(
        F.min(when(col("opens") == 0, col("lcp"))).alias("n_lines"),
        F.min("position").alias("earliest"),
        min_by("document.doc_id", "position").alias("origin_id"),
        min_by("line", "position").alias("origin_line"),
    )
    occurrences = skew_join(
        members, intervals.dropna(subset="n_lines"), ["depth", "interval"]
    )
    duplicates = occurrences.filter(col("position") > col("earliest"))
    return duplicates.withColumnRenamed("line", "first_line").select("document", *_RUN)


def _drop_nested_runs(runs: DataFrame) -> DataFrame:
    window = Window.partitionBy("document").orderBy("first_line", desc("n_lines"))
    end = col("first_line") + col("n_lines")
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = runs.withColumn("first_new_line", greatest("first_line", max_previous_end))
    return runs.filter(col("first_new_line") < end)
