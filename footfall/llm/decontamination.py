"""Detect benchmark contamination with a prefix-filtered set similarity join, without Python UDFs.

A *probe* is a benchmark item, or a sliding window over one, represented as a set of word shingles.
A document span that contains ``needed`` of a probe's m shingles must contain at least one of the
m - needed + 1 that are rarest in the corpus, known as the probe's *prefix* (Xiao, Wang, Lin and Yu,
2008). Joining only on prefixes keeps phrases common to many documents and items from generating
candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    arrays_zip,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from footfall.functions.arrays import bind_once
from footfall.llm.documents import annotate, document_key, text_or_empty
from footfall.llm.ordering import with_unique_id
from footfall.llm.words import count_terms, word_ngrams, extract_terms
from footfall.operators.frames import with_columns_no_inline, skew_join
from footfall.sources.scratch import Scratch

# Maximum number of 8-byte shingle hashes to broadcast. Larger sets use a shuffle join.
MAX_BROADCAST_SHINGLES = 2_000_000


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_overlap_ratio: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Measure each document's verbatim overlap with ``benchmark`` (``item_id``, ``text``).

    Text is tokenized on ASCII punctuation and whitespace, and ASCII letters are lowercased. A word
    is a hit if it falls within an exact match of ``window`` consecutive words of an item, or of the
    whole item if that is shorter. Adds ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and
    ``contaminated``, which is true if there are hits and they make up at least
    ``min_overlap_ratio`` of the words.

    Null or empty text in either input has no words. Items that share an id count as one item. Items
    with a null id produce hits but are omitted from ``item_ids``. Duplicate rows get the same
    result. Existing columns with the output names are overwritten and all others are preserved. An
    empty benchmark produces no hits, and empty ``docs`` returns no rows.
    """
    exact_matches = find_passages(docs, benchmark, window).filter("verbatim")
    spans = exact_matches.groupBy("document").agg(
        sort_array(collect_set(struct("first_word", "n_words"))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    annotations = spans.select(
        "document", _count_covered_words(col("spans")).alias("n_hit"), "item_ids"
    )

    def build_columns(annotation: Column) -> dict[str, Column]:
        n_hit = zeroifnull(annotation["n_hit"]).cast("long")
        meets_threshold = (
            n_hit * min_overlap_ratio.denominator
            >= col("n_words") * min_overlap_ratio.numerator
        )
        return {
            "n_hit": n_hit,
            "item_ids": coalesce(annotation["item_ids"], array()),
            "contaminated": (n_hit > 0) & meets_threshold,
        }

    return annotate(
        docs.withColumn("n_words", count_terms(text_or_empty())),
        annotations,
        build_columns,
    )


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int | None = None,
    threshold: Fraction = Fraction(1),
    shingle: int = 3,
) -> DataFrame:
    """Find all probe-length document spans with at least ``threshold`` of the probe's shingles.

    Probes are sliding windows of ``window`` words over each item. The whole item is used if it is
    shorter or ``window`` is None. A probe with fewer than ``shingle`` words is a single shingle.
    Each row has the ``document``, the ``item_id``, the span's zero-based ``first_word`` and
    ``n_words``, its exact ``containment``, and whether it matches the probe ``verbatim``.
    """
    if not 0 < threshold <= 1 or shingle < 1 or (window is not None and window < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and sizes must be positive"
        )
    with Scratch(docs.sparkSession) as scratch:
        passages = scratch.save(_extract_passages(benchmark, window))
        probes, probe_stats = scratch.save_and_measure(
            _build_probes(passages, Fraction(threshold).limit_denominator(), shingle),
            narrowest=F.min("width"),
            longest=F.max("length"),
        )
        widths = range(probe_stats["narrowest"] or shingle, shingle + 1)
        max_probe_length = probe_stats["longest"] or 1
        postings = probes.select(
            "probe", "length", "width", "needed", explode("shingles")
        )
        postings = postings.withColumn("token", xxhash64(split("col", " "))).drop("col")

        hits = scratch.save(_find_shingle_hits(docs, postings, widths, scratch))
        candidates = scratch.save(
            _find_candidates(
                hits,
                scratch.save(_select_prefix_shingles(postings, hits)),
                max_probe_length,
            )
        )
        matches = _verify_candidates(
            _with_context(candidates, docs, max_probe_length).join(probes, "probe")
        )
        probe_items = passages.join(probes, "passage").select("probe", "item_id")
        return Scratch(docs.sparkSession).save(
            skew_join(matches, probe_items, ["probe"]).drop("probe")
        )


def _extract_passages(benchmark: DataFrame, window: int | None) -> DataFrame:
    """Return distinct (``item_id``, ``passage``) pairs. A passage is a probe's words as a string."""
    items = with_columns_no_inline(
        benchmark.select("item_id", "text"), words=extract_terms(text_or_empty())
    )
    length = least(size("words"), lit(window).cast("int"))
    passage = explode(word_ngrams(col("words"), length)).alias("passage")
    return items.filter(size("words") > 0).select("item_id", passage).distinct()


def _build_probes(passages: DataFrame, threshold: Fraction, shingle: int) -> DataFrame:
    """Give each distinct passage a ``probe`` id, ``shingles`` and a minimum overlap (``needed``)."""
    words = split("passage", " ")
    numerator, denominator = threshold.as_integer_ratio()
    return (
        with_unique_id(passages.select("passage").distinct(), "probe", "passage")
        .withColumn("length", size(words))
        .withColumn("width", least("length", lit(shingle)))
        .withColumn("shingles", array_distinct(word_ngrams(words, col("width"))))
        .withColumn(
            "needed",
            expr(
                f"(size(shingles) * {numerator}L + {denominator - 1}) div {denominator}"
            ),
        )
    )


def _find_shingle_hits(
    docs: DataFrame, postings: DataFrame, widths: range, scratch: Scratch
) -> DataFrame:
    """Find the start ``position`` of each document shingle whose hash (``token``) is in a probe."""
    probe_tokens, token_stats = scratch.save_and_measure(
        postings.select("token").distinct(), size=count("*")
    )
    if token_stats["size"] <= MAX_BROADCAST_SHINGLES:
        probe_tokens = broadcast(probe_tokens)
    # Zip and explode so that hashing uses codegen; higher-order function lambdas are interpreted.
    n_words = size("words")
    shifted = (
        F.slice("words", offset + 1, n_words).alias(f"word{offset}")
        for offset in range(widths[-1])
    )
    shingles = posexplode(arrays_zip(*shifted)).alias("position", "run")
    tokens = array(
        *(xxhash64(*(f"run.word{i}" for i in range(width))) for width in widths)
    )
    return (
        docs.select(document_key(), extract_terms(text_or_empty()).alias("words"))
        .withColumn("size", n_words)
        .select("document", "size", shingles)
        .select("document", "size", "position", explode(tokens).alias("token"))
        .join(probe_tokens, "token", "left_semi")
    )


def _select_prefix_shingles(postings: DataFrame, hits: DataFrame) -> DataFrame:
    """Select each probe's rarest shingles. Every match must contain at least one of them."""
    postings_with_counts = skew_join(
        postings, hits.groupBy("token").count(), ["token"], "left"
    )
    probe_window = Window.partitionBy("probe")
    rank = row_number().over(probe_window.orderBy(asc_nulls_first("count"), "token"))
    in_prefix = rank <= count("*").over(probe_window) - col("needed") + 1
    prefixes = postings_with_counts.withColumn("in_prefix", in_prefix).filter(
        "in_prefix AND count > 0"
    )
    return prefixes.drop("in_prefix", "count")


def _find_candidates(
    hits: DataFrame, prefixes: DataFrame, max_probe_length: int
) -> DataFrame:
    """Return prefix hits that pass the length and positional filters, with their match start range.

    The length filter requires the document to be long enough for ``needed`` shingles. The
    positional filter requires that many hits close enough to this one to fall in the same span.
    """
    nearby_window = (
        Window.partitionBy("document")
        .orderBy("position")
        .rangeBetween(1 - max_probe_length, max_probe_length - 1)
    )
    hits = (
        hits.repartition("document")
        .distinct()
        .withColumn("nearby", count("*").over(nearby_window))
    )
    position, doc_length, probe_length, width = map(
        col, ("position", "size", "length", "width")
    )
    return (
        hits.join(prefixes, "token")
        .filter(
            (doc_length - width + 1 >= col("needed")) & (col("nearby") >= col("needed"))
        )
        .select(
            "document",
            "position",
            "probe",
            greatest(position + width - probe_length, lit(0)).alias("earliest"),
            greatest(least(position, doc_length - probe_length), lit(0)).alias(
                "latest"
            ),
        )
        .filter(col("earliest") <= col("latest"))
    )


def _with_context(
    candidates: DataFrame, docs: DataFrame, max_probe_length: int
) -> DataFrame:
    """Add the words around each candidate. Only documents with candidates are tokenized again."""

    def slice_context(words: Column, position: Column) -> Column:
        start = greatest(position - max_probe_length, lit(0))
        context = F.slice(words, start + 1, 2 * max_probe_length).alias("context")
        return struct(position.alias("position"), start.alias("context_start"), context)

    def build_columns(annotation: Column) -> dict[str, Column]:
        def extract_contexts(words: Column) -> Column:
            return transform(
                annotation["positions"], lambda position: slice_context(words, position)
            )

        return {
            "document": annotation["document"],
            "contexts": bind_once(extract_terms(text_or_empty()), extract_contexts),
        }

    candidate_positions = candidates.groupBy("document").agg(
        collect_set("position").alias("positions")
    )
    contexts = annotate(
        docs.select("doc_id", "text"), candidate_positions, build_columns, once=True
    )
    contexts = contexts.select("document", inline_outer("contexts"))
    return candidates.join(contexts, ["document", "position"])


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the spans that meet the minimum shingle overlap, comparing words instead of hashes."""

    def score_span(start: Column) -> Column:
        words = F.slice("context", start - col("context_start") + 1, col("length"))
        shared_shingles = array_intersect(word_ngrams(words, col("width")), "shingles")
        return struct(
            start.alias("first_word"),
            size(words).alias("n_words"),
            size(shared_shingles).alias("held"),
            (concat_ws(" ", words) == col("passage")).alias("verbatim"),
        )

    spans = transform(sequence("earliest", "latest"), score_span)
    matching_spans = F.filter(spans, lambda span: span["held"] >= col("needed"))
    return (
        candidates.select(
            "document", "probe", size("shingles").alias("size"), inline(matching_spans)
        )
        .withColumn("containment", col("held") / col("size"))
        .drop("held", "size")
        .distinct()
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by sorted, possibly overlapping (``first_word``, ``n_words``) spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["first_word"] + span["n_words"])
        n_new_words = end - greatest(acc["end"], span["first_word"])
        return struct((acc["words"] + n_new_words).alias("words"), end.alias("end"))

    initial = struct(lit(0).alias("words"), lit(0).alias("end"))
    return aggregate(spans, initial, merge_span)["words"]
