"""Queries that run each operator on a full corpus with its production settings.

A corpus is a directory with the Parquet tables ``documents`` (``doc_id``, ``text``, ``source``),
``labels`` (``doc_id``, ``quality``), ``benchmark`` (``item_id``, ``text``) and ``pages``
(``page_id``, ``url``, ``html``). Each ``_SQL`` constant is the equivalent query in DuckDB SQL.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    isnull,
    lower,
    lpad,
    octet_length,
    raise_error,
    sha2,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from footfall.llm.compression_classifier import (
    CompressionModel,
    score_quality,
    train_classifier,
)
from footfall.llm.decontamination import flag_contamination
from footfall.llm.license_scan import find_licenses
from footfall.llm.license_templates import FAMILY_NAMES, TEMPLATES
from footfall.llm.line_dedup import remove_duplicate_runs
from footfall.llm.line_frequency import METRICS, apply_quality_rules
from footfall.llm.mixing import MixPlan, mix_sources, assign_cyclic_weights
from footfall.llm.package_reader import read_packages
from footfall.llm.package_writer import write_packages
from footfall.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from footfall.llm.simhash import group_near_duplicates
from footfall.llm.token_counts import count_tokens, load_vocabulary
from footfall.session import configure
from footfall.sources.scratch import Scratch

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table from Parquet."""
    return configure(spark).read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from classifier training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_quality_model(spark: SparkSession, data_dir: str) -> CompressionModel:
    """Train the quality classifier on the corpus labels, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    labels = labels.select("doc_id", col("quality").alias("label"))
    return train_classifier(read_table(spark, data_dir, "documents"), labels)


def build_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with the corpus word count as its budget and round-robin source weights."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and keep decision after per-source boilerplate removal."""
    evaluated = apply_quality_rules(
        read_table(spark, data_dir, "documents"), host="source"
    )
    result_columns = ("base_failed", "kept", "n_removed_lines", "n_removed_words")
    return evaluated.select("doc_id", *METRICS, *result_columns)


QUALITY_RULES_SQL = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, regexp_extract_all(
        translate(
            line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789', 'abcdefghijklmnopqrstuvwxyz000000000'),
        '[^\x20\x09-\x0D]+') AS normal
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE len(normal) > 0
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal) AS holders FROM lines
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeats,
        count(*) FILTER (holders > 5) AS lost_lines,
        sum(len(normal)) FILTER (holders > 5) AS lost_words
    FROM counted GROUP BY doc_id
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), by_run AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
        range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(repeats, 0) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 2 * coalesce(lost_words, 0) <= n_words AS kept,
    coalesce(lost_lines, 0) AS n_removed_lines,
    coalesce(lost_words, 0)::BIGINT AS n_removed_words
FROM docs LEFT JOIN by_line USING (doc_id) LEFT JOIN by_run USING (doc_id)
"""


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to ZIP packages, read them back and summarize each record."""
    package_dir = Scratch(spark) / "packages"
    write_packages(
        read_table(spark, data_dir, "pages"), package_dir, datetime.now(timezone.utc)
    )
    valid_payload = when(isnull("error"), col("payload")).otherwise(
        raise_error(col("error"))
    )
    return read_packages(spark, package_dir).select(
        col("page_id").cast("long"),
        octet_length(valid_payload).cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original_page_id").cast("long").alias("refers_to"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its holdout flag."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "gain"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long runs of previously seen lines from each document and report the removals."""
    deduplicated = remove_duplicate_runs(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_removed_lines", "removed_runs")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to the training mix and its source's target."""
    usage = build_training_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select(
        "document.doc_id", "size", "source_size", "target", "taken", "source"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item IDs."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return flag_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", sorted_item_ids), 256).alias("items_sha256"),
        "contaminated",
    )


CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM (
        SELECT id AS item_id, words, least(len(words), 13) AS width,
            unnest(range(1, greatest(len(words) - 11, 2))) AS place
        FROM texts WHERE is_item AND len(words) > 0
    )
), places AS (
    SELECT id AS doc_id, place,
        list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
            AS ahead
    FROM (
        SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts WHERE NOT is_item
    )
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS covered
    FROM (
        SELECT doc_id, place, width, array_to_string(ahead[1:width], ' ') AS passage
        FROM places, (SELECT DISTINCT width FROM windows)
    ) JOIN windows USING (width, passage)
), found AS (
    SELECT doc_id, count(DISTINCT covered) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS names
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(names, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found ON id = found.doc_id WHERE NOT is_item
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 1,024-token context."""
    counted = count_tokens(
        read_table(spark, data_dir, "documents"), load_vocabulary(TOKENIZER)
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of base matches.

    Base rule spans cover the whole match, so an assignment's span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", formatted)

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = (*(rule._replace(whole_match=True) for rule in BASE_RULES), *FORMAT_RULES)
    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family mention positions, license labels and top score."""

    def format_labels(matches: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(matches["label"])))

    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    family_matches = F.filter(
        "licenses", lambda match: match["template"].isin(family_indices)
    )
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["first_word"]).alias("first_word"),
        array_max(family_matches["first_word"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        zeroifnull(array_max("licenses.score")).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest ID in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")
