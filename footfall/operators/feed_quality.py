"""Data quality reports on client payloads and rejected records."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    get,
    inline_outer,
    lit,
    posexplode_outer,
    regexp_extract,
    sha2,
    split,
    struct,
    transform,
    unhex,
    when,
)

from footfall.functions import jsontext
from footfall.functions.ids import canonical_uuid
from footfall.functions.jsonlimits import escape_lone_surrogates
from footfall.functions.numbers import percentage
from footfall.functions.text import UNKNOWN, extract_client
from footfall.functions.times import (
    truncate_to_day,
    truncate_to_hour,
    to_micros,
    micros_between,
    truncate_to_month,
)
from footfall.operators import validation
from footfall.operators.frames import with_columns_no_inline, skew_join

# Arrival delay buckets and their exclusive upper bounds. Longer delays are labelled "older".
DELAY_BUCKETS = {
    "early": timedelta(0),
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "month": timedelta(days=30),
}

# Matches a cause line in a free-text error message, such as "amount: too low [bound]".
_CAUSE_LINE_PATTERN = r"(?s)\A([a-z_]+): .*\[([a-z_]+)\]\z"


def detect_schema_drift(feed: DataFrame) -> DataFrame:
    """Report top-level keys and JSON types per event type, and whether each key is expected."""
    parsed = validation.parse(feed).dropna(subset=["event_type"])
    known_fields = [
        f"{event_type}.{name}"
        for name, spec in validation.FIELDS.items()
        for event_type in spec.event_types
    ]
    field = col("field")
    is_expected = (field == "event_type") | concat_ws(".", "event_type", field).isin(
        known_fields
    )
    members = explode(jsontext.members(col("document"))).alias("field", "value")
    return (
        parsed.select("event_type", "received_at", members)
        .groupBy(
            "event_type", field, jsontext.json_type(col("value")).alias("json_type")
        )
        .agg(
            count("*").alias("records"),
            is_expected.alias("expected"),
            *_first_and_last_seen_aggs(),
        )
    )


def summarize_lateness(feed: DataFrame) -> DataFrame:
    """Count valid events by arrival day and delay bucket, including cross-month arrivals."""
    delay = micros_between("occurred_at", "received_at")
    bucket_cases = (
        when(delay < to_micros(end), name) for name, end in DELAY_BUCKETS.items()
    )
    delay_bucket = coalesce(*bucket_cases, lit("older"))
    return (
        validation.validate(feed)
        .filter(col("reasons").isNull())
        .groupBy(
            truncate_to_day("received_at").alias("received_day"),
            delay_bucket.alias("band"),
        )
        .agg(
            count("*").alias("records"),
            count_if(
                truncate_to_month("occurred_at") != truncate_to_month("received_at")
            ).alias("other_month"),
            F.max(delay).alias("max_delay_us"),
        )
    )


def count_rejects_by_client(feed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Report total records, invalid records and the most common error per client version.

    The client is looked up by the record's session id, even if the record is otherwise invalid.
    """
    validated = validation.check_fields(validation.parse(feed))
    payload_session_id = canonical_uuid(
        jsontext.get_string_member(col("document"), "session_id")
    )
    per_session = validated.groupBy(
        coalesce("session_id", payload_session_id).alias("session_id"), "reasons"
    )
    per_client = (
        per_session.count()
        .join(sessions, "session_id", "left")
        .groupBy(extract_client("user_agent").alias("client"), "reasons")
        .agg(F.sum("count").alias("count"))
    )
    # Count a record with multiple errors only under its first error to avoid double counting.
    record_count = when(coalesce("position", lit(0)) == 0, col("count")).otherwise(0)
    per_error = (
        per_client.select(
            "*", posexplode_outer(validation.split_reasons()).alias("position", "fault")
        )
        .groupBy("client", "fault")
        .agg(F.sum("count").alias("count"), F.sum(record_count).alias("records"))
    )
    has_error = col("fault").isNotNull()
    invalid_count = F.sum(when(has_error, col("records")).otherwise(0))
    return per_error.groupBy("client").agg(
        F.sum("records").alias("records"),
        invalid_count.alias("invalid"),
        percentage(invalid_count, F.sum("records")).alias("invalid_pct"),
        F.min(when(has_error, struct(-col("count"), "fault"))).fault.alias("top_fault"),
    )


def count_rejects_by_hour(feed: DataFrame) -> DataFrame:
    """Report total records, invalid records and the most common error per arrival hour.

    The set of validation errors is fixed, so a single aggregation can count them all. This allows
    the query to run on a streaming DataFrame.
    """
    possible_errors = validation.list_possible_errors()
    error_counts = array(
        *(count_if(array_contains("faults", error)) for error in possible_errors)
    )
    hourly_counts = (
        with_columns_no_inline(
            validation.validate(feed), faults=validation.split_reasons()
        )
        .groupBy(truncate_to_hour("received_at").alias("hour"))
        .agg(
            count("*").alias("records"),
            count("faults").alias("invalid"),
            error_counts.alias("each"),
        )
    )
    top_error_index = array_position("each", array_max("each")).cast("int")
    return hourly_counts.select(
        "hour",
        "records",
        "invalid",
        get("each", possible_errors.index(validation.MALFORMED)).alias("malformed"),
        percentage("invalid", "records").alias("invalid_pct"),
        when(
            col("invalid") > 0, element_at(lit(possible_errors), top_error_index)
        ).alias("top_fault"),
    )


def count_dead_letter_causes(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters by the ``field: explanation [tag]`` lines in their free-text messages.

    A message with no matching line gets the cause ``?``. ``pct`` is relative to all dead letters.
    """

    def parse_cause(line: Column) -> Column:
        field, tag = (
            regexp_extract(line, _CAUSE_LINE_PATTERN, group) for group in (1, 2)
        )
        return struct(field.alias("field"), tag.alias("tag"))

    cause_lines = F.filter(
        split("error_message", "\n"), lambda line: line.rlike(_CAUSE_LINE_PATTERN)
    )
    causes = transform(cause_lines, parse_cause)
    return (
        dead_letters.select("received_at", inline_outer(array_distinct(causes)))
        .fillna(UNKNOWN, ["field", "tag"])
        .groupBy("field", "tag")
        .agg(count("*").alias("letters"), *_first_and_last_seen_aggs())
        .withColumn("all_letters", dead_letters.agg(count("*")).scalar())
        .withColumn("pct", percentage("letters", "all_letters"))
        .select("field", "tag", "letters", "pct", "first_seen", "last_seen")
    )


def count_validation_errors(dead_letters: DataFrame) -> DataFrame:
    """Count the dead letters written by this library, grouped by field and error code."""
    parts = split("fault", ":")
    return (
        dead_letters.select(
            "received_at",
            explode(validation.split_reasons("error_message")).alias("fault"),
        )
        .filter(col("fault").rlike(r"\A[a-z_$]+:[a-z_]+\z"))
        .groupBy(get(parts, 0).alias("field"), get(parts, 1).alias("code"))
        .agg(count("*").alias("letters"), *_first_and_last_seen_aggs())
    )


def match_dead_letters(feed: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Match feed records to dead letters with an equivalent JSON payload.

    Dead letters are aggregated by a hash of their canonical JSON before the join. This avoids a
    many-to-many row explosion when the same payload is heavily duplicated on both sides.
    """

    def with_digest(df: DataFrame) -> DataFrame:
        raw_json = col("raw_json")
        document = col("document")
        escaped = df.withColumn("raw_json", escape_lone_surrogates(raw_json))
        canonical_json = jsontext.canonicalize_json(document, raw_json)
        parsed = jsontext.with_parsed_json(escaped, "raw_json")
        return with_columns_no_inline(parsed, digest=unhex(sha2(canonical_json, 256)))

    dead_letter_stats = (
        with_digest(dead_letters)
        .groupBy("digest")
        .agg(
            count("*").alias("matches"),
            F.min("id").alias("first_id"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    feed_digests = with_digest(feed).select("feed_seq", "digest")
    return skew_join(feed_digests, dead_letter_stats, ["digest"]).drop("digest")


def _first_and_last_seen_aggs() -> list[Column]:
    return [
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    ]
