"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes the SparkSession, the previous stage's output, and the corpus directory containing
the labels and the benchmark. Every stage except the last preserves its input columns, regardless
of their names. See ``footfall.llm.documents`` for how null and empty text, ties, duplicate rows and
empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from footfall.llm.compression_classifier import score_quality
from footfall.llm.decontamination import flag_contamination
from footfall.llm.line_dedup import remove_duplicate_runs
from footfall.llm.queries import train_quality_model, read_table, build_training_mix
from footfall.llm.simhash import drop_near_duplicates
from footfall.llm.words import WORD
from footfall.sources.scratch import Scratch


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier. Rows are scored independently."""
    scored_df = score_quality(_wrap_rows(docs), train_quality_model(spark, sf_dir))
    return _unwrap_rows(scored_df.filter(col("predicted") == 1))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long runs of lines, keeping the first occurrence.

    Modified documents are dropped if no words remain. Otherwise ``n_chars`` is updated, if present.
    """
    is_modified = col("n_removed_lines") > 0
    deduped_df = remove_duplicate_runs(_wrap_rows(docs)).filter(
        ~is_modified | col("text").rlike(WORD)
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_modified, length).otherwise(col("row.n_chars"))
        deduped_df = deduped_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unwrap_rows(deduped_df)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    flagged_df = flag_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_rows(flagged_df.filter(~col("contaminated")))


def mix_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text chunks of the weighted training mix, each with its shard and position."""
    return build_training_mix(docs).texts(docs)


STAGES = [
    ("quality_classifier", keep_good_text),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of a corpus.

    Each stage's output is checkpointed as Parquet in the shared directory, so completed stages are
    not recomputed if an executor is lost.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with operator output columns.

    The text is kept outside the struct so that it is not shuffled twice.
    """
    row = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", row.alias("row"))


def _unwrap_rows(docs: DataFrame) -> DataFrame:
    return docs.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
