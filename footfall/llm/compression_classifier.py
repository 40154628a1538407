"""A quality classifier that asks which of two zstandard dictionaries shortens a text more.

One dictionary is trained on good text and one on bad. A text's *gain* is the number of bytes that
the good one saves over the bad one, per byte of text. Texts are compressed in short chunks, because
a long text would soon be its own dictionary and both sizes would be alike.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from footfall.llm.documents import with_struct_fields
from footfall.llm.tasks import map_partitions, map_texts
from footfall.operators.frames import union_by_name

CHUNK_BYTES = 1024
CHUNKS_PER_EXAMPLE = 4
LEVEL = 3
FOLDS = 5

# Each text is padded with this many bytes of typical gain, so a few bytes alone decide nothing.
PRIOR_BYTES = 32

_MODEL_SCHEMA = "good binary, bad binary, typical_gain double, gains array<double>, scores array<double>"


class CompressionModel(NamedTuple):
    """Two dictionaries, and the rising curve through (``gains``, ``scores``) that rates a gain."""

    good: bytes
    bad: bytes
    typical_gain: float
    gains: list[float]
    scores: list[float]


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 2000,
    dictionary_bytes: int = 16384,
) -> CompressionModel:
    """Fit a model to the documents that ``labels`` (``doc_id``, ``label``) marks 1 (good) or 0.

    The fit sees a bounded sample: for each label the ``max_examples`` documents whose ids hash
    lowest, and of each of those up to four chunks from all over its text. The curve is an isotonic
    regression on gains that were measured with dictionaries that had not seen the example. The fit
    runs in a task, so only the finished model is collected.

    Other labels, null ones and those without a document are ignored. Repeated rows count once, and
    a document with both labels is an example of each. Without good examples every text scores 0;
    without bad ones, or with none at all, every text scores 1.
    """
    labelled = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
    totals = dict(labelled.groupBy("label").count().collect())
    if len(totals) < 2:
        return CompressionModel(b"", b"", 0.0, [0.0], [0.0 if 0 in totals else 1.0])

    fit = partial(_fit_model, totals=totals, dictionary_bytes=dictionary_bytes)
    [(good, bad, *curve)] = map_partitions(
        _sample_examples(docs, labelled, max_examples), fit, _MODEL_SCHEMA
    ).collect()
    return CompressionModel(bytes(good), bytes(bad), *curve)


def score_quality(
    docs: DataFrame, model: CompressionModel, threshold: float = 0.7
) -> DataFrame:
    """Add each whole text's ``gain``, its ``score`` (the chance that it is good) and ``predicted``.

    ``predicted`` is 1 from ``threshold`` upward, else 0. A null or empty text has the typical gain.
    Every row is scored alone, so repeated rows agree and nothing is shuffled. Other columns pass
    through unless named above, and an empty table stays empty.
    """
    scored = with_struct_fields(
        docs, map_texts(partial(_score_texts, model), "gain double, score double")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _score_texts(
    model: CompressionModel, texts: list[bytes]
) -> list[tuple[float, float]]:
    saved = _compute_bytes_saved(
        model.good, model.bad, [_split_into_chunks(text) for text in texts]
    )
    gains = _compute_smoothed_gain(
        saved, np.array([len(text) for text in texts]), model.typical_gain
    )
    return list(zip(gains, np.interp(gains, model.gains, model.scores).clip(0, 1)))


def _compute_smoothed_gain(
    saved: np.ndarray, sizes: np.ndarray, typical: float
) -> np.ndarray:
    return (saved + typical * PRIOR_BYTES) / (sizes + PRIOR_BYTES)


def _compute_bytes_saved(
    good: bytes, bad: bytes, texts: list[list[bytes]]
) -> np.ndarray:
    """For each text, how many bytes shorter its chunks get with ``good`` than with ``bad``."""

    def sizes(dictionary: bytes) -> np.ndarray:
        trained = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            LEVEL, trained, write_dict_id=False
        ).compress
        return np.array(
            [sum(len(compress(chunk)) for chunk in chunks) for chunks in texts]
        )

    return sizes(bad) - sizes(good)


def _split_into_chunks(text: bytes) -> list[bytes]:
    count = -(-len(text) // CHUNK_BYTES)
    return [
        text[len(text) * n // count : len(text) * (n + 1) // count]
        for n in range(count)
    ]


def _sample_chunks(texts: list[bytes]) -> list[list[bytes]]:
    return [
        chunks[:: -(-len(chunks) // CHUNKS_PER_EXAMPLE) or 1]
        for chunks in map(_split_into_chunks, texts)
    ]


def _sample_examples(docs: DataFrame, labelled: DataFrame, size: int) -> DataFrame:
    """One partition with the ``chunks`` of up to ``size`` examples of each ``label``.

    The examples and their order are the same on any cluster.
    """
    order = (xxhash64("doc_id"), "doc_id")
    chosen = union_by_name(
        labelled.filter(col("label") == label).orderBy(*order).limit(size)
        for label in (0, 1)
    )
    excerpt = map_texts(_sample_chunks, "array<binary>").alias("chunks")
    # The limits bound the broadcast, and the last one holds even if many texts share an id.
    examples = docs.select("doc_id", "text").join(broadcast(chosen), "doc_id")
    examples = examples.select("label", excerpt).distinct()
    mixed = (xxhash64("chunks"), "label")
    return (
        examples.orderBy(*mixed)
        .limit(2 * size)
        .coalesce(1)
        .sortWithinPartitions(*mixed)
    )


def _fit_model(
    sample: Iterator[dict], totals: dict[int, int], dictionary_bytes: int
) -> Iterator[dict]:
    """The model as one row. Examples are weighted so that the labels have their ``totals``."""
    examples = [(row["label"], row["chunks"]) for row in sample]
    marks = np.array([label for label, _ in examples])
    weights = np.array([totals[0], totals[1]])[marks] / np.bincount(marks)[marks]
    sizes = np.array([sum(map(len, chunks)) for _, chunks in examples])
    saved = _compute_out_of_fold_savings(examples, dictionary_bytes)
    typical = float(np.average(saved / np.maximum(sizes, 1), weights=weights))
    curve = _fit_isotonic(_compute_smoothed_gain(saved, sizes, typical), marks, weights)
    yield CompressionModel(
        *_train_dictionaries(examples, dictionary_bytes), typical, *curve
    )._asdict()


def _compute_out_of_fold_savings(
    examples: list[tuple[int, list[bytes]]], size: int
) -> np.ndarray:
    folds = np.array([crc32(b"".join(chunks)) % FOLDS for _, chunks in examples])
    saved = np.zeros(len(examples))
    for fold in range(FOLDS):
        seen = [examples[n] for n in np.flatnonzero(folds != fold)]
        unseen = [examples[n][1] for n in np.flatnonzero(folds == fold)]
        saved[folds == fold] = _compute_bytes_saved(
            *_train_dictionaries(seen, size), unseen
        )
    return saved


def _train_dictionaries(
    examples: list[tuple[int, list[bytes]]], size: int
) -> tuple[bytes, bytes]:
    """The good and the bad dictionary. Lines that examples share say nothing and are left out."""
    holders = Counter(
        line for _, chunks in examples for line in set(b"\n".join(chunks).split(b"\n"))
    )
    samples = {0: [], 1: []}
    for label, chunks in examples:
        for chunk in chunks:
            if own := b"\n".join(
                line for line in chunk.split(b"\n") if holders[line] == 1
            ):
                samples[label].append(own)
    return _train_dictionary(samples[1], size), _train_dictionary(samples[0], size)


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to choose from, so the text itself serves.
        return b"".join(samples)[-size:]


def _fit_isotonic(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[list, list]:
    """The corners of the rising step curve nearest to the points, by pooling adjacent violators."""
    values, group = np.unique(x, return_inverse=True)
    points = zip(
        values.tolist(), np.bincount(group, y * weights), np.bincount(group, weights)
    )
    pools = []
    for high, total, weight in points:
        low = high
        while pools and pools[-1][2] / pools[-1][3] >= total / weight:
            low, _, lower_total, lower_weight = pools.pop()
            total, weight = total + lower_total, weight + lower_weight
        pools.append((low, high, total, weight))
    corners = {
        end: float(total / weight) for *ends, total, weight in pools for end in ends
    }
    return list(corners), list(corners.values())
