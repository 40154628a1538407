"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_digest

from footfall.llm.documents import annotate, document_key
from footfall.llm.gray_index import BITS, find_spanning_edges
from footfall.llm.tasks import map_texts
from footfall.operators.frames import skew_join
from footfall.operators.graphs import connected_components, to_undirected
from footfall.sources.scratch import Scratch

SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def group_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Add the 64-bit ``fingerprint`` of each full text and the ``component_id`` of its group.

    Fingerprints share an edge if their Hamming distance is at most ``max_distance``. Each group is
    a connected component identified by its smallest ``doc_id``, which is null only if all IDs are.

    Null texts and texts without words have fingerprint 0, so they form one group. Duplicate rows
    get the same result. Existing output columns are replaced, other columns are preserved, and
    empty input yields empty output.
    """
    return annotate(
        docs,
        _assign_groups(docs, shingle, max_distance),
        lambda row: {
            "fingerprint": row["fingerprint"],
            "component_id": row["first"]["doc_id"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from :func:`group_near_duplicates`, with all its columns.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by a hash of the text
    and then by the remaining columns.
    """
    representatives = _assign_groups(docs, shingle, max_distance).filter(
        col("document") == col("first")
    )
    return annotate(docs, representatives.select("document"), lambda _: {}, once=True)


def fingerprint(text: bytes, shingle: int) -> int:
    """Compute the signed SimHash of a UTF-8 text: the bits set in over half of its shingle hashes.

    Shingles are ASCII-lowercased n-grams of ``shingle`` words. A shorter text is a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
    )
    digests = map(xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while packed := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _compute_fingerprints(shingle: int, texts: list[bytes]) -> list[int]:
    return [fingerprint(text, shingle) for text in texts]


def _assign_groups(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """Return each ``document`` with its ``fingerprint`` and its group's representative, ``first``.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    if shingle < 1:
        raise ValueError(f"a shingle needs at least one word: {shingle}")
    scratch = Scratch(docs.sparkSession)
    fingerprint_col = map_texts(partial(_compute_fingerprints, shingle), "long").alias(
        "fingerprint"
    )
    doc_fingerprints = scratch.save(
        docs.select(document_key(), fingerprint_col).distinct()
    )
    with Scratch(docs.sparkSession) as temp_scratch:
        nodes = temp_scratch.save(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min("document").alias("first")
            )
        )
        edges = temp_scratch.save(
            to_undirected(find_spanning_edges(nodes, max_distance, temp_scratch))
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        labeled_nodes = nodes.join(components, "fingerprint", "left")
        labeled_nodes = labeled_nodes.withColumn(
            "component", coalesce("component", "fingerprint")
        )
        representatives = labeled_nodes.groupBy("component").agg(
            F.min("first").alias("first")
        )
        groups = skew_join(
            labeled_nodes.drop("first"), representatives, ["component"]
        ).drop("component")
        return doc_fingerprints.join(scratch.save(groups), "fingerprint")
