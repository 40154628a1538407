"""Quality rules that remove per-host boilerplate lines and flag low-quality documents."""

from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    flatten,
    inline,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from footfall.llm.documents import annotate, document_key
from footfall.llm.tasks import map_texts
from footfall.llm.words import remove_lines
from footfall.sources.scratch import Scratch

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + digits).encode(), (ascii_lowercase + "0" * len(digits)).encode()
)
_PROFILE_SCHEMA = ", ".join(f"{name} long" for name in METRICS) + (
    ", lines array<struct<hash: long, words: long, numbers: array<int>>>"
)


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str,
    max_documents: int = 5,
    max_removed_fraction: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and flag the documents that pass the quality rules.

    Lines are compared by hash after lowercasing ASCII letters, replacing digits with 0 and
    collapsing whitespace. A line is boilerplate on a ``host`` if it appears in more than
    ``max_documents`` of its documents, regardless of host size. Blank lines are always kept. The
    added columns are:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (exact
      duplicates of an earlier line) and ``n_repeat_words`` (words in a repeated trigram), all
      computed on the original text;
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated;
    - ``n_removed_lines`` and ``n_removed_words``;
    - ``kept``: not ``base_failed``, and at most ``max_removed_fraction`` of the words were removed.

    Null is treated as a host of its own. Null or empty text is unchanged, has zero counts and
    fails. A value exactly at a threshold passes. Duplicate rows count as one document and are all
    kept. Other columns pass through unless named above, and empty input produces empty output.
    """
    scratch = Scratch(docs.sparkSession)
    key = document_key(host)
    profile = map_texts(
        lambda texts: [_profile_text(text) for text in texts], _PROFILE_SCHEMA
    ).alias("profile")
    profiles = docs.select(key, array(host).alias("host"), profile)
    profiles = scratch.save(profiles.select("document", "host", "profile.*").distinct())
    lines = profiles.select("document", "host", inline("lines"))
    boilerplate = scratch.save(_find_boilerplate(lines, max_documents))
    removals = (
        lines.join(boilerplate, ["host", "hash"], "left_semi")
        .groupBy("document")
        .agg(
            flatten(collect_list("numbers")).alias("removed"),
            F.sum("words").alias("lost"),
        )
    )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        n_words = annotation["n_words"]
        n_removed_words = zeroifnull(annotation["lost"])
        failed = (n_words < min_words) | (
            100 * annotation["n_repeat_words"] > max_repeat_percent * n_words
        )
        return {name: annotation[name] for name in METRICS} | {
            "text": remove_lines(col("text"), "\n", annotation["removed"]),
            "base_failed": failed,
            "kept": ~failed & (n_removed_words <= max_removed_fraction * n_words),
            "n_removed_lines": zeroifnull(array_size(annotation["removed"])).cast(
                "long"
            ),
            "n_removed_words": n_removed_words,
        }

    annotations = profiles.select("document", *METRICS).join(
        removals, "document", "left"
    )
    return annotate(docs, annotations, build_output_columns, key)


def _find_boilerplate(lines: DataFrame, max_documents: int) -> DataFrame:
    """Return the (``host``, ``hash``) pairs found in more than ``max_documents`` documents.

    A profile lists each hash once, so the row count equals the document frequency.
    """
    frequent_lines = (
        lines.groupBy("host", "hash").count().filter(col("count") > max_documents)
    )
    return frequent_lines.select("host", "hash")


def _profile_text(text: bytes) -> dict:
    """Compute a text's quality metrics and the line numbers of each distinct normalized line."""
    words, lines = text.split(), text.split(b"\n")
    line_numbers = defaultdict(list)
    for number, line in enumerate(lines):
        if normalized := b" ".join(line.translate(_NORMALIZATION_TABLE).split()):
            line_numbers[normalized].append(number)
    non_blank_lines = [
        lines[number] for numbers in line_numbers.values() for number in numbers
    ]
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode(errors="replace")),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(non_blank_lines) - len(set(non_blank_lines)),
        "n_repeat_words": _count_repeated_words(words),
        "lines": [
            (
                xxh64_intdigest(line) - 2**63,
                (line.count(b" ") + 1) * len(numbers),
                numbers,
            )
            for line, numbers in line_numbers.items()
        ],
    }


def _count_repeated_words(words: list[bytes]) -> int:
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    if len(trigram_counts) >= len(words) - 2:
        return 0
    repeated_mask = bytearray(len(words))
    for start, trigram in enumerate(zip(words, words[1:], words[2:])):
        if trigram_counts[trigram] > 1:
            repeated_mask[start : start + 3] = b"\1\1\1"
    return repeated_mask.count(1)
