"""Detect license names and notices using a positional inverted index of their rarest words.

The index has a *posting* for each occurrence of a rare word in a template. When that word occurs in
a document, each of its postings implies a start position for the template. Postings that agree on
the start position form a match, provided the template's key phrases are also present.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from footfall.llm.documents import annotate, document_key
from footfall.llm.license_templates import TEMPLATES, Template
from footfall.llm.tasks import map_texts
from footfall.llm.words import TERM, ngram_at
from footfall.sources.scratch import Scratch

_MATCH_FIELDS = ("first_word", "label", "template", "score")
_OCCURRENCE_SCHEMA = (
    "struct<word: string, position: int, context_start: int, context: array<string>>"
)

# Lowercases ASCII letters and maps every word delimiter byte to a space.
_TERM_TRANSLATION_TABLE = bytes(
    byte if re.match(TERM, chr(byte)) else ord(" ") for byte in range(256)
).lower()


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    max_rare_words: int = 12,
    position_tolerance: int = 6,
    min_score: float = 0.6,
) -> DataFrame:
    """Add ``n_words`` and the sorted ``licenses`` found anywhere in each text.

    Text is tokenized on ASCII punctuation and whitespace, and ASCII letters are lowercased. Each
    template is indexed by the half of its words with the lowest document frequency, capped at
    ``max_rare_words``. A match has the zero-based ``first_word`` of its first key phrase, the
    ``label`` and index of its ``template``, and a ``score``: the IDF-weighted fraction of indexed
    words found within ``position_tolerance`` words of their expected position. A match must score
    at least ``min_score`` and contain every key phrase.

    All matches are returned, including overlaps and ties. Null or empty text has no matches.
    Duplicate rows count as one document and get the same result. Existing columns with the output
    names are overwritten and all others are preserved. Empty input returns an empty DataFrame.
    """
    if not templates:
        raise ValueError("there must be at least one template")
    scratch = Scratch(docs.sparkSession)
    vocabulary = {word for template in templates for word in _tokenize(template.text)}
    word_stats = map_texts(
        partial(_collect_word_stats, vocabulary), "n_words long, held array<string>"
    )
    doc_stats = docs.select(document_key(), word_stats.alias("census")).select(
        "document", "census.*"
    )
    doc_stats = scratch.save(doc_stats.distinct())
    idf = _compute_idf(doc_stats, vocabulary)
    postings = [
        posting | {"template": template_id, "label": template.label}
        for template_id, template in enumerate(templates)
        for posting in _build_postings(template, idf, max_rare_words)
    ]
    matches = _find_matches(_align_postings(docs, postings), position_tolerance).filter(
        col("score") >= min_score
    )
    matches_by_doc = matches.groupBy("document").agg(
        sort_array(collect_list(struct(*_MATCH_FIELDS))).alias("matches")
    )
    return annotate(
        docs,
        scratch.save(doc_stats.drop("held").join(matches_by_doc, "document", "left")),
        lambda annotation: {
            "n_words": annotation["n_words"],
            "licenses": coalesce(annotation["matches"], array()),
        },
    )


def _tokenize(text: str) -> list[str]:
    return [
        word.decode()
        for word in text.encode().translate(_TERM_TRANSLATION_TABLE).split()
    ]


def _collect_word_stats(
    vocabulary: set[str], texts: list[bytes]
) -> list[tuple[int, list[bytes]]]:
    """Return each text's word count and the vocabulary words it contains."""
    encoded_vocabulary = {word.encode() for word in vocabulary}
    tokenized = (text.translate(_TERM_TRANSLATION_TABLE).split() for text in texts)
    return [
        (len(words), sorted(encoded_vocabulary.intersection(words)))
        for words in tokenized
    ]


def _find_occurrences(
    indexed: set[bytes], reach: int, texts: list[bytes]
) -> list[list[tuple]]:
    """Return each text's indexed words with their positions and context within ``reach`` words."""

    def build_occurrence(words: list[bytes], position: int) -> tuple:
        start = max(position - reach, 0)
        context = [
            word.decode(errors="replace") for word in words[start : position + reach]
        ]
        return words[position], position, start, context

    tokenized = (text.translate(_TERM_TRANSLATION_TABLE).split() for text in texts)
    return [
        [build_occurrence(words, i) for i, word in enumerate(words) if word in indexed]
        for words in tokenized
    ]


def _compute_idf(doc_stats: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """Compute each template word's corpus IDF, scaled by 1000 and rounded so that sums are exact."""
    # Append an empty-string sentinel to each document to get the document count in the same pass.
    words = doc_stats.select(explode(array_append("held", "")).alias("word"))
    doc_freq = dict(words.groupBy("word").count().collect())
    smoothed_n_docs = doc_freq.get("", 0) + 1
    return {
        word: round(1000 * (1 + log(smoothed_n_docs / (doc_freq.get(word, 0) + 1))))
        for word in vocabulary
    }


def _build_postings(
    template: Template, idf: dict[str, int], max_rare_words: int
) -> Iterator[dict]:
    """Yield a template's rare-word postings, plus one for the rarest word of each key phrase."""
    words = _tokenize(template.text)
    phrases = [_tokenize(text) for text in template.key_phrases or [template.text]]
    by_rarity = sorted(set(words), key=lambda word: (-idf[word], word))
    rare_words = by_rarity[: min(max_rare_words, (len(by_rarity) + 1) // 2)]
    weight_by_offset = {
        offset: idf[word] for offset, word in enumerate(words) if word in rare_words
    }

    def build_posting(
        offset: int,
        phrase_no: int = -1,
        phrase_offset: int = 0,
        phrase: Sequence[str] = (),
    ) -> dict:
        return {
            "word": words[offset],
            "offset": offset,
            "weight": weight_by_offset.get(offset, 0),
            "total_weight": sum(weight_by_offset.values()),
            "n_phrases": len(phrases),
            "phrase_no": phrase_no,
            "phrase": " ".join(phrase),
            "phrase_offset": phrase_offset,
            "phrase_words": len(phrase),
        }

    yield from map(build_posting, weight_by_offset)
    for phrase_no, phrase in enumerate(phrases):
        starts = [
            i
            for i in range(len(words))
            if phrase and words[i : i + len(phrase)] == phrase
        ]
        if not starts:
            raise ValueError(
                f"a key phrase of {template.label} is empty or not in its text"
            )
        rarest_offset = max(
            range(starts[0], starts[0] + len(phrase)), key=lambda i: idf[words[i]]
        )
        yield build_posting(rarest_offset, phrase_no, starts[0], phrase)


def _align_postings(docs: DataFrame, postings: list[dict]) -> DataFrame:
    """Join document words to their postings and compute the implied template ``start``.

    ``verified`` is the index of the posting's key phrase, if it has one and the phrase occurs at
    the expected position in the document. Otherwise it is null.
    """
    indexed_words = {posting["word"].encode() for posting in postings}
    max_phrase_length = max(posting["phrase_words"] for posting in postings)
    occurrences = map_texts(
        partial(_find_occurrences, indexed_words, max_phrase_length),
        f"array<{_OCCURRENCE_SCHEMA}>",
    )
    # Safe to broadcast: the index size depends only on the templates.
    index = broadcast(docs.sparkSession.createDataFrame(pa.Table.from_pylist(postings)))
    start = col("position") - col("offset")
    first_word = start + col("phrase_offset")
    context_offset = (first_word - col("context_start")).cast("int")
    actual_phrase = when(
        context_offset >= 0,
        ngram_at("context", context_offset, col("phrase_words").cast("int")),
    )
    verified = when(
        (col("phrase_no") >= 0) & (actual_phrase == col("phrase")), col("phrase_no")
    )
    return (
        docs.select(document_key(), "text")
        .select("document", inline(occurrences))
        .join(index, "word")
        .withColumns({"start": start, "first_word": first_word, "verified": verified})
        .select(
            *("document", "template", "label", "start", "first_word", "verified"),
            *("offset", "weight", "total_weight", "n_phrases"),
        )
    )


def _find_matches(aligned_postings: DataFrame, position_tolerance: int) -> DataFrame:
    """Score each occurrence of a template's first key phrase that aligns with all its others."""
    start_window = Window.partitionBy("document", "template").orderBy("start")
    tolerance_window = start_window.rangeBetween(
        -position_tolerance, position_tolerance
    )
    matched_postings = collect_set(struct("offset", "weight")).over(tolerance_window)
    matched_weight = aggregate(
        "found.weight", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        aligned_postings.repartition("document")
        .distinct()
        .withColumns(
            {
                "found": matched_postings,
                "phrases": collect_set("verified").over(tolerance_window),
            }
        )
        .filter((col("verified") == 0) & (size("phrases") == col("n_phrases")))
        .withColumn("score", matched_weight / col("total_weight"))
    )
