import os
import random
from string import ascii_letters, ascii_lowercase, digits, punctuation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from tokenizers import Tokenizer

from footfall.llm import queries
from footfall.llm.token_counts import count_texts, count_tokens, load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    read_rows,
    collect_and_check_rows,
    write_corpus,
)

FRAGMENTS = [
    "<|endoftext|>",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "aaaa",
    "000",
    "՘",
]
TEXT_STRATEGY = some.lists(
    some.sampled_from(FRAGMENTS) | some.text(max_size=6), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(queries.TOKENIZER)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, database=None, max_examples=200)
@given(some.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_batch_token_counts_match_reference_tokenizer(vocabulary, library_count, texts):
    counts = count_texts(vocabulary, [text.encode() for text in texts])
    assert list(counts) == list(map(library_count, texts))


@pytest.mark.parametrize(
    "alphabet",
    [ascii_lowercase, ascii_letters, digits, punctuation, "ACGT", "éü語の"],
    ids=["lower", "mixed", "digits", "punctuation", "bases", "wide"],
)
def test_long_word_token_count_matches_reference_tokenizer(
    vocabulary, library_count, alphabet
):
    texts = [
        "short",
        "".join(random.Random(0).choices(alphabet, k=50_000)),
        "",
        "last one",
    ]
    counts = count_texts(vocabulary, [text.encode() for text in texts])
    assert list(counts) == list(map(library_count, texts))


def test_counts_tokens_in_edge_case_rows_and_flags_over_limit(
    spark, vocabulary, library_count
):
    rows = [
        (1, "a a a", "a"),
        (2, "a a a a", "a"),
        (3, "=" * 100_001, "a"),
        *EDGE_CASE_DOCUMENTS,
    ]
    for row in collect_and_check_rows(
        count_tokens(create_df(spark, rows), vocabulary, limit=3), rows
    ):
        expected = library_count(row.text)
        assert (row.n_tokens, row.over_limit) == (expected, expected > 3)
        assert row.n_bytes == len((row.text or "").encode())


def test_query_counts_tokens_for_every_document(spark, sample_dir, library_count):
    expected = {
        row[0]: library_count(row[1]) for row in read_rows(sample_dir, "documents")
    }
    rows = queries.token_counts(spark, sample_dir).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert queries.token_counts(spark, write_corpus(tmp_path)).collect() == []
