"""Count byte-level BPE tokens with merges vectorized across all words in a batch.

Texts are split into pre-tokens, which are deduplicated and concatenated into one numpy array. Each
round applies every pre-token's lowest-ranked merge and drops the pre-tokens with no merges left.
Only the final symbol counts are kept, not the token IDs.
"""

import json
import os
import sys
import unicodedata
from functools import cache, partial
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from footfall.llm.documents import text_or_empty
from footfall.llm.tasks import map_texts

# Byte-level pre-tokenization pattern. L and N are placeholders for the letter and number classes.
_PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"

# Bytes that map to themselves in a vocabulary file. The rest map in order to U+0100 onward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_NO_MERGE = np.iinfo(np.uint32).max
_END_SENTINEL = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    """A byte-level BPE tokenizer. The merge with rank r replaces ``pairs[r]`` with ``merged[r]``.

    ``joinable[a, b]`` is true if any merge joins a token ending in byte a to one starting with b.
    """

    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    joinable: np.ndarray
    pre_token: "regex.Pattern"
    special: "regex.Pattern"


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver needs the file. Tokenizers other than plain byte-level BPE raise ``ValueError``.
    """
    config = json.loads(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())
    if not _is_plain_byte_level(config):
        raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")
    token_ids = config["model"]["vocab"]
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_chars = [
        chr(0x100 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]
    boundary_pairs = {(left[-1], right[0]) for left, right in merges}
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    return Vocabulary(
        np.array([token_ids[char] for char in byte_chars], np.int32),
        pd.Index(
            [token_ids[left] << 32 | token_ids[right] for left, right in merges],
            dtype=np.int64,
        ),
        np.array([token_ids[left + right] for left, right in merges], np.int32),
        np.array(
            [
                [(left, right) in boundary_pairs for right in byte_chars]
                for left in byte_chars
            ]
        ),
        _pre_token_pattern(),
        regex.compile("|".join(map(regex.escape, special_tokens)) or "(?!)"),
    )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 1024
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` columns for each full text.

    No special tokens are added, and any that appear in the text count as one token each. Null or
    empty text has 0 bytes and 0 tokens. A text with exactly ``limit`` tokens is within the limit.
    Rows are counted independently without a shuffle, so duplicate rows get the same result.
    Existing output columns are replaced, other columns are preserved, and empty input yields empty
    output.
    """
    counted = docs.withColumns(
        {
            "n_bytes": octet_length(text_or_empty()).cast("long"),
            "n_tokens": map_texts(partial(count_texts, vocabulary), "long"),
        }
    )
    return counted.withColumn("over_limit", col("n_tokens") > limit)


def count_texts(vocabulary: Vocabulary, texts: list[bytes]) -> np.ndarray:
    """Return the token count of each UTF-8 text."""
    pre_tokens = []
    text_offsets = [0]
    special_counts = []
    for text in texts:
        parts = vocabulary.special.split(text.decode(errors="replace"))
        for part in parts:
            pre_tokens += vocabulary.pre_token.findall(part)
        text_offsets.append(len(pre_tokens))
        special_counts.append(len(parts) - 1)
    encoded = pa.array(pre_tokens, pa.large_string()).dictionary_encode()
    counts = _count_bpe_tokens(vocabulary, encoded.dictionary)[
        encoded.indices.to_numpy()
    ]
    return np.diff(np.append(0, counts.cumsum())[text_offsets]) + special_counts


def _count_bpe_tokens(
    vocabulary: Vocabulary, pre_tokens: pa.LargeStringArray
) -> np.ndarray:
    """Return the number of symbols in each pre-token after applying all merges.

    A sequence needs one round per distinct merge, which means thousands for a long run of letters.
    Pre-tokens are therefore first split at boundaries no merge can cross, which preserves counts.
    """
    if not len(pre_tokens):
        return np.zeros(0, np.int64)
    _, offsets, data = pre_tokens.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(pre_tokens) + 1)
    data = np.frombuffer(data, np.uint8, offsets[-1])
    split_offsets = np.union1d(
        offsets, np.flatnonzero(~vocabulary.joinable[data[:-1], data[1:]]) + 1
    )
    counts = _compute_merged_lengths(
        vocabulary, vocabulary.byte_ids[data], split_offsets
    )
    return np.add.reduceat(counts, np.searchsorted(split_offsets, offsets[:-1]))


def _compute_merged_lengths(
    vocabulary: Vocabulary, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Apply all merges to the sequences delimited by ``offsets`` and return their final lengths."""
    counts = np.zeros(len(offsets) - 1, np.int64)
    sequence_ids = np.arange(len(offsets) - 1)
    # End each sequence with a sentinel to prevent merges across sequence boundaries.
    symbols = np.insert(symbols, offsets[1:], _END_SENTINEL)
    lengths = np.diff(offsets) + 1
    ranks = _lookup_merge_ranks(vocabulary, symbols, np.roll(symbols, -1))

    while sequence_ids.size:
        starts = lengths.cumsum() - lengths
        min_ranks = np.minimum.reduceat(ranks, starts)
        done = min_ranks == _NO_MERGE
        counts[sequence_ids[done]] = lengths[done] - 1

        keep_mask = np.repeat(~done, lengths)
        merge_indices = _drop_overlapping_pairs(
            np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
        )
        symbols[merge_indices] = vocabulary.merged[ranks[merge_indices]]
        keep_mask[merge_indices + 1] = False

        new_indices = keep_mask.cumsum() - 1
        lengths = np.diff(new_indices[starts + lengths - 1], prepend=-1)[~done]
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        sequence_ids = sequence_ids[~done]
        changed = np.concatenate(
            [new_indices[merge_indices] - 1, new_indices[merge_indices]]
        )
        ranks[changed] = _lookup_merge_ranks(
            vocabulary, symbols[changed], symbols[changed + 1]
        )
    return counts


def _lookup_merge_ranks(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's merge rank. Unknown pairs get -1, which wraps around to ``_NO_MERGE``."""
    return vocabulary.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
        np.uint32
    )


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in runs of overlapping pairs like "aaaa"."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(starts, prepend=-2) > 1, starts, 0)
    )
    return starts[(starts - run_start) % 2 == 0]


@cache
def _pre_token_pattern() -> regex.Pattern:
    """Build the pre-tokenization pattern for the Unicode version that ``tokenizers`` supports.

    ``regex`` may recognize newer letters that ``tokenizers`` treats as punctuation. Only code
    points unassigned in Python's Unicode database can differ, so those are checked against
    ``tokenizers``.
    """
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    unassigned = (char for char in alphanumerics if unicodedata.category(char) == "Cn")
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    unsupported = [char for char in unassigned if len(pre_tokenize(f"!{char}")) == 1]
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(unsupported), lambda item: ord(item[1]) - item[0]
        )
    ]
    excluded = "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs) or "!"
    letters = rf"[a-zA-Z[\p{{L}}--[{excluded}]]]"
    numbers = rf"[\p{{N}}--[{excluded}]]"
    return regex.compile(_PRE_TOKEN.format(L=letters, N=numbers), regex.VERSION1)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
