"""Word splitting and shingling for text batches. Words are delimited by ASCII whitespace."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from shelfcast.llm.workers import map_texts, lengths_to_offsets

# Reserves six bits of a positive 64-bit integer for encoding the shingle's frequency.
SHINGLE_BITS = 57


def word_count(text: Column | str) -> Column:
    """Count the words in each text, returning 0 for null."""
    return map_texts(
        text, lambda texts: pa.array(np.diff(split_words(texts)[1])), "bigint"
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the offsets that delimit each text's words."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    return words.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across tasks."""
    encoded = pc.dictionary_encode(words.cast(pa.large_binary()))
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()]


def hash_ngrams(hashes: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Hash each text's word n-grams in order. A text under `n` words yields one hash, or none if it has no words."""
    words_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    combined = hashes.copy()
    for step in range(1, n):
        extended = _splitmix64_mix(combined[:-step]) + hashes[step:]
        np.copyto(combined[:-step], extended, where=words_remaining[:-step] > step)
    ngrams = (_splitmix64_mix(combined) >> (64 - SHINGLE_BITS)).view(np.int64)
    return [
        ngrams[start : max(end - n + 1, min(start + 1, end))]
        for start, end in pairwise(offsets.tolist())
    ]


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `n`-word shingle hashes, after ASCII lowercasing."""
    words, offsets = split_words(pc.ascii_lower(texts))
    return [
        sorted_distinct(ngrams) for ngrams in hash_ngrams(hash_words(words), offsets, n)
    ]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, but several times faster on short integer arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
