"""Vectorized 64-bit hashing of words and word n-grams for batches of texts.

Texts are lowercased and split into words on ASCII whitespace.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hirescope.llm.batches import lengths_to_offsets, sorted_distinct

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, dictionary-encoded as indices into a vocabulary of hashes."""

    vocabulary: np.ndarray
    places: np.ndarray
    # The number of words in each text.
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts into words, hashing each distinct word once."""
        tokens = pc.ascii_split_whitespace(pc.utf8_lower(texts))
        is_word = pc.not_equal(tokens.values, "")
        word_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))
        encoded = tokens.values.filter(is_word).dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return cls(
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, distinct_words),
                np.uint64,
                len(distinct_words),
            ),
            encoded.indices.to_numpy(),
            np.diff(word_offsets[tokens.offsets.to_numpy()]),
        )

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.places)) - np.repeat(
            lengths_to_offsets(self.lengths)[:-1], self.lengths
        )

    def grams(self, max_n: int) -> np.ndarray:
        """Hash the n-gram ending at each word, returning one row for each n from 1 to `max_n`.

        Near the start of a text, n-grams are truncated to the available words.
        """
        text_starts = lengths_to_offsets(self.lengths)[:-1][self.lengths > 0]
        ngrams = np.empty((max_n, len(self.places)), np.uint64)
        ngrams[0] = self.vocabulary.take(self.places)
        for previous, current in zip(ngrams, ngrams[1:]):
            np.right_shift(previous[:-1], np.uint64(29), out=current[1:])
            current[1:] ^= previous[:-1]
            current *= _HASH_MULTIPLIER
            current[text_starts] = 0
            current += ngrams[0]
        return ngrams


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A text with fewer than `words_per_shingle` words is treated as a single shingle.
    """
    words = Words.of(texts)
    shingles = words.grams(words_per_shingle)[-1]
    bounds = lengths_to_offsets(words.lengths).tolist()
    return [
        (
            sorted_distinct(shingles[min(start + words_per_shingle, end) - 1 : end])
            if end > start
            else np.zeros(1, np.uint64)
        )
        for start, end in zip(bounds, bounds[1:])
    ]
