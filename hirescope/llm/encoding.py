"""Encode full texts into token ids that exactly match the output of a `tokenizers` tokenizer.

A byte-level tokenizer encodes each word independently, and words repeat across a corpus. Texts are
therefore split at guaranteed pre-tokenization boundaries, and each worker encodes each distinct
piece only once. This is several times faster and avoids building one huge encoding for a long
text. Other tokenizer types receive unsplit texts.
"""

import os
import string
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from hirescope.llm.batches import to_list_array, lengths_to_offsets
from hirescope.llm.documents import WHITESPACE

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 << 20

_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 32
_PIECES_PER_CALL = 512


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer for use in Spark tasks. Executors do not need the tokenizer file."""

    # The tokenizer and a per-worker cache mapping pieces to token ids.
    _shared: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Encoder":
        """Load a tokenizer JSON file, defaulting to the byte-level tokenizer in $TOKENIZER_DIR."""
        file = Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER))
        if file.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{file} is too large for a tokenizer")
        tokenizer = Tokenizer.from_file(str(file))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(spark.sparkContext.broadcast((tokenizer, {})))

    @property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, single-threaded by default because each task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._shared.value[0]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, without adding special tokens."""
        ids, indices, offsets = self._encode_pieces(texts)
        return np.diff(
            lengths_to_offsets(ids.value_lengths().to_numpy()[indices])[offsets]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        ids, indices, offsets = self._encode_pieces(texts)
        piece_ids = ids.take(indices)
        return piece_ids.values.to_numpy(), piece_ids.offsets.to_numpy()[
            offsets
        ].astype(np.int64)

    def _encode_pieces(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return token ids per distinct piece, dictionary indices and per-text piece offsets."""
        tokenizer = self.tokenizer
        cache = self._shared.value[1]
        pieces, offsets = _pretokenize(texts, tokenizer)
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = list(map(cache.get, distinct_pieces))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            batch_indices = cache_misses[start : start + _PIECES_PER_CALL]
            batch_pieces = distinct_pieces[batch_indices].tolist()
            encodings = tokenizer.encode_batch_fast(
                batch_pieces, add_special_tokens=False
            )
            for index, piece, encoding in zip(batch_indices, batch_pieces, encodings):
                packed[index] = array("i", encoding.ids).tobytes()
                if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
                    cache[piece] = packed[index]
        if len(cache) > _MAX_CACHED_PIECES:
            # Frequent pieces are cached early, so evict the newest entries first.
            while len(cache) > _MAX_CACHED_PIECES * 3 // 4:
                cache.popitem()
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids = to_list_array(
            np.frombuffer(b"".join(packed), np.int32), lengths_to_offsets(lengths)
        )
        return ids, dict_encoded.indices.to_numpy(), offsets


def _pretokenize(texts: pa.Array, tokenizer: Tokenizer) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently encodable pieces and return them with per-text offsets."""
    if not _splits_by_character_class(tokenizer):
        return texts, np.arange(len(texts) + 1)
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    starts = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data_buffer or b"", np.uint8)[starts[0] : starts[-1]]
    starts = starts - starts[0]

    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = _build_byte_boundary_table(tokenizer).ravel()[
        (data[:-1].astype(np.uint16) << 8) | data[1:]
    ]
    # No two-byte character from U+00C0 up is whitespace, so a space after one is a boundary.
    is_split[2:-1] |= (data[2:] == ord(" ")) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_split[starts] = True
    splits = np.flatnonzero(is_split)
    pieces = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(splits, starts)


def _splits_by_character_class(tokenizer: Tokenizer) -> bool:
    """Check if the tokenizer splits raw text into letter, digit, symbol or whitespace runs."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content.isascii()
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _build_byte_boundary_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of adjacent byte pairs that are always split, regardless of context."""
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    punctuation = list(string.punctuation.encode())
    is_split = np.zeros((256, 256), bool)
    is_split[np.ix_(alphanumeric + punctuation, list(WHITESPACE.encode()))] = True
    is_split[np.ix_(alphanumeric, punctuation)] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        token_bytes = list(token.content.encode())
        is_split[token_bytes[:-1], token_bytes[1:]] = False
    return is_split
