"""Vectorized word splitting for batches of texts, with no per-word Python loop."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from curbledger.llm.arrays import Batches, binary_array, chunk_by_size, sizes_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SLICE_BYTES = 4 << 20


def slice_text_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Slice batches at row boundaries to limit how much ``text`` a task processes at once."""
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[chunk]
        # Workers are reused across tasks, and NumPy cannot use freed memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()


def concat_utf8(texts: pa.Array, ending: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by ``ending``, and return the bytes and text offsets."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", ending)
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def dictionary_encode_pieces(
    data: bytes, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split ``data`` at ``offsets``; return the distinct pieces and each piece's index in them."""
    encoded = binary_array(np.frombuffer(data, np.uint8), offsets).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` index ``vocabulary``; text i has ``sizes[i]`` words."""

    vocabulary: pa.Array
    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Lowercase A to Z and split on the given ASCII separators."""
        data, offsets = concat_utf8(texts, ending=separators[:1])
        is_in_word = data.translate(
            bytes(code not in separators for code in range(256))
        )
        edges = np.flatnonzero(np.diff(np.frombuffer(is_in_word, bool), prepend=False))
        starts, ends = edges[0::2], edges[1::2]
        word_bytes = data.lower().translate(None, separators)
        vocabulary, codes = dictionary_encode_pieces(
            word_bytes, sizes_to_offsets(ends - starts)
        )
        return cls(vocabulary, codes, np.diff(np.searchsorted(starts, offsets)))

    def vocabulary_hashes(self) -> np.ndarray:
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word in the texts."""
        return self.vocabulary_hashes()[self.codes]
