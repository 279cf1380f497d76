"""Encode batches of texts using a Hugging Face ``tokenizers`` definition."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbledger.llm.arrays import chunk_by_size, list_array, sizes_to_offsets
from curbledger.llm.words import dictionary_encode_pieces, concat_utf8

_BYTES_PER_CALL = 16 << 10
_MAX_CACHE_BYTES = 32 << 20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def load_encoder(definition: str) -> "Encoder":
    """Return the fastest encoder that gives exact results for this JSON tokenizer definition."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config.get("added_tokens") or [])
    )
    return (CachingEncoder if is_plain_byte_level else Encoder)(definition)


class Encoder:
    """Encodes whole texts, treating special token strings as ordinary text."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        encoded = [self._ids(text) for text in texts.to_pylist()]
        return np.fromiter(chain(*encoded), np.int32), np.fromiter(
            map(len, encoded), np.int64
        )

    def _ids(self, text: str | list[str]) -> list[int]:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return self._tokenizer.encode_batch_fast([text], **options)[0].ids


class CachingEncoder(Encoder):
    """Produces the same ids as ``Encoder``, but caches them to avoid re-encoding repeated words.

    A byte-level tokenizer encodes words independently. Texts are split only where the tokenizer is
    guaranteed to split them too, and the ids of the pieces are stored in a size-bounded cache.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._pieces = pa.array([], pa.binary())
        self._piece_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = concat_utf8(texts)
        split_points = _find_safe_split_points(data, text_bounds)
        pieces, codes = dictionary_encode_pieces(data, split_points)
        ids = self._ids_of_pieces(pieces).take(codes)
        text_offsets = ids.offsets.to_numpy()[
            np.searchsorted(split_points, text_bounds)
        ]
        return ids.flatten().to_numpy(), np.diff(text_offsets).astype(np.int64)

    def _ids_of_pieces(self, pieces: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        ids = pa.concat_arrays([self._piece_ids, self._encode_pieces(misses)])
        if ids.nbytes + self._pieces.nbytes + misses.nbytes <= _MAX_CACHE_BYTES:
            self._pieces, self._piece_ids = (
                pa.concat_arrays([self._pieces, misses]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece.

        Tokens map to their text byte for byte, so token lengths determine the piece boundaries.
        """
        sizes = pc.binary_length(pieces).to_numpy()
        texts = pieces.cast(pa.string()).to_numpy(zero_copy_only=False)
        id_chunks = (
            self._ids(texts[chunk].tolist())
            for chunk in chunk_by_size(sizes, _BYTES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_chunks), np.int32)
        bounds = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), sizes_to_offsets(sizes)
        )
        return list_array(ids, np.diff(bounds))


def _find_safe_split_points(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Return offsets of text bounds, ASCII word ends, and whitespace before a visible character."""

    def byte_mask(codes: set[int]) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(code in codes for code in range(256))), bool
        )

    letters = {code for code in range(128) if chr(code).isalpha()}
    visible = set(range(0x21, 0x100)) - set(_UNICODE_SPACE_LEAD_BYTES)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_bounds] = True
    precedes_visible = byte_mask(visible)[1:] & ~is_split[1:-1]
    is_split[1:-1] |= byte_mask(letters)[:-1] & byte_mask(set(range(128)) - letters)[1:]
    is_split[:-2] |= byte_mask(set(b" \n"))[:-1] & precedes_visible
    is_split[1:-1] |= byte_mask(set(b"\n"))[:-1] & precedes_visible
    return np.flatnonzero(is_split)
