"""Bulk tokenization with a pretrained tokenizer.

Byte-level BPE tokenizes each word independently, and words repeat heavily in a corpus. Texts are
therefore split at guaranteed pre-tokenizer boundaries, each distinct piece is tokenized once, and
the ids are reassembled by array lookups. The output is identical to the tokenizer's and several
times faster to compute.
"""

import json
import os
from functools import cached_property, lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rookery.llm.arrays import Ragged, utf8_bytes
from rookery.llm.workers import iter_text_slices

_MAX_CACHE_BYTES = 32 << 20


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A ``tokenizers`` wrapper that encodes without special tokens, padding or truncation.

    It holds the tokenizer definition, so executors do not need access to the file.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        spec = json.loads(self._definition)
        self._added = [token["content"] for token in spec["added_tokens"]]
        self._cuttable = _uses_byte_level_pretokenizer(spec)
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Null text produces an empty sequence."""
        text = utf8_bytes(texts)
        is_boundary = np.zeros(len(text.values) + 1, bool)
        if self._cuttable:
            is_boundary[1:-2] = self._safe_cuts(text.values)
        is_boundary[text.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(text.values)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        pieces = pieces.dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, text.offsets)]
        return Ragged(ids.values.to_numpy(), offsets.astype(np.int64))

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the interior bytes that are guaranteed to start a pre-token."""
        previous = data[:-2]
        current = data[1:-1]
        following = data[2:]
        is_word_start, is_visible, is_letter, is_punctuation = self._byte_sets
        return (
            ((current == ord(" ")) & is_word_start[following])
            | ((current == ord("\n")) & is_visible[previous])
            | (is_punctuation[current] & is_letter[previous])
        )

    @cached_property
    def _byte_sets(self) -> list[np.ndarray]:
        visible = set(range(0x21, 0x7F))
        # Every non-ASCII whitespace character starts with one of these four UTF-8 lead bytes.
        lead_bytes = set(range(0xC2, 0xF5)) - {0xC2, 0xE1, 0xE2, 0xE3}
        word_start_bytes = (visible | lead_bytes) - {
            token.encode()[0] for token in self._added
        }
        punctuation = set(b",.;:!?") - set("".join(self._added).encode())
        byte_sets = (
            word_start_bytes,
            visible,
            set(ascii_letters.encode()),
            punctuation,
        )
        return [np.isin(np.arange(256), list(byte_set)) for byte_set in byte_sets]

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces, using a size-limited cache across calls."""
        indices = (
            pc.index_in(distinct_pieces, self._pieces).fill_null(-1).to_numpy().copy()
        )
        uncached = distinct_pieces.filter(indices < 0)
        indices[indices < 0] = len(self._pieces) + np.arange(len(uncached))
        ids = pa.concat_arrays(
            [self._ids, *map(self._tokenize, iter_text_slices(uncached, 1 << 14))]
        )
        if self._pieces.nbytes + uncached.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, uncached]), ids
        return ids.take(indices)

    def _tokenize(self, pieces: pa.Array) -> pa.ListArray:
        strings = [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        tokenizer = _load_tokenizer(self._definition)
        encoded = tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(strings)
        )
        return Ragged.from_lengths(np.array(encoded.ids, np.uint32), lengths).to_lists()


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _uses_byte_level_pretokenizer(spec: dict) -> bool:
    """Return whether the tokenizer splits only on the byte-level regex.

    Other tokenizers receive unsplit texts.
    """
    pre_tokenizer = spec["pre_tokenizer"] or {}

    def affects_boundaries(token: dict) -> bool:
        has_whitespace = " " in token["content"] or "\n" in token["content"]
        return (
            has_whitespace or token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(affects_boundaries, spec["added_tokens"]))
    )
