"""Tokenize text with a `tokenizers` file, caching the token ids of each distinct word.

A byte-level BPE never merges across the whitespace that starts a word, or between a word and its
trailing punctuation, so a text's ids are the concatenation of its words' ids. Most words repeat,
and a cache lookup is several times faster than re-encoding. Tokenizers without that guarantee fall
back to encoding whole texts.
"""

import json
import os
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollbook.llm.batches import to_binary_array, concat_ranges, lengths_to_offsets

# A task clears its word cache once it exceeds this size.
_CACHE_BYTES = 16 * 2**20
_WORDS_PER_CALL = 64
# In UTF-8, every non-ASCII whitespace character begins with one of these bytes.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BLANKS = bytes(chr(byte) in " \t\r\n" for byte in range(256))
_VISIBLE = bytes(
    byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)
)
_ASCII_LETTERS = bytes(bytes([byte]).isalpha() for byte in range(256))
_OTHER_ASCII = bytes(byte < 128 and not _ASCII_LETTERS[byte] for byte in range(256))


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A tokenizer definition, serialized with tasks so executors do not need the original file."""

    definition: str
    special_tokens_as_text: bool
    token_bytes: np.ndarray
    is_by_word: bool

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, special_tokens_as_text: bool = False
    ) -> "Vocabulary":
        """Load a tokenizer JSON file from `folder`, which defaults to `$TOKENIZER_DIR`.

        As in the `tokenizers` library, a special token that appears literally in a text is encoded
        as its own id unless `special_tokens_as_text` is set.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        # Unigram models store the vocabulary as (token, score) pairs in id order.
        ids = (
            vocab
            if isinstance(vocab, dict)
            else {token: i for i, (token, _) in enumerate(vocab)}
        )
        sizes = {token_id: len(token) for token, token_id in ids.items()}
        sizes |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        token_bytes = np.zeros(max(sizes) + 1, np.int32)
        token_bytes[list(sizes)] = list(sizes.values())
        return cls(
            definition,
            special_tokens_as_text,
            token_bytes,
            _is_plain_byte_level_bpe(config),
        )

    @property
    def id_type(self) -> str:
        """The smallest little-endian unsigned dtype that fits every token id."""
        return "<u2" if len(self.token_bytes) <= 2**16 else "<u4"


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check whether the tokenizer is a plain byte-level BPE that encodes words independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and config["model"].get("type") == "BPE"
        and not config["model"].get("dropout")
        and not config["model"].get("end_of_word_suffix")
        and not config["model"].get("continuing_subword_prefix")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )


class Encoder:
    """Batch text encoder with a per-task word cache."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = vocabulary.special_tokens_as_text
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content.encode() for token in added_tokens]
        self._forget()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, treating nulls as empty strings."""
        texts = texts.fill_null("")
        if self._vocabulary.is_by_word:
            ids, offsets = self._encode_by_word(texts)
        else:
            ids, offsets = self._encode_plainly(texts.to_pylist())
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_plainly(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        encoded = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return ids, lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes + self._ids.nbytes + self._offsets.nbytes > _CACHE_BYTES:
            self._forget()
        data, text_offsets = _to_bytes_and_offsets(texts)
        is_boundary = self._is_word_start(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        # Put cached words first so they keep their dictionary indices and new words are appended.
        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        self._words = dict_array.dictionary
        self._learn(self._words[num_cached:])

        word_indices = dict_array.indices.to_numpy()[num_cached:]
        starts = self._offsets[word_indices]
        lengths = self._offsets[word_indices + 1] - starts
        ids = self._ids[concat_ranges(starts, lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words in chunks, using token byte lengths to split ids by word."""
        data, offsets = _to_bytes_and_offsets(words)
        is_chunk_start = ~self._is_word_start(data)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        # A lone whitespace byte only looks like a word start because an unrelated word follows it.
        is_chunk_start[:-1] |= np.diff(offsets) == 1
        content = data.tobytes()
        chunks = [
            content[start:end].decode()
            for start, end in pairwise(offsets[is_chunk_start].tolist())
        ]
        ids, _ = self._encode_plainly(chunks)
        ends = np.searchsorted(
            lengths_to_offsets(self._vocabulary.token_bytes[ids]), offsets[1:]
        )
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])

    def _is_word_start(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries: one flag per byte, plus one for the end."""
        content = data.tobytes()

        def byte_mask(table: bytes) -> np.ndarray:
            return np.frombuffer(content.translate(table), bool)

        flags = np.zeros(len(data) + 1, bool)
        flags[:-2] = byte_mask(_BLANKS)[:-1] & byte_mask(_VISIBLE)[1:]
        flags[1:-1] |= byte_mask(_ASCII_LETTERS)[:-1] & byte_mask(_OTHER_ASCII)[1:]
        # Added tokens are extracted first, so whitespace before one stays with the preceding text.
        for token in self._added_tokens:
            match_start = content.find(token)
            while match_start >= 0:
                flags[max(match_start - 1, 0) : match_start + len(token)] = False
                match_start = content.find(token, match_start + 1)
        return flags

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated bytes and per-text offsets. `texts` must not contain nulls."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    content = pa.concat_arrays([texts]).buffers()[2] if offsets[-1] else b""
    return np.frombuffer(content, np.uint8, offsets[-1]), offsets
