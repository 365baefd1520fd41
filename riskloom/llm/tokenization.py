"""Pretrained tokenizers, loaded on the driver and run on executors."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from riskloom.llm.words import Words, to_binary_array, offsets

ID_TYPE = np.dtype("<u4")

# Maps UTF-8 texts to a flat array of token ids and each text's offsets into that array.
Encoder = Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]

# Tokenizer steps that use no context across whitespace, or between a letter and a following
# period or comma.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORDWISE_SPLITS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]

_REMEMBERED_WORDS = 600_000
_WORDS_PER_CALL = 256
_DIVIDER = b" \x01 "
_STOP_AFTER_LETTER = re.compile(rb"[.,](?<=[a-z].)")

# UTF-8 lead bytes of combining marks, which may compose with only the lowercase form of a letter.
_COMBINING_MARKS = (b"\xcc", b"\xcd")


@dataclass(frozen=True)
class Tokenizer:
    """A serialized ``tokenizers`` or SentencePiece model. Never adds special tokens or truncates."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Read a ``.json`` or ``.model`` file from ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(path.read_bytes(), path.suffix == ".model")

    @property
    def version(self) -> str:
        """SHA-256 digest of the tokenizer file and its library's name and version."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        library_version = f"{library.__name__} {library.__version__}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def encoder(self) -> Encoder:
        """Create an encoder; call once per task. Invalid UTF-8 is replaced with U+FFFD."""
        if self.is_sentencepiece:
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: _flatten_token_ids(
                processor.encode(_decode_texts(texts), num_threads=1)
            )
        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()

        def encode(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
            # Encode one text per call so the library spawns no threads to compete with Spark tasks.
            encode_batch = partial(model.encode_batch_fast, add_special_tokens=False)
            return _flatten_token_ids(
                [encode_batch([text])[0].ids for text in _decode_texts(texts)]
            )

        config = json.loads(self.content)
        return (
            _CachedWordEncoder(encode, config)
            if _supports_per_word_encoding(config)
            else encode
        )


def _decode_texts(texts: Sequence[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _flatten_token_ids(
    token_ids: Sequence[Sequence[int]],
) -> tuple[np.ndarray, np.ndarray]:
    bounds = offsets([len(ids) for ids in token_ids])
    return np.fromiter(chain.from_iterable(token_ids), ID_TYPE, bounds[-1]), bounds


def _get_normalizers(config: dict) -> list[dict]:
    normalizer = config["normalizer"]
    return normalizer.get("normalizers", [normalizer]) if normalizer else []


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether per-word encoding is guaranteed to match encoding the whole text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in _get_normalizers(config))
        and first_step in _WORDWISE_SPLITS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


class _CachedWordEncoder:
    """Caches token ids per distinct word within a task. Same output, several times faster."""

    def __init__(self, encode: Encoder, config: dict) -> None:
        self._encode = encode
        self._divider = encode([_DIVIDER])[0]
        self._words = self._ids = pa.array([], pa.large_binary())
        self._ignores_case = {"type": "Lowercase"} in _get_normalizers(config)
        added_tokens = (
            token["content"].encode().lower() for token in config["added_tokens"]
        )
        self._delicate = (*_COMBINING_MARKS, *added_tokens)

    def __call__(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(list(map(self._plainer, texts)), fold_case=False)
        cache_indices = self._remember(words.vocabulary)
        ids_per_word = self._ids.take(cache_indices[words.codes])
        bounds = (
            offsets(pc.binary_length(ids_per_word).to_numpy())[words.bounds]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(ids_per_word.buffers()[2], ID_TYPE, bounds[-1]), bounds

    def _remember(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of every vocabulary word."""
        if len(self._words) > _REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            num_retained = _REMEMBERED_WORDS // 2
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(vocab_indices) + np.arange(len(miss_indices))
        new_words = vocabulary.take(miss_indices)
        word_batches = batched(
            new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        encoded_batches = map(self._encode_words, word_batches)
        id_arrays = (
            to_binary_array(ids, bounds * ID_TYPE.itemsize)
            for ids, bounds in encoded_batches
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *id_arrays])
        return cache_indices

    def _plainer(self, text: bytes) -> bytes:
        """Normalise text so ``Word``, ``word`` and ``word,`` can share a cache entry.

        The resulting token ids are unchanged.
        """
        lowered = text.lower()
        if any(pattern in lowered for pattern in self._delicate):
            return text
        return _STOP_AFTER_LETTER.sub(
            rb" \g<0>", lowered if self._ignores_case else text
        )

    def _encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words in one call, with a delimiter after each.

        Falls back to per-word encoding if the delimiter is not one token or a word yields its id.
        """
        if len(self._divider) == 1:
            ids, _ = self._encode([_DIVIDER.join([*words, b""])])
            ends = np.flatnonzero(ids == self._divider)
            if len(ends) == len(words):
                return np.delete(ids, ends), offsets(np.diff(ends, prepend=-1) - 1)
        return self._encode(words)
