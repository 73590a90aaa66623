"""Tokenize full texts with a ``tokenizers`` file (.json) or a SentencePiece model (.model)."""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from orderlake.llm.batches import lengths_to_offsets, split_words

REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 40

_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_PROBE_TEXT = " It's\t12 o'clock,\r\n\nhigh  time!\x0bÉté\x0c-\u0301 \u0301x "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file's contents, so executors need no local copy. ``version`` hashes them and the library version."""

    version: str
    is_json: bool
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
        library = tokenizers if path.suffix == ".json" else sentencepiece
        content = path.read_bytes()
        return cls(
            hashlib.sha256(content + library.__version__.encode()).hexdigest(),
            library is tokenizers,
            content,
        )


class Encoder:
    """Encodes text exactly as the tokenizer library would, without special tokens, truncation or padding.

    If the tokenizer uses whitespace only to separate words, texts are encoded word by word. Each process caches the
    token ids of up to ``REMEMBERED_WORDS`` words, so the library is called only for rare words.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._library, vocab_size = (
            _load_huggingface_tokenizer
            if vocabulary.is_json
            else _load_sentencepiece_tokenizer
        )(vocabulary.content)
        self.dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        text_tokens, *word_tokens = self._library([_PROBE_TEXT, *_PROBE_TEXT.split()])
        self.ignores_spacing = text_tokens == list(chain.from_iterable(word_tokens))
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.ignores_spacing:
            return self._encode_whole(texts.to_pylist())
        words = split_words(texts)
        packed = pa.array(self._packed_ids(words.vocabulary), pa.large_binary()).take(
            words.codes
        )
        _, byte_offsets, content = packed.buffers()
        token_offsets = (
            np.frombuffer(byte_offsets, np.int64)[words.bounds] // self.dtype.itemsize
        )
        return np.frombuffer(content, self.dtype, token_offsets[-1]), token_offsets

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._library(texts)
        return np.fromiter(
            chain.from_iterable(encoded), self.dtype
        ), lengths_to_offsets([len(ids) for ids in encoded])

    def _packed_ids(self, vocabulary: pa.Array) -> list[bytes]:
        words = vocabulary.to_numpy(zero_copy_only=False)
        packed = list(map(self._remembered.get, words))
        miss_indices = [i for i, ids in enumerate(packed) if ids is None]
        uncached = words[miss_indices].tolist()
        batches = (
            uncached[start : start + _WORDS_PER_CALL]
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        )
        encoded = list(chain.from_iterable(map(self._encode_words, batches)))
        for i, ids in zip(miss_indices, encoded):
            packed[i] = ids
        self._remember(uncached, encoded)
        return packed

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words as one delimited text, which is much cheaper, or individually if any contains the separator."""
        separator_ids, joined_ids = self._library(
            [_SEPARATOR, f" {_SEPARATOR} ".join([*words, ""])]
        )
        ids = np.array(joined_ids, self.dtype)
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        starts = np.append(0, ends[:-1] + 1)
        if len(ends) != len(words):
            ids, offsets = self._encode_whole(words)
            starts, ends = offsets[:-1], offsets[1:]
        content, itemsize = ids.tobytes(), ids.itemsize
        return [
            content[start:end]
            for start, end in zip(
                (starts * itemsize).tolist(), (ends * itemsize).tolist()
            )
        ]

    def _remember(self, words: list[str], encoded: list[bytes]) -> None:
        """Cache encoded words. A full cache still admits a few by evicting its newest entries, which are the rarest."""
        cache = self._remembered
        admitted = words[: max(REMEMBERED_WORDS - len(cache), len(words) // 8)]
        while cache and len(cache) + len(admitted) > REMEMBERED_WORDS:
            cache.popitem()
        cache.update(
            (word, ids)
            for word, ids in zip(admitted, encoded)
            if len(word) <= MAX_CACHED_WORD_LENGTH
        )


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return this process's cached encoder, which is reused across tasks."""
    return Encoder(vocabulary)


_BatchEncodeFn = Callable[[list[str]], list[list[int]]]


def _load_huggingface_tokenizer(content: bytes) -> tuple[_BatchEncodeFn, int]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        batches = (texts[start : start + 1024] for start in range(0, len(texts), 1024))
        return [
            encoding.ids
            for batch in batches
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    return encode, tokenizer.get_vocab_size()


def _load_sentencepiece_tokenizer(content: bytes) -> tuple[_BatchEncodeFn, int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: processor.encode(texts, num_threads=1), processor.vocab_size()
