"""Tokenizes text batches with a per-word cache, matching the tokenizer library's output exactly.

Texts are split at safe boundaries, where concatenating the parts' token ids gives the ids of the
full text. This avoids passing long texts to the library or re-encoding cached words.
"""

import os
import re
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from grovecast.llm.words import Words, lengths_to_offsets

DEFAULT_VOCABULARY = "word_bpe_49k.json"
CACHE_BYTES = 64 * 2**20

_WORDS_PER_CALL = 512
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PROBE_TEXT = (
    " It's 12 o'clock,  naïve café!\n\n\tTwo \n lines (and 東京)... \r\nEnd   it. "
)


def get_default_vocabulary_path() -> str:
    """Return the path of the default vocabulary file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("Pass the path of a vocabulary file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _split_on_pattern(pattern: str, texts: pa.Array) -> Words:
    word_lists = [re.split(pattern, text) for text in texts.to_pylist()]
    return Words.from_lists(pa.array(word_lists, pa.list_(pa.string())))


# Splitters for tokenizers that, respectively, drop whitespace, attach a space to the next word, or
# add a prefix space to every text. The last never splits and is the fallback for all others.
_SPLITTERS: tuple[Callable[[pa.Array], Words], ...] = (
    Words.of,
    partial(_split_on_pattern, r"(?<=\S)(?= \S)"),
    partial(_split_on_pattern, r"(?<=\w) (?=\w)"),
    partial(_split_on_pattern, r"(?!)"),
)


class Tokenizer:
    """A caching wrapper for a Hugging Face (``.json``) or SentencePiece (``.model``) tokenizer.

    No special tokens are added, and truncation and padding are disabled. The finest-grained
    splitter that reproduces the library's token ids on a probe text is assumed to be safe.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            self._library = sentencepiece.SentencePieceProcessor(model_file=path)
        else:
            self._library = tokenizers.Tokenizer.from_file(path)
            self._library.no_truncation()
            self._library.no_padding()
        self._cached_words = pa.array([], pa.string())
        self._cached_ids = pa.array([], _TOKEN_IDS_TYPE)
        self.split = next(filter(self._is_safe, _SPLITTERS))

    def ids_by_word(self, words: Words) -> pa.ListArray:
        """Return the token ids of each vocabulary entry. ``words`` must come from ``split``."""
        vocabulary = words.vocabulary.cast(pa.string())
        vocab_indices = pc.index_in(self._cached_words, value_set=vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = np.flatnonzero(
            vocab_indices.is_valid()
        )

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._cached_words) + np.arange(
            len(cache_misses)
        )
        new_words = vocabulary.take(cache_misses)
        new_ids = [
            self._encode(list(batch))
            for batch in batched(new_words.to_pylist(), _WORDS_PER_CALL)
        ]
        self._cached_words = pa.concat_arrays([self._cached_words, new_words])
        self._cached_ids = pa.concat_arrays([self._cached_ids, *new_ids])

        token_ids = self._cached_ids.take(cache_indices)
        if self._cached_words.nbytes + self._cached_ids.nbytes > CACHE_BYTES:
            self._cached_words, self._cached_ids = vocabulary, token_ids
        return token_ids

    def _encode(self, words: list[str]) -> pa.ListArray:
        if isinstance(self._library, sentencepiece.SentencePieceProcessor):
            return pa.array(self._library.encode(words, num_threads=1), _TOKEN_IDS_TYPE)
        encoding = self._library.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        offsets = pa.array(lengths_to_offsets(lengths), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))

    def _is_safe(self, splitter: Callable[[pa.Array], Words]) -> bool:
        words = splitter(pa.array([_PROBE_TEXT]))
        token_ids = self._encode(
            words.vocabulary.take(words.codes).to_pylist()
        ).to_pylist()
        return [list(chain.from_iterable(token_ids))] == self._encode(
            [_PROBE_TEXT]
        ).to_pylist()


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer, cached per Python worker. ``path`` must exist on every executor."""
    return Tokenizer(path)
