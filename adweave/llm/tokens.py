"""Token ids of whole texts, each distinct word encoded once per task.

The tokenizer must treat white space as a boundary that leaves no token, as
BPE vocabularies with word-end marks do. The ids of a text are then those of
its words, one after another.
"""

from __future__ import annotations

import os
import string
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from adweave.llm.textblock import TextBlock

# Spark already runs one task per core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

MAX_KNOWN_WORDS = 1_000_000
# Words of letters that one call encodes as a single text.
JOINED_WORDS = 200

_ALNUM = np.isin(np.arange(256), list(range(48, 58)) + list(range(65, 91)) + list(range(97, 123)))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


_WARM: dict[str, WordTokenizer] = {}


class WordTokenizer:
    """Encodes blocks of texts with a table of the words met so far.

    The table starts afresh once it holds a million words, which bounds its
    memory and changes no result. Where the tokenizer folds case, words are
    looked up in lower case; signs that the tokenizer always parts from letters
    and digits count as words of their own next to one. Neither holds for blocks
    with the mark that opens the vocabulary's special tokens.

    New words of letters alone are encoded many at a time where the vocabulary
    marks the last token of a word, which tells where each word's ids end.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._folds = self._tokenizer.normalizer is not None and self._tokenizer.normalizer.normalize_str("A") == "a"
        self._stop = np.isin(np.arange(256), [ord(sign) for sign in string.punctuation if self._parts_from_letters(sign)])
        self._closes = self._closing_tokens()
        self._forget()

    @classmethod
    def shared(cls, path: str) -> WordTokenizer:
        """The tokenizer of this Python worker, which later tasks find warm."""
        if path not in _WARM:
            _WARM[path] = cls(path)
        return _WARM[path]

    def _parts_from_letters(self, sign: str) -> bool:
        """Whether a sign never shares a token with a letter or digit beside it."""
        split = self._tokenizer.pre_tokenizer
        # An apostrophe opens endings such as 's.
        return sign != "'" and split is not None and len(split.pre_tokenize_str(f"a{sign}a1{sign}1")) == 6

    def _closing_tokens(self) -> np.ndarray | None:
        """For each id, whether its token ends a word; None if the vocabulary does not tell."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            return None
        vocabulary = self._tokenizer.get_vocab()
        closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        return closes

    def _forget(self) -> None:
        self._place: dict[int, int] = {}
        self._ids = np.empty(0, dtype=np.uint32)
        self._starts = np.zeros(1, dtype=np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(sizes.sum())), sizes

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters, joined to longer texts."""
        if self._closes is not None:
            joined = [" ".join(words[i : i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)]
            ids, _ = self._encode(joined)
            ends = np.flatnonzero(self._closes[ids]) + 1
            # Each word ends at least once, so equal numbers mean once each.
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=0)
        return self._encode(words)

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        letters, others = {}, {}
        for h, word in zip(hashes, words):
            text = word.decode("utf-8", "replace")
            (letters if text.isalpha() else others)[h] = text
        for known, encode in ((letters, self._encode_letters), (others, self._encode)):
            fresh, sizes = encode(list(known.values()))
            self._place.update(zip(known, range(len(self._place), len(self._place) + len(known))))
            self._ids = np.concatenate([self._ids, fresh])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes)])

    def _parts(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = block.words()
        plain, stop = _ALNUM[block.data], self._stop[block.data]
        cuts = np.flatnonzero((plain[:-1] & stop[1:]) | (stop[:-1] & plain[1:])) + 1
        return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, ``end_id`` after each, and where each text ends."""
        if any(b"<|" in text for text in texts):
            block = TextBlock(texts)
            starts, ends = block.words()
        else:
            block = TextBlock(texts)
            if self._folds:
                block.data = _LOWER[block.data]
            starts, ends = self._parts(block)
        unique, first, which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self._place) > MAX_KNOWN_WORDS:
            self._forget()
        new = [(h, i) for h, i in zip(unique.tolist(), first.tolist()) if h not in self._place]
        if new:
            raw = block.data.tobytes()
            self._learn([h for h, _ in new], [raw[starts[i] : ends[i]] for _, i in new])
        place = np.fromiter(map(self._place.__getitem__, unique.tolist()), dtype=np.int64, count=len(unique))[which]

        sizes = self._starts[place + 1] - self._starts[place]
        before = np.concatenate([[0], np.cumsum(sizes)])
        text_ends = before[np.searchsorted(starts, block.ends)] + np.arange(1, block.n + 1)
        out = np.full(text_ends[-1], end_id, dtype=np.uint32)
        inside = np.ones(len(out), dtype=bool)
        inside[text_ends - 1] = False
        out[inside] = self._ids[np.repeat(self._starts[place] - before[:-1], sizes) + np.arange(before[-1])]
        return out, text_ends
