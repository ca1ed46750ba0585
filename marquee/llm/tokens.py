"""Token ids of whole texts, with a cache of the words a worker has met.

A byte-pair tokenizer first cuts a text into words and then merges each word
on its own, so a text's ids are the ids of its words in order.  Natural text
repeats its words, and merging costs far more than a look-up.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator, Sequence

import numpy as np

from marquee.llm.words import in_batches

# White space that the two regular expression engines class differently.
_UNUSUAL_SPACE = "\x1c\x1d\x1e\x1f\x85"

# A word with the one space before it, or a run of white space.
_WORD_WITH_SPACE = re.compile(r" ?\S+|\s+(?!\S)|\s+")

WORDS_AT_ONCE = 1000
"""New words are encoded as one text of so many."""


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR.

    The text travels to the executors with the job, so only the session's own
    machine needs the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordCachedTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``max_words`` bounds the cache; when it is full it starts afresh, which
    costs time and never changes an id.
    """

    def __init__(self, definition: str, max_words: int = 1_200_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        # The tokenizer finds its added tokens before it cuts a text into words.
        self._uncut = [*_UNUSUAL_SPACE, *(t.content for t in self._tokenizer.get_added_tokens_decoder().values())]
        drops_space = self._tokenizer.normalizer is not None
        self._words = str.split if drops_space else _WORD_WITH_SPACE.findall
        # What stands between words that are encoded together: a character that the tokenizer
        # never joins with its neighbours and that has an id of its own.
        self._mark, self._between = ("\0", " \0 ") if drops_space else ("\n", "\n")
        self._mark_ids = self._tokenizer.encode(self._mark, add_special_tokens=False).ids
        self._cuts_tails = len(self._tokenizer.pre_tokenizer.pre_tokenize_str("a!")) == 2
        self._max_words = max_words
        self._known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", e.ids).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode the words that are not in the cache, in one call."""
        if len(self._known) > self._max_words:
            self._known.clear()
        new = [w for w in words if w not in self._known]
        cut = [self._without_tail(w) for w in new]
        parts = {p for both in cut for p in both}
        ids = {p: self._known[p] for p in parts if p in self._known}
        missing = [p for p in parts if p not in ids]
        alone = [p for p in missing if len(self._mark_ids) != 1 or self._mark in p or not p.strip()]
        ids.update(zip(alone, self._ids(alone), strict=True))
        together = [p for p in missing if p not in ids]
        ids.update(zip(together, self._ids_together(together), strict=True))
        self._known.update((w, ids[core] + ids[tail]) for w, (core, tail) in zip(new, cut, strict=True))

    def _without_tail(self, word: str) -> tuple[str, str]:
        """A word and the punctuation after it, which the tokenizer cuts off too if a letter
        stands before it.  Many new words are known ones with other punctuation."""
        core = word.rstrip(string.punctuation)
        if self._cuts_tails and core != word and "A" <= core[-1:] < "\u0250" and core[-1].isalpha():
            return core, word[len(core) :]
        return word, ""

    def _ids_together(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, from texts of many words, which cost less than a text for each."""
        texts = [self._between.join([*words[at : at + WORDS_AT_ONCE], ""]) for at in range(0, len(words), WORDS_AT_ONCE)]
        for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids = np.array(e.ids, "<u4")
            ends = np.flatnonzero(ids == self._mark_ids[0]) * 4
            found, start = ids.tobytes(), 0
            for end in ends.tolist():
                yield found[start:end]
                start = end + 4

    def encode(self, texts: Sequence[str]) -> Iterator[bytes]:
        """The ids of each text in order.  Texts are taken a few million characters at a
        time, since one call for all their new words costs far less than one for each text."""
        for start, end in in_batches(texts):
            cut = [None if any(s in t for s in self._uncut) else self._words(t) for t in texts[start:end]]
            self._learn(set().union(*filter(None, cut)))
            for text, words in zip(texts[start:end], cut, strict=True):
                yield next(self._ids([text])) if words is None else b"".join(map(self._known.__getitem__, words))


_TOKENIZERS: dict[int, WordCachedTokenizer] = {}


def worker_tokenizer(definition: str) -> WordCachedTokenizer:
    """This worker process's tokenizer for ``definition``, kept between tasks."""
    key = hash(definition)
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = WordCachedTokenizer(definition)
    return _TOKENIZERS[key]
