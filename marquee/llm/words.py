"""Hashes of the words of many texts at once, as numpy arrays.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A word's hash sums its bytes times a fixed odd number for each place in the word,
so a whole batch of texts needs a handful of array operations and no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

_PLACES = 4096
_FACTORS = np.random.default_rng(20_011).integers(0, 2**63, _PLACES, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
BATCH_BYTES = 2_000_000


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of some texts: ``hashes``, byte ``starts`` and ``ends`` within the
    lower-cased texts laid end to end, and ``first``, where each text's words begin
    (one more entry than texts)."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        joined = np.frombuffer(b"\n".join(t.lower() for t in texts) + b"\n", np.uint8)
        lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        self.text_starts = np.cumsum(lengths) - lengths
        space = _SPACE[joined]
        before = np.concatenate([[True], space[:-1]])
        self.starts = np.flatnonzero(~space & before)
        self.ends = np.flatnonzero(space & ~before)
        self.first = np.searchsorted(self.starts, np.append(self.text_starts, len(joined)))
        if len(self.starts):
            word_at = np.zeros(len(joined), np.int64)
            word_at[self.starts] = self.starts
            place = np.arange(len(joined)) - np.maximum.accumulate(word_at)
            terms = np.where(space, 0, joined + np.uint64(1)).astype(np.uint64) * _FACTORS[place % _PLACES]
            sizes = self.ends - self.starts
            self.hashes = mix(np.add.reduceat(terms, self.starts) + sizes.astype(np.uint64))
            # Beyond _PLACES the factors would repeat, so such words are hashed one by one.
            for k in np.flatnonzero(sizes > _PLACES):
                self.hashes[k] = xxhash.xxh3_64_intdigest(joined[self.starts[k] : self.ends[k]].tobytes())
        else:
            self.hashes = np.zeros(0, np.uint64)


def in_batches(texts: Sequence[bytes] | Sequence[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``BATCH_BYTES`` together; a longer text is alone."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > BATCH_BYTES:
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)


def runs_of(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive word hashes, in order."""
    n = len(hashes) - width + 1
    total = np.zeros(max(n, 0), np.uint64)
    for k in range(width if n > 0 else 0):
        total += hashes[k : k + n] * _FACTORS[k]
    return mix(total)
