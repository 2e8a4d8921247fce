"""Byte-level BPE token ids of whole texts, with each distinct piece of text encoded once.

A byte-level BPE first cuts a text into pieces (a word with the space before
it, a run of digits, of signs, or of white space) and encodes each piece by
itself. Pieces repeat a lot, so a batch is cut in numpy, the tokenizer encodes
the pieces it has not seen, and the ids of the texts are put together from
those. Texts with characters beyond the Latin blocks, or with a special token
written out, go through the tokenizer whole.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from salescast.llm.textarrays import mix, powers

_LATIN = 0x250
_SPACE, _LETTER, _NUMBER, _SIGN = range(4)
_KINDS = np.array([
    _SPACE if chr(c).isspace() and not 0x1C <= c <= 0x1F
    else {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(c))[0], _SIGN)
    for c in range(_LATIN)
], np.uint8)
_LETTERS = np.random.default_rng(99).integers(1, 2**63, _LATIN, dtype=np.uint64)
_KEPT_PIECES = 500_000


def _tail(codes: np.ndarray, at: np.ndarray, ending: str) -> np.ndarray:
    found = np.ones(at.size, bool)
    for i, char in enumerate(ending, start=1):
        found &= codes[np.minimum(at + i, codes.size - 1)] == ord(char)
    return found


def piece_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of Latin texts start. `codes`: code points of all texts; `offsets`: starts of texts, and the end."""
    if not codes.size:
        return np.zeros(0, np.int64)
    kinds, n = _KINDS[codes], codes.size
    opens = np.zeros(n + 1, bool)
    opens[offsets] = True
    changes = np.ones(n + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=changes[1:-1])
    changes |= opens
    space = kinds == _SPACE
    blank = codes == 0x20
    # The last character of white space before a word stands alone, or with the word if it is a blank.
    before_word = np.zeros(n, bool)
    before_word[:-1] = space[:-1] & ~space[1:] & ~opens[1:-1]
    starts = np.where(space, changes[:-1] | before_word, changes[:-1])
    joined = np.zeros(n, bool)
    joined[1:] = (before_word & blank)[:-1]
    starts &= ~joined
    # 's, 't, 'm, 'd, 're, 've and 'll are pieces, whatever letters follow.
    limits = np.append(offsets[1:], n)
    marks = np.flatnonzero(starts & (codes == 0x27))
    room = limits[np.searchsorted(offsets, marks, side="right") - 1] - marks
    for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
        found = marks[(room > len(ending)) & _tail(codes, marks, ending)]
        starts[found + 1] = False
        after = found + 1 + len(ending)
        after = after[after < n]
        starts[after[(kinds[after] == _LETTER) & ~opens[after]]] = True
    return np.flatnonzero(starts)


class Encoder:
    """Token ids from a tokenizer file, the same as the tokenizer's own without added special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.firsts, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        encoded = self._encode(pieces)
        counts = np.array([len(ids) for ids in encoded], np.int64)
        firsts = self.ids.size + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, np.array([i for ids in encoded for i in ids], np.uint32)])
        order = np.argsort(all_hashes := np.concatenate([self.hashes, hashes]), kind="stable")
        self.hashes = all_hashes[order]
        self.firsts = np.concatenate([self.firsts, firsts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit numbers."""
        plain = [t.isascii() or max(t) < chr(_LATIN) for t in texts]
        plain = [p and not any(s in t for s in self.special) for p, t in zip(plain, texts)]
        whole = iter(self._encode([t for t, p in zip(texts, plain) if not p]))
        pieced = iter(self._encode_latin([t for t, p in zip(texts, plain) if p]))
        return [next(pieced) if p else np.array(next(whole), np.uint32) for p in plain]

    def _encode_latin(self, texts: list[str]) -> list[np.ndarray]:
        joined = "".join(texts)
        if not joined:
            return [np.zeros(0, np.uint32) for _ in texts]
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        starts = piece_starts(codes, offsets)
        ends = np.append(starts[1:], codes.size)
        power, inverse = powers(codes.size)
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[codes] * power[: codes.size])])
        hashes = mix((running[ends] - running[starts]) * inverse[starts])
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if self.hashes.size > _KEPT_PIECES:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = (at == self.hashes.size) | (self.hashes[np.minimum(at, self.hashes.size - 1)] != distinct) if self.hashes.size else np.ones(distinct.size, bool)
        if new.any():
            self._learn(distinct[new], [joined[starts[i] : ends[i]] for i in first[new]])
        own = np.searchsorted(self.hashes, distinct)[place]
        counts = self.counts[own]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.firsts[own] - total[:-1], counts) + np.arange(total[-1])]
        bounds = total[np.searchsorted(starts, offsets)]
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker."""
    return Encoder(path)
