"""Distinct words of a text column, numbered once and remembered by a Python worker."""

from __future__ import annotations

import numpy as np

from hrledger.llm.hashing import word_hashes


class WordTable:
    """Numbers the distinct words it is shown, so that costly work is done once per word.

    Words are told apart by a 64-bit hash. The table holds at most ``most`` words plus those of one slice;
    the owner starts a new one when ``full``.
    """

    def __init__(self, most: int = 1_000_000):
        self.most = most
        self.size = 0
        self._keys = np.zeros(0, np.uint64)
        self._slots = np.zeros(0, np.int64)

    @property
    def full(self) -> bool:
        return self.size >= self.most

    def number(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        """The number of each word, and the words seen for the first time, in the order of their new numbers."""
        keys, example, back = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == keys[inside]
        slots = np.empty(len(keys), np.int64)
        slots[known] = self._slots[at[known]]
        new = np.flatnonzero(~known)
        slots[new] = self.size + np.arange(len(new))
        self._keys = np.insert(self._keys, at[new], keys[new])
        self._slots = np.insert(self._slots, at[new], slots[new])
        self.size += len(new)
        text = data.tobytes()
        words = [text[a:b] for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist())]
        return slots[back], words
