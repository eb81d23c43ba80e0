"""Token ids of whole texts with the ``tokenizers`` library, each word run once.

A byte-level tokenizer splits text before it merges, and never joins a
character to white space that follows it. A text can therefore be cut before
every white space that follows another character, and the ids of the pieces
joined give the ids of the text. Words repeat, so an encoder hands each
distinct piece to the library once and keeps the ids for as long as its worker
lives or until the store is full.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from newsflow.llm.textbatch import BYTE_VALUES, IS_SPACE, segment_hashes, text_slices

STORE_IDS = 8_000_000  # about 80 MB with the words' hashes
SLICE_BYTES = 1 << 21
JOINED_CHARS = 2_000


class TextEncoder:
    """Encodes text columns with the tokenizer stored at ``path``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        # A special token between two pieces keeps them apart in one call.
        added = self.tokenizer.get_added_tokens_decoder()
        self.mark, self.mark_id = next(
            ((t.content, i) for i, t in sorted(added.items())
             if not (t.lstrip or t.rstrip or t.single_word or t.normalized)), (None, None))
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.where = np.zeros(0, dtype=np.int32)
        self.sizes = np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.used = 0

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the number of each text."""
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for _, _, data, offsets in text_slices(column, SLICE_BYTES):
            got, n = self._encode_slice(data, offsets)
            ids.append(got)
            counts.append(n)
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        starts = cut_points(data, offsets)
        distinct, first, back = np.unique(segment_hashes(data, starts, BYTE_VALUES),
                                          return_index=True, return_inverse=True)
        if self.used > STORE_IDS:
            self._clear()
        at = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
        new = np.ones(len(distinct), dtype=bool) if len(self.keys) == 0 else self.keys[at] != distinct
        if new.any():
            ends = np.append(starts[1:], len(data))
            raw = data.tobytes()
            pieces = [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            self._learn(distinct[new], pieces)
            at = np.searchsorted(self.keys, distinct)
        at = at[back]
        sizes = self.sizes[at].astype(np.int64)
        total = np.cumsum(sizes)
        take = np.arange(total[-1]) + np.repeat(self.where[at] - (total - sizes), sizes)
        edges = np.append(0, total)[np.searchsorted(starts, offsets)]
        return self.ids[take], np.diff(edges)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids, sizes = self._ask(pieces)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        keys = np.concatenate([self.keys, keys])
        where = np.concatenate([self.where, (self.used + np.cumsum(sizes) - sizes).astype(np.int32)])
        sizes = np.concatenate([self.sizes, sizes.astype(np.int32)])
        order = np.argsort(keys, kind="stable")
        self.keys, self.where, self.sizes = keys[order], where[order], sizes[order]
        self.used += len(ids)

    def _ask(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces from the library, many joined by the mark in one call."""
        if self.mark is None or any(self.mark in p for p in pieces):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            return (np.fromiter((i for x in found for i in x), dtype=np.uint32),
                    np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
        step = max(1, JOINED_CHARS * len(pieces) // max(1, sum(map(len, pieces))))
        texts = [self.mark.join(pieces[i:i + step]) + self.mark for i in range(0, len(pieces), step)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, dtype=np.uint32) for e in found])
        marks = np.flatnonzero(ids == self.mark_id)
        return ids[ids != self.mark_id], np.diff(marks, prepend=-1) - 1


def cut_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the pieces of a slice: its rows, and white space after a character.

    White space after other white space starts no piece. Outside ASCII that
    covers every character that may be a space, so a cut is left out in doubt.
    """
    space = IS_SPACE[data]
    control = (data >= 0x1C) & (data <= 0x1F)
    cut = space.copy()
    cut[1:] &= ~(space | control)[:-1]
    at = np.flatnonzero(cut)
    at = at[at > 0]
    wide = at[data[at - 1] >= 0x80]
    before2, before3 = data[wide - 2], data[np.maximum(wide - 3, 0)]
    doubtful = (before2 == 0xC2) | ((before3 >= 0xE1) & (before3 <= 0xE3) & np.isin(before2, (0x80, 0x81, 0x9A, 0xA0)))
    cut[wide[doubtful]] = False
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for ``path``, kept between tasks."""
    # A task has one core; further threads would only take memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)


def default_path(name: str) -> str:
    """Vocabulary file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
