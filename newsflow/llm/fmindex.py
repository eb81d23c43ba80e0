"""Words within one edit of each other, by searching an FM-index of a vocabulary.

The words are written one after the other with a delimiter before and behind
each. All suffixes of that text are sorted; those that begin with some pattern
are an interval of ranks. Putting a symbol before the pattern gives the next
interval by counting that symbol in the column of preceding symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

END, DELIMITER, FIRST_LETTER = 0, 1, 2
CELLS_PER_CHUNK = 1 << 18


def suffix_order(text: np.ndarray, symbols: int) -> np.ndarray:
    """Places of ``text`` in the order of their suffixes, by doubling the compared length.

    The last symbol of ``text`` occurs nowhere else.
    """
    n, width, key = len(text), 1, text.astype(np.int64)
    while symbols ** (2 * width) < 1 << 62:
        key = key * symbols ** width
        key[:-width] += key[width:] // symbols ** width
        width *= 2
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.append(1, ordered[1:] != ordered[:-1]))
        if rank[order[-1]] == n:
            return order
        key = rank * (n + 1)
        key[:-width] += rank[width:]
        width *= 2


class Vocabulary:
    """Distinct words, as arrays of code points, ready for searches from right to left."""

    def __init__(self, words: list[np.ndarray]):
        self.letters = np.unique(np.concatenate(words))
        self.symbols = FIRST_LETTER + len(self.letters)
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        text = np.full(int(sizes.sum()) + len(words) + 2, DELIMITER, dtype=np.int64)
        self.delimiters = np.append(0, np.cumsum(sizes + 1))
        letter = np.ones(len(text), dtype=bool)
        letter[self.delimiters] = letter[-1] = False
        text[letter] = self.encode(np.concatenate(words))
        text[-1] = END
        self.order = suffix_order(text, self.symbols)
        self.size = len(text)
        before = text[self.order - 1]
        # Each symbol's ranks, symbol by symbol: one search counts a symbol below a rank.
        places = np.argsort(before, kind="stable")
        self.ranks = before[places] * (self.size + 1) + places

    def encode(self, codes: np.ndarray) -> np.ndarray:
        """Symbols of code points; -1 for one that no word has."""
        at = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        return np.where(self.letters[at] == codes, at + FIRST_LETTER, -1)

    def put_before(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with ``symbol`` in front."""
        base = symbol * (self.size + 1)
        return np.searchsorted(self.ranks, base + low), np.searchsorted(self.ranks, base + high)

    def near(self, queries: list[np.ndarray], exact: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that equal a query but for one edit before its last ``exact`` letters.

        An edit inserts, deletes or replaces one letter. ``known`` says whether
        the vocabulary holds the query itself. Returns each pair (query number,
        word number) once.
        """
        sizes = np.array([len(q) for q in queries], dtype=np.int64)
        symbols = np.split(self.encode(np.concatenate(queries)), np.cumsum(sizes)[:-1])
        pairs = [np.zeros(0, dtype=np.int64)]
        for rows in _chunks(sizes):
            longest = int(sizes[rows[-1]])
            letters = np.full((len(rows), longest + 1), DELIMITER, dtype=np.int64)
            for i, r in enumerate(rows.tolist()):
                letters[i, :sizes[r]] = symbols[r][::-1]
            query, rank = self._search(letters, sizes[rows], exact[rows], known[rows].astype(np.int64))
            word = np.searchsorted(self.delimiters, self.order[rank])
            pairs.append(rows[query] * len(self.delimiters) + word)
        found = np.unique(np.concatenate(pairs))
        query, word = found // len(self.delimiters), found % len(self.delimiters)
        return query, word

    def _search(self, letters: np.ndarray, sizes: np.ndarray, exact: np.ndarray,
                known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, rank) of the words with one edit; ``letters`` runs from a query's end to its start."""
        query = np.arange(len(letters))
        low, high = self.put_before(np.full(len(query), DELIMITER), np.zeros(len(query), np.int64),
                                    np.full(len(query), self.size))
        alphabet = np.arange(FIRST_LETTER, self.symbols)
        edited = (query[:0], low[:0], high[:0])  # intervals that have their edit behind them
        results = []
        for at in range(letters.shape[1]):
            # An interval that holds the query alone leads to no other word.
            more = (high - low > known[query]) & (sizes[query] >= at)
            query, low, high = query[more], low[more], high[more]
            free = exact[query] <= at
            q = query[free]
            letter = np.tile(alphabet, len(q))
            child = (np.repeat(q, len(alphabet)), *self.put_before(
                letter, np.repeat(low[free], len(alphabet)), np.repeat(high[free], len(alphabet))))
            some = child[1] < child[2]
            inserted, letter = tuple(c[some] for c in child), letter[some]
            replaces = (at < sizes[inserted[0]]) & (letter != letters[inserted[0], at])
            replaced = tuple(c[replaces] for c in inserted)
            deletes = free & (at < sizes[query])
            deleted = (query[deletes], low[deletes], high[deletes])

            edited = self._step(letters, at, *map(np.concatenate, zip(edited, inserted)))
            ended = sizes[edited[0]] == at
            results.append((edited[0][ended], edited[1][ended]))
            edited = tuple(map(np.concatenate, zip((c[~ended] for c in edited), replaced, deleted)))
            query, low, high = self._step(letters, at, query, low, high)
            if not len(query) + len(edited[0]):
                break
        query, rank = map(np.concatenate, zip(*results))
        return query, rank

    def _step(self, letters: np.ndarray, at: int, query: np.ndarray, low: np.ndarray,
              high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The intervals that the letter at ``at`` continues."""
        symbol = letters[query, at]
        low, high = self.put_before(np.maximum(symbol, 0), low, high)
        on = (low < high) & (symbol > 0)
        return query[on], low[on], high[on]


def _chunks(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Query numbers by length, a bounded number of letters at a time."""
    order = np.argsort(sizes, kind="stable")
    row = 0
    while row < len(order):
        end = min(len(order), row + max(1, CELLS_PER_CHUNK // (16 * int(sizes[order[row]] + 1))))
        yield order[row:end]
        row = end
