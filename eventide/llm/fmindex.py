"""A bidirectional FM-index over a list of words, searched for words one error away.

Every word is a ring of symbols with a delimiter between its end and its start.  Two indexes
rank all places of all rings: by what follows, reading right, and by what precedes, reading left.
A matched pattern is a range of ranks in both, kept in step, so it can grow at either end.  The
searches of many patterns go on together, one symbol a step.  The words must be distinct.
"""

from __future__ import annotations

import numpy as np

RIGHT, LEFT = 0, 1  # a pattern grows to the right, or to the left
_END = 0  # the delimiter; letters are numbered from 1


class Words:
    """Words as one array of symbols, each after a delimiter."""

    def __init__(self, words: list[str]) -> None:
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self.size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.start = np.cumsum(self.size) - self.size
        self.symbols = np.zeros(len(letters) + len(words), np.int64)
        inside = np.ones(len(self.symbols), bool)
        inside[self.start] = False
        alphabet, number = np.unique(letters, return_inverse=True)
        self.symbols[inside] = number + 1
        self.bits = max(1, int(len(alphabet)).bit_length())

    def symbol(self, word: np.ndarray, step: int, side: int) -> np.ndarray:
        """The symbols met ``step`` places from the delimiters of words."""
        away = step if side == RIGHT else -step
        return self.symbols[self.start[word] + away % self.size[word]]


class _Ranks:
    """Counts of symbols before any place of a sequence, as a wavelet matrix."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        first = np.cumsum(np.r_[0, np.bincount(symbols, minlength=1 << bits)])[:-1]
        for bit in reversed(range(bits)):
            one = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.r_[0, np.cumsum(~one)].astype(np.int32)))
            symbols = np.concatenate([symbols[~one], symbols[one]])
        every = np.arange(1 << bits)
        self.shift = np.zeros(1 << bits, np.int64)
        self.shift = first - self.follow(np.zeros_like(every), np.zeros_like(every), every)[0]

    def follow(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ranges of the ranks that a symbol leads to, and how many lesser symbols are in the old range."""
        lesser = np.zeros_like(low)
        for bit, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            low_zeros, high_zeros = zeros[low], zeros[high]
            lesser += np.where(one, high_zeros - low_zeros, 0)
            low = np.where(one, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(one, zeros[-1] + high - high_zeros, high_zeros)
        return low + self.shift[symbol], high + self.shift[symbol], lesser

    def split(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """The symbols in each range: row of the range, symbol, then as ``follow``."""
        row, symbol, lesser = np.arange(len(low)), np.zeros_like(low), np.zeros_like(low)
        for _, zeros in self.levels:
            low_zeros, high_zeros = zeros[low], zeros[high]
            parts = [(row, symbol * 2, low_zeros, high_zeros, lesser),
                     (row, symbol * 2 + 1, zeros[-1] + low - low_zeros, zeros[-1] + high - high_zeros,
                      lesser + high_zeros - low_zeros)]
            some = [part[3] > part[2] for part in parts]
            row, symbol, low, high, lesser = (np.concatenate([a[some[0]], b[some[1]]])
                                              for a, b in zip(*parts, strict=True))
        return row, symbol, low + self.shift[symbol], high + self.shift[symbol], lesser


class FmIndex:
    """An index over the words number ``first`` to ``last`` (exclusive)."""

    def __init__(self, words: Words, first: int, last: int) -> None:
        self.words = words
        start, size = words.start[first:last] - words.start[first], words.size[first:last]
        self.count = int(size.sum())
        symbols = words.symbols[words.start[first]:words.start[first] + self.count]
        start, size = np.repeat(start, size), np.repeat(size, size)
        inside = np.arange(self.count) - start
        self.ranks = [None, None]
        for side, forward in ((LEFT, 1), (RIGHT, -1)):
            order = _ring_order(symbols, lambda step, way=forward: start + (inside + way * step) % size)
            self.ranks[side] = _Ranks(symbols[(start + (inside - forward) % size)[order]], words.bits)
            if side == LEFT:  # places by what follows; those of delimiters come first, in the order of words
                self.word = first + np.cumsum(symbols == _END)[order[:last - first]] - 1

    def _moved(self, state: np.ndarray, low: np.ndarray, high: np.ndarray, lesser: np.ndarray, side: int) -> np.ndarray:
        moved = np.empty((3, len(low)), np.int64)
        moved[side], moved[1 - side], moved[2] = low, state[1 - side] + lesser, high - low
        return moved

    def extend(self, state: np.ndarray, symbol: np.ndarray, side: int) -> np.ndarray:
        """Patterns one symbol longer.  A state is both first ranks and the number of ranks."""
        return self._moved(state, *self.ranks[side].follow(state[side], state[side] + state[2], symbol), side)

    def branch(self, state: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ways to make patterns one symbol longer: row of the pattern, symbol, state."""
        row, symbol, *found = self.ranks[side].split(state[side], state[side] + state[2])
        return row, symbol, self._moved(state[:, row], *found, side)

    def one_error(self, queries: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, indexed word) where the word has one letter replaced or one more.

        Growing right, the first half of a query must match exactly and the error lies in the
        second half or between them; growing left, the other way round.
        """
        letters = self.words.size[queries] - 1
        exact = letters // 2 if side == RIGHT else letters - letters // 2
        zero, state = np.arange(len(queries)), np.zeros((3, len(queries)), np.int64)
        state[2] = self.count
        one, wrong = np.empty(0, np.int64), np.empty((3, 0), np.int64)
        found = []
        for step in range(int(self.words.size[queries].max(initial=0)) + 1):
            free = np.flatnonzero(step > exact[zero])
            row, symbol, other = self.branch(state[:, free], side)
            row = zero[free[row]]
            wanted = self.words.symbol(queries[row], step, side)
            letter = symbol != _END
            replaced = letter & (symbol != wanted) & (wanted != _END)
            # One more letter: the wanted symbol is still to come.
            one, wrong = np.r_[one, row[letter]], np.concatenate([wrong, other[:, letter]], axis=1)
            wrong = self.extend(wrong, self.words.symbol(queries[one], step, side), side)
            ended = (wrong[2] > 0) & (step == letters[one] + 1)
            found.append((one[ended], wrong[LEFT, ended]))
            alive = (wrong[2] > 0) & ~ended
            one = np.r_[one[alive], row[replaced]]
            wrong = np.concatenate([wrong[:, alive], other[:, replaced]], axis=1)
            state = self.extend(state, self.words.symbol(queries[zero], step, side), side)
            alive = (state[2] > 0) & (step <= letters[zero])
            zero, state = zero[alive], state[:, alive]
        query, place = map(np.concatenate, zip(*found, strict=True))
        return queries[query], self.word[place]


def _ring_order(symbols: np.ndarray, ahead) -> np.ndarray:
    """All places in order of the symbols read from them on, round their rings, by doubling."""
    rank, step = symbols, 1
    while True:
        key = rank * (len(rank) + 1) + rank[ahead(step)]
        order = np.argsort(key)
        key = key[order]
        new = np.r_[0, np.cumsum(key[1:] != key[:-1])]
        rank = np.empty_like(rank)
        rank[order] = new
        if new[-1] == len(rank) - 1:
            return order
        step *= 2
