"""Suffix sorting by induction, with queues that spill to disk.

The order of a few suffixes induces that of all others (Nong, Zhang and Chan,
"Linear suffix array construction by almost pure induced-sorting", DCC 2009).
As in its external form (Bingmann, Fischer and Osipov, "Inducing suffix and
LCP arrays in external memory", ALENEX 2013), a suffix in order puts the
suffix one place before it into a priority queue, together with the length of
the prefix that it shares with its neighbour there. The priority is the first
symbol, then the order of arrival, so the queue is a list of arrays for each
symbol. What exceeds the memory budget lies in a temporary file.

A text is an array of whole numbers. It consists of strings, each ended by a
number of its own below all others (0 for the first string, 1 for the second
and so on), so no match runs over the end of a string.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict

import numpy as np

from encinar.llm.text_batches import scramble

# Bytes that the queues of one sort hold in memory.
QUEUE_BYTES = 64 << 20
# A shorter reduced text is sorted in memory, a longer one by another level of induction.
IN_MEMORY = 1 << 23
# Suffixes that are handled at once, where so many wait.
_BATCH = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class SpillingQueue:
    """Arrays of (place, shared prefix) by symbol, handed back in the order in which they came."""

    def __init__(self, budget: int = QUEUE_BYTES):
        self._arrays, self._budget, self._held, self._file = defaultdict(list), budget, 0, None

    def push(self, symbol: int, places: np.ndarray, shared: np.ndarray) -> None:
        self._arrays[symbol].append((places, shared))
        self._held += places.nbytes + shared.nbytes
        if self._held > self._budget:
            self._spill()

    def _spill(self) -> None:
        if self._file is None:
            self._file = tempfile.TemporaryFile()
        self._file.seek(0, 2)
        for arrays in self._arrays.values():
            for i, item in enumerate(arrays):
                if isinstance(item[0], np.ndarray):
                    arrays[i] = (self._file.tell(), len(item[0]))
                    self._file.write(item[0].tobytes() + item[1].tobytes())
        self._held = 0

    def pop(self, symbol: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """All that waits under a symbol, joined into few arrays of bounded size."""
        out, held, items = [], [], 0
        for item in self._arrays.pop(symbol, ()):
            if isinstance(item[0], np.ndarray):
                self._held -= item[0].nbytes + item[1].nbytes
            else:
                self._file.seek(item[0])
                item = (np.frombuffer(self._file.read(8 * item[1]), np.int64), np.frombuffer(self._file.read(2 * item[1]), np.int16))
            held.append(item)
            items += len(item[0])
            if items >= _BATCH:
                out.append(tuple(map(np.concatenate, zip(*held))))
                held, items = [], 0
        return out + [tuple(map(np.concatenate, zip(*held)))] if held else out


class _RangeMinimum:
    """Least value of any ranges of an array, from a table of all ranges of 2**k values."""

    def __init__(self, values: np.ndarray):
        self._rows = [values]
        while 2 << (len(self._rows) - 1) <= len(values):
            last, half = self._rows[-1], 1 << (len(self._rows) - 1)
            self._rows.append(np.minimum(last[:-half], last[half:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), np.int16)
        for k, row in enumerate(self._rows):
            at = np.flatnonzero(level == k)
            if len(at):
                out[at] = np.minimum(row[first[at]], row[last[at] - (1 << k) + 1])
        return out


class _Prefixes:
    """Hashes of the text's substrings, to tell equal ones."""

    def __init__(self, text: np.ndarray):
        def powers(base):
            out = np.full(len(text) + 1, base, np.uint64)
            out[0] = 1
            return np.cumprod(out, out=out)

        self._sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(scramble(text.astype(np.uint64) + np.uint64(_BASE)) * powers(_BASE)[:-1], out=self._sums[1:])
        self._shift = powers(_INVERSE)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._shift[starts]

    def shared(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """Length of the common prefix of suffixes a and b, up to ``limit``, by bisection."""
        length, size = np.zeros(len(a), np.int64), len(self._sums) - 1
        for step in 1 << np.arange(int(limit).bit_length())[::-1]:
            more = length + step
            fits = (more <= limit) & (np.maximum(a, b) + more <= size)
            more = np.where(fits, more, 0)
            length = np.where(fits & (self.of(a, a + more) == self.of(b, b + more)), more, length)
        return length.astype(np.int16)


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one."""
    step = np.sign(np.diff(text.astype(np.int64)))
    place = np.where(step != 0, np.arange(len(step)), len(step))
    following = np.minimum.accumulate(place[::-1])[::-1]
    return np.append(np.append(step, 1)[following] > 0, True)


class _Sorter:
    """Both passes of the induction over one text."""

    def __init__(self, text: np.ndarray, strings: int, limit: int, budget: int):
        self.text, self.strings, self.limit, self.budget = text, strings, limit, budget
        self.rising = _rising(text)
        self.seeds = np.flatnonzero(self.rising & np.append(False, ~self.rising[:-1]) | (text < strings))
        self.symbols = np.unique(text[text >= strings])

    def _common(self, a: int, b: int) -> int:
        x, y = self.text[a:a + self.limit], self.text[b:b + self.limit]
        size = min(len(x), len(y))
        differ = np.flatnonzero(x[:size] != y[:size])
        return int(differ[0]) if len(differ) else size

    def _induce(self, queue: SpillingQueue, places, shared, rising: bool, lowest) -> None:
        """Queue the suffixes one place before ``places`` that are of the wanted type."""
        before = places - 1
        at = np.flatnonzero((before >= 0) & (self.rising[before] == rising) & (self.text[before] >= self.strings))
        symbol = self.text[before[at]]
        # Few symbols are sorted by digits instead of comparisons.
        code = symbol - self.strings
        order = np.argsort(code.astype(np.uint16) if self.symbols[-1] - self.strings < 1 << 16 else code, kind="stable")
        at, symbol = at[order], symbol[order]
        heads = np.flatnonzero(np.append(True, symbol[1:] != symbol[:-1])) if len(at) else at
        lengths = np.zeros(len(at), np.int16)
        if lowest is not None:
            # The new neighbours share one symbol more than anything between their origins.
            least = _RangeMinimum(shared)
            since = np.append(-1, at[:-1])
            since[heads] = -1
            if len(at):
                lengths = least.of(since + 1, at)
                lengths[heads] = np.minimum(lengths[heads], lowest[symbol[heads]])
                lengths = np.minimum(lengths + 1, self.limit).astype(np.int16)
            np.minimum(lowest, shared.min(), out=lowest)
            tails = np.append(heads[1:], len(at)) - 1 if len(at) else at
            rest = at[tails] + 1 < len(shared)
            lowest[symbol[tails]] = self.limit
            ends = tails[rest]
            if len(ends):
                lowest[symbol[ends]] = least.of(at[ends] + 1, np.full(len(ends), len(shared) - 1))
        for a, b in zip(heads, np.append(heads[1:], len(at))):
            queue.push(int(symbol[a]), before[at[a:b]], lengths[a:b])

    def run(self, seeds: np.ndarray, shared: np.ndarray | None):
        """All suffixes from the last to the first, as arrays of places and shared prefixes.

        ``seeds`` are the suffixes that rise after a fall, sorted (by first
        symbol at least). ``shared`` has the prefix each shares with the one
        before it; without it, no lengths are carried.
        """
        carry = shared is not None
        shared = shared if carry else np.zeros(len(seeds), np.int16)
        lows = np.full(int(self.text.max()) + 1, -1, np.int16) if carry else None
        falls, kept = SpillingQueue(self.budget), SpillingQueue(self.budget)
        first = self.text[seeds]
        begins = np.searchsorted(first, self.symbols.astype(first.dtype))
        if len(self.symbols):
            self._induce(falls, seeds[:self.strings], shared[:self.strings], False, lows)
        for symbol, a, b in zip(self.symbols.tolist(), begins, np.append(begins[1:], len(seeds))):
            last = None
            while arrays := falls.pop(symbol):
                for places, lengths in arrays:
                    kept.push(symbol, places, lengths)
                    self._induce(falls, places, lengths, False, lows)
                    last = places[-1]
            if a < b:
                lengths = shared[a:b].copy()
                if carry:
                    lengths[0] = 0 if last is None else self._common(last, seeds[a])
                self._induce(falls, seeds[a:b], lengths, False, lows)
        rises, lows = SpillingQueue(self.budget), np.full_like(lows, -1) if carry else None
        for symbol in self.symbols[::-1].tolist():
            last = None
            while arrays := rises.pop(symbol):
                for places, lengths in arrays:
                    yield places, lengths
                    self._induce(rises, places, lengths, True, lows)
                    last = places[-1]
            link = None
            for places, lengths in reversed(kept.pop(symbol)):
                # A length belongs to the smaller neighbour; in falling order that is the next suffix.
                places, following = places[::-1], np.append(0, lengths[::-1][:-1]).astype(np.int16)
                if carry:
                    following[0] = link if link is not None else 0 if last is None else self._common(last, places[0])
                link = lengths[0]
                yield places, following
                self._induce(rises, places, following, True, lows)
        yield np.flatnonzero(self.text < self.strings)[::-1], np.zeros(self.strings, np.int16)


def _order_in_memory(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a text, by doubling the length that is compared."""
    rank, step = names.astype(np.int64), 1
    while True:
        key = rank * (len(rank) + 1)
        key[:-step] += rank[step:] + 1
        found, rank = np.unique(key, return_inverse=True)
        if len(found) == len(rank):
            return np.argsort(rank)
        step *= 2


def _sorted_seeds(sorter: _Sorter, hashes: _Prefixes, in_memory: int) -> np.ndarray:
    """The suffixes that rise after a fall, in order.

    A first induction sorts the pieces between them. Their ranks make a text
    of at most half the length, whose suffixes have the same order.
    """
    seeds, text = sorter.seeds, sorter.text
    loose = seeds[np.argsort(text[seeds], kind="stable")]
    is_seed = np.zeros(len(text), bool)
    is_seed[seeds] = True
    order = np.concatenate([p[is_seed[p]] for p, _ in sorter.run(loose, None)])[::-1]
    ends = np.minimum(np.append(seeds[1:], len(text) - 1) + 1, len(text))
    ends[text[seeds] < sorter.strings] = seeds[text[seeds] < sorter.strings] + 1
    number = np.searchsorted(seeds, order)
    piece = np.stack([hashes.of(order, ends[number]), (ends[number] - order).astype(np.uint64)])
    names = np.empty(len(seeds), np.int64)
    names[number] = np.cumsum(np.append(False, (piece[:, 1:] != piece[:, :-1]).any(axis=0)))
    if names[number[-1]] == len(seeds) - 1:
        return order
    if len(names) <= in_memory:
        return seeds[_order_in_memory(names)]
    deeper = _Sorter(names, sorter.strings, sorter.limit, sorter.budget)
    places = _sorted_seeds(deeper, _Prefixes(names), in_memory)
    return seeds[np.concatenate([p for p, _ in deeper.run(places, None)])[::-1]]


def sorted_suffixes(text: np.ndarray, strings: int, limit: int = 200, budget: int = QUEUE_BYTES,
                    in_memory: int = IN_MEMORY):
    """Yield all suffixes from the last to the first, each with the prefix it shares with the one before.

    They come as arrays of places and of lengths up to ``limit``.
    """
    if not strings:
        return
    sorter, hashes = _Sorter(text, strings, limit, budget), _Prefixes(text)
    seeds = _sorted_seeds(sorter, hashes, in_memory)
    shared = np.append(np.int16(0), hashes.shared(seeds[:-1], seeds[1:], limit)).astype(np.int16)
    yield from sorter.run(seeds, shared)


def repeated_places(strings: list[bytes], length: int, **options) -> np.ndarray:
    """For every place of the joined strings (each followed by one more place), whether the ``length``
    bytes from there on also start elsewhere."""
    sizes = np.array([len(s) + 1 for s in strings], np.int64)
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.int32) + np.int32(len(strings))
    text[np.cumsum(sizes) - 1] = np.arange(len(strings))
    repeated, last = np.zeros(len(text), bool), 0
    for places, shared in sorted_suffixes(text, len(strings), length, **options):
        equal = np.flatnonzero(shared >= length)
        repeated[places[equal]] = True
        repeated[np.append(last, places)[equal]] = True
        last = places[-1]
    return repeated
