"""Stretches of a text in which the same few words follow each other again and again.

A run is found from a grammar of the words: Re-Pair replaces pairs of symbols
that occur again by new symbols, so that a text becomes a tree of pairs and equal
passages share their symbols.  Every run crosses the middle of the smallest
symbol that holds it.  So it is enough to look for runs across the middle of each
distinct symbol once, and to copy them to all places where the symbol stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark.llm.text import Texts, Words, chunks, mix, span_hashes, split_words, window_hashes

#: A run has at least this many words, and at least this many times its period.
RUN_WORDS, RUN_PERIODS = 6, 4
#: Every stretch of this many words inside a run occurs twice in it.
_WITNESS = 5
_BLOCK = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Symbols(NamedTuple):
    """Places of the symbols of a grammar: symbol ``rule`` covers ``start:end`` and its second half begins at ``middle``."""

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def _ranges(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``first[i], first[i] + 1, ...``, ``counts[i]`` of them, and the i of each."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner], owner


def _repeating(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each word lies in a stretch that its text has twice; words outside can't be part of a run."""
    keys = window_hashes(codes, _WITNESS)
    keys = mix(keys ^ mix(owner[: len(keys)].astype(np.uint64) + np.uint64(1)))
    inside = np.flatnonzero(owner[: len(keys)] == owner[_WITNESS - 1:])
    order = inside[np.argsort(keys[inside])]
    same = keys[order[1:]] == keys[order[:-1]]
    twice = order[np.append(same, False) | np.append([False], same)] if len(order) else order
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + _WITNESS, -1)
    return np.cumsum(change[:-1]) > 0


def re_pair(words: np.ndarray, piece: np.ndarray) -> Symbols:
    """Reduce each piece of a sequence of small numbers to one symbol, and list all places of all symbols.

    Each round replaces the pairs that occur most often among their
    neighbours, wherever they stand, until no pair occurs twice; then
    neighbours are joined two by two.  Equal pairs get equal symbols.
    """
    symbol, start, end = words.astype(np.int64), np.arange(len(words)), np.arange(1, len(words) + 1)
    fresh = int(symbol.max(initial=0)) + 1
    found: list[tuple[np.ndarray, ...]] = []
    while len(at := np.flatnonzero(piece[1:] == piece[:-1])):
        _, pair, count = np.unique(symbol[at] * fresh + symbol[at + 1], return_inverse=True, return_counts=True)
        weight = np.where(count > 1, np.log2(count).astype(np.int64) + 1, 0)
        if weight.any():  # among pairs about as frequent, a scrambled order leaves few neighbours waiting
            weight = weight * 2**32 + np.where(weight > 0, mix(np.arange(len(count), dtype=np.uint64)) >> np.uint64(32), 0).astype(np.int64)
        else:
            weight += 1
        strength = np.zeros(len(symbol) + 1, np.int64)
        strength[at + 1] = weight[pair]
        own = strength[1:-1]
        chosen = np.flatnonzero((own > 0) & (own >= strength[:-2]) & (own >= strength[2:]))
        # Of overlapping equal pairs, as in a row of one symbol, every other one is replaced.
        rank = np.arange(len(chosen))
        begins = np.append([True], np.diff(chosen) > 1)
        chosen = chosen[(rank - np.maximum.accumulate(np.where(begins, rank, 0))) % 2 == 0]
        number = np.zeros(len(symbol), np.int64)
        number[at] = pair
        found.append((number[chosen] + fresh, start[chosen], start[chosen + 1], end[chosen + 1]))
        symbol[chosen], end[chosen] = number[chosen] + fresh, end[chosen + 1]
        kept = np.ones(len(symbol), bool)
        kept[chosen + 1] = False
        symbol, start, end, piece = symbol[kept], start[kept], end[kept], piece[kept]
        fresh += len(count)
    return Symbols(*(np.concatenate(part) for part in zip(*found, strict=True))) if found else Symbols(*[np.zeros(0, np.int64)] * 4)


class _Equal:
    """Compares stretches of a sequence by their hashes."""

    def __init__(self, codes: np.ndarray):
        power = np.full(len(codes) + 1, _BASE, np.uint64)
        power[0] = 1
        self.power = np.multiply.accumulate(power)
        self.total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(codes) * self.power[:-1], dtype=np.uint64)))

    def same(self, at: np.ndarray, period: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches from ``at`` and from ``at + period`` are equal over ``length`` words."""
        return ((self.total[at + length] - self.total[at]) * self.power[period]
                == self.total[at + period + length] - self.total[at + period])

    def reach(self, at: np.ndarray, period: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words, ``most`` at most, stay equal going forward from (or back before) both places."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            fits = self.same(at - half if back else at, period, half)
            low, high = np.where(fits, half, low), np.where(fits, high, half - 1)
        return low


def _crossing(words: np.ndarray, symbols: Symbols, equal: _Equal) -> tuple[np.ndarray, ...]:
    """Runs across the middle of each symbol: number of the symbol's row, start, end and period.

    A run of period q that crosses the middle has the two words at the middle again q words before or after.
    """
    _, pair = np.unique(words[:-1] * (int(words.max()) + 1) + words[1:], return_inverse=True)
    places = np.sort(pair * len(words) + np.arange(len(pair)))
    near = (symbols.end - symbols.start) // RUN_PERIODS
    at = symbols.middle - 1
    low = np.searchsorted(places, pair[at] * len(words) + np.maximum(symbols.start, at - near))
    high = np.searchsorted(places, pair[at] * len(words) + np.minimum(symbols.end - 2, at + near), "right")
    counts = high - low
    blocks = np.searchsorted(np.cumsum(counts), np.arange(_BLOCK, counts.sum(), _BLOCK))
    out = []
    for own in np.split(np.arange(len(counts)), np.unique(blocks)):
        other, row = _ranges(low[own], counts[own])
        row = own[row]
        other = places[other] % len(words)
        apart = other != at[row]
        row, other = row[apart], other[apart]
        first, period = np.minimum(other, at[row]), np.abs(other - at[row])
        start, middle, end = symbols.start[row], symbols.middle[row], symbols.end[row]
        # One side of the middle holds half of the run, so two whole periods.
        after = middle + 2 * period <= end
        after[after] = equal.same(middle[after], period[after], period[after])
        before = ~after & (middle - 2 * period >= start)
        before[before] = equal.same(middle[before] - 2 * period[before], period[before], period[before])
        likely = after | before
        row, first, period, start, end = row[likely], first[likely], period[likely], start[likely], end[likely]
        left = first - equal.reach(first, period, first - start, back=True)
        right = first + period + equal.reach(first, period, end - first - period)
        long = right - left >= np.maximum(RUN_WORDS, RUN_PERIODS * period)
        out.append((row[long], left[long], right[long], period[long]))
    return tuple(np.concatenate(part) for part in zip(*out, strict=True))


def _smallest_periods(start: np.ndarray, end: np.ndarray, period: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """The rows to keep so that each stretch (of each value of ``more``) stands once, with its smallest period."""
    order = np.lexsort((period, end, start, *more))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in (start, end, *more):
        new[1:] |= np.diff(key[order]) != 0
    return order[new]


def find_runs(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs in texts laid end to end, by start and period.

    codes: a 64-bit hash per word; text i has words ``offsets[i]:offsets[i + 1]``.
    """
    none = (np.zeros(0, np.int64),) * 3
    if len(codes) < RUN_WORDS:
        return none
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = np.flatnonzero(_repeating(codes, owner))
    if not len(place):
        return none
    piece = np.cumsum(np.append([0], (np.diff(place) > 1) | (np.diff(owner[place]) > 0)))
    long = np.bincount(piece)[piece] >= RUN_WORDS
    place, piece = place[long], piece[long]
    if not len(place):
        return none
    words = np.unique(codes[place], return_inverse=True)[1]
    symbols = re_pair(words, piece)
    symbols = Symbols(*(part[symbols.end - symbols.start >= RUN_WORDS] for part in symbols))
    order = np.argsort(symbols.rule, kind="stable")
    symbols = Symbols(*(part[order] for part in symbols))
    first = np.flatnonzero(np.append([True], np.diff(symbols.rule) > 0))
    copies = np.diff(np.append(first, len(order)))
    row, start, end, period = _crossing(words, Symbols(*(part[first] for part in symbols)), _Equal(codes[place]))
    own = _smallest_periods(start, end, period, row)
    row, start, end, period = row[own], start[own], end[own], period[own]
    # To every place of the symbol; what reaches its edge may go on beyond it and is then found in a larger symbol.
    where, run = _ranges(first[row], copies[row])
    shift = symbols.start[where] - symbols.start[first[row[run]]]
    start, end, period = start[run] + shift, end[run] + shift, period[run]
    edges = np.append(np.flatnonzero(np.append([True], np.diff(piece) > 0)), len(place))
    rank = np.searchsorted(edges, start, "right")
    open_left = (start > edges[rank - 1]) & (words[start - 1] == words[start - 1 + period])
    open_right = (end < edges[rank]) & (words[np.minimum(end, len(words) - 1)] == words[end - period])
    whole = ~(open_left | open_right)
    start, end, period = start[whole], end[whole], period[whole]
    own = _smallest_periods(start, end, period)
    start, end, period = place[start[own]], place[end[own] - 1] + 1, period[own]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _joined(texts: Texts, words: Words, kept: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by one space."""
    size = np.where(kept, words.ends - words.starts, 0)
    out = np.full(int(size.sum() + kept.sum()), 32, np.uint8)
    at = np.concatenate(([0], np.cumsum(size + kept)))
    source, word = _ranges(words.starts, size)
    out[source - words.starts[word] + at[word]] = texts.data[source]
    data, edges = out.tobytes(), at[words.offsets]
    return [data[a: max(a, b - 1)] for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch, texts in chunks(batches, "text"):
        words = split_words(texts)
        start, end, period = find_runs(span_hashes(texts.data, words.starts, words.ends), words.offsets)
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, end, -1)
        owner = np.searchsorted(words.offsets, start, "right") - 1
        runs = pa.StructArray.from_arrays([pa.array(start - words.offsets[owner]), pa.array(end - start), pa.array(period)], fields=list(kind.value_type))
        at = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(at), runs, type=kind),
                                          pa.array(_joined(texts, words, np.cumsum(change[:-1]) == 0), pa.binary()).cast(pa.string())],
                                         ["id", "runs", "collapsed"])


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, its runs, and its text with each run cut to its first period.

    A run is a stretch of consecutive words in which words ``period`` apart are
    equal, for no smaller period, with at least 6 words and 4 periods, and which
    can't be extended either way.  ``runs`` lists start (from 0), length and
    period in words, by start and then period.  ``collapsed`` has the words that no run
    holds after its first period, joined by one space.

    Words are separated by ASCII white space and compared byte by byte.  Null
    and empty texts have no runs and an empty ``collapsed``.  Repeated rows each have
    their own result.  Texts of any length are handled whole.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, "
              "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return rows.mapInArrow(_runs, schema).withColumnRenamed("id", id_column)
