"""Passages that documents share, found by compact windows of min-hashed shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.llm.scratch import stored
from vaultspark.llm.text import (SHINGLE_WORDS, Texts, Words, chunks, lower_ascii, mix, shingles, span_hashes, split_words,
                                 texts_of)

#: Words of the shortest passage, and the similarity (%) of its shingles to the earlier passage.
PASSAGE_WORDS, PERCENT = 50, 80
#: Min-hash functions.  Equal passages share the minimum of each; those of similarity 0.8 share none with a chance of 0.03%.
FUNCTIONS = 5
#: Shingles without a match inside a passage: two changed words in a row touch six, two near each other up to ten.
GAP = 10
#: Words by which two passages may slide against each other, by added or missing words.
DRIFT = 5
#: A shingle that comes so often in a megabyte of text is frequent; it is marked by so many leading bits of its hash.
FREQUENT, MARK_BITS = 4, 22
#: Places of a shingle up to which all are paired; of more places, those to pair are chosen by the shingles on both sides.
FEW, AROUND = 8, 56
#: A place is a byte in a text, with the bytes around it that hold its windows in the low bits, as steps of a power of two.
_REACH_BITS, _REACH_STEPS = 8, 8


def word_shingles(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, and their lower-cased shingles in order with offsets by text."""
    texts = lower_ascii(texts)
    words = split_words(texts)
    return words, *shingles(span_hashes(texts.data, words.starts, words.ends), words.offsets)


def compact_windows(codes: np.ndarray, offsets: np.ndarray, width: int, function: int, frequent: np.ndarray) -> np.ndarray:
    """Places of the shingles that have the least hash of some ``width`` successive shingles of their text.

    They are the nodes of the hashes' Cartesian tree whose subtree is at least
    so wide: each stands for all passages around it whose minimum it is, which share this
    part of their signature.  There are about two per ``width`` shingles.  Shingles marked in ``frequent`` come
    after all others, so that a line that many texts hold stands for a passage only where most of the passage is such lines.
    """
    place_bits = np.uint64(max(24, len(codes).bit_length()))
    low = mix(codes + np.uint64(function)) >> np.uint64(1)
    low |= frequent[codes >> np.uint64(64 - MARK_BITS)].astype(np.uint64) << np.uint64(63)
    low = low >> place_bits << place_bits
    low |= np.arange(len(codes), dtype=np.uint64)
    reach = 1
    while reach < width:  # the least of 1, 2, 4, ... successive hashes
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        reach += step
    size = np.diff(offsets)
    begins = np.zeros(len(codes) + 1, np.int64)
    wide = size >= width
    np.add.at(begins, offsets[:-1][wide], 1)
    np.add.at(begins, offsets[1:][wide] - width + 1, -1)
    own = low[np.cumsum(begins)[: len(low)] > 0]
    own = own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own
    return np.unique(own & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)


def _frequent_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks of the shingles that come often among some successive texts, and how often."""
    for _, texts in chunks(batches, "text"):
        marks = np.sort(word_shingles(texts)[1])
        first = np.flatnonzero(np.concatenate(([True], marks[1:] != marks[:-1]))) if len(marks) else np.zeros(0, np.int64)
        count = np.diff(np.append(first, len(marks)))
        often = count >= FREQUENT
        yield pa.RecordBatch.from_arrays(
            [pa.array((marks[first[often]] >> np.uint64(64 - MARK_BITS)).astype(np.int64)), pa.array(count[often])], ["mark", "n"])


def frequent_shingles(texts: DataFrame) -> np.ndarray:
    """A table of all marks that tells those of frequent shingles, the most frequent ones if they are many.

    It orders shingles and decides about no passage: rare ones that share a mark with a frequent one do no harm.
    """
    marks = (texts.mapInArrow(_frequent_marks, "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "mark").limit(1 << MARK_BITS - 4))
    out = np.zeros(1 << MARK_BITS, bool)
    out[marks.select("mark").toArrow().column("mark").to_numpy()] = True
    return out


def _anchors(frequent: Broadcast[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives window centres: the key of their shingle, document and place."""
    width = PASSAGE_WORDS - SHINGLE_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches, "text"):
            words, codes, at = word_shingles(texts)
            centre = np.unique(np.concatenate([compact_windows(codes, at, width, k, frequent.value) for k in range(FUNCTIONS)]))
            owner = np.searchsorted(at, centre, "right") - 1
            word = centre - at[owner] + words.offsets[owner]
            start = words.starts[word]
            reach = np.maximum(start - words.starts[np.maximum(word - width, words.offsets[owner])],
                               words.ends[np.minimum(word + PASSAGE_WORDS, words.offsets[owner + 1] - 1)] - start)
            reach = np.ceil(np.log2(reach + 1) * _REACH_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes[centre].view(np.int64)), part.column("id").take(pa.array(owner)),
                 pa.array(start - texts.offsets[owner] << _REACH_BITS | reach)], ["key", "doc", "place"])
    return run


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of their key, cut so that all rows of a key come at once."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        key = batch.column("key").to_numpy()
        last = int(np.searchsorted(key, key[-1]))
        if held and (last or held[-1].column("key")[-1].as_py() != key[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _pairs_of_few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of places in different documents for keys with few places; the places alone, with their key, for the others."""
    for rows in _whole_keys(batches):
        key, doc, place = (rows.column(c).to_numpy() for c in ("key", "doc", "place"))
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        size = np.diff(np.append(first, len(key)))
        few = np.repeat(size <= FEW, size)
        many = np.flatnonzero(np.repeat((size > FEW) & (doc[first] != doc[first + size - 1]), size))
        later, earlier = [many], [many]
        for step in range(1, FEW):
            i = np.flatnonzero((key[step:] == key[:-step]) & few[step:] & (doc[step:] != doc[:-step]))
            later.append(i + step)
            earlier.append(i)
        i, j = np.concatenate(later), np.concatenate(earlier)
        alone = np.arange(len(i)) < len(many)
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[i], mask=~alone), pa.array(doc[i]), pa.array(place[i]), pa.array(doc[j], mask=alone),
             pa.array(place[j], mask=alone)], ["key", "doc", "place", "first_doc", "first_place"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles on both sides of each wanted place, and which of them lies there."""
    for batch, texts in chunks(batches, "text"):
        words, codes, at = word_shingles(texts)
        wanted = batch.column("places")
        ends = wanted.offsets.to_numpy()
        owner = np.repeat(np.arange(len(batch)), np.diff(ends))
        key, place = (wanted.values.field(k).slice(ends[0], ends[-1] - ends[0]) for k in (0, 1))
        word = np.searchsorted(words.starts, (place.to_numpy() >> _REACH_BITS) + texts.offsets[owner])
        centre = word - words.offsets[owner] + at[owner]
        begin, end = np.maximum(centre - AROUND, at[owner]), np.minimum(centre + AROUND + 1, at[owner + 1])
        short = codes.astype(np.uint32)
        yield pa.RecordBatch.from_arrays(
            [key, batch.column("id").take(pa.array(owner)), place, pa.array(centre - begin),
             pa.array([short[a:b].tobytes() for a, b in zip(begin, end, strict=True)], pa.binary())],
            ["key", "doc", "place", "at", "codes"])


def _aligned(rows: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Which rows have a passage around their middle that is similar to that of ``one``, shingle by shingle.

    It begins and ends with an equal shingle.
    """
    width = PASSAGE_WORDS - SHINGLE_WORDS + 1
    equal = (rows == one) & (one != 0)
    total = np.zeros((len(rows), equal.shape[1] + 1), np.int16)
    np.cumsum(equal, axis=1, out=total[:, 1:])
    begin = slice(AROUND - width + 1, AROUND + 1)
    shared = total[:, AROUND + 1: AROUND + width + 1] - total[:, begin]
    return ((100 * shared.astype(np.int32) >= PERCENT * (2 * width - shared)) & equal[:, begin] & equal[:, AROUND: AROUND + width]).any(axis=1)


def _links(doc: np.ndarray, at: np.ndarray, around: list[bytes]) -> Iterator[tuple[int, int]]:
    """Pairs (later, earlier) of one key's places that have similar passages around them.

    The places come in order of their documents.  Each is compared with all earlier ones, except those that are already joined
    to one that it was found similar to.  So no link between two groups is left out.
    A place with the same shingles around it as an earlier one is linked to that one alone.
    """
    least = PERCENT * (PASSAGE_WORDS - SHINGLE_WORDS + 1) // 100
    known: dict[tuple[int, bytes], int] = {}
    same = np.array([known.setdefault(k, i) for i, k in enumerate(zip(at.tolist(), around, strict=True))])
    members = np.flatnonzero(same == np.arange(len(doc)))
    table = np.zeros((len(members), 2 * AROUND + 1), np.uint32)
    for k, i in enumerate(members):
        own = np.frombuffer(around[i], np.uint32)
        table[k, AROUND - at[i]: AROUND - at[i] + len(own)] = own
    earlier = np.searchsorted(doc[members], doc[members])  # members of earlier documents
    partners: dict[int, list[int]] = {int(i): [] for i in members}
    like_first = _aligned(table, table[0])
    if like_first.all():
        for k in np.flatnonzero(earlier > 0):
            partners[int(members[k])].append(int(members[0]))
    else:
        group = np.arange(len(members))
        for k in np.flatnonzero(earlier > 0):
            i = int(members[k])
            joined: list[int] = []
            todo, size = np.arange(earlier[k]), 16
            if like_first[k]:
                joined.append(int(group[0]))
                partners[i].append(int(members[0]))
                todo = todo[group[todo] != group[0]]
            ordered = np.sort(table[k, AROUND - at[i]: AROUND - at[i] + len(around[i]) // 4]) if len(todo) else table[k]
            while len(todo):
                part, todo = todo[:size], todo[size:]
                size *= 4
                hits = ordered[np.minimum(np.searchsorted(ordered, table[part]), len(ordered) - 1)] == table[part]
                part = part[hits.sum(axis=1) >= least]
                if not len(part):
                    continue
                aligned = _aligned(table[part], table[k])
                for m, sure in sorted(zip(part.tolist(), aligned.tolist(), strict=True), key=lambda x: not x[1]):
                    j = int(members[m])
                    if group[m] not in joined and (sure or any(True for _ in _passages(
                            np.frombuffer(around[i], np.uint32), np.frombuffer(around[j], np.uint32), np.array([[at[i], at[j]]])))):
                        joined.append(int(group[m]))
                        partners[i].append(j)
                todo = todo[~np.isin(group[todo], joined)]
            if joined:
                group[k] = joined[0]
            if len(joined) > 1:
                group[:k][np.isin(group[:k], joined)] = joined[0]
    for i, first in enumerate(same.tolist()):
        yield from ((i, j) for j in ([first] if doc[first] != doc[i] else partners[first]))


def _pairs_of_many(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of places with similar passages around them, for keys with many places."""
    for rows in _whole_keys(batches):
        key, doc, place, at = (rows.column(c).to_numpy() for c in ("key", "doc", "place", "at"))
        around = rows.column("codes").to_pylist()
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        found = [(a + i, a + j) for a, b in zip(first, np.append(first[1:], len(key)), strict=True)
                 for i, j in _links(doc[a:b], at[a:b], around[a:b])]
        i, j = np.array(found, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (doc[i], place[i], doc[j], place[j])],
                                         ["doc", "place", "first_doc", "first_place"])


def _similar_stretches(codes: np.ndarray, earlier: np.ndarray, shift: int) -> list[tuple[int, int]]:
    """Ranges of shingles in windows, as long as the shortest passage, that are similar to windows ``shift`` later in the earlier text."""
    width = PASSAGE_WORDS - SHINGLE_WORDS + 1
    met = np.full(len(codes), -1)
    for drift in sorted(range(-DRIFT, DRIFT + 1), key=abs, reverse=True):  # the nearest match is set last
        low, high = max(0, -shift - drift), min(len(codes), len(earlier) - shift - drift)
        if low < high:
            equal = np.flatnonzero(codes[low:high] == earlier[low + shift + drift: high + shift + drift]) + low
            met[equal] = equal + shift + drift
    good = np.flatnonzero(met >= 0)
    if len(codes) < width or len(good) < 2:
        return []
    starts = np.arange(len(codes) - width + 1)
    low, high = np.searchsorted(good, starts), np.searchsorted(good, starts + width)
    shared = high - low
    other = met[good[np.maximum(high - 1, 0)]] - met[good[np.minimum(low, len(good) - 1)]] + 1
    similar = starts[(shared > 0) & (100 * shared >= PERCENT * (width + np.maximum(other, shared) - shared))]
    if not len(similar):
        return []
    cuts = np.flatnonzero(np.diff(similar) > width)
    first, last = similar[np.append(0, cuts + 1)], similar[np.append(cuts, len(similar) - 1)] + width
    inside = [good[(good >= a) & (good < b)] for a, b in zip(first, last, strict=True)]
    return [(int(i[0]), int(i[-1]) + 1) for i in inside if i[-1] + 1 - i[0] >= width]


def _passages(codes: np.ndarray, earlier: np.ndarray, anchors: np.ndarray) -> Iterator[tuple[int, int]]:
    """Shingle ranges of one text that repeat a passage of an earlier one, at the anchors (place, earlier place).

    Matching shingles first join over gaps; where that is not similar enough as a whole, the similar stretches inside count.
    """
    matched = np.flatnonzero(np.isin(codes, earlier))
    cuts = np.flatnonzero(np.diff(matched) > GAP + 1)
    starts, ends = matched[np.append(0, cuts + 1)], matched[np.append(cuts, len(matched) - 1)] + 1
    run = np.searchsorted(starts, anchors[:, 0], "right") - 1
    for k in np.unique(run):
        start, end = int(starts[k]), int(ends[k])
        if end - start + SHINGLE_WORDS - 1 < PASSAGE_WORDS:
            continue
        own = np.unique(codes[start:end])
        near = anchors[run == k]
        near = near[np.argsort(near[:, 0], kind="stable")]
        for shift in dict.fromkeys((near[:, 1] - near[:, 0]).tolist()):
            other = earlier[max(0, start + shift - GAP): max(0, end + shift + GAP)]
            hits = np.flatnonzero(np.isin(other, own))
            other = np.unique(other[hits[0]: hits[-1] + 1])
            shared = len(np.intersect1d(own, other, assume_unique=True))
            if 100 * shared >= PERCENT * (len(own) + len(other) - shared):
                yield start, end
                break
        else:
            found: set[tuple[int, int]] = set()
            for shift in np.unique(near[:, 1] - near[:, 0]).tolist():
                places = near[near[:, 1] - near[:, 0] == shift, 0] - start
                found.update((start + a, start + b) for a, b in _similar_stretches(codes[start:end], earlier, shift + start)
                             if ((places >= a) & (places < b)).any())
            yield from sorted(found)


def _whole_words(texts: Texts, cut_start: np.ndarray, cut_end: np.ndarray) -> Texts:
    """The slices with white space in place of words that their first or last byte may have cut."""
    words, data = split_words(texts), texts.data.copy()
    some = np.diff(words.offsets) > 0
    for i in np.flatnonzero(some & cut_start):
        if words.starts[words.offsets[i]] == texts.offsets[i]:
            data[texts.offsets[i]: words.ends[words.offsets[i]]] = 32
    for i in np.flatnonzero(some & cut_end):
        if words.ends[words.offsets[i + 1] - 1] == texts.offsets[i + 1]:
            data[words.starts[words.offsets[i + 1] - 1]: texts.offsets[i + 1]] = 32
    return Texts(data, texts.offsets)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of the slices of two texts that are similar around their anchors."""
    for whole in batches:
        for batch, texts in chunks(iter([whole]), "slice"):
            starts = [batch.column(c).to_numpy() for c in ("start", "first_start")]
            cut = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("cut", "first_cut")]
            texts = _whole_words(texts, starts[0] > 0, cut[0])
            earlier_texts = _whole_words(texts_of(batch.column("first_slice")), starts[1] > 0, cut[1])
            words, codes, at = word_shingles(texts)
            earlier_words, earlier, earlier_at = word_shingles(earlier_texts)
            anchors = batch.column("anchors")
            ends = anchors.offsets.to_numpy()
            places = [anchors.values.field(k).to_numpy() >> _REACH_BITS for k in (0, 1)]
            rows: list[tuple[int, int, int, int]] = []
            for i in range(len(batch)):
                own = slice(ends[i], ends[i + 1])
                near = np.column_stack([
                    np.searchsorted(w.starts, places[k][own] - starts[k][i] + t.offsets[i]) - w.offsets[i]
                    for k, (w, t) in enumerate(((words, texts), (earlier_words, earlier_texts)))])
                for start, end in _passages(codes[at[i]: at[i + 1]], earlier[earlier_at[i]: earlier_at[i + 1]], near):
                    first, last = words.offsets[i] + start, words.offsets[i] + end + SHINGLE_WORDS - 2
                    shift = starts[0][i] - texts.offsets[i]
                    rows.append((i, last - first + 1, words.starts[first] + shift, words.ends[last] + shift))
            owner, *columns = np.array(rows, np.int64).reshape(-1, 4).T
            owner = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(owner), batch.column("first_doc").take(owner), *map(pa.array, columns)],
                ["doc", "first_doc", "n_words", "start_byte", "end_byte"])


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of 50 words or more that a document with a smaller id has too, equal or nearly so.

    Two passages match if their 5-word shingles, in lower case, have a similarity of at least 0.8.
    A passage begins and ends with a shingle that both have.

    Returns one row per passage and earlier document it was matched with: id,
    first_id, n_words, start_byte and end_byte (where it lies in the UTF-8 text).  Of a passage that many documents share, a
    document is matched with the first one of each group that is not joined by earlier matches: all similar passages
    are connected, but not all their pairs are listed.  The first document has no row for it.
    Null and short texts, and rows without an id, have no passages.  Other columns are ignored.
    """
    texts = (docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text"))
             .where("doc is not null and text is not null"))
    named = texts.withColumnRenamed("doc", "id")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(named))
    met = stored(named.mapInArrow(_anchors(frequent), "key long, doc long, place long")
                 .repartition("key").sortWithinPartitions("key", "doc", "place")
                 .mapInArrow(_pairs_of_few, "key long, doc long, place long, first_doc long, first_place long"), "anchors")
    many = met.where("first_doc is null").groupBy("doc").agg(F.collect_list(F.struct("key", "place")).alias("places"))
    around = named.join(many.withColumnRenamed("doc", "id").hint("merge"), "id").mapInArrow(
        _surroundings, "key long, doc long, place long, at long, codes binary")
    pairs = met.where("first_doc is not null").drop("key").unionAll(
        around.repartition("key").sortWithinPartitions("key", "doc", "place")
        .mapInArrow(_pairs_of_many, "doc long, place long, first_doc long, first_place long"))

    def bounds(place: str, name: str) -> list[Column]:
        byte = F.shiftright(place, _REACH_BITS)
        reach = F.ceil(F.pow(F.lit(2.0), F.col(place).bitwiseAND((1 << _REACH_BITS) - 1) / _REACH_STEPS))
        return [F.greatest(F.min(byte - reach), F.lit(0)).alias(f"{name}start"), F.max(byte + reach).alias(f"{name}end")]

    pairs = stored(pairs.groupBy("doc", "first_doc").agg(
        F.collect_set(F.struct("place", "first_place")).alias("anchors"), *bounds("place", ""),
        *bounds("first_place", "first_")), "pairs")
    # Each text is sent once, to where its slices are cut; only the slices go on to meet each other.
    wanted = (pairs.select("doc", "first_doc", "start", "end", F.lit(0).alias("side"), F.col("doc").alias("id"))
              .unionAll(pairs.select("doc", "first_doc", "first_start", "first_end", F.lit(1), "first_doc")))
    slices = texts.withColumnRenamed("doc", "id").join(wanted.hint("merge"), "id").select(
        "doc", "first_doc", "side", F.expr("substring(encode(text, 'UTF-8'), int(start) + 1, int(end - start))").alias("slice"),
        (F.octet_length("text") > F.col("end")).alias("cut"))
    both = (pairs.join(slices.where("side = 0").drop("side"), ["doc", "first_doc"])
            .join(slices.where("side = 1").drop("side").withColumnsRenamed({"slice": "first_slice", "cut": "first_cut"}),
                  ["doc", "first_doc"])
            .select("doc", "first_doc", "anchors", "start", "first_start", "cut", "first_cut", "slice", "first_slice"))
    found = both.mapInArrow(_verify, "doc long, first_doc long, n_words long, start_byte long, end_byte long")
    return found.withColumnsRenamed({"doc": id_column, "first_doc": f"first_{id_column}"})


@F.pandas_udf(T.StringType())
def _without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text without its spans of bytes, given as start, end, start, end, ... in order; null where there are none."""
    out: list[str | None] = []
    for text, own in zip(texts, spans, strict=True):
        if text is None or own is None:
            out.append(None)
            continue
        raw, at, kept = text.encode(), 0, []
        for start, end in np.reshape(own, (-1, 2)):
            kept.append(raw[at: max(at, start)])
            at = max(at, end)
        out.append(b"".join([*kept, raw[at:]]).decode(errors="ignore"))
    return pd.Series(out, dtype=object)


def remove_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all rows and columns, without the passages that ``repeated_passages`` found in them.

    Rows that share an id are cut at the same places.  One join brings each text to its passages.
    """
    ordered = F.array_sort(F.collect_set(F.struct("start_byte", "end_byte")))
    spans = passages.groupBy(F.col(id_column).alias("cut_id")).agg(
        F.flatten(F.transform(ordered, lambda s: F.array(s.start_byte, s.end_byte))).alias("cut_spans"))
    text, found = docs[text_column], spans.cut_spans
    cut = F.coalesce(_without_spans(F.when(found.isNotNull(), text), found), text)
    return (docs.join(spans, docs[id_column] == spans.cut_id, "left")
            .select(*(cut.alias(c) if c == text_column else docs[c] for c in docs.columns)))
