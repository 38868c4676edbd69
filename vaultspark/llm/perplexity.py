"""Quality rules of documents and perplexity bands from a language model of the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark.llm.scratch import stored
from vaultspark.llm.text import Texts, chunks, span_hashes, split_words, sums_by_text, window_hashes

#: Symbols in an n-gram of the model, of 64 symbols each: 2**24 n-grams at most, which bounds the model's size.
ORDER, _BITS = 4, 6
#: A document is rejected if its log2-perplexity lies beyond its language's quartiles by more than SPREAD
#: times their distance, plus NOISE over the root of its length, the chance variation of short texts.
SPREAD, NOISE = 1.5, 2.0
REPEAT_WORDS = 8


def _symbols() -> np.ndarray:
    """The symbol of each byte."""
    out = np.full(256, 63, np.uint32)
    out[[9, 10, 11, 12, 13, 32]] = 0
    out[97:123] = np.arange(1, 27)          # a-z
    out[65:91] = 27 + np.arange(26) // 2    # A-Z, two letters each
    out[48:58] = 40                         # digits
    out[128:192] = 41 + np.arange(64) // 8  # later bytes of other characters
    out[192:256] = 49 + np.arange(64) // 8  # their first bytes
    for symbol, marks in enumerate((b".,", b"!?", b";:", b"'\"`", b"#*$%&|<>", b"()[]{}"), 57):
        out[list(marks)] = symbol
    return out


_SYMBOL = _symbols()
_INK = np.ones(256, bool)
_INK[[9, 10, 11, 12, 13, 32]] = False
_CHARACTER = _INK & ((np.arange(256) & 0xC0) != 0x80)
_MARK = np.zeros(256, bool)
_MARK[list(b"#*$%&|<>")] = True


def _ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that end at each byte of each text, which begins after white space, and their texts."""
    raw = _SYMBOL[texts.data]
    owner = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(texts.offsets))
    out = raw.copy()
    for back in range(1, ORDER):
        same = owner[back:] == owner[:-back]
        out[back:] |= raw[:-back] * same << np.uint32(_BITS * back)
    return out, owner


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts over one partition."""
    codes, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        every, n = (np.concatenate(x) for x in zip((codes, counts), *held, strict=True))
        order = np.argsort(every, kind="stable")
        first = np.flatnonzero(np.diff(every[order], prepend=-1 if len(every) else 0))
        return every[order][first], np.add.reduceat(n[order], first) if len(first) else n

    for _, texts in chunks(batches, "text"):
        held.append(np.unique(_ngrams(texts)[0], return_counts=True))
        if len(held) == 32:
            codes, counts = merged()
            held = []
    codes, counts = merged()
    for i in range(0, len(codes), 1 << 18):
        yield pa.RecordBatch.from_arrays([pa.array(codes[i: i + (1 << 18)].astype(np.int64)),
                                          pa.array(counts[i: i + (1 << 18)])], ["code", "n"])


class NgramModel(NamedTuple):
    """Per order from the longest to one symbol: sorted n-grams, their log2-probability and, as contexts, the weight
    (log2) that is left to shorter n-grams."""

    grams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]


def _grouped(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sums of the values by key, for sorted keys."""
    first = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
    return keys[first], *(np.add.reduceat(v, first) if len(first) else v for v in values)


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> NgramModel:
    """The interpolated modified Kneser-Ney model of sorted n-grams and their counts.

    Shorter n-grams count the different symbols seen before them.  One, two and
    three or more occurrences have discounts of their own, from how many n-grams occur one to four times.
    """
    levels = [(codes, counts.astype(np.float64))]
    for order in range(ORDER - 1, 0, -1):
        tails = np.sort(levels[-1][0] & np.uint32((1 << _BITS * order) - 1))
        levels.append(_grouped(tails, np.ones(len(tails))))
    model = NgramModel([], [], [], [])
    lower, lower_p = np.zeros(1, np.uint32), np.full(1, 1 / (1 << _BITS))
    for order, (grams, n) in zip(range(1, ORDER + 1), reversed(levels), strict=True):
        seen = [max(1.0, float((n == k).sum())) for k in range(1, 5)]
        y = seen[0] / (seen[0] + 2 * seen[1])
        discount = np.array([np.clip(k - (k + 1) * y * seen[k] / seen[k - 1], 0.1, k - 0.1) for k in (1, 2, 3)])
        less = discount[np.minimum(n, 3).astype(int) - 1]
        head = grams >> np.uint32(_BITS)
        context, total, left = _grouped(head, n, less)
        at = np.searchsorted(context, head)
        tail = np.searchsorted(lower, grams & np.uint32((1 << _BITS * (order - 1)) - 1))
        p = (n - less) / total[at] + left[at] / total[at] * lower_p[tail]
        for held, value in zip(model, (grams, np.log2(p).astype(np.float32), context,
                                       np.log2(left / total).astype(np.float32)), strict=True):
            held.insert(0, value)
        lower, lower_p = grams, p
    return model


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def log_probability(model: NgramModel, grams: np.ndarray) -> np.ndarray:
    """The log2-probability of the last symbol of each n-gram, from the longest part of it that the model holds."""
    out = np.zeros(len(grams))
    todo = np.arange(len(grams))
    for k, order in enumerate(range(ORDER, 0, -1)):
        wanted = grams[todo] & np.uint32((1 << _BITS * order) - 1)
        at, found = _find(model.grams[k], wanted)
        out[todo[found]] += model.logs[k][at[found]]
        todo, wanted = todo[~found], wanted[~found]
        if not len(todo):
            return out
        at, found = _find(model.contexts[k], wanted >> np.uint32(_BITS))
        out[todo[found]] += model.weights[k][at[found]]
    out[todo] -= _BITS
    return out


def mean_log_perplexity(model: NgramModel, texts: Texts) -> np.ndarray:
    """The log2-perplexity per byte of each text; 0 for an empty one.  Each n-gram of a batch is looked up once."""
    grams, owner = _ngrams(texts)
    keys = np.sort(grams.astype(np.uint64) << np.uint64(32) | owner)
    first = np.flatnonzero(np.diff(keys >> np.uint64(32), prepend=np.uint64(1 << 63)))
    scores = np.repeat(log_probability(model, (keys[first] >> np.uint64(32)).astype(np.uint32)),
                       np.diff(np.append(first, len(keys))))
    total = np.bincount((keys & np.uint64(0xFFFFFFFF)).astype(np.int64), -scores, len(texts))
    return total / np.maximum(np.diff(texts.offsets), 1)


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text (see ``quality_rules``)."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.union1d(texts.offsets[:-1], breaks + 1)
    starts = starts[starts < len(texts.data)]
    ends = np.minimum(np.append(starts[1:], len(texts.data)), np.append(breaks, len(texts.data))[
        np.searchsorted(breaks, starts)])
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    owner = np.searchsorted(texts.offsets, starts, "right").astype(np.uint64) - np.uint64(1)
    lines = np.unique(owner << np.uint64(48) | span_hashes(texts.data, starts, ends) >> np.uint64(16))
    n_lines = (np.bincount(x.astype(np.int64), minlength=len(texts)) for x in (owner, lines >> np.uint64(48)))

    windows = window_hashes(span_hashes(texts.data, words.starts, words.ends), REPEAT_WORDS) >> np.uint64(16)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    inside = owner[: len(windows)] == owner[len(owner) - len(windows):]
    windows = (windows | owner[: len(windows)] << np.uint64(48))
    ranked = np.sort(windows[inside])
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    repeat = np.flatnonzero(inside)[_find(twice, windows[inside])[1]]
    cover = np.zeros(len(owner) + 1, np.int64)
    cover[repeat] += 1
    cover[repeat + REPEAT_WORDS] -= 1
    return {"n_words": n_words, "word_chars": sums_by_text(_CHARACTER[texts.data].astype(np.int64), texts.offsets),
            "n_symbols": sums_by_text(_MARK[texts.data].astype(np.int64), texts.offsets),
            "n_dup_lines": next(n_lines) - next(n_lines),
            "n_repeat_words": sums_by_text((np.cumsum(cover[:-1]) > 0).astype(np.int64), words.offsets)}


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
                  ) -> DataFrame:
    """Judge each document by simple counts and by how well the corpus' own n-gram model predicts it.

    Returns one row per document: id; n_words; word_chars, the characters in
    words; n_symbols, the characters of ``#*$%&|<>``; n_dup_lines, lines with a
    word that equal an earlier line; n_repeat_words, words in runs of 8 words
    that the text has twice or more; base_failed (under 20 words, or over 30%
    of them repeated); kept; and log_perplexity in bits per byte.  A document
    is kept if it passes these counts and its perplexity is in its language's band; documents
    without a language have a band of their own.  Null texts have no words.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(lang_column).cast("string").alias("lang"),
                       F.col(text_column).cast("string").alias("text"))
    found = (rows.select("text").mapInArrow(_count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
             .toArrow().sort_by("code"))
    model = rows.sparkSession.sparkContext.broadcast(
        kneser_ney(found.column("code").to_numpy().astype(np.uint32), found.column("n").to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            counts = text_statistics(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("lang"), pa.array(np.diff(texts.offsets)),
                 *(pa.array(counts[c]) for c in _COUNTS), pa.array(mean_log_perplexity(model.value, texts))],
                ["id", "lang", "size", *_COUNTS, "log_perplexity"])

    id_type = rows.schema["id"].dataType.simpleString()
    scored = stored(rows.mapInArrow(
        score, f"id {id_type}, lang string, size long, {', '.join(f'{c} long' for c in _COUNTS)}, log_perplexity double"),
        "scored").withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 1000)
    bands = scored.where("not base_failed").groupBy("lang").agg(quartiles.alias("q"))
    bands = bands.select(F.col("lang").alias("band_lang"), F.col("q")[0].alias("low"), F.col("q")[1].alias("high"))
    slack = SPREAD * (F.col("high") - F.col("low")) + NOISE / F.sqrt("size")
    inside = F.col("log_perplexity").between(F.col("low") - slack, F.col("high") + slack)
    return (scored.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .select(F.col("id").alias(id_column), *_COUNTS, "base_failed",
                    F.when(F.col("base_failed"), False).otherwise(F.coalesce(inside, F.lit(False))).alias("kept"),
                    "log_perplexity"))
