"""Language of documents by mixture inference over byte trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultspark.llm.text import Texts, Words, chunks, lower_ascii, split_words

#: Hash buckets of byte trigrams; the model holds one number per bucket and language.
BUCKETS = 1 << 15
#: Successive words that are taken to share one language.
RUN_WORDS = 8
#: Log-likelihood that a further language must gain per document, as a multiple of log(runs + 1).
PENALTY = 3.0
UNDETERMINED = "und"
_EM_STEPS = 12
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True


class LanguageModel(NamedTuple):
    """Log-probability of each trigram bucket (rows) in each language (columns), less the mean over languages."""

    languages: list[str]
    table: np.ndarray


def _trigrams(texts: Texts) -> np.ndarray:
    """The bucket of the three bytes that end at each byte; spaces stand before a text."""
    raw = np.concatenate((np.full(2, 32, np.uint8), texts.data)).astype(np.uint32)
    first, second = raw[:-2].copy(), raw[1:-1].copy()
    begin = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    first[begin], second[begin] = 32, 32
    first[texts.offsets[:-1][np.diff(texts.offsets) > 1] + 1] = 32
    code = (first << 16 | second << 8 | raw[2:]) * np.uint32(0x9E3779B1)
    return code >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language over one partition."""
    counts: dict[str, np.ndarray] = {}
    for batch, texts in chunks(batches, "text"):
        codes = _trigrams(lower_ascii(texts))
        names = batch.column("lang").dictionary_encode()
        owner = np.repeat(names.indices.to_numpy(), np.diff(texts.offsets))
        found = np.bincount(owner * BUCKETS + codes, minlength=len(names.dictionary) * BUCKETS)
        for name, row in zip(names.dictionary.to_pylist(), found.reshape(-1, BUCKETS), strict=True):
            counts[name] = counts.get(name, 0) + row
    for name, row in counts.items():
        seen = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(row[seen])],
                                         ["lang", "bucket", "n"])


def train_languages(docs: DataFrame, lang_column: str = "lang", text_column: str = "text") -> LanguageModel:
    """Count the trigrams of every labelled document; rows without a language or text teach nothing.

    The driver gets one number per bucket and language.
    """
    rows = (docs.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text"))
            .where("lang is not null and text is not null"))
    found = (rows.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket")
             .agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found.lang.unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[found.bucket, np.searchsorted(languages, found.lang.to_numpy().astype(str)) if len(found) else []] += found.n
    table = np.log(table / table.sum(axis=0))
    return LanguageModel(languages, (table - table.mean(axis=1, keepdims=True) if languages else table).astype(np.float32))


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte of each run of words, and each text's runs."""
    n = np.diff(words.offsets)
    counts = -(-n // RUN_WORDS)
    at = np.concatenate(([0], np.cumsum(counts)))
    first = (np.arange(at[-1]) - np.repeat(at[:-1], counts)) * RUN_WORDS + np.repeat(words.offsets[:-1], counts)
    last = np.minimum(first + RUN_WORDS, np.repeat(words.offsets[1:], counts)) - 1
    return words.starts[first], words.ends[last], at


def _mixture(fit: np.ndarray, at: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages by expectation-maximisation, and the log-likelihood, of each text.

    fit: the likelihood of each run in each language, the best being 1.
    """
    share = allowed / allowed.sum(axis=1, keepdims=True)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    size = np.diff(at)[:, None]
    for _ in range(_EM_STEPS):
        part = fit * share[owner]
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, at[:-1]) / size
    return share, np.add.reduceat(np.log((fit * share[owner]).sum(axis=1)), at[:-1])


def predict(model: LanguageModel, texts: Texts) -> np.ndarray:
    """The proportions of the model's languages in each text, one row per text; all 0 without words.

    Languages join a text's set in order of their proportion in the full
    mixture, as long as the likelihood grows by more than the penalty.
    """
    lower = lower_ascii(texts)
    found = np.zeros((len(texts), len(model.languages)))
    start, end, at = _runs(split_words(lower))
    full = np.flatnonzero(np.diff(at))
    if not len(full) or not model.languages:
        return found
    codes = _trigrams(lower)
    fit = np.empty((len(start), len(model.languages)))
    for k in range(fit.shape[1]):
        total = np.concatenate(([0.0], np.cumsum(model.table[codes, k], dtype=np.float64)))
        fit[:, k] = total[end] - total[start]
    fit = np.exp(np.maximum(fit - fit.max(axis=1, keepdims=True), -200))
    at = np.append(at[full], at[-1])
    share, _ = _mixture(fit, at, np.ones((len(full), fit.shape[1])))
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1, kind="stable")
    chosen, likelihood = _mixture(fit, at, rank < 1)
    open_ = np.arange(len(full))
    for size in range(2, fit.shape[1] + 1):
        sizes = np.diff(at)[open_]
        rows = np.repeat(at[open_] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
        share, more = _mixture(fit[rows], np.concatenate(([0], np.cumsum(sizes))), (rank < size)[open_])
        gain = more - likelihood[open_] > PENALTY * np.log(sizes + 1)
        open_, share, more = open_[gain], share[gain], more[gain]
        chosen[open_], likelihood[open_] = share, more
        if not len(open_):
            break
    found[full] = np.clip(chosen, 0, 1)
    return found


def _without_letters(column: pa.Array, texts: Texts) -> np.ndarray:
    """Texts without any letter of any script."""
    seen = np.concatenate(([0], np.cumsum(_LETTER[texts.data | 32])))
    none = seen[texts.offsets[1:]] == seen[texts.offsets[:-1]]
    for i in np.flatnonzero(none):
        none[i] = not any(map(str.isalpha, column[i].as_py() or ""))
    return none


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text",
                       *more: Column) -> DataFrame:
    """One row per document: its id, columns ``more``, lang_pred, score and languages.

    ``languages`` maps each language found in the text to its proportion; ``lang_pred`` is the main one and ``score`` its
    proportion.  They depend on the text alone, so repeated rows have equal results.  A text that is null or has no
    letter gets ``und`` with score 0 and no languages, and so does every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch, texts in chunks(batches, "text"):
            shares = predict(model, texts)
            shares[_without_letters(batch.column("text"), texts)] = 0
            score = shares.max(axis=1, initial=0)
            best = np.where(score > 0, shares.argmax(axis=1), -1) if model.languages else np.full(len(texts), -1)
            owner, language = np.nonzero(shares > 0)
            found = pa.MapArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()),
                                            pa.array(names[language], pa.string()), pa.array(shares[owner, language]))
            kept = [batch.column(i) for i in range(batch.num_columns) if batch.schema.names[i] != "text"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names[best], pa.string()), pa.array(score), found],
                                             [n for n in batch.schema.names if n != "text"] + ["lang_pred", "score", "languages"])

    rows = docs.select(F.col(id_column), *more, F.col(text_column).cast("string").alias("text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(run, f"{fields}, lang_pred string, score double, languages map<string, double>")
