"""Secrets in texts: fixed patterns, and a conditional random field for those without a fixed form.

The field tags each token as outside a secret, or as the begin or the inside of one.
What speaks for a tag are the token's shape and first letters, the tokens and signs next to
it, and how much the whole text looks like code or settings.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark.llm.text import Texts, Words, chunks, lower_ascii, span_hashes, split_words, sums_by_text, texts_of

#: Patterns over lower-cased text (``access`` over the text as it is), and the least length of what the group, or the match, holds.
PATTERNS = {
    "assign": (re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""), 8),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(rb"([0-9a-f]{32,})"), 32),
}
#: Kind of the spans that only the field finds.
TAGGED = "tagged"

#: Documents that the field is fitted on at most, and their greatest length in bytes.
SAMPLE_DOCS, SAMPLE_BYTES = 600, 3000
#: Log-odds by which a secret must beat its absence.
CAUTION = 3.0

OUTSIDE, BEGIN, INSIDE = range(3)
_FORBIDDEN = -1e4
_WINDOW = 64
_HASHED = 4096
_FEATURES = 11

_GAP = np.ones(256, bool)
_GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *b"+/_-.~", *range(128, 256)]] = False
_CLASS = np.full(256, 4, np.uint8)  # digit, capital, small letter, joining sign, other
for _kind, _bytes in enumerate((range(48, 58), range(65, 91), range(97, 123), b"+/_-.~")):
    _CLASS[list(_bytes)] = _kind
_CODE = np.zeros(256, bool)
_CODE[list(b"={}();\"<>[]$#")] = True


class Tagger(NamedTuple):
    """Weights of each feature for each tag, and of each step from one tag to the next."""

    weights: np.ndarray
    steps: np.ndarray


def _tokens(texts: Texts) -> Words:
    """Runs of letters, digits and joining signs, without a full stop at their end."""
    data = texts.data.copy()
    stops = np.flatnonzero(data == 46)
    last = np.isin(stops + 1, texts.offsets)
    last[~last] = _GAP[data[stops[~last] + 1]]
    data[stops[last]] = 32
    return split_words(Texts(data, texts.offsets), _GAP)


def _features(texts: Texts, tokens: Words) -> np.ndarray:
    """The numbers of the features of each token, one column per kind of feature."""
    start, end = tokens.starts, tokens.ends
    size = end - start
    out = np.zeros((len(size), _FEATURES), np.int32)
    if not len(size):
        return out
    kind = _CLASS[texts.data]
    count = []
    for k in range(4):
        total = np.concatenate(([0], np.cumsum(kind == k, dtype=np.int64)))
        count.append(total[end] - total[start])
    change = np.concatenate(([0, 0], np.cumsum(kind[1:] != kind[:-1], dtype=np.int64)))
    changes = change[end] - change[start + 1]
    length = np.searchsorted([3, 6, 8, 12, 16, 24, 36], size, "right")
    out[:, 10] = length * 8 + (count[0] > 0) + 2 * (count[1] > 0) + 4 * (count[2] > 0)
    out[:, 0] = (length * 5
                 + np.ceil(count[0] * 4 / size).astype(int)) * 32 + (
        (count[1] > 0) + 2 * (count[2] > 0) + 4 * (count[3] > 0) + 8 * np.searchsorted([1, 3, 6], changes, "right"))
    lower = lower_ascii(texts).data
    word = (span_hashes(lower, start, end) % np.uint64(_HASHED)).astype(np.int32)
    word[(count[0] > 0) | (size > 20)] = 0  # such tokens seldom come back, so only their shape counts
    out[:, 1] = word
    out[1:, 2] = word[:-1]
    out[2:, 3] = word[:-2]
    out[:-1, 4] = word[1:]
    out[:, 5] = np.where(size >= 12, span_hashes(texts.data, start, np.minimum(start + 3, end)) % np.uint64(_HASHED), 0)
    first, last = tokens.offsets[:-1], tokens.offsets[1:]
    filled = last > first
    for column, places in ((2, first[filled]), (3, first[filled]), (3, np.minimum(first + 1, last - 1)[filled]), (4, last[filled] - 1)):
        out[places, column] = _HASHED  # no such neighbour
    owner = np.repeat(np.arange(len(texts)), np.diff(tokens.offsets))
    for column, place in ((6, start - 1), (7, start - 2), (8, end)):
        inside = (place >= texts.offsets[owner]) & (place < texts.offsets[owner + 1])
        out[inside, column] = texts.data[place[inside]].astype(np.int32) + 1
    share = sums_by_text(_CODE[texts.data].astype(np.int64), texts.offsets) / np.maximum(np.diff(texts.offsets), 1)
    out[:, 9] = np.searchsorted([0.002, 0.005, 0.01, 0.02, 0.05], share)[owner]
    return out + (np.arange(_FEATURES) * (_HASHED + 1)).astype(np.int32)


def _spans(texts: Texts) -> list[tuple[int, str, int, int]]:
    """Text number, kind, start and end (bytes of the batch) of all matches of the patterns, by text."""
    small, plain, edges = lower_ascii(texts).data.tobytes(), texts.data.tobytes(), texts.offsets.tolist()
    found = []
    for i, (first, last) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        for kind, (pattern, least) in PATTERNS.items():
            for match in pattern.finditer(small if kind == "assign" else plain, first, last):
                if match.end(1) - match.start(1) >= least:
                    found.append((i, kind, match.start(), match.end()))
    return found


def _made_up_secret(draw: random.Random) -> tuple[str, list[str], str]:
    """What stands before, in and after a secret.  All of them are made up here, from random characters."""
    def some(characters: str, least: int, most: int) -> str:
        return "".join(draw.choices(characters, k=draw.randint(least, most)))

    mixed = string.ascii_letters + string.digits
    key = some(mixed, 20, 44)
    word = some(string.ascii_lowercase, 3, 8)
    phrase = some(string.ascii_letters, 4, 7) + some(string.digits, 2, 4) + draw.choice("_-.") + some(mixed, 3, 6)
    name = draw.choice(["client", "access", "private", "signing", "session", "master", "deploy"])
    return draw.choice([
        ("Authorization: Bearer ", [key], ""), (f"{name}_key {draw.choice(['', '= ', ': '])}\"", [key], "\""),
        (f"{name} credential ", [key], "."), ("", [draw.choice(["ghp_", "glpat-", "sk_live_", "xoxb-", "pk_test_"]) + key], ""),
        ("", ["eyJ" + key + "." + "eyJ" + some(mixed, 30, 60) + "." + some(mixed + "_-", 30, 43)], ""),
        (f"postgres://{word}:", [phrase], f"@{word}.example/{word}"), ("pwd: ", [phrase], ""), ("login with passphrase ", [phrase], ""),
        ("-----BEGIN PRIVATE KEY-----\n", [some(mixed + "+/", 64, 64) for _ in range(draw.randint(2, 5))], "\n-----END PRIVATE KEY-----"),
    ])


def _made_up_harmless(draw: random.Random) -> str:
    """Something with digits or an odd shape that is no secret, made up from random characters."""
    def digits(n: int) -> str:
        return "".join(draw.choices(string.digits, k=n))

    word = "".join(draw.choices(string.ascii_lowercase, k=draw.randint(4, 12)))
    return draw.choice([
        digits(draw.randint(1, 19)), f"{word}.{digits(2)}@{word}.example", f"https://{word}.example/{word}/{digits(5)}?id={digits(8)}",
        f"20{digits(2)}-0{digits(1)}-1{digits(1)}T1{digits(1)}:0{digits(1)}:00", f"+{digits(2)} {digits(3)} {digits(7)}",
        f"v{digits(1)}.{digits(2)}.{digits(1)}-{word}", f"IMG_20{digits(6)}_{digits(6)}.jpg", f"{word.title()}{word.title()}Factory.java",
        f"src/main/{word}/{word}_{digits(2)}.py", f"{digits(3)}.{digits(3)}.{digits(2)}.{digits(1)}", f"{word}-{word}-{word}-{word}",
        f"978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}", word.upper() + digits(3), "-" * 40, "password reset", "the secret token of"])


def _examples(documents: list[str], draw: random.Random) -> tuple[Texts, list[tuple[int, int, int]]]:
    """Documents with made-up secrets and harmless things strewn in, and the text number, start and end of the secrets."""
    raw, spans = [], []
    for i, text in enumerate(documents):
        words, out = text.split(" "), []
        places = {draw.randrange(len(words) + 1): draw.random() < 0.5 for _ in range(draw.randint(0, 8))}
        at = 0
        for k in range(len(words) + 1):
            parts = []
            if k in places:
                before, secret, after = _made_up_secret(draw) if places[k] else (_made_up_harmless(draw), [], "")
                parts = [before, "\n".join(secret), after, draw.choice(" \n")]
                if secret:
                    begin = at + len(before.encode())
                    spans.append((i, begin, begin + len(parts[1])))
            if k < len(words):
                parts += [words[k], " "]
            out += parts
            at += sum(len(part.encode()) for part in parts)
        raw.append("".join(out).encode())
    return texts_of(pa.array(raw, pa.binary())), spans


def _slopes(number: np.ndarray, gold: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the mean log-likelihood of the tags of some windows of tokens grows with the weights and the steps.

    number: the features of each token; gold: its right tag.  The sums over all other tags come from one pass
    forward and one back.
    """
    score = weights[number].sum(axis=2)
    score = np.exp(score - score.max(axis=2, keepdims=True))
    move = np.exp(moves)
    move[OUTSIDE, INSIDE] = 0
    ahead, back = np.empty_like(score), np.ones_like(score)
    now = np.tile(np.eye(3)[OUTSIDE], (len(gold), 1))
    for t in range(_WINDOW):
        now = now @ move * score[:, t]
        now /= now.sum(axis=1, keepdims=True)
        ahead[:, t] = now
    for t in range(_WINDOW - 1, 0, -1):
        now = (back[:, t] * score[:, t]) @ move.T
        back[:, t - 1] = now / now.sum(axis=1, keepdims=True)
    chance = ahead * back
    chance /= chance.sum(axis=2, keepdims=True)
    pair = ahead[:, :-1, :, None] * move * (score * back)[:, 1:, None, :]
    pair = (pair / pair.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
    pair[OUTSIDE] += chance[:, 0].sum(axis=0)
    error = np.eye(3)[gold] - chance
    slope = np.stack([np.bincount(number.ravel(), np.repeat(error[:, :, k].ravel(), number.shape[2]), len(weights))
                      for k in range(3)], axis=1)
    before = np.concatenate((np.zeros((len(gold), 1), np.int64), gold[:, :-1]), axis=1)
    return slope / len(gold), (np.bincount((before * 3 + gold).ravel(), minlength=9).reshape(3, 3) - pair) / len(gold)


def fit_tagger(texts: Texts, spans: list[tuple[int, int, int]], rounds: int = 240, batch: int = 128, rate: float = 0.1,
               decay: float = 1e-5) -> Tagger:
    """Fit the field to texts in which ``spans`` (text number, start and end in its bytes) are the secrets.

    Maximises the likelihood of the tags in windows of 64 tokens, by the Adam rule.
    """
    tokens = _tokens(texts)
    gold = np.zeros(-(-max(len(tokens.starts), 1) // _WINDOW) * _WINDOW, np.int64)
    for i, start, end in spans:
        a, b = np.searchsorted(tokens.ends, texts.offsets[i] + start, "right"), np.searchsorted(tokens.starts, texts.offsets[i] + end)
        gold[a:b] = INSIDE
        gold[a: a + (b > a)] = BEGIN
    blank = _FEATURES * (_HASHED + 1)  # a feature of its own fills the last window
    seen = np.full((len(gold), _FEATURES), blank, np.int64)
    seen[: len(tokens.starts)] = _features(texts, tokens)
    gold = gold.reshape(-1, _WINDOW)
    gold[gold[:, 0] == INSIDE, 0] = BEGIN  # a window begins outside a secret
    names, number = np.unique(seen, return_inverse=True)
    number = number.reshape(*gold.shape, _FEATURES)
    values = np.zeros((len(names), 3)), np.zeros((3, 3))
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    draw, order = np.random.default_rng(5), np.zeros(0, np.int64)
    for step in range(1, rounds + 1):
        if not len(order):
            order = draw.permutation(len(gold))
        own, order = order[:batch], order[batch:]
        for value, slope, mean, square in zip(values, _slopes(number[own], gold[own], *values), means, squares, strict=True):
            slope -= decay * value
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += rate * (1 - step / (rounds + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    table = np.zeros((blank + 1, 3), np.float32)
    table[names] = values[0]
    steps = values[1].copy()
    steps[OUTSIDE, INSIDE] = _FORBIDDEN
    return Tagger(table, steps)


def _viterbi(scores: list[list[float]], steps: list[list[float]], ends: bool) -> list[int]:
    """The best tags of a stretch of tokens that follows one outside a secret, and is followed by one unless the text ends."""
    best, paths = [steps[OUTSIDE][k] + scores[0][k] for k in range(3)], []
    for score in scores[1:]:
        came = [max(range(3), key=lambda j, k=k: best[j] + steps[j][k]) for k in range(3)]
        best = [best[j] + steps[j][k] + score[k] for k, j in enumerate(came)]
        paths.append(came)
    tag = max(range(3), key=lambda k: best[k] + (0 if ends else steps[k][OUTSIDE]))
    out = [tag]
    for came in reversed(paths):
        out.append(tag := came[tag])
    return out[::-1]


def tag_tokens(tagger: Tagger, texts: Texts, tokens: Words) -> np.ndarray:
    """The most likely tags of all tokens, given each whole text.

    Most tokens can't be part of a secret: no stretch with them scores better
    than tagging it as outside.  The rest falls into short stretches, which are decoded one by one.
    """
    tags = np.zeros(len(tokens.starts), np.int64)
    if not len(tags):
        return tags
    score = tagger.weights[_features(texts, tokens)].sum(axis=1, dtype=np.float64)
    score[:, BEGIN] -= CAUTION
    steps = tagger.steps
    enter = (steps[:, BEGIN] - steps[:, OUTSIDE]).max()
    stay = steps[[BEGIN, INSIDE], INSIDE].max() - steps[OUTSIDE, OUTSIDE]
    leave = max(0.0, (steps[1:, :INSIDE] - steps[OUTSIDE, :INSIDE]).max())
    gain = np.maximum(score[:, BEGIN] + enter, score[:, INSIDE] + stay) - score[:, OUTSIDE]
    total = np.concatenate(([0.0], np.cumsum(gain)))
    # The best stretch with a token begins where the sum before is least and ends where it is greatest.
    best = np.maximum.accumulate(total[:0:-1])[::-1] - np.minimum.accumulate(total[:-1])
    live = np.flatnonzero(best + leave + 1e-6 > 0)
    owner = np.searchsorted(tokens.offsets, live, "right")
    for own in np.split(live, np.flatnonzero((np.diff(live) > 1) | (np.diff(owner) > 0)) + 1):
        if len(own):
            tags[own] = _viterbi(score[own].tolist(), steps.tolist(), own[-1] + 1 in tokens.offsets[[np.searchsorted(tokens.offsets, own[-1], "right")]])
    return tags


def secret_spans(texts: Texts, tagger: Tagger) -> list[list[dict]]:
    """The secrets of each text: kind, start and end in characters, by start and then kind.

    Spans that only the field finds are left out where they touch one of a pattern.
    """
    found = _spans(texts)
    tokens = _tokens(texts)
    tags = tag_tokens(tagger, texts, tokens)
    taken = np.zeros(len(texts.data) + 1, np.int64)
    for _, _, start, end in found:
        taken[start] += 1
        taken[end] -= 1
    taken = np.concatenate(([0], np.cumsum(np.cumsum(taken) > 0)))
    begins = np.flatnonzero(tags == BEGIN)
    closes = np.flatnonzero((tags != OUTSIDE) & (np.append(tags[1:], OUTSIDE) != INSIDE))
    for a, b in zip(begins, closes, strict=True):
        start, end = tokens.starts[a], tokens.ends[b]
        if taken[end] == taken[start]:
            found.append((int(np.searchsorted(tokens.offsets, a, "right")) - 1, TAGGED, int(start), int(end)))
    rank = {kind: i for i, kind in enumerate([*PATTERNS, TAGGED])}
    found.sort(key=lambda span: (span[0], span[2], rank[span[1]]))
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    if found:
        characters = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
        for i, kind, start, end in found:
            zero = characters[texts.offsets[i]]
            out[i].append({"kind": kind, "start": int(characters[start] - zero), "end": int(characters[end] - zero)})
    return out


def train_tagger(docs: DataFrame, text_column: str = "text", sample_docs: int = SAMPLE_DOCS) -> Tagger:
    """Fit the field on made-up secrets strewn into ``sample_docs`` short documents at most, drawn by a hash of their text.

    Matches of the fixed patterns in these documents count as secrets too, and everything else as harmless.
    Without documents it learns from the made-up lines alone.
    """
    text = F.col(text_column).cast("string")
    short = docs.select(text.alias("text")).where((F.octet_length("text") > 0) & (F.octet_length("text") <= SAMPLE_BYTES))
    # The hashes are drawn first, so that only the drawn texts reach the driver, whatever the number of partitions.
    last = short.select(F.xxhash64("text").alias("h")).distinct().orderBy("h").limit(sample_docs).agg(F.max("h")).first()[0]
    drawn = sorted(r["text"] for r in short.where(F.xxhash64("text") <= F.lit(last)).distinct().collect())
    texts, spans = _examples(drawn + ["see"] * 100, random.Random(11))
    spans += [(i, start - int(texts.offsets[i]), end - int(texts.offsets[i])) for i, _, start, end in _spans(texts)]
    return fit_tagger(texts, spans)


def find_secrets(docs: DataFrame, tagger: Tagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, the kind, start and end (in characters, end exclusive) of its secrets.

    Kinds are ``assign`` (a value given to a password, secret, token or key),
    ``access`` (an access key id), ``hex`` (32 or more hexadecimal digits) and
    ``tagged`` (what only the field finds).  Null and empty texts have none.  Texts are
    read whole, repeated rows each have their own result, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(secret_spans(texts, shared.value), kind)], ["id", "spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind: string, start: long, end: long>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
