"""Runs of repeated words against brute force on random sequences, and odd texts."""

from __future__ import annotations

import random
import re

import numpy as np

from vaultspark.llm.repeats import find_runs, re_pair, repeated_runs
from vaultspark.llm.text import mix


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of all runs, by trying every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((start, end, period) for (start, end), period in found.items())


def random_words(draw: random.Random) -> list[int]:
    words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randint(0, 50))]
    if draw.random() < 0.6:
        words = words[: draw.randint(0, 50)] + words[: draw.randint(1, 7)] * draw.randint(2, 12) + words[: draw.randint(0, 20)]
    return words


def test_runs_match_brute_force():
    draw = random.Random(1)
    for _ in range(1500):
        texts = [random_words(draw) for _ in range(draw.randint(1, 4))]
        offsets = np.cumsum([0] + [len(t) for t in texts])
        got = find_runs(mix(np.array(sum(texts, []), np.uint64) + np.uint64(9)), offsets)
        want = [(int(o) + s, int(o) + e, q) for o, t in zip(offsets, texts, strict=False) for s, e, q in sorted(plain_runs(t), key=lambda r: (r[0], r[2]))]
        assert [tuple(map(int, r)) for r in zip(*got, strict=True)] == want, texts


def test_symbols_cover_equal_words():
    draw = random.Random(2)
    words = np.array([draw.randrange(3) for _ in range(400)])
    symbols = re_pair(words, np.arange(400) // 100)
    content: dict[int, bytes] = {}
    for rule, start, middle, end in zip(*symbols, strict=True):
        assert start < middle < end and start // 100 == (end - 1) // 100
        assert content.setdefault(rule, words[start:end].tobytes()) == words[start:end].tobytes()
    assert {(i, i + 100) for i in range(0, 400, 100)} <= set(zip(symbols.start.tolist(), symbols.end.tolist(), strict=True))


def test_odd_texts(spark):
    long = "a b c " * 30000
    texts = [None, "", " \n\t", "one two", "la " * 6, "la " * 5, "x\x0bla\tla la\nla  la la é", long, long, "日本 語 " * 4 + "end", "a b " * 6]
    rows = [(i, t, 5, "clash") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, id int, runs string").repartition(2)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 90000, 3)] if text == long else plain_runs(words)
        assert [(r["start"], r["start"] + r["length"], r["period"]) for r in got[i]["runs"]] == runs
        dropped = {k for start, end, period in runs for k in range(start + period, end)}
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert repeated_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
