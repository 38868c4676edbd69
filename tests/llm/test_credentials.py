"""Secret scans on texts with made-up credentials; none of them opens anything."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from vaultspark.llm.credentials import (BEGIN, CAUTION, INSIDE, OUTSIDE, Tagger, _examples, _features, _tokens, fit_tagger, find_secrets,
                                        secret_spans, tag_tokens, train_tagger)
from vaultspark.llm.queries import document_secrets
from vaultspark.llm.text import texts_of

PLAIN = {  # the fixed patterns as they are defined, with the least length of their last group
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 8),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]+)"), 32),
}


def words(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdeéioß日", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def tagger() -> Tagger:
    draw = random.Random(1)
    return fit_tagger(*_examples([words(draw, 60) for _ in range(400)], draw))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = [(m.start(), list(PLAIN).index(kind), kind, m.end()) for kind, (pattern, least) in PLAIN.items()
             for m in pattern.finditer(text) if len(m[m.lastindex]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_fixed_patterns_match_their_definition(tagger):
    draw = random.Random(4)
    parts = ["PassWord", "passwd", "secret", "token", "api_key", "APIKEY", "\"", "'", " ", "  ", ":", "=", "é", "\n", "AKIA", "ABCD1234EFGH", "0123456789abcdef",
             "deadbeefdeadbeefdeadbeefdeadbeef", "AbCd12+/", "x", "日本"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(3000)]
    got = secret_spans(texts_of(pa.array(texts)), tagger)
    for text, spans in zip(texts, got, strict=True):
        assert [(s["kind"], s["start"], s["end"]) for s in spans if s["kind"] != "tagged"] == plain_spans(text), text


def test_tags_are_the_best_of_all(tagger):
    """Decoding in stretches gives a sequence of tags that no other beats."""
    draw = random.Random(6)
    texts = texts_of(pa.array([_examples([words(draw, 3)], draw)[0].data.tobytes().decode()[:60] for _ in range(60)] + ["", "x"]))
    tokens = _tokens(texts)
    tags = tag_tokens(tagger, texts, tokens)
    score = tagger.weights[_features(texts, tokens)].sum(axis=1, dtype=np.float64)
    score[:, BEGIN] -= CAUTION

    def total(path, own) -> float:
        return sum(tagger.steps[a, b] + score[k, b] for k, a, b in zip(own, (OUTSIDE, *path), path, strict=False))

    for a, b in itertools.pairwise(tokens.offsets.tolist()):
        if b - a <= 8:
            own = range(a, b)
            best = max(total(path, own) for path in itertools.product((OUTSIDE, BEGIN, INSIDE), repeat=b - a))
            assert total(tuple(tags[a:b]), own) == pytest.approx(best)


def test_made_up_secrets_are_found_and_clean_texts_left_alone(tagger):
    draw = random.Random(8)
    texts, secrets = _examples([words(draw, 60) for _ in range(300)], draw)
    raw = [texts.data[a:b].tobytes() for a, b in itertools.pairwise(texts.offsets)]
    wanted = {(i, len(raw[i][:a].decode()), len(raw[i][:b].decode())) for i, a, b in secrets}
    got = {(i, s["start"], s["end"]) for i, spans in enumerate(secret_spans(texts, tagger)) for s in spans}
    assert len(got & wanted) >= 0.85 * len(wanted)
    assert len(got - wanted) <= 0.02 * len(wanted)
    clean = texts_of(pa.array([words(draw, 80) for _ in range(300)]))
    assert not any(secret_spans(clean, tagger))


def test_odd_rows(spark, tagger, sample):
    key = "0123456789abcdef" * 3
    texts = [None, "", "  ", f"é token = \"{key}\"", f"é token = \"{key}\"", "plain " * 50000 + key]
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)], "doc_id long, text string, id int, spans string")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_secrets(docs.repartition(2), tagger).collect()}
    both = [("assign", 2, 11 + 48), ("hex", 11, 11 + 48)]
    assert got == {0: [], 1: [], 2: [], 3: both, 4: both, 5: [("hex", 300000, 300048)]}
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert find_secrets(nothing, train_tagger(nothing)).count() == 0
    counted = document_secrets(spark, sample)
    assert counted.where("n_hex > 0 and spans not like '%hex:%'").count() == 0 and counted.where("base_sha256 is null or spans is null").count() == 0
