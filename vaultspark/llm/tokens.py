"""Exact token counts of byte-level BPE vocabularies at every prefix of a text."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How byte-level BPE vocabularies of this kind cut a text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words with all white space before them: where a text ends decides how its white space is cut.
UNIT_PATTERN = r"""(?:\s*[^\S ])?'(?:[stmd]|re|ve|ll)|\s*(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+"""
#: Entries kept in a worker's tables of words and of token pairs, and characters in that of units.
CACHED, CACHED_CHARS = 1_000_000, 16_000_000
#: Words up to this length are worked out from their end.
SHORT_BYTES = 64


def default_vocabulary() -> str:
    """The vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> tiktoken.Encoding:
    """A tokenizer from a .json file of a byte-level BPE model whose ids follow the order of its merges.

    It gives the ids that the file's own library gives, special tokens inside texts included, in a fifth of the time.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
    made = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"] or made != sorted(made):
        raise ValueError(f"{path} is not a byte-level BPE vocabulary in merge order")
    # Such files write printable bytes as themselves and the others as the characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class PrefixCounts(dict):
    """Token counts at every prefix of a text.

    They are held as steps: for each character, by how much the number of tokens
    changes (it can fall) when the text goes on to it.  As a dictionary, this gives the steps of a unit of a text.

    The encoding of a prefix ends in exactly one token, the one that may follow
    the last token of the prefix before it.  So each prefix extends a shorter
    one by one token, and one pass over a word gives the counts of all its
    prefixes.  Two tokens may be neighbours if their joined bytes encode to just these two.
    """

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding
        self.ids = {encoding.decode_single_token_bytes(i): i for i in range(encoding.n_vocab)
                    if i not in encoding._special_tokens.values()}
        self.bytes = {i: token for token, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.neighbours: dict[int, bool] = {}
        self.known: dict[bytes, int] = {}
        self.held = 0
        self.units = regex.compile(UNIT_PATTERN)
        self.special = regex.compile("|".join(map(regex.escape, encoding.special_tokens_set)) or r"(?!)")

    def may_follow(self, first: int, second: int) -> bool:
        """Whether an encoding can hold these two tokens side by side."""
        key = first << 32 | second
        if (known := self.neighbours.get(key)) is None:
            if len(self.neighbours) >= CACHED:
                self.neighbours.clear()
            known = self.encoding._encode_single_piece(self.bytes[first] + self.bytes[second]) == [first, second]
            self.neighbours[key] = known
        return known

    def prefixes(self, word: bytes) -> list[int]:
        """The number of tokens of each prefix of a word, from none of its bytes to all."""
        last, count = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = self.ids.get(word[start:end])
                if token is not None and (not start or self.may_follow(last[start], token)):
                    last[end], count[end] = token, count[start] + 1
                    break
        return count

    def last_token(self, word: bytes) -> int:
        """The last token of a short word, plus its number of tokens times 2**32.

        The same rule as in ``prefixes``, asked from the end: it works out only
        the prefixes it needs, and words that begin alike share them.
        """
        if (known := self.known.get(word)) is not None:
            return known
        token = self.ids.get(word)
        if token is not None:
            found = token | 1 << 32
        else:
            for start in range(1, len(word)):
                token = self.ids.get(word[start:])
                if token is not None:
                    before = self.last_token(word[:start])
                    if self.may_follow(before & 0xFFFFFFFF, token):
                        found = token | ((before >> 32) + 1) << 32
                        break
        if len(self.known) >= CACHED:
            self.known.clear()
        self.known[word] = found
        return found

    def word_counts(self, word: str) -> list[int]:
        """The number of tokens of each prefix of a word, from its first character to all."""
        raw = word.encode()
        ends = accumulate(len(c.encode()) for c in word)
        if len(raw) <= SHORT_BYTES:
            return [self.last_token(raw[:end]) >> 32 for end in ends]
        counts = self.prefixes(raw)
        return [counts[end] for end in ends]

    def __missing__(self, unit: str) -> bytes:
        word = unit.lstrip()
        space = unit[: len(unit) - len(word)]
        counts = self.word_counts(space)  # a text that ends in white space has it in one word
        if word:
            # Before more text, the last white space is a word of its own, or begins the next one if it is a blank.
            before = self.word_counts(space[:-1])[-1] if len(space) > 1 else 0
            if space.endswith(" "):
                own = self.word_counts(" " + word)[1:]
            else:
                before += self.word_counts(space[-1])[-1] if space else 0
                own = self.word_counts(word)
                if word in ("'re", "'ve", "'ll"):  # without the last letter, these are two words
                    own[1] = 2
            counts += [before + n for n in own]
        steps = array("b", map(sub, counts, [0, *counts])).tobytes()
        self.held += len(unit)
        if self.held > CACHED_CHARS:
            self.clear()
            self.held = len(unit)
        self[unit] = steps
        return steps

    def steps(self, text: str) -> bytes:
        """For each character, as a signed byte, the tokens that the prefix up to it has more than the one before."""
        if not self.special.search(text):
            return b"".join(map(self.__getitem__, self.units.findall(text)))
        out: list[bytes] = []
        at = 0
        for found in self.special.finditer(text):
            units = self.units.findall(text[at: found.start()])
            out += map(self.__getitem__, units)
            # A part of a special token is plain text, which can change how the unit before it is cut.
            last = units[-1] if units else ""
            whole = token_count(self[last]) if last else 0
            counts = [token_count(b"".join(map(self.__getitem__, self.units.findall(last + found[0][:n])))) - whole
                      for n in range(1, len(found[0]))] + [1]
            out.append(array("b", map(sub, counts, [0, *counts])).tobytes())
            at = found.end()
        return b"".join([*out, *map(self.__getitem__, self.units.findall(text[at:]))])


def token_count(steps: bytes, chars: int | None = None) -> int:
    """The number of tokens of the prefix with so many characters, or of the whole text."""
    return int(np.frombuffer(steps, np.int8)[:chars].sum(dtype=np.int64))


def longest_prefix(steps: bytes, limit: int) -> int:
    """The characters of the longest prefix with at most ``limit`` tokens."""
    fits = np.flatnonzero(np.frombuffer(steps, np.int8).cumsum(dtype=np.int64) <= limit)
    return int(fits[-1]) + 1 if len(fits) else 0


@F.pandas_udf(T.LongType())
def tokens_of_prefix(steps: pd.Series, chars: pd.Series) -> pd.Series:
    """From the column token_steps: the number of tokens of the text's first ``chars`` characters."""
    return pd.Series([token_count(s, n) for s, n in zip(steps, chars, strict=True)], dtype="int64")


@F.pandas_udf(T.LongType())
def prefix_of_tokens(steps: pd.Series, limit: pd.Series) -> pd.Series:
    """From the column token_steps: the characters of the text's longest prefix with at most ``limit`` tokens."""
    return pd.Series([longest_prefix(s, n) for s, n in zip(steps, limit, strict=True)], dtype="int64")


@lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounts:
    return PrefixCounts(load_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, n_tokens, over_limit, fit_chars and token_steps.

    fit_chars is the length of the longest prefix with at most ``limit`` tokens:
    where to truncate.  token_steps holds the counts at all prefixes, one byte for each character;
    ``tokens_of_prefix`` and ``prefix_of_tokens`` answer from it, for any prefix and any limit, without
    the text.  Null and empty texts have no tokens.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            steps = [counter.steps(text) for text in texts.to_pylist()]
            total = np.array([token_count(s) for s in steps], np.int64)
            fit = [longest_prefix(s, limit) if n > limit else len(s) for s, n in zip(steps, total, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pc.binary_length(texts).cast(pa.int64()), pa.array(total), pa.array(total > limit),
                 pa.array(fit, pa.int64()), pa.array(steps, pa.binary())],
                ["id", "n_bytes", "n_tokens", "over_limit", "fit_chars", "token_steps"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return (rows.mapInArrow(run, "id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long, token_steps binary")
            .withColumnRenamed("id", id_column))
