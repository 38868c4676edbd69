"""Corpus operators against plain brute force, on small made-up documents with odd rows among them."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from vaultspark.llm.components import connected_components
from vaultspark.llm.extract import extract_text, main_text, trained_tree
from vaultspark.llm.language import identify_languages, train_languages
from vaultspark.llm.mixing import fair_period, mix_sources
from vaultspark.llm.neardup import near_duplicates, super_min_hash
from vaultspark.llm.packing import pack_documents
from vaultspark.llm.passages import remove_passages, repeated_passages
from vaultspark.llm.perplexity import quality_rules
from vaultspark.llm.quality import score_quality, train_quality
from vaultspark.llm.tokens import (PrefixCounts, count_tokens, default_vocabulary, load_vocabulary, prefix_of_tokens,
                                   tokens_of_prefix)
from vaultspark.llm.vectors import near_duplicate_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, id long, class string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeéio", k=draw.randint(2, 7))) for _ in range(n)]


def document_rows() -> list[tuple]:
    """Made-up texts: copies, near copies, a shared passage, and odd ones; the last two columns clash with internal names."""
    base, passage = words(1, 200), words(2, 70)
    near = base[:90] + ["changed"] + base[91:]
    texts = [" ".join(base), " ".join(base), " ".join(near).upper().replace("É", "é"), " ".join(words(3, 60) + passage + words(4, 50)),
             " ".join(words(5, 80) + passage), "", None, " \n\t ", "one two", "One  two", "12 34 !!", "x" * 5000,
             " ".join(words(6, 30000)), "# $ % " * 40, "日本語 テキスト 🙂 <|endoftext|> end"]
    return [(i, t, ("aa", "bb", None)[i % 3], ("s", "t", None)[i % 3], 7, "c") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(document_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_match_brute_force(docs, nothing):
    sets = {r[0]: shingles(r[1]) for r in document_rows()}
    root = {i: min([i, *(j for j in sets if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))])
            for i in sets}
    got = {r["doc_id"]: r for r in near_duplicates(docs, 85).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_duplicates(nothing).count() == 0


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(1)
    codes = np.sort(draw.integers(0, 2**48, 1500, dtype=np.uint64))
    both = np.concatenate((codes[:1200], codes[300:]))  # they share 900 of 1,500
    a, b = super_min_hash(both, np.array([0, 1200, 2400]))
    assert abs((a == b).mean() - 0.6) < 0.2


def test_components_of_random_graph(spark):
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    root = {x: x for link in links for x in link}
    for _ in range(len(root)):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["root"] for r in got} == {x: r for x, r in root.items() if x != r}


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(5)
    centre = draw.normal(size=(20, 16))
    rows = [(c + draw.normal(size=16) * s).tolist() for c in centre for s in (0.0, 0.0, 0.03, 0.1, 0.3)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<float>, rep int")
    x = np.array(rows, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    got = {r["vec_id"]: r for r in near_duplicate_vectors(frame).collect()}
    found = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.98 * linked.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i in range(len(rows), len(got)))
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_token_counts_and_prefixes_match_the_library(docs, nothing):
    library = Tokenizer.from_file(default_vocabulary())
    n = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for r in count_tokens(docs, default_vocabulary(), 1024).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = r["text"] or ""
        assert (r["n_tokens"], r["n_bytes"]) == (n(text), len(text.encode()))
        assert n(text[: r["fit_chars"]]) <= 1024 and (r["over_limit"] or r["fit_chars"] == len(text))
    counter = PrefixCounts(load_vocabulary(default_vocabulary()))
    for word in (" unbelievably", "日本語", "=" * 40, "aaaaaaaaab"):
        raw = word.encode()
        assert counter.prefixes(raw)[-1] == n(word)
    assert count_tokens(nothing, default_vocabulary()).count() == 0


def test_stored_steps_answer_every_prefix_and_limit(spark):
    library = Tokenizer.from_file(default_vocabulary())
    n = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    special = next(iter(load_vocabulary(default_vocabulary()).special_tokens_set), "")
    texts = ["We'll see, they'd  say:\n\n  'llamas'\t'll  \n", "unbelievably 日本語テキスト 🙂🙂 12345 don't\t\tgo     on ===== x\u00a0 y",
             f"before!{special} after {special}", "", "  "]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = (count_tokens(rows, default_vocabulary(), 3).join(rows, "doc_id")
             .withColumn("at", F.explode(F.sequence(F.lit(0), F.length("text"))))
             .withColumns({"n": tokens_of_prefix("token_steps", "at"), "fit": prefix_of_tokens("token_steps", "at")}))
    for r in asked.collect():
        counts = [n(r["text"][:i]) for i in range(len(r["text"]) + 1)]
        longest = lambda limit, counts=counts: max(i for i, c in enumerate(counts) if c <= limit)
        assert (r["n"], r["fit"], r["fit_chars"]) == (counts[r["at"]], longest(r["at"]), longest(3)), (r["text"], r["at"])


def test_a_long_run_of_letters_is_cut_in_one_pass(spark):
    letters = "".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyz", k=100_000))  # made up for the test
    row = count_tokens(spark.createDataFrame([(1, letters)], "doc_id long, text string"), default_vocabulary(), 1024).first()
    encode = load_vocabulary(default_vocabulary()).encode_ordinary
    assert row["n_tokens"] == len(encode(letters)) and len(encode(letters[: row["fit_chars"]])) <= 1024
    assert all(len(encode(letters[: row["fit_chars"] + k])) > 1024 for k in range(1, 20))


def test_quality_counts_match_brute_force(docs, nothing):
    texts = {r[0]: r[1] or "" for r in document_rows()}
    for r in quality_rules(docs).collect():
        text = texts[r["doc_id"]]
        found, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        runs = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
        again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)} if len(runs) < 2000 else set()
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(again))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text) and not (r["base_failed"] and r["kept"])
    assert quality_rules(nothing).count() == 0


def test_packing_is_whole_and_gapless(docs, nothing):
    library = Tokenizer.from_file(default_vocabulary())
    rows = pack_documents(docs, default_vocabulary()).toPandas().sort_values(["sequence_id", "offset"])
    sizes = rows.groupby("sequence_id").length
    assert (sizes.cumsum() - rows.length == rows.offset).all() and sizes.sum().max() <= 1024
    for doc, text, *_ in document_rows():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows.doc_id == doc].sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[a: a + n].tobytes()) for a, n in zip(own.start, own.length, strict=True)] == list(own.ids_crc32)
    assert pack_documents(nothing, default_vocabulary()).count() == 0


def test_sequences_follow_the_stored_order(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i * 7919 % 3000, " ".join(words(i, rng.choice((20, 90, 300, 1500))))) for i in range(3000)]
    path = str(tmp_path / "mixed")
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(3).write.parquet(path)
    packed = corpus_pipeline.pack(spark, spark.read.parquet(path), "").toPandas()
    place = {doc: i for i, (doc, _) in enumerate(rows)}
    assert sorted(packed.sequence_id.unique()) == list(range(packed.sequence_id.max() + 1))
    assert packed.groupby("sequence_id").length.sum().max() <= 1024 and set(packed.doc_id) == set(place)
    drift = (packed.doc_id.map(place) / 3000 - packed.sequence_id / packed.sequence_id.max()).abs()
    assert drift.mean() < 0.03 and drift.quantile(0.95) < 0.1, drift.describe()  # a size with a single piece has a single place


def test_mixing_keeps_all_rows_and_weights(spark, docs, nothing):
    shares = np.array([500, 300, 150, 50])
    for share, slots in zip(shares, fair_period(shares), strict=True):
        for t in range(1001):
            assert abs((slots < t).sum() - t * share / 1000) < 1
    mixed = mix_sources(docs)
    assert mixed.columns == [*docs.columns, "mix_slot", "mix_start"]
    assert sorted(r["doc_id"] for r in mixed.collect()) == [r[0] for r in document_rows()]
    assert mix_sources(nothing).count() == 0
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x" * 99).alias("text"),
                                    F.when(F.col("id") < 3000, "big").otherwise("small").alias("source"))
    first = mix_sources(rows, {"big": 1, "small": 1}, block_bytes=1000).orderBy("mix_slot", "mix_start").limit(1000)
    assert abs(first.where("source = 'small'").count() - 500) <= 20


def test_many_small_sources_get_their_weights(spark):
    """One source with half of the text, and 1,000 small ones in two sizes, at their tempered weights."""
    rows = [("big", 450)] * 1000 + [(f"s{i}", 150) for i in range(1000) for _ in range(4 if i % 2 else 2)]
    docs = spark.createDataFrame([(i, "x" * size, source, None) for i, (source, size) in enumerate(rows)], "doc_id long, text string, source string, mix_size int")
    order = [r["source"] for r in mix_sources(docs, block_bytes=2000).orderBy("mix_slot", "mix_start").select("source").collect()]
    assert len(order) == len(rows)
    size = {source: sum(n + 1 for s, n in rows if s == source) for source in ("big", "s0", "s1")}
    weight = {source: held**0.7 for source, held in size.items()}
    total = weight["big"] + 500 * weight["s0"] + 500 * weight["s1"]
    head = order[:1500]  # all sources last beyond this point
    text = {"big": 451 * head.count("big"), "s0": 151 * sum(s[0] == "s" and int(s[1:]) % 2 == 0 for s in head),
            "s1": 151 * sum(s[0] == "s" and int(s[1:]) % 2 == 1 for s in head)}
    assert text["big"] / sum(text.values()) == pytest.approx(weight["big"] / total, abs=0.03)
    assert text["s1"] / text["s0"] == pytest.approx(weight["s1"] / weight["s0"], rel=0.15)


def test_passages_are_found_once_and_cut(docs, nothing):
    found = repeated_passages(docs)
    spans = {(r["doc_id"], r["first_doc_id"]): r for r in found.collect()}
    assert set(spans) == {(1, 0), (2, 0), (4, 3)} or set(spans) == {(1, 0), (2, 0), (2, 1), (4, 3)}
    texts = {r["doc_id"]: r["text"] for r in remove_passages(docs, found).collect()}
    rows = {r[0]: r[1] for r in document_rows()}
    assert spans[4, 3]["n_words"] == 70 and texts[4].split() == words(5, 80)
    assert texts[1] == "" and {i: t for i, t in texts.items() if i not in (1, 2, 4)} == {
        i: t for i, t in rows.items() if i not in (1, 2, 4)}
    assert repeated_passages(nothing).count() == 0
    cut = remove_passages(docs.withColumn("cut_spans", F.lit(1)), repeated_passages(nothing))
    assert cut.columns == [*docs.columns, "cut_spans"] and {r["doc_id"]: r["text"] for r in cut.collect()} == rows


def test_edited_versions_and_common_phrases_hide_no_passage(spark):
    """Made-up texts: a passage, an edited version and that version's exact copy; then pairs around a line that all share."""
    rows, line = [], words(7, 30)
    for g in range(40):
        passage = words(1000 + g, 60)
        edited = [f"edit{g}" if i in (15, 31, 47) else w for i, w in enumerate(passage)]
        for k, body in enumerate((passage, edited, edited)):
            rows.append((k * 100 + g, " ".join(words(2000 + 3 * g + k, 5 + g) + body + words(3000 + 3 * g + k, 40))))
        about = words(4000 + g, g % 26) + line + words(5000 + g, 25 - g % 26)
        for k in (3, 4):
            rows.append((k * 100 + g, " ".join(words(6000 + 2 * g + k % 2, 40) + about + words(7000 + 2 * g + k % 2, 40))))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {(r["doc_id"], r["first_doc_id"]) for r in repeated_passages(frame).collect()}
    runs = {i: {tuple(t.split()[k: k + 50]) for k in range(len(t.split()) - 49)} for i, t in rows}
    equal = {i for i in runs for j in runs if j < i and runs[i] & runs[j]}
    assert {i // 100 for i in equal} == {2, 4} and len(equal) == 80
    assert equal <= {i for i, _ in found}
    text = {i: shingles(t) for i, t in rows}
    assert all(len(text[i] & text[j]) >= 36 for i, j in found)


def test_similar_passages_are_linked_past_other_documents(spark):
    """Made-up versions of a passage, each edited further: each is similar to the one before it, but not to the first."""
    rows = []
    for g in range(12):
        body = words(8000 + g, 60)
        for k in range(3):
            rows.append((k * 100 + g, " ".join(words(8100 + 3 * g + k, 30) + body + words(8200 + 3 * g + k, 30))))
            body = [f"edit{g}" if i == (20, 40, 0)[k] else w for i, w in enumerate(body)]
    line = words(8300, 60)
    rows += [(1000 + i, " ".join(words(8400 + i, 30) + line + words(8500 + i, 30))) for i in range(30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {(r["doc_id"], r["first_doc_id"]) for r in repeated_passages(frame).collect()}
    assert {(i, j) for i, j in found if i < 1000} == {(k * 100 + g, k * 100 - 100 + g) for g in range(12) for k in (1, 2)}
    assert {i for i, _ in found if i >= 1000} == set(range(1001, 1030))


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies to make this site work well for you.</div><article><h1>A  title</h1>
      <p>First &amp; short.</p><script>x="</p>"</script><p>Second <a href=x>linked</a>\n part.</p></article>
      <div id="comments"><p>I liked reading this very much, thank you.</p></div><footer>All rights reserved</footer>"""
    frame = spark.createDataFrame([(1, "u", page, 0), (2, None, None, 0), (3, "u", "", 0), (4, "u", "<p>open <b", 0)],
                                  "page_id long, url string, html string, text int")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_text(frame).collect()}
    assert got[1] == ("A title\nFirst & short.\nSecond linked part.", 42) and got[2] == got[3] == ("", 0)


@pytest.mark.parametrize("wrapper", ["<div class='content has-sidebar'>{}</div>", "<article class='post tag-social'>{}</article>",
                                     "<div class='sidebar-right'><article>{}</article></div>", "<div id=widget>{}</div>",
                                     "<form action=x>{}</form>"])
def test_names_of_wrappers_do_not_hide_the_article(wrapper):
    first, second, reply = (" ".join(words(i, 60)) for i in (1, 2, 3))  # made up for the test
    inner = f"<p>{first}</p><p>{second}</p><div class='comments-list'><p>{reply}</p></div>"
    page = f"<body><nav><a href=/>Home</a></nav>{wrapper.format(inner)}<footer>All rights reserved</footer></body>"
    assert main_text(page, trained_tree()) == f"{first}\n{second}"


@pytest.mark.parametrize("footer", ["", "<footer>All rights reserved</footer>"])
def test_articles_are_whole_wherever_the_page_ends(footer):
    first, second, last = (" ".join(words(i, 40)) for i in (1, 2, 3))  # made up for the test
    menu = "<nav><a href=/>Home</a></nav>"
    linked = f"<article><h1>A title</h1><p>{first}</p><p>{second.replace(' ', ' <a href=x>', 1)}</a></p><p>{last}</p></article>"
    assert main_text(f"<body>{menu}{linked}{footer}</body>", trained_tree()) == f"A title\n{first}\n{second}\n{last}"
    two = f"<article><p>{first}</p></article><article><h2>More</h2><p>{second}</p><p>Short end.</p></article>"
    assert main_text(f"<body>{menu}{two}{footer}</body>", trained_tree()) == f"{first}\nMore\n{second}\nShort end."
    assert main_text(f"<body>{menu}<p>{first}</p><p>{second}</p>{footer}</body>", trained_tree()) == f"{first}\n{second}"


def test_sample_pages_keep_their_text_without_a_footer(spark, data_dir):
    pages = [r["html"] for r in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").where("html is not null").collect()]
    tree = trained_tree()
    assert all(main_text(re.sub("(?s)<footer.*?</footer>", "", page), tree) == main_text(page, tree) for page in pages)


def test_long_comments_stay_out_of_a_short_article():
    article, reply = " ".join(words(1, 60)), " ".join(words(2, 60))  # made up for the test
    comments = f"<article class='comment-body'><p>{reply}</p></article>" * 5
    page = f"<body><article><p>{article}</p></article><div class='comments'>{comments}</div></body>"
    assert main_text(page, trained_tree()) == article


def test_languages_of_held_out_documents(spark, data_dir, docs, nothing):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = train_languages(table.where("doc_id % 4 != 2"))
    rows = identify_languages(table.where("doc_id % 4 = 2"), model, "doc_id", "text", F.col("lang")).toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.97 and rows.score.between(0, 1).all()
    odd = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, model).collect()}
    assert all(odd[i] == "und" for i in (5, 6, 7, 10)) and odd[14] != "und"
    unlearned = identify_languages(docs, train_languages(nothing))
    assert {r["lang_pred"] for r in unlearned.collect()} == {"und"}


def test_language_depends_on_the_text_alone(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = train_languages(table)
    texts = [*(r["text"] for r in table.where("length(text) > 300").limit(60).collect()), *("the", "der", "una", "les", "a", "é", "und", "of")]
    both = texts[0][:200] + " " + next(r["text"] for r in table.where(f"lang <> '{table.first()['lang']}'").limit(1).collect())[:200]
    rows = [(i, t) for i, t in enumerate([*texts, both])]
    result = lambda rows, parts: {r["doc_id"]: r for r in identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(parts), model).collect()}
    once = result(rows, 1)
    assert once == result(rows[::-1], 1) == result(rows[::2] + rows[1::2], 3)
    for r in once.values():
        assert r["lang_pred"] == "und" and not r["languages"] or r["score"] == max(r["languages"].values()) == r["languages"][r["lang_pred"]]
        assert not r["languages"] or sum(r["languages"].values()) == pytest.approx(1)


def test_quality_of_held_out_documents(spark, data_dir, docs):
    folder = f"{data_dir}/sf0.1"
    table, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    net = train_quality(table, labels.where("doc_id % 5 != 0"), sample_docs=1500)
    rows = score_quality(table.where("doc_id % 5 = 0").join(labels, "doc_id"), net, F.col("quality")).toPandas()
    assert ((rows.score >= 0.3) == (rows.quality == 1)).mean() > 0.95
    assert all(0 <= r["score"] <= 1 for r in score_quality(docs, net).collect())
