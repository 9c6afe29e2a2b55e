"""Corpus operators on small made-up rows, against brute force or exact round trips."""

import hashlib
import itertools
import random
import re
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from qualnet.llm import chat, decontamination, language, language_model, mixing, near_duplicates, pages, quality, topk
from qualnet.llm import repeated_passages as passages
from qualnet.llm.graph import connected_components
from qualnet.llm.words import find_words, shingle_hashes

DOCS = "doc_id long, text string, lang string, source string, score string, size string, u string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n, language="ab"):
    """Made-up words; each language has its own letters."""
    letters = {"ab": "abcdeo", "xy": "uvwxyi"}[language]
    pick = random.Random(seed)
    return [("".join(pick.choices(letters, k=pick.randint(2, 6)))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, and odd rows: NULL, empty, blank, short and very long texts."""
    base, passage = prose(1, 120), prose(2, 70)
    near = base[:60] + ["changed"] + base[61:]
    texts = {1: " ".join(base), 2: " ".join(base).upper(), 3: " ".join(near), 4: None, 5: "", 6: " \n\t", 7: "One two",
             8: "one  TWO", 9: " ".join(prose(3, 80) + passage + prose(4, 90)), 10: " ".join(prose(5, 60) + passage + prose(6, 50)),
             11: " ".join(prose(7, 30_000)), 12: " ".join(prose(8, 150, "xy")), 13: "Été été 12"}
    rows = [(i, t, "xy" if i == 12 else "ab", "s1" if i % 3 else None, "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows + [rows[6]], DOCS)


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}}


def test_components_of_random_links(spark):
    pick = random.Random(9)
    links = [(pick.randrange(400), pick.randrange(400)) for _ in range(230)]
    component = {node: node for link in links if link[0] != link[1] for node in link}
    for _ in component:
        for a, b in links:
            if a != b:
                component[a] = component[b] = min(component[a], component[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(7), "a", "b")
    assert sorted(found.collect()) == sorted(component.items())


def test_components_that_are_stars_need_no_round(spark):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.glob("rdd-*"))
    links = spark.range(1, 300).selectExpr("id a", "id % 10 * 1000 + 1000 b")
    found = connected_components(links.selectExpr("a + 100000 a", "b"), "a", "b")
    assert found.groupBy("component").count().count() == 10
    assert len(set(folder.glob("rdd-*")) - before) == 1


def test_near_duplicates_match_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = {r.doc_id: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(r.text)) else set() for r in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
            group = {k: min(group[a], group[b]) if v in (group[a], group[b]) else v for k, v in group.items()}
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_repeated_passage_is_cut_once(docs):
    found = passages.repeated_passages(docs).filter("doc_id IN (9, 10)").collect()
    assert [(r.doc_id, r.source_id, r.first_word, r.n_words) for r in found] == [(9, 10, 80, 70)]
    left = {r.doc_id: r.text for r in passages.without_repeated_passages(docs).collect()}
    assert words(left[9]) == prose(3, 80) + prose(4, 90) and words(left[10]) == prose(5, 60) + prose(2, 70) + prose(6, 50)
    assert left[4] is None and left[5] == "" and left[7] == "One two" and 11 in left


def test_passages_are_found_wherever_they_stand_in_the_source():
    one, two, pad = prose(40, 50), prose(41, 50), [f"p{i}" for i in range(400)]

    def runs(own, theirs):
        return passages._shared_runs(*(shingle_hashes(find_words(pa.array([" ".join(x)])), 5)[0] for x in (own, theirs)))

    assert runs(pad[:20] + one + two, one + pad[100:400] + two) == [(20, 70), (70, 120)]
    assert runs(pad[:20] + one + pad[20:23] + two[:5], one + pad[100:400] + two[:5]) == [(20, 70)]
    assert runs(one, one[10:30] + pad[:100] + one) == [(0, 50)]
    assert runs(one, []) == []
    assert runs(["x"] * 9000, ["x"] * 8000) == [(0, 9000)]


def test_pairs_compared_together_share_what_they_share_alone(monkeypatch):
    """Also where some pairs have so many matches that they are looked at by themselves."""
    one, two, pad = prose(40, 50), prose(41, 70), [f"p{i}" for i in range(400)]
    pairs = [(pad[:20] + one + two, one + pad[100:400] + two), (one, one), (pad, []), ([], pad), (["x"] * 300, ["x"] * 200),
             (two + pad[:90], pad[5:80] + two), (two, pad), (one + pad[:60], pad[:60] + one)]
    monkeypatch.setattr(passages, "MAX_MATCHES", 1 << 14)
    own, theirs = (shingle_hashes(find_words(pa.array([" ".join(x) for x in texts])), 5) for texts in zip(*pairs))
    alone = [(k, *run) for k in range(len(pairs)) for run in passages._shared_runs(
        own[0][own[1][k]:own[1][k + 1]], theirs[0][theirs[1][k]:theirs[1][k + 1]])]
    assert len(alone) == 8 and list(zip(*(x.tolist() for x in passages._all_shared_runs(*own, *theirs)))) == alone


def test_short_quotes_do_not_hide_a_passage(spark):
    """Shorter texts that quote 45 of 51 shared words leave the whole passage to be found in the longer ones."""
    texts = []
    for k in range(0, 200, 5):
        passage = [f"w{k}x{i}" for i in range(51)]
        texts += [(k, " ".join(passage[3:48])), (k + 1, " ".join(prose(k + 1000, 60) + passage)),
                  (k + 2, " ".join(passage + prose(k + 2000, 90)))]
    found = passages.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.source_id, r.first_word, r.n_words) for r in found) == [(k + 2, k + 1, 0, 51) for k in range(0, 200, 5)]


def test_short_quotes_do_not_hide_an_edited_passage(spark):
    """As above, but one of the longer texts has other words here and there, and so no 50 words as they were."""
    texts = []
    for k in range(0, 300, 3):
        passage = [f"w{k}x{i}" for i in range(70)]
        edited = ["other" if i in (24, 47) else word for i, word in enumerate(passage)]
        texts += [(k, " ".join(passage[12:57])), (k + 1, " ".join(prose(k + 1000, 60) + passage)),
                  (k + 2, " ".join(edited + prose(k + 2000, 90)))]
    found = passages.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id, r.first_word, r.n_words) for r in found} == {(k + 2, k + 1, 0, 70) for k in range(0, 300, 3)}


def test_contamination_by_hand(spark, docs):
    tests = [(1, " ".join(prose(2, 70)[5:20])), (2, "two"), (3, None), (4, "..."), (10, "TWO!")]
    got = {r.doc_id: r for r in decontamination.contamination(
        docs, spark.createDataFrame(tests, "item_id long, text string")).collect()}
    assert (got[9].n_hit, got[9].n_items, got[10].n_hit) == (15, 1, 15)
    assert (got[7].n_hit, got[7].n_items, got[7].items_sha256) == (1, 2, hashlib.sha256(b"10,2").hexdigest())
    assert (got[4].n_words, got[4].n_hit, got[4].contaminated) == (0, 0, False) and got[13].n_words == 3


@pytest.mark.parametrize("bits", [decontamination.MAX_BITS, decontamination.ROW_BITS])
def test_contamination_matches_brute_force(spark, monkeypatch, bits):
    # Made-up texts over few words, so that windows of all lengths occur; ids are missing or repeated.
    monkeypatch.setattr(decontamination, "MAX_BITS", bits)
    pick = random.Random(6)
    items = [[pick.choice("abcd") for _ in range(pick.choice([1, 4, 5, 7, 10, 12, 30]))] for _ in range(60)]
    texts = [[pick.choice("abcde") for _ in range(pick.randrange(40))] for _ in range(200)]
    for i in range(0, 200, 9):
        texts[i] += pick.choice(items)[:12]
    rows = [(None if i % 7 == 0 else i // 2, ", ".join(t).upper()) for i, t in enumerate(texts)]
    items = [x for x in items if len(x) > 1]
    windows = {}
    for item, own in enumerate(items):
        size = min(10, len(own))
        for k in range(len(own) - size + 1):
            windows.setdefault(tuple(own[k:k + size]), set()).add(str(item))
    want = []
    for (doc_id, _), own in zip(rows, texts):
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(own[k:k + size])]
        want.append((doc_id, len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    got = [tuple(r) for r in decontamination.contamination(docs, tests).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and 0 < sum(r[5] for r in want) < len(want)
    assert decontamination.without_contaminated(docs, tests).count() == sum(not r[5] for r in want)


def test_mixed_documents_need_no_id(spark):
    # Made-up texts of one source: all of them enter, whatever their ids.
    rows = [(None, "a b c", "s"), (None, "d e", "s"), (1, "f", "s"), (1, "g h i j", "s"), (2, None, "s")]
    got = mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.doc_id, r.text): r.copies for r in got} == {r[:2]: 1 for r in rows if r[1]} and len(got) == 4


def test_mix_meets_targets(docs):
    got = mixing.mix(docs).collect()
    assert len(got) == docs.count() and all(r.taken <= 3 * r.size for r in got)
    taken, target = {}, {}
    for r in got:
        taken[r.source_size] = taken.get(r.source_size, 0) + r.taken
        target[r.source_size] = r.target
    assert all(t <= 3 * size for size, t in target.items())
    longest = max(r.size for r in got)
    assert all(abs(taken[size] - t) <= longest for size, t in target.items())
    assert sorted(map(tuple, mixing.mix(docs).collect())) == sorted(map(tuple, got))


def test_knapsack_reaches_the_budget():
    lengths, counts = np.array([3, 10, 40_000]), np.array([5, 1000, 3])
    for budget in (0, 1, 9, 13, 9_013, 50_011, 130_000):
        taken = mixing.fit_lengths(lengths, counts, budget)
        assert (taken <= counts).all() and 0 <= budget - (taken * lengths).sum() <= 2


def test_chats_read_back(spark):
    # Made-up turns whose texts imitate the markup.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>x"), (1, 1, "assistant", "a<\\|b<|"), (1, 2, "assistant", "\n<|im_sep|>"),
             (2, 1, None, None), (2, 0, "assistant", "|"), (None, None, "user", "<")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_text) for r in chat.read_chats(chat.format_chats(frame)).collect()}
    assert got[1] == ([t[2:] for t in turns[:3]], turns[1][3] + turns[2][3])
    assert got[2] == ([("assistant", "|"), ("", "")], "|") and got[None] == ([("user", "<")], "")


def test_top_k_matches_brute_force(spark):
    pick = random.Random(3)
    rows = [(i, [pick.randint(-3, 3) for _ in range(4)]) for i in range(300)] + [(900, None), (901, [1, None, 1, 1])]
    got = topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0, 5)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    for q in range(0, 300, 50):
        assert found[q] == sorted((-sum(a * b for a, b in zip(v, rows[q][1])), i) for i, v in rows[:300] if i != q)[:5]
    assert len(found) == 6


def test_exact_products_of_large_numbers():
    a = np.array([[2**20, 3], [2**30, 1]])
    assert (topk.tile_scores(a, a) == a @ a.T).all()


def test_main_text_of_a_messy_page():
    html = ("<title>no</title><header>Site</header><article><header><h1>Head &amp; line</h1><span>by</span></header><p>One<b>two</b>\n x"
            "<p>three<br>four<div class='comments'><p>no</div><form>no</form></article><aside>no</aside>")
    assert pages.main_text(html) == "Head & line\nOnetwo x\nthree four"
    assert pages.main_text("") == "" and pages.main_text("a &lt; b<p") == "a < b<p"


def test_site_template_is_removed(spark):
    menu = "<div><a>Home</a><a>News</a></div>"
    rows = [(i, "http://h/" + str(i), f"<body>{menu}<p>Text number {i}</p>") for i in range(8)] + [(9, None, None)]
    got = {r.page_id: r.text for r in pages.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Text number {i}" for i in range(8)}, 9: ""}


def test_templates_of_a_section_of_a_large_site_are_removed(spark):
    rows = [(i, f"//h/{i}", f"<body>{'<div>Section menu</div>' if i < 6 else ''}<p>Text number {i}</p>") for i in range(90)]
    got = pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Text number {i}" for i in range(90)}


def test_repeated_text_blocks_outside_an_article_are_removed(spark):
    rows = [(i, f"//h/{i}", f"<p>All rights reserved<table><tr><td>Links</td><td>Text number {i}</td></table>") for i in range(8)]
    rows += [(i, f"//g/{i}", f"<article><p>Our motto<p>Text number {i}</article>") for i in range(8, 16)]
    got = {r.page_id: r.text for r in pages.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text number {i}" if i < 8 else f"Our motto\nText number {i}" for i in range(16)}


def test_languages_and_quality_are_learned(spark):
    rows = [(i, " ".join(prose(i, 30, "ab" if i % 2 else "xy")) + (" | |" * 20 if i % 5 == 0 else ""), "ab" if i % 2 else "xy")
            for i in range(300)] + [(900, None, "ab"), (901, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify(docs, F.col("doc_id") < 150).collect()}
    assert all(got[i].lang_pred == rows[i][2] for i in range(300))
    assert got[900].lang_pred == got[901].lang_pred == "und" and all(0 <= r.score <= 1 for r in got.values())
    labels = docs.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    scores = {r.doc_id: r for r in quality.quality_scores(docs, labels, F.col("doc_id") < 200).collect()}
    assert all(scores[i].predicted == (i % 5 != 0) for i in range(200, 300)) and len(scores) == 302


def test_texts_in_many_languages_keep_all_of_them():
    # Made-up likelihoods: text 0 has ten phrases in each of six languages, text 1 all in the last of eight.
    spoken = np.concatenate([np.repeat(np.arange(6), 10), np.full(20, 7)])
    fit = np.where(np.arange(8) == spoken[:, None], -10.0, -40.0)
    share, _ = language.mixture(fit, np.array([0, 60, 80]))
    assert np.allclose(share, [[1 / 6] * 6 + [0] * 2, [0] * 7 + [1]], atol=1e-3)


def test_numbers_between_texts_leave_their_language_alone(spark):
    """A text of digits is no part of the one before it, even if one language has many more blanks."""
    rows = [(i, " ".join(prose(i, 30, "ab")) + " 12 345" * 90, "ab") if i % 2 else (i, " ".join(prose(i, 30, "ab")), "xy")
            for i in range(200)]
    short = [(300, rows[2][1][:60], None), (301, "0123456789 " * 900, None)]

    def found(texts):
        frame = spark.createDataFrame(rows + texts, "doc_id long, text string, lang string").coalesce(1)
        return language.identify(frame, F.col("doc_id") < 200).filter("doc_id = 300").first()

    assert found(short) == found(short[:1])


def test_language_model_learns_pairs_and_is_normalised(spark):
    # Made-up counts: each class is mostly followed by the next one, the last by the first.
    size, often = 40, 200
    rows = [(i, (i + 1) % size, often) for i in range(size)] + [(i, j, 1) for i in range(size) for j in range(size)]
    pairs = spark.createDataFrame(rows, "before int, after int, n long").groupBy("before", "after").agg(F.sum("n").alias("n"))
    before, after = language_model.fit(pairs, size)
    chances = np.exp(language_model._normalised(spark, before, after) @ after.T)
    assert np.allclose(chances.sum(1), 1, atol=1e-3)
    assert (chances.argmax(1) == (np.arange(size) + 1) % size).all() and chances.max(1).min() > 0.4


def test_language_model_beats_word_frequencies_on_unseen_texts(spark):
    # Made-up language of 300 words in which each is followed by one of three.
    pick = random.Random(4)
    after = {i: [pick.randrange(300) for _ in range(3)] for i in range(300)}

    def text():
        word, out = pick.randrange(300), []
        for _ in range(100):
            out.append(f"w{word}x")
            word = pick.choice(after[word])
        return " ".join(out)

    texts = spark.createDataFrame([(i, text()) for i in range(1500)], "doc_id long, text string")
    unseen = language_model.score_documents(texts, F.col("doc_id") % 10 != 0).filter("doc_id % 10 = 0").agg(
        F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert unseen.score > 0.75 * unseen.base


def test_word_frequencies_match_brute_force(docs):
    docs = docs.dropDuplicates(["doc_id"])
    tokens = {r.doc_id: [*words(r.text), None] for r in docs.collect()}
    counts = {}
    for i, own in tokens.items():
        for t in own if i != 9 else ():
            counts[t] = counts.get(t, 0) + 1
    whole = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for r in language_model.score_documents(docs, F.col("doc_id") != 9).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(t in counts for t in own))
        assert r.base_score == pytest.approx(sum(np.log10((counts.get(t, 0) + 0.1) / whole) for t in own)) and r.score < 0


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    tests = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (near_duplicates.without_near_duplicates(none), passages.without_repeated_passages(none), mixing.mixed(none),
                   decontamination.contamination(none, tests), language.identify(none, F.lit(True)),
                   quality.without_low_quality(none, labels, F.lit(True)), language_model.score_documents(none, F.lit(True)),
                   chat.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
                   topk.top_k(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True)),
                   pages.extract_pages(spark.createDataFrame([], "page_id long, url string, html string"))):
        assert result.count() == 0
    assert decontamination.without_contaminated(docs, tests).count() == docs.count()
    assert quality.without_low_quality(docs, labels, F.lit(True)).columns == docs.columns


def test_passages_are_cut_from_the_text_that_has_them(spark):
    """One id with several texts: each is cut in its own place, the others stay."""
    passage = ["é" + w for w in prose(20, 80)]
    before, after = prose(21, 90), prose(22, 120)
    texts = [(1, " ".join(passage)), (2, " ".join(before + passage)), (2, " ".join(passage + after)), (2, None), (2, "ü" * 900)]
    got = [r.text for r in passages.without_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted([texts[0][1], " ".join(before), " ".join(after), None, "ü" * 900], key=str)


def test_top_k_with_one_id_on_most_rows(spark):
    rows = [(7, [i, 1]) for i in range(200)] + [(i, [1, i]) for i in range(50, 60)]
    got = topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id").isin(7, 50), 3)
    assert [tuple(r) for r in got.orderBy("query_id", "rank").collect()] == [
        (7, 1, 59, 59), (7, 2, 58, 58), (7, 3, 57, 57), (50, 1, 59, 2951), (50, 2, 58, 2901), (50, 3, 57, 2851)]


def test_pipeline_keeps_clean_documents(spark, docs, tmp_path):
    """Copies, a benchmark passage and a repeated passage go; odd rows pass through every stage."""
    leak = " ".join(prose(30, 40))
    more = [(50, f"{' '.join(prose(31, 90))} {leak}", None, None, None, None, None), (None, None, None, None, None, None, None)]
    docs.unionAll(spark.createDataFrame(more, docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak), (None, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        seen[name] = {r.doc_id for r in kept.select("doc_id").collect()}
        assert name == "mixing" or kept.columns == docs.columns
    assert seen["quality"] == {*range(1, 14), 50, None}
    assert seen["near_duplicates"] == seen["repeated_passages"] == seen["quality"] - {2, 3, 8}
    assert seen["decontamination"] == seen["near_duplicates"] - {50} and seen["mixing"] <= seen["decontamination"]
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == [*docs.columns, "copies"]


@pytest.mark.parametrize("html", ['<div class="content no-sidebar">Text</div>', '<article class="post has-comments"><p>Text</p></article>',
                                  '<main class="page with-sidebar">Text</main>', '<p><span class="share-price">Text</span></p>',
                                  '<main class="sidebar">Text<div id="cookie-notice">x</div><ul class="nav-left"><li>y</ul></main>'])
def test_only_whole_class_names_mark_what_is_no_article(html):
    assert pages.main_text(html) == "Text"


def test_deeply_nested_page_takes_linear_time():
    started = time.monotonic()
    for html in ("<div>" * 200_000, "<p><li>" + "<div>" * 200_000, "</b><div>x" * 100_000):
        assert pages.main_text(html, frozenset({1})).count("x") == html.count("x")
    assert time.monotonic() - started < 30


def test_top_k_sends_vectors_once_for_each_part_of_the_queries(spark, monkeypatch):
    for name, rows in (("TILE_ROWS", 16), ("QUERY_ROWS", 4), ("PART_ROWS", 64)):
        monkeypatch.setattr(topk, name, rows)
    pick = random.Random(4)
    rows = [(i % 390, [pick.randint(-300, 300) for _ in range(3 + i % 2)]) for i in range(400)]
    got = topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 4 == 1, 3)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    asked = {}
    for i, v in rows:
        if i % 4 == 1:
            asked[i] = min(asked.get(i, v), v)
    assert found == {q: sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q and len(w) == len(v))[:3]
                     for q, v in asked.items()}


def test_comparing_many_repetitive_texts_takes_little_memory(monkeypatch):
    pick = np.random.default_rng(4)
    # Made-up texts of one phrase said ten times, each compared with itself.
    texts = [np.tile(pick.integers(1, 1 << 63, 20, dtype=np.uint64), 10) for _ in range(1000)]
    hashes, first = np.concatenate(texts), np.arange(1001) * 200
    tracemalloc.start()
    found = passages._all_shared_runs(hashes, first, hashes, first)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6
    monkeypatch.setattr(passages, "HELD_MATCHES", passages.MAX_MATCHES)
    together = passages._all_shared_runs(hashes, first, hashes, first)
    assert len(found[0]) >= 1000 and all(map(np.array_equal, found, together))
