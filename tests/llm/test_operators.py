"""Each training-data operator on small made-up rows, odd ones included, against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagflow.llm import (
    decontamination,
    fingerprints,
    html_text,
    language_id,
    language_model,
    line_dedup,
    mixing,
    ngram_join,
    shared,
    toxicity,
    url_filter,
)
from tagflow.llm.textbytes import slices

DDL = "doc_id long, text string, source string, size string, id string, part string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["red", "blue", "Green", "größe", "x1", "lake", "fish", "net"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: null, empty, spaces only, one word, very long, copies, near copies, a shared line."""
    base = made_up_text(1, 200)
    shared = "This line stands in many of the documents."
    texts = [None, "", " \t\n", "word", made_up_text(2, 30_000), base, base, base + " end", base.replace("lake", "sea", 1), base[: len(base) // 2]]
    texts += [made_up_text(k, 40) + "\n" + shared + "\n" + made_up_text(k + 50, 10) for k in range(10, 16)]
    texts += ["  " + shared.upper() + " \n" + shared]
    rows = [(i, t, [None, "a", "b"][i % 3], "s", "i", "p") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DDL)


def rows_of(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_fingerprints_of_neighbours(docs):
    texts = rows_of(docs)
    found = {r["doc_id"]: r for r in fingerprints.neighbour_likeness(docs).collect()}
    order = sorted(texts, reverse=True)
    assert set(found) == set(order)
    for i, following in zip(order, [*order[1:], order[0]]):
        own, after = texts[i] or "", texts[following] or ""
        edited = own[: len(own) - len(own) // 3] + after[: len(own) // 3]
        assert found[i]["n_chars"] == len(own)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["fingerprint"] == fingerprints.fingerprint(own)
        assert found[i]["edited_fingerprint"] == fingerprints.fingerprint(edited)
    assert found[6]["near_next"] == 1.0 and found[4]["near_edited"] == pytest.approx(2 / 3, abs=0.05)


def test_short_texts_keep_their_likeness():
    found = []
    for seed in range(200):
        text = made_up_text(seed, 12)
        edited = text[: len(text) - len(text) // 3] + made_up_text(seed + 1000, 12)[: len(text) // 3]
        a, b = (fingerprints.decode(fingerprints.fingerprint(x)) for x in (text, edited))
        assert len(text) < 100
        found.append(fingerprints.likeness(a, b))
    assert np.mean(found) > 0.4 and np.mean(np.array(found) == 0) < 0.05


@pytest.fixture(scope="module")
def template_pages(spark):
    """Made-up pages that share most of a template, with more or less text of their own before, in or after it."""
    rows, template = [], made_up_text(90, 300).split()
    for i in range(90):
        own, at = made_up_text(1000 + i % 80, 5 + 7 * (i % 9)).split(), 40 * (i % 7)
        rows.append((i, " ".join(template[:at] + own + template[at : 300 - i % 5 * 6])))
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.fixture(scope="module")
def edited_copies(spark):
    """Made-up copies of one text with words exchanged here and there, the start cut off or a text of their own added."""
    rows, base = [], made_up_text(70, 150).split()
    for i in range(120):
        rng, words = random.Random(i), list(base)
        for _ in range(i % 7):
            at = rng.randrange(0, 150, 6)
            words[at] = f"edit{rng.randrange(3)}"
        rows.append((i, " ".join(words[100 if i % 10 == 9 else 0 :] + made_up_text(i % 4, i % 3 * 12).split())))
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("overlap", [ngram_join.Overlap(), ngram_join.Overlap(4, 85)])
@pytest.mark.parametrize("table, short", [("docs", ngram_join.SHORT), ("template_pages", ngram_join.SHORT), ("edited_copies", 0)])
def test_near_duplicates_match_all_pairs(request, monkeypatch, table, overlap, short):
    monkeypatch.setattr(ngram_join, "SHORT", short)
    docs = request.getfixturevalue(table)

    def shingle_set(text):
        words = WORDS.findall((text or "").encode().lower().decode())
        return {tuple(words[k : k + overlap.width]) for k in range(max(1, len(words) - overlap.width + 1))} if words else set()

    sets = {i: shingle_set(t) for i, t in rows_of(docs).items()}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= overlap.percent * len(sets[a] | sets[b])]
    lowest = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            lowest[a] = min(lowest[a], lowest[b])
    found = {r["id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(docs, overlap=overlap).collect()}
    assert found == {i: (len(sets[i]), lowest[i]) for i in sets}


def test_language_model_counts_and_normalisation(docs):
    texts = {i: [*WORDS.findall((t or "").encode().lower().decode()), None] for i, t in rows_of(docs).items()}
    counts = Counter(w for words in texts.values() for w in words)
    vocabulary = language_model.count_words(docs)
    total, distinct = sum(counts.values()), len(counts)
    assert (vocabulary.tokens, vocabulary.distinct) == (total, distinct)
    weights = language_model.learn_weights(docs, updates=1)
    for r in language_model.score_texts(docs, vocabulary, weights).collect():
        words = texts[r["id"]]
        assert (r["n_tokens"], r["n_known"]) == (len(words), len(words))
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert r["score"] < 0


def test_class_chances_match_a_plain_softmax(docs):
    weights = language_model.learn_weights(docs)
    texts = [t for t in rows_of(docs).values() if t and len(t) < 3000]
    [part] = slices(pa.array(texts), 1 << 30)
    text = language_model.tokens(part)
    found, at = language_model.class_log10(weights, text), 0
    bits, skip, classes, kinds = language_model.WORD_BITS, language_model.SKIP_BITS, language_model.CLASSES, language_model.KINDS
    for row in range(len(texts)):
        words = [(0, 0)] * 3
        for i in range(text.row_at[row], text.row_at[row + 1]):
            (_, third), (skipped, second), (word, first) = words[-3:]
            rows = [kinds[0] + (word >> (64 - bits)), kinds[1] + first * classes + second, kinds[2] + (skipped >> (64 - skip)), kinds[3] + third, -1]
            chances = [math.exp(sum(float(weights[r][c]) for r in rows)) for c in range(classes)]
            own = int(text.classes[i])
            assert found[at] == pytest.approx(math.log10(chances[own] / sum(chances)), abs=1e-4)
            words.append((int(text.words[i]), own))
            at += 1


def test_gradient_sums_are_exact_for_long_texts():
    [part] = slices(pa.array([made_up_text(k, 20_000) for k in range(4)]), 1 << 30)
    text = language_model.tokens(part)
    weights = np.random.default_rng(1).normal(0, 0.3, (language_model.FEATURES, language_model.CLASSES)).astype(np.float32)
    total = np.zeros((language_model.CLASSES, language_model.FEATURES))
    language_model._surplus_features(weights)(text, total)
    # Every token has one feature of each kind, and its class has a surplus of what the others lack.
    for low, high in zip(language_model.KINDS, language_model.KINDS[1:]):
        assert total[:, low:high].sum(1) == pytest.approx(total[:, -1], abs=1e-6)
    rows = language_model.features(text)
    chances = np.exp(sum(weights[rows[:, k]].astype(float) for k in range(rows.shape[1])) + weights[-1])
    chances /= chances.sum(1, keepdims=True)
    assert total[:, -1] == pytest.approx(np.bincount(text.classes, minlength=language_model.CLASSES) - chances.sum(0), abs=1e-2)


def test_frequent_words_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 10)
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([100, 90, 50, 50, 9, 9, 9] + [1] * 50)], "word long, n long")
    assert sorted(r["word"] for r in language_model._most_frequent(counts).collect()) == list(range(7))
    assert language_model._most_frequent(counts.filter("n = 1")).count() == 0


def test_every_document_enters_a_gradient(docs, monkeypatch):
    read, add_up = [], language_model._sum_over_tasks

    def noted(some, *rest):
        read.append([r["doc_id"] for r in some.select("doc_id").collect()])
        return add_up(some, *rest)

    monkeypatch.setattr(language_model, "_sum_over_tasks", noted)
    language_model.learn_weights(docs)
    first, *updates = read
    assert len(updates) == language_model.UPDATES
    assert sorted(i for ids in updates for i in ids) == sorted(first) == sorted(rows_of(docs))


def test_repeated_lines_stay_in_the_highest_document(docs):
    texts = rows_of(docs)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower()
    holders = Counter()
    last = {}
    for i, text in texts.items():
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k] += 1
            last[k] = max(i, last.get(k, i))
    for r in line_dedup.drop_repeated_lines(docs).collect():
        lines = (texts[r["doc_id"]] or "").split("\n")
        kept = [x for x in lines if len(key(x).decode()) < 20 or holders[key(x)] < 3 or last[key(x)] == r["doc_id"]]
        assert (r["n_lines"], r["n_dropped"], r["text"] or "") == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_toxicity_finds_held_out_insults(spark):
    # Made-up insults: the words "zorkhead" and "blurgface" mark the toxic texts.
    rows = [(i, made_up_text(i, 60) + (" you zorkhead blurgface" if i % 7 == 0 else ""), int(i % 7 == 0)) for i in range(700)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 3], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i % 3 == 0)
    assert scores[1000] == scores[1001] < 0.5


def test_url_rules_and_templates(spark):
    urls = [None, "no scheme", "http://A.Example.com/en/1?x", "http://www.example.com/en/2#y", "http://example.com", "http://b.org/q/://z"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("example.com", "/en/", "block"), url_filter.Rule("www.example.com", "/en/", "allow")]
    found = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {
        0: ("", "", None, "allow"),
        1: ("", "", None, "allow"),
        2: ("a.example.com", "/en/1", "example.com/en/", "block"),
        3: ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        4: ("example.com", "", None, "allow"),
        5: ("b.org", "/q/://z", None, "allow"),
    }
    labelled = spark.createDataFrame([(i, f"http://c.org/{'spam' if i % 2 else 'news'}/{i}", None if i > 40 else bool(i % 2)) for i in range(60)], "page_id long, url string, bad boolean")
    judged = url_filter.judge_urls(labelled, [], bad_col="bad").collect()
    assert all((r["verdict"] == "block") == bool(r["id"] % 2) for r in judged)


def test_blocked_folders_leave_others_alone(spark):
    large = [f"http://large.net/{folder}/{i}" for folder in ["fr", "es", *(f"s{k}" for k in range(28))] for i in range(4)]
    small = [f"http://small.net/{x}" for x in ("fr/1", "fr/2", "fr/3", "es/4", "de/5", "en/6")]
    deep = [f"http://deep.net/a/b/c/{x}" for x in ("bad/1", "bad/2", "bad/3", *(f"good/{i}" for i in range(9)))]
    pages = spark.createDataFrame(list(enumerate(large + small + deep)), "page_id long, url string")
    rules = [url_filter.Rule("net", path, "block") for path in ("/fr/", "/es/", "/a/b/c/bad/")]
    judged = url_filter.judge_urls(pages, rules).collect()
    assert len(judged) == pages.count()
    assert all((r["verdict"] == "block") == (r["rule"] is not None) for r in judged)


def test_page_names_of_a_host_are_not_gathered(spark):
    pages = spark.range(10).selectExpr("'a.org' AS host", "concat('/en/', id) AS path", "false AS bad")
    plan = url_filter.path_templates(pages)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
    assert {r["template"] for r in url_filter.path_templates(pages).collect()} == {"/en/*"}


def test_html_keeps_the_article(spark):
    page = "<html><body><nav><a href=x>Menu {0}</a></nav><article><h1>Title &amp; {0}</h1><p>First\n part<br>here</p><p>More <b>text</b> {0}</p></article><footer>Foot {0}</footer>"
    pages = spark.createDataFrame([(i, page.format(i)) for i in range(60)] + [(60, None), (61, "")], "page_id long, html string")
    found = {r["page_id"]: r["main_text"] for r in html_text.extract_text(pages, html_text.learn_labeller(pages)).collect()}
    assert found == {i: f"Title & {i}\nFirst part here\nMore text {i}" for i in range(60)} | {60: "", 61: ""}


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<html><head><title>No</title><meta x><body><p>One</p>", ["One"]),  # head is not closed
        ("<head><p>One</p>", ["One"]),
        ("<p>One</p><svg class=x /><p>Two</p>", ["One", "Two"]),
        ("<svg-icon>One</svg-icon><p>Two</p><svg><text>no</text></svg>", ["One", "Two"]),
        ("<p title='a > b'>One</p><p data-x=\"<b>\">Two</p>", ["One", "Two"]),
        ("<p don't>One</p><p>It's</p>", ["One", "It's"]),
        ("<p>One</p><svg><p>Two</p><svg><p>Three</p>", ["One", "Two", "Three"]),
        ("<p>One</p><script>if (a < b) '</p>'</script ><p>Two</p><style>p {", ["One", "Two"]),
        ("<p>1 < 2 &amp;lt; 3</p><!-- <p>no</p> --><p>cut <b", ["1 < 2 &lt; 3", "cut"]),
        (None, []),
        ("", []),
    ],
)
def test_page_blocks_keep_all_text(page, texts):
    assert [b.text for b in html_text.page_blocks(page)] == texts


def test_pages_that_mark_no_article(spark):
    page = "<body><ul class=menu><li><a href=x>Home {0}</a></li></ul><div class=post><p>First words of page {0}.</p><p>And some more of them.</p></div><div class=footer>Foot {0}</div>"
    pages = spark.createDataFrame([(i, page.format(i), "x") for i in range(60)], "page_id long, html string, Main_Text string")
    found = html_text.extract_text(pages, html_text.learn_labeller(pages))
    assert found.columns[-1] == "main_text_"
    assert {r["page_id"]: r["main_text_"] for r in found.collect()} == {i: f"First words of page {i}.\nAnd some more of them." for i in range(60)}
    none = pages.limit(0)
    assert html_text.extract_text(none, html_text.learn_labeller(none)).count() == 0


def test_samples_are_the_rows_of_lowest_hash(spark):
    rows = spark.range(5000)
    wanted = rows.orderBy(F.xxhash64(F.lit(5), "id"), "id").limit(40).collect()
    assert shared.sampled(rows, 40, 5, "id").collect() == wanted
    assert shared.sampled(rows.limit(3), 40, 5, "id").count() == 3 and shared.sampled(rows.limit(0), 40, 5, "id").count() == 0


def test_mix_meets_targets(docs):
    mixed = mixing.mix(docs).collect()
    texts = rows_of(docs)
    assert {r["id"]: r["size"] for r in mixed} == {i: len(WORDS.findall(t or "")) for i, t in texts.items()}
    assert all(r["taken"] <= 3 * r["size"] for r in mixed)
    by_target = Counter()
    for r in mixed:
        by_target[r["target"]] += r["taken"]
    assert all(abs(target - taken) <= 1 for target, taken in by_target.items())
    assert sum(by_target) == pytest.approx(sum(r["size"] for r in mixed))
    assert mixing.training_rows(docs).columns[: len(docs.columns)] == docs.columns


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([(1, "one two three"), (2, " ".join(f"w{k}" for k in range(20))), (3, None), (4, "!!")], "item_id long, text string")
    inside = " ".join(f"W{k}," for k in range(2, 17))
    some = spark.createDataFrame([(1, f"A {inside} b"), (2, "ONE two-three four"), (3, None), (4, "w1 w2 w3")], "doc_id long, text string")
    found = {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.contamination(some, items).collect()}
    assert found == {1: (17, 15, ["2"]), 2: (4, 3, ["1"]), 3: (0, 0, []), 4: (3, 0, [])}
    assert {r["doc_id"]: r["text"] for r in decontamination.cut_passages(some, items).collect()} == {1: "A b", 2: "four", 3: None, 4: "w1 w2 w3"}
    clashing = some.selectExpr("*", "7 AS cut_id", "8 AS cut_hash", "9 AS Cut_Spans")
    cut = decontamination.cut_passages(clashing, items)
    assert cut.columns == clashing.columns and {tuple(r)[1:] for r in cut.filter("doc_id = 1").collect()} == {("A b", 7, 8, 9)}
    assert [r["doc_id"] for r in decontamination.drop_contaminated(some, items).orderBy("doc_id").collect()] == [3, 4]
    assert decontamination.drop_contaminated(docs, items).count() == docs.count()


def test_many_benchmark_windows_are_joined_by_hash_alone(spark, docs, monkeypatch):
    items = spark.createDataFrame([(1, made_up_text(1, 200)), (2, "word"), (3, made_up_text(11, 40))], "item_id long, text string")
    rows = lambda: sorted((r["id"], r["n_words"], r["n_hit"], r["items"]) for r in decontamination.contamination(docs, items).collect())
    wanted = rows()
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    assert rows() == wanted and any(hits for _, _, hits, _ in wanted)
    plan = decontamination.contamination(docs, items)._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join Inner") :]
    windows = joined[: joined.index("Generate")]
    assert not re.search(r"(^|, )words#", windows.split("Project [")[1].split("]")[0])


def test_letters_of_all_planes_count(spark):
    assert language_id._symbols()[0x32000] and not language_id._symbols()[0x1F600]


def test_language_profiles(spark):
    # Two made-up languages with letters of their own.
    rows = [(i, " ".join(random.Random(i).choices(["amo", "lira", "sola"] if i % 2 else ["krth", "wugz", "xevk"], k=12)), "aa" if i % 2 else "bb") for i in range(60)]
    odd = [(100, None, None), (101, "123 !?", "aa"), (102, "q", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, language_id.learn_profiles(docs.filter("doc_id < 40"))).collect()}
    assert all(found[i] == lang for i, _, lang in rows)
    assert found[100] == found[101] == "und" and found[102] in ("aa", "bb")


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert fingerprints.neighbour_likeness(none).count() == 0
    assert ngram_join.near_duplicates(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert decontamination.contamination(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert language_id.identify(none, language_id.learn_profiles(none, lang_col="source")).count() == 0
    assert language_model.score_texts(none, language_model.count_words(none), language_model.learn_weights(none, updates=1)).count() == 0
