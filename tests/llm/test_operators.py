"""Operators against plain statements of what they return, on small rows with odd cases.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lineforge.llm import fingerprints, mixing, near_duplicates, packing, page_text, repeats, top_k, toxicity, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, score double, size long, key string"


def _texts(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Été", "ÀB", "x y"]
    base = [[rng.choice(words) for _ in range(rng.randint(60, 200))] for _ in range(6)]
    rows = []
    for i in range(60):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 3, 8])):
            text[rng.randrange(len(text))] = rng.choice(words)
        if rng.random() < 0.3:
            text = [rng.choice(words) for _ in range(40)] + base[0][:50] + text[:20]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(text)))
    rows += [(60, None), (61, ""), (62, " \t\n"), (63, "one two"), (64, "One TWO"), (65, "a " * 30000), (66, rows[3][1]), (66, rows[3][1]), (None, "w1 w2 w3 w4 w5 w6")]
    return [(*r, 0.5, 7, "k") for r in rows]


@pytest.fixture(scope="module")
def rows():
    return _texts(3)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_members_apart_from_the_pivot_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FIRST_ROUND", 2)
    monkeypatch.setattr(near_duplicates, "GROWTH", 2)
    # One loose group around node 0: runs of numbers, each linked with the next few only.
    sets = {n: range(10 * n, 10 * n + 100) for n in range(40)}
    members = spark.createDataFrame([(1, n, 0, list(s)) for n, s in sets.items() if n % 20 < 15], "group long, node long, pivot long, shingles array<long>")
    roots = near_duplicates.connected_components(near_duplicates._exact_links(members))
    groups = {}
    for node, root in map(tuple, roots.collect()):
        groups.setdefault(root, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(15)), list(range(20, 35))]


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 2000)
    tables, materialize = {}, near_duplicates.materialize
    monkeypatch.setattr(near_duplicates, "materialize", lambda df, label: tables.setdefault(label, materialize(df, label)) if label == "blocks" else materialize(df, label))
    # One loose group: two families of sets that differ from their family's first one by a few numbers each.
    sets = {n: [*range(1000 * (n % 2), 1000 * (n % 2) + 95), *range(10_000 + 5 * n, 10_005 + 5 * n)] for n in range(400)}
    members = spark.createDataFrame([(1, n, 0, s) for n, s in sets.items()], "group long, node long, pivot long, shingles array<long>")
    roots = Counter(r.root for r in near_duplicates.connected_components(near_duplicates._exact_links(members)).collect())
    assert roots == {0: 200, 1: 200}
    dealt = Counter(r.block for r in tables["blocks"].collect())
    assert len(dealt) == 20 and max(dealt.values()) < 50


def test_near_duplicates_equal_all_pairs(docs, rows, no_docs):
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                root = [root[b] if r == root[a] else r for r in root]
    smallest = {r: min((x[0] for x, y in zip(rows, root) if y == r and x[0] is not None), default=None) for r in root}
    want = Counter((x[0], len(s), smallest[r], x[0] == smallest[r]) for x, s, r in zip(rows, sets, root))
    assert Counter(map(tuple, near_duplicates.near_duplicates(docs).collect())) == want
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_missing_and_shared_ids_lose_no_text(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    kept = [(None, text("a")), (None, text("b")), (1, text("c")), (1, text("d")), (2, text("e")), (None, None), (3, "")]
    dropped = [(None, text("a")), (4, text("e") + " more"), (None, text("c")), (1, text("c")), (3, "")]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in kept + dropped]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.keep_one_of_each(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, got), key=str) == sorted(kept, key=str)


@pytest.mark.parametrize("frequent", [5000, 3])
def test_repeats_equal_counted_windows(docs, rows, no_docs, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    texts = [WORD.findall(text or "") for _, text, *_ in rows]
    seen = Counter(tuple(t[i : i + 35]) for t in texts for i in range(len(t) - 34))
    want = Counter()
    for row, words in zip(rows, texts):
        keep = [True] * len(words)
        for i in range(len(words) - 34):
            if seen[tuple(words[i : i + 35])] > 1:
                keep[i : i + 35] = [False] * 35
        want[(row[0], " ".join(w for w, k in zip(words, keep) if k), len(words), keep.count(False))] += 1
    got = repeats.remove_repeats(docs).select("doc_id", "kept_text", "n_words", "n_removed")
    assert Counter(map(tuple, got.collect())) == want
    assert repeats.remove_repeats(no_docs).count() == 0


def test_packing_covers_every_id_once(docs, rows, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    special = [(-1, "so <|endoftext|>. And <|EndOfText|>"), (-2, "x<|startoftext|>y\n<|endoftext|><|"), (-3, "<|EndOfText|>")]
    rows = [*((r[0], r[1]) for r in rows), *special]
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(special, "doc_id long, text string"))
    got = packing.pack_documents(docs, path).collect()
    pieces = Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]) for r in got)
    want = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        for at in range(0, len(ids), 4096):
            want[(doc_id, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes()), len(ids))] += 1
    assert pieces == want
    filled: dict[int, int] = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 4096
    assert packing.pack_documents(no_docs, path).count() == 0


def test_best_fit_takes_the_tightest_room():
    sequence, offset = packing.pack([60, 50, 40, 30, 20], 100)
    assert sequence == [0, 1, 0, 1, 1] and offset == [0, 0, 60, 50, 80]


def test_mix_meets_targets(spark):
    data = [(i, [s], n) for i, (s, n) in enumerate([("a", 10), ("a", 30), ("b", 100), (None, 60), ("c", 0), ("", 5)] * 20)]
    plan = mixing.plan_mix(spark.createDataFrame(data, "doc_id long, sources array<string>, size long")).collect()
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in plan) and len(plan) == len(data)
    for source in {r["sources"][0] for r in plan}:
        own = [r for r in plan if r["sources"][0] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert mixing.plan_mix(spark.createDataFrame([], "doc_id long, sources array<string>, size long")).count() == 0


def test_mix_keeps_columns_of_any_name(spark):
    names = "words p s full target room more slice pattern order_key row".split()
    data = [(i % 30, ["ab"[i % 2]], 10, *([f"{i % 30}"] * len(names)), {"k": i}) for i in range(60)]
    docs = spark.createDataFrame(data, f"doc_id long, sources array<string>, size long, {', '.join(n + ' string' for n in names)}, extra map<string,int>")
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == 60 and sum(r["taken"] for r in plan) == 900
    assert all(r[n] == str(r["doc_id"]) for r in plan for n in names if n != "target")


def test_flow_repeats_only_what_it_must():
    # The shared pattern serves the source that has nothing else.
    assert mixing.route_capacity([10, 10], [[0], [0, 1]], [10, 10], 2) == [10, 10]
    assert mixing.route_capacity([10, 10], [[0], [1]], [5, 20], 2) == [5, 20]


def test_fingerprints(docs, rows, no_docs):
    got = fingerprints.fingerprint_edits(docs).collect()
    assert len(got) == len(rows) and fingerprints.fingerprint_edits(no_docs).count() == 0
    ordered = sorted(((-1 if r[0] is None else r[0]), r[1] or "") for r in rows)
    edited = Counter()
    for i, (doc_id, text) in enumerate(ordered):
        half = len(text) // 2
        whole = text[: len(text) - half] + ordered[(i + 1) % len(ordered)][1][:half]
        edited[(doc_id, len(text), hashlib.sha256(whole.encode()).hexdigest())] += 1
    assert Counter((-1 if r["doc_id"] is None else r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in got) == edited
    by_id = {r["doc_id"]: r["fingerprint"] for r in got}
    assert by_id[3] == by_id[66] and by_id[60] == by_id[61] == ""
    assert all(0 <= r[c] <= 1 for r in got for c in ("near_edited", "near_next"))


def test_short_texts_have_their_own_fingerprints(spark):
    texts = [(" ".join(f"word{i}x{j}" for j in range(6 + i % 3)),) for i in range(120)]
    got = [r[0] for r in fingerprints.fingerprint(spark.createDataFrame(texts, "text string"), "text", "print").select("print").collect()]
    assert "" not in got and len(set(got)) == len(texts)


def test_fingerprints_of_long_texts_keep_every_anchor_and_its_position(spark):
    words = [[f"word{i}x{j}" for j in range(20000)] for i in range(2)]
    words[1][7000:7300] = words[0][100:400]
    words.append([*words[0][:9000], "edited", *words[0][9001:]])
    rows = [(" ".join(words[0]), " ".join(other)) for other in words[1:]]
    df = fingerprints.fingerprint(fingerprints.fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "print_a"), "b", "print_b")
    shared, edited = df.select("print_a", "print_b", fingerprints.likeness(F.col("print_a"), F.col("print_b")).alias("near")).collect()
    assert 0 < shared["near"] < 0.02 and 0.99 < edited["near"] < 1

    def positions(print_: str) -> dict[str, int]:
        at, found = 0, {}
        for i in range(0, len(print_), 9):
            at += int(print_[i])
            found[print_[i + 1 : i + 9]] = at
        return found

    a, b = positions(shared["print_a"]), positions(shared["print_b"])
    common = [x for x in a if x in b]
    assert len(common) > 80 and sum(b[x] - a[x] == 6900 for x in common) >= len(common) - 1


def test_top_k_equals_sorted_scores(spark):
    rng = np.random.default_rng(1)
    data = [(i, rng.integers(-40, 40, 8).tolist()) for i in range(300)]
    data += [(300 + i, data[0][1]) for i in range(30)] + [(400, None), (401, [1, None]), (None, [1] * 8), (402, [5]), (0, data[0][1])]
    found = top_k.top_k(spark.createDataFrame(data, "vec_id long, vector array<long>").repartition(4), F.col("vec_id") % 20 == 0, 5).collect()
    vectors = {i: np.array([*v, *[0] * (8 - len(v))]) for i, v in data if i is not None and v is not None and None not in v}
    want = []
    for q in (i for i in vectors if i % 20 == 0):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_urls(spark):
    pages = [(1, "http://A.Example.NET/en/x?q#f", "s"), (2, "https://net/", "s"), (3, "http://x.org/fr", "s"), (4, "http://x.org/fr/", "s"),
             (5, None, "s"), (6, "example.net/en/", "s"), (7, "http://notexample.com/de/", "s"), (8, "http://b.example.com/de/a/b", "s"), (8, "ftp://q.net?a=://r", "s")]
    got = url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string, rule string"), spark.createDataFrame(url_rules.DEFAULT_RULES, url_rules.RULE_SCHEMA))
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[1])) == [
        (1, "a.example.net", "/en/x", "example.net/en/", "allow"), (2, "net", "/", "net/", "block"), (3, "x.org", "/fr", None, "allow"),
        (4, "x.org", "/fr/", "org/fr/", "allow"), (5, "", "", None, "allow"), (6, "", "", None, "allow"), (7, "notexample.com", "/de/", None, "allow"),
        (8, "b.example.com", "/de/a/b", "example.com/de/", "block"), (8, "q.net", "", None, "allow")]


def test_page_text(spark):
    article = "<h1>Head &amp; tail</h1><p>First  <b>bo</b>ld<br>line<p>Second &lt;one&gt;"
    frames = [
        "<body><nav><a href=x>Menu</a></nav><article>{}</article><aside>Side</aside><footer>Foot</footer>",
        "<div class='top menu'>Menu</div><div id=cookie-notice>We use cookies</div><div class=content>{}<form>Mail</form></div><section id='comments'><p>Nice!</p></section>",
        "<header>Site</header><main><script>var a='<p>no</p>';</script>{}<div class=\"ad\">Buy</div></main>",
    ]
    pages = [(10 * k + i, f"http://h{k}/{i}", frame.format(article + f"<p>Text {i}" * (i + 1))) for k, frame in enumerate(frames) for i in range(4)]
    pages += [(90, None, None), (91, "http://h0/e", ""), (92, "http://h0/b", "<article>cut <p off")]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for k in range(3):
        for i in range(4):
            text = "Head & tail First bold line Second <one>" + f" Text {i}" * (i + 1)
            assert got[10 * k + i] == (text, len(text))
    assert got[90] == got[91] == ("", 0) and got[92][0].startswith("cut")


def _page_texts(spark, pages: list[str]) -> list[str]:
    """Main text of pages of one host."""
    rows = [(i, f"http://h/{i}", page) for i, page in enumerate(pages)]
    return [r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_page_text_keeps_headline_and_introduction(spark):
    long = [" ".join(f"word{i}x{j}" for j in range(200)) for i in range(4)]
    frame = "<ul><li><a href=/>Start</a></ul><div class=post><h1><a href=/{0}>Head {0}</a></h1>{1}<div class=entry><p>{2}</p></div></div>"
    assert _page_texts(spark, [frame.format(i, f"<p>Intro {i}</p>", t) for i, t in enumerate(long)]) == [f"Head {i} Intro {i} {t}" for i, t in enumerate(long)]
    assert _page_texts(spark, [frame.format(i, "", t) for i, t in enumerate(long)]) == [f"Head {i} {t}" for i, t in enumerate(long)]


def test_page_text_keeps_articles_named_like_asides(spark):
    frames = [
        "<article class='post has-comments'><p>Long text {0}</p></article>",
        "<main class='search'><div class='content no-sidebar'><p>Long text {0}</p></div></main>",
        "<div class=top>Top {0}</div><div class=widget><p>Long text {0} and more of it</p></div><div class=widget-area>Side</div>",
        "<div class=body><p>Long text {0}</p><section id=related-work><p>Earlier {0}</p></section><div class=related-posts>More</div></div>",
    ]
    pages = [(10 * k + i, f"http://h{k}/{i}", frame.format(i)) for k, frame in enumerate(frames) for i in range(2)]
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    wants = ["Long text {0}", "Long text {0}", "Top {0} Long text {0} and more of it", "Long text {0} Earlier {0}"]
    assert got == {10 * k + i: want.format(i) for k, want in enumerate(wants) for i in range(2)}


def test_page_text_leaves_out_sections_repeated_on_every_page(spark):
    texts = [" ".join(f"word{i}x{j}" for j in range(30)) for i in range(5)]
    frame = "<article><h1>Head {0}</h1><p>Read our new magazine</p><p>{1}</p><div class=x>Buy one, get two</div></article>"
    assert _page_texts(spark, [frame.format(i, t) for i, t in enumerate(texts)]) == [f"Head {i} Read our new magazine {t}" for i, t in enumerate(texts)]
    # Copies and versions of one page keep their text.
    assert _page_texts(spark, [frame.format(0, texts[0])] * 3 + [frame.format(1, texts[0])]) == [f"Head {i} Read our new magazine {texts[0]} Buy one, get two" for i in (0, 0, 0, 1)]


@pytest.mark.parametrize("pages", [2, 4, 9])
@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div class=page><div class=story>{}</div></div>"])
def test_page_text_keeps_shared_subheadings_for_any_number_of_pages(spark, pages, frame):
    texts = [" ".join(f"word{i}x{j}" for j in range(30)) for i in range(pages)]
    found = _page_texts(spark, [frame.format(f"<h1>Head {i}</h1><h2>Summary</h2><p>{t}</p><h2>Details</h2><p>{t[::-1]}</p>") for i, t in enumerate(texts)])
    assert found == [f"Head {i} Summary {t} Details {t[::-1]}" for i, t in enumerate(texts)]


def test_page_text_ends_a_tag_whose_quote_is_left_open(spark):
    assert _page_texts(spark, ['<p title="x>Hello</p>', "<p title='a>b'>Bye</p>", "<a " + "\"'" * 5000]) == ["Hello", "Bye", "<a " + "\"'" * 5000]


def test_toxicity_separates_held_out_texts(spark, no_docs):
    rng = random.Random(2)
    plain = lambda: [rng.choice(["river", "stone", "paper", "cloud", "green"]) for _ in range(80)]
    data = []
    for i in range(400):
        words = plain()
        if i % 4 == 0:
            words[rng.randrange(80)] = "nastyword"
        data.append((i, " ".join(words), 9.0))
    data += [(400, None, 9.0), (401, "", 9.0)]
    docs = spark.createDataFrame(data, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs, toxicity.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert scores[400] == scores[401] < 0.5
    assert toxicity.score_texts(no_docs, toxicity.train(no_docs, labels)).count() == 0
