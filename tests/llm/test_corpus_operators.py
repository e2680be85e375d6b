"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, addresses and pages here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from kiln.llm import bpe, decontaminate, graph, language, main_text, near_duplicates, quality, repeated_text, toxicity, urls, warc
from kiln.session import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "a b c", "a b c", "é ü  ß\n\né ü  ß", "x " * 3000]


def invented(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) + str(r.randrange(vocabulary)) for _ in range(n)]


@pytest.fixture(scope="module")
def documents():
    """Odd texts, copies, edited copies and a passage that many texts share."""
    r = random.Random(5)
    base, passage = invented(1, 120), invented(2, 90)
    texts = ODD + [" ".join(base)] * 3
    for k in range(12):
        edited = list(base)
        for _ in range(k % 5):
            edited[r.randrange(len(edited))] = f"edit{r.randrange(999)}"
        texts.append(" ".join(edited))
    texts += [" ".join(invented(100 + k, 60) + passage + invented(200 + k, 50)) for k in range(6)]
    texts += [" ".join(invented(300 + k, 80)) for k in range(10)]
    return [(k, text) for k, text in enumerate(texts)]


def table(spark, documents):
    return spark.createDataFrame(documents, "doc_id long, text string").repartition(3)


def shingle_set(text):
    found = WORD.findall((text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else ({tuple(found)} if found else set())


def test_near_duplicate_groups_match_all_pairs(spark, documents):
    sets = {i: shingle_set(t) for i, t in documents}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    expected = {(i, len(sets[i]), group[i]) for i in sets}
    assert {tuple(r) for r in near_duplicates.group(table(spark, documents)).collect()} == expected
    assert len({g for _, _, g in expected}) < len(documents) - 8


def test_texts_under_one_id_are_judged_apart(spark):
    near, far = " ".join(invented(1, 60)), " ".join(invented(2, 60))
    rows = [(5, near), (5, far), (7, near + " more"), (9, near + " words"), (2, " ".join(invented(3, 60))), (11, None), (11, "one"), (None, near)]
    expected = Counter([(5, 56, 5), (5, 56, 5), (7, 57, 5), (9, 57, 5), (2, 56, 2), (11, 0, 11), (11, 1, 11), (None, 56, 5)])
    assert Counter(map(tuple, near_duplicates.group(table(spark, rows)).collect())) == expected


def test_components_of_a_chain_and_a_star(spark):
    ids = [hash((k, "node")) for k in range(60)]
    edges = list(zip(ids[:29], ids[1:30])) + [(ids[30], x) for x in ids[31:]]
    found = {r.node: r.component for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({found[i] for i in ids[:30]}) == len({found[i] for i in ids[30:]}) == 1
    assert found[ids[0]] != found[ids[-1]]


def test_repeated_strings_are_cut_everywhere(spark, documents):
    raw = [(i, (t or "").encode()) for i, t in documents]
    windows = Counter(b[p : p + 400] for _, b in raw for p in range(len(b) - 399))
    expected = []
    for i, content in raw:
        kept = bytearray(b"\1" * len(content))
        for p in range(len(content) - 399):
            if windows[content[p : p + 400]] > 1:
                kept[p : p + 400] = bytes(400)
        left = bytes(c for c, k in zip(content, kept) if k)
        expected.append((i, len(content), kept.count(0), sum(1 for run in bytes(kept).split(b"\1") if run), hashlib.sha256(left).hexdigest()))
    found = repeated_text.remove_repeated(table(spark, documents), with_text=False).drop("text")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert sum(e[2] > 0 for e in expected) > 10


def test_crowded_anchors_give_the_same_result(spark, documents, monkeypatch):
    usual = repeated_text.remove_repeated(table(spark, documents), with_text=False).drop("text").collect()
    monkeypatch.setattr(repeated_text, "MOST_ALIGNED", 1)
    assert sorted(repeated_text.remove_repeated(table(spark, documents), with_text=False).drop("text").collect()) == sorted(usual)


def test_quality_figures_match_a_plain_count(spark, documents):
    def plain(text):
        found = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        runs = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
        covered = {k for i in range(len(found) - 4) if runs[tuple(found[i : i + 5])] > 1 for k in range(i, i + 5)}
        return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)

    rows = documents + [(900, "a|b #1\nsame line\nsame line\n"), (901, "w1 w2 w3 w4 w5 w6 " * 3)]
    labels = spark.createDataFrame([(i, 1) for i, _ in documents[10:]], "doc_id long, quality int")
    frame = table(spark, rows)
    found = quality.judge(frame, quality.fit_to_labels(frame, labels)).collect()
    assert {r.doc_id: tuple(r[name] for name in quality._FIGURES) for r in found} == {i: plain(t) for i, t in rows}
    kept = {r.doc_id for r in found if r.kept}
    assert kept.isdisjoint(range(8)) and 901 not in kept and set(range(30, 39)) <= kept


def test_language_and_toxicity_on_held_out_documents(spark, tables_01):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables_01}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in language.language_job(spark, tables_01).collect() if r.held_out]
    assert sum(truth[r.doc_id] == r.lang_pred for r in held) >= 0.95 * len(held)
    model = toxicity.train(["you are a horrid goblin today", "what a lovely day it is today"] * 20, __import__("numpy").array([1, 0] * 20))
    scores = toxicity.score_texts(model, pa.array(["they said horrrid goblinn to us", "a lovely lovely day", None, ""]))
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3]


def test_toxic_texts_are_found_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic IS NOT NULL").select("doc_id", "toxic")
    found = toxicity.toxicity_job(spark, tables).where("held_out").join(labels, "doc_id").groupBy("toxic").agg({"predicted": "avg"})
    shares = {toxic: share for toxic, share in found.collect()}
    assert shares[1] >= 0.85 and shares[0] <= 0.03, shares


def test_scores_sum_over_all_segmentations():
    """Each word's probability equals the sum over its segmentations, listed one by one; long words too."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    model = language.train(["the cat sat on the mat"] * 3 + ["der hund und die katze"] * 3, ["en"] * 3 + ["de"] * 3, path)
    known = {}

    def chance(word: bytes, k: int) -> float:
        if not word:
            return 1.0
        if (word, k) not in known:
            total = 0.0
            for end in range(1, len(word) + 1):
                h = np.zeros(1, np.uint64)
                for byte in word[:end]:
                    h = model.vocabulary.longer(h, np.array([byte]))
                piece = model.vocabulary.find(h)[0]
                total += model.probability[piece, k] * chance(word[end:], k) if piece >= 0 else 0
            known[word, k] = total
        return known[word, k]

    for text in ("cat und", "katzenmatte", "thecatsatonthematundderhundunddiekatze", "éßthe"):
        logs = np.array([sum(np.log(chance(b" " + w.encode(), k)) for w in text.split()) for k in range(2)])
        best, score = language.classify(model, pa.array([text]))
        assert best[0] == logs.argmax() and abs(score[0] - 1 / np.exp(logs - logs.max()).sum()) < 1e-6


def test_language_of_texts_without_letters(spark):
    rows = [("the cat sat on the mat", "en"), ("der hund und die katze", "de")] * 5
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), path)
    texts = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "—"), (4, "the mat"), (5, "und die" * 50)], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify(texts, model).orderBy("doc_id").collect()] == ["und", "und", "und", "en", "de"]


def test_tokens_equal_the_reference_encoding(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoding: tiktoken.Encoding = bpe.Codec.of(path).encoding
    rows = documents + [(900, "word and  more 12\n" * 4000), (901, "z" * 70_000), (902, " " * 40_000 + "end")]
    for r in bpe.encode(table(spark, rows), path).collect():
        text = dict(rows)[r.doc_id] or ""
        assert list(memoryview(bytes(r.ids)).cast("I")) == encoding.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_chunks_are_stitched_at_any_size(monkeypatch):
    codec, r = bpe.Codec.of(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")), random.Random(3)
    for _ in range(500):
        size, overlap = r.choice([5, 9, 20]), r.choice([3, 6, 10])
        monkeypatch.setattr(bpe, "OVERLAP", overlap)
        text = "".join(r.choice(["a", " ", "  ", "\n", "1", "'s", "!", "é"]) for _ in range(r.randint(0, 80)))
        parts = [(part, codec.boundaries(part)) for part in bpe.chunks(text, size, overlap)]
        assert bpe.stitch(codec, parts, size) == codec.split.findall(text)


def test_benchmark_items_are_found_with_edits(spark):
    def distance(item, text):  # smallest edit distance to any part of the text
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        return min(row)

    item = " ".join(invented(7, 20))
    cut = item[:30] + item[33:80] + "?" + item[81:]
    texts = {1: "Before it. " + item.upper() + " after", 2: "x  " + cut, 3: " ".join(invented(8, 60)), 4: None, 5: item[: len(item) // 2]}
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, " ")], "item_id long, text string")
    found = {r.doc_id: r.matches for r in decontaminate.find_items(table(spark, list(texts.items())), benchmark).collect()}
    assert {i: [m.distance for m in ms] for i, ms in found.items()} == {1: [0], 2: [distance(item, "x " + cut)], 3: [], 4: [], 5: []}


def test_short_benchmark_items_are_found_as_whole_words(spark, monkeypatch):
    benchmark = spark.createDataFrame([(1, "Why so  few?"), (2, "x"), (3, "two long ones")], "item_id long, text string")
    texts = [(1, "He asked: why so few? Yes"), (2, "prefix why so few?9"), (3, "an x, two long one"), (4, None), (5, "two long ones. why so few?")]
    expected = {1: [1], 2: [], 3: [2], 4: [], 5: [1, 3]}
    for most in (20_000, 1):  # with more items than a block holds, each block takes a pass of its own
        monkeypatch.setattr(decontaminate, "BLOCK", most)
        found = decontaminate.find_items(table(spark, texts), benchmark).collect()
        assert {r.doc_id: [m.item_id for m in r.matches] for r in found} == expected and found[0].asDict().keys() == {"doc_id", "text", "matches"}


def test_url_rules_and_scores(spark):
    rows = [(1, "https://Blog.Example.NET/en/1?q=/x"), (2, "http://a.example.net"), (3, "http://a.example.net/de/"), (4, "x.org/fr/1"), (5, None), (6, "http://x.org/fr/9#a"), (7, "http://y.com/fr/3"), (7, "http://y.com/fr/3")]
    found = sorted(urls.judge(spark.createDataFrame(rows, "page_id long, url string")).collect())
    assert [(r.page_id, r.host, r.path, r.rule) for r in found] == [
        (1, "blog.example.net", "/en/1", "example.net/en/"), (2, "a.example.net", "", None), (3, "a.example.net", "/de/", "net/"), (4, "", "", None),
        (5, "", "", None), (6, "x.org", "/fr/9", "org/fr/"), (7, "y.com", "/fr/3", None), (7, "y.com", "/fr/3", None)]
    assert [r.verdict for r in found if r.rule] == ["allow", "block", "allow"] and {r.verdict for r in found} <= {"allow", "block"}


def test_urls_without_a_rule_follow_the_language_models(spark):
    rules = (("good.example/", "allow"), ("bad.example/", "block"))
    rows = [(k, f"http://good.example/library/reading-{k}") for k in range(20)] + [(20 + k, f"http://bad.example/casino/win-big-{k}") for k in range(20)]
    rows += [(90, "http://other.test/library/reading-room"), (91, "http://other.test/casino/big-win")]
    found = {r.page_id: r.verdict for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert (found[90], found[91]) == ("allow", "block")


def test_urls_of_one_domain_are_told_apart(spark):
    """Rules block most of a domain; the rest of it is judged by what its addresses look like."""
    rules = (("shop.example/ok/", "allow"), ("shop.example/no/", "block"))
    rows = [(k, f"http://garden.shop.example/ok/roses-and-tulips-{k}") for k in range(15)] + [(20 + k, f"http://win.shop.example/no/free-casino-bonus-{k}") for k in range(15)]
    rows += [(90, "http://garden.shop.example/en/tulips-in-spring"), (91, "http://win.shop.example/en/casino-bonus-now"), (92, "http://www.shop.example/de/zzqj")]
    found = {r.page_id: r for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert (found[90].verdict, found[91].verdict) == ("allow", "block")
    assert abs(found[92].score) < min(abs(found[90].score), abs(found[91].score))  # nothing known of it but single letters


def test_main_text_keeps_harmless_names_and_drops_the_template(spark):
    page = ("<html><body><div class=imprint>Printed on green paper</div><article><h1 class='entry-header'>Title {0}</h1>"
            "<p class='social-policy'>On policy {0}</p><p>Body {0} of this page has words of its own</p><p>Read more every day</p><div class='cookie-notice'>We use {0}</div></article></body></html>")
    rows = [(k, f"http://h.example/{k}", page.format(k), "x", k) for k in range(5)]
    rows += [(10 + k, "http://copies.example/", "<p>All copies say this</p>", "x", k) for k in range(4)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, slot string, host long")
    found = {r.page_id: r.text for r in main_text.extract(frame).collect()}
    assert found == {k: f"Title {k}\n\nOn policy {k}\n\nBody {k} of this page has words of its own" for k in range(5)} | dict.fromkeys(range(10, 14), "All copies say this")


def test_main_text_of_template_pages(spark):
    page = "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a>Home</a></nav><div class=ad>Buy</div><div class='content'><h1>Title {0}</h1><p>First &amp; <b>bold</b>\n part {0}<p>Second{0}</div><div id=comments><p>Reader says {0}</div><footer>Foot</footer></body></html>"
    rows = [(k, f"http://h.example/{k}", page.format(k)) for k in range(4)] + [(8, None, None), (9, "http://i.example/", "plain <b>words")]
    found = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Title {k}\n\nFirst & bold part {k}\n\nSecond{k}" for k in range(4)} | {8: "", 9: "plain words"}


def test_main_text_keeps_titles_and_leads_beside_the_body(spark):
    long = "word " * 200
    page = "<html><body><div class=legal>All rights reserved</div><article><h1>Title {0}</h1><p>Lead {0}</p><div class=body><p>{1}{0}</p></div></article></body></html>"
    rows = [(k, f"http://h.example/{k}", page.format(k, long)) for k in range(4)]
    rows.append((4, "http://h.example/4", page.format(4, "").replace("Lead 4", f"Lead {long}4")))
    rows.append((5, "http://one.example/", f"<html><body><nav>Home</nav><article><h1>Only title</h1><p>{long}</p></article></body></html>"))
    found = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Title {k}\n\nLead {k}\n\n{long}{k}" for k in range(4)} | {4: f"Title 4\n\nLead {long}4\n\n4", 5: f"Only title\n\n{long.strip()}"}


def test_archives_give_back_every_payload(spark):
    rows = [(1, "http://a", "é" * 1_500_000), (2, None, None), (3, "http://c", "copy " * 300), (-4, "http://d", "copy " * 300), (5, "http://e", "small")]
    chunks = warc.to_chunks(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "url", "html")
    found = warc.read_archives(warc.write_archives(chunks, run_dir(spark, "archives"))).collect()
    payloads = {i: (t or "").encode() for i, _, t in rows}
    for r in (r for r in found if r.last):
        assert (r.payload_bytes, r.payload_digest, r.intact) == (len(payloads[r.record_id]), hashlib.sha1(payloads[r.record_id]).hexdigest(), True)
        assert (r.record_type, r.refers_to) == (("revisit", 3) if r.record_id == -4 else ("response", None))
    parts = sorted((r.part, bytes(r.data)) for r in found if r.record_id == 1)
    assert len(parts) == 3 and b"".join(data for _, data in parts) == payloads[1]
