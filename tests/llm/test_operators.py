"""Text operators against brute-force versions, round trips and held-out texts.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from replyclock.llm import (contamination, fuzzy_hash, graph, language, licenses, main_text, mixing, quality, repeats,
                            simhash, toxicity)
from replyclock.llm.texts import split_words
from replyclock.session import new_run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows: null and empty texts, copies, a shared passage, a text that repeats itself, a clashing column."""
    passage, common = words(1, 60), words(2, 90)
    texts = [None, "", " \n", "a", common, common, common + " x", words(3, 5) + " " + passage + words(4, 30),
             words(5, 40) + passage + " " + words(6, 8), "ab " * 200, words(7, 3000), "é" * 150, passage[:150]]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 4 else None, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def without_repeated_bytes(texts):
    """What is left of each text without the bytes of strings that start at another place too."""
    size, seen = repeats.MIN_MATCH, Counter()
    for text in texts:
        seen.update(text[i : i + size] for i in range(len(text) - size + 1))
    left = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if seen[text[i : i + size]] > 1:
                gone[i : i + size] = True
        left.append(bytes(np.frombuffer(text, np.uint8)[~gone]))
    return left


def left_by_spans(documents, batches=1):
    found = repeats.repeated_spans(documents, batches).collect()
    return sorted((r.text or "", b"".join(repeats.outside((r.text or "").encode(), [s.start for s in r.spans], [s.end for s in r.spans]))) for r in found)


def test_repeated_spans_equal_brute_force(odd, none):
    texts = [r.text or "" for r in odd.collect()]
    expected = sorted(zip(texts, without_repeated_bytes([t.encode() for t in texts]), strict=True))
    for batches in (1, 3):
        assert left_by_spans(odd, batches) == expected
    assert repeats.repeated_spans(none).count() == 0
    kept = repeats.without_repeats(odd)
    assert kept.columns == odd.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(left.decode("utf-8", "ignore") for _, left in expected)


def test_measured_passages(spark, odd):
    folder = new_run_folder(spark, "passages-test")
    odd.write.parquet(f"{folder}/documents.parquet")
    texts = [(r.doc_id, (r.text or "").encode()) for r in odd.collect()]
    expected = sorted((doc, len(t), len(t) - len(left), hashlib.sha256(left).hexdigest())
                      for (doc, t), left in zip(texts, without_repeated_bytes([t for _, t in texts]), strict=True))
    found = repeats.repeated_passages(spark, folder).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in found) == expected
    assert all((r.n_spans > 0) == (r.n_removed > 0) for r in found)


def test_passages_of_nearly_the_least_length(spark):
    """Texts put together from parts of shared passages, many just shorter or longer than a match, some twice in one text."""
    rng = random.Random(12)
    passages = [words(i, 90) for i in range(12)]
    texts = []
    for i in range(600):
        parts = []
        for _ in range(rng.randint(1, 5)):
            passage, size = rng.choice(passages), rng.choice([150, 179, 180, 181, 195, 199, 200, 201, 230, 300])
            start = rng.randint(0, 60)
            parts += [passage[start : start + size], words(rng.randint(0, 10**6), rng.randint(0, 12))]
        texts.append(rng.choice(["", " "]).join(parts + parts[: rng.choice([0, 0, 0, 1])]))
    documents = spark.createDataFrame([(i if i % 5 else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert left_by_spans(documents) == sorted(zip(texts, without_repeated_bytes([t.encode() for t in texts]), strict=True))


def test_any_two_bits_lie_outside_a_mask():
    for a in range(simhash.BITS):
        for b in range(a):
            assert any(not m >> a & 1 and not m >> b & 1 for m in simhash.masks())


def test_fingerprint_links_equal_brute_force(spark, odd, none):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(60):  # chains of near fingerprints
        prints.append(rng.choice(prints) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    signed = [int(np.uint64(x).astype(np.int64)) for x in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"))
    group = {r.node: r.component for r in graph.connected_components(links).collect()}
    name = {x: x for x in signed}
    for _ in signed:
        for a, x in zip(prints, signed, strict=True):
            for b, y in zip(prints, signed, strict=True):
                if (a ^ b).bit_count() <= 2:
                    name[x] = name[y] = min(name[x], name[y])
        if all(name[x] == name[y] for a, x in zip(prints, signed, strict=True) for b, y in zip(prints, signed, strict=True)
               if (a ^ b).bit_count() <= 2):
            break
    for x in signed:
        for y in signed:
            assert (name[x] == name[y]) == (group.get(x, x) == group.get(y, y))
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[4] == found[5] == 4
    assert simhash.near_duplicates(none).count() == 0


def test_contamination_equals_brute_force(spark, odd, none):
    text = odd.filter("doc_id = 10").first().text.split(" ")
    items = spark.createDataFrame(
        [("a", " ".join(text[100:130])), ("b", " ".join(text[500:505]).replace("a", "A")), ("c", None), ("d", "..."), ("e", words(99, 20))],
        "item_id string, text string")
    for max_phrases in (200_000, 5):
        found = {r.doc_id: r for r in contamination.contamination(odd, items, max_phrases).collect()}
        joined = split_words(odd.filter("doc_id = 10").first().text.encode())
        assert (found[10].n_words, found[10].items) == (len(joined), ["a", "b"])
        assert found[10].n_hit == len(split_words(" ".join(text[100:130] + text[500:505]).encode()))
        assert found[0].n_words == 0 and found[0].n_hit == 0
    assert contamination.contamination(odd, items.limit(0)).count() == odd.count()
    assert contamination.contamination(none, items).count() == 0


def test_proximity_matches_allow_moved_words(spark):
    phrase = tuple(w.encode() for w in "one two three four five".split())
    docs = spark.createDataFrame([(1, "one two x three four five"), (2, "one two three four five"), (3, "one five")], "doc_id long, text string")
    _, exact = contamination.find_phrases(docs, contamination.Phrases({phrase: {"i"}}))
    assert {r["row"].doc_id for r in exact.collect()} == {2}
    _, near = contamination.find_phrases(docs, contamination.Phrases({phrase: {"i"}}), slack=1)
    assert {r["row"].doc_id for r in near.collect()} == {1, 2}


def test_mix_meets_its_targets(spark, odd, none):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("x" * 400).alias("text"),
        F.when(F.col("id") % 3 == 0, "de").otherwise("en").alias("lang"),
        F.when(F.col("id") % 7 < 5, "big").otherwise("small").alias("source"))
    targets = {"lang": {"de": 0.5, "en": 0.5}, "source": {"big": 0.4, "small": 0.6}}
    mixed = mixing.mix(rows, 0.3, targets)
    total = mixed.agg(F.sum(F.col("tokens") * F.col("mix_weight"))).first()[0]
    for name, wanted in targets.items():
        for value, share in wanted.items():
            got = mixed.filter(F.col(name) == value).agg(F.sum(F.col("tokens") * F.col("mix_weight"))).first()[0]
            assert abs(got / total - share) < 0.05
    assert abs(mixed.count() / 6000 - 0.3) < 0.05
    assert mixing.mix(odd).count() <= odd.count() and mixing.mix(none).count() == 0


def test_licence_phrases_and_notices(spark, odd, none):
    docs = spark.createDataFrame(
        [(1, "The MIT license, the mit  License"), (2, "Licensed under the Apache License, Version 2.0."), (3, None), (4, "mit und license")],
        "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.scan_licenses(docs).collect()}
    assert found[1].starts == [1, 4] and found[1].labels == ["mit"]
    assert found[2].base_labels == ["apache"] and found[2].labels == ["apache", "apache-2.0"]
    assert found[3].n_words == 0 and found[4].labels == []
    assert licenses.scan_licenses(none).count() == 0 and licenses.scan_licenses(odd).count() == odd.count()


def test_fingerprints_of_neighbours(odd, none):
    rows = sorted(((r.doc_id, r.text or "") for r in odd.collect()), key=lambda r: (-r[0], r[1]))
    texts = [t for _, t in rows]
    expected = [(d, hashlib.sha256(fuzzy_hash.edited(t, n).encode()).hexdigest())
                for (d, t), n in zip(rows, texts[1:] + texts[:1], strict=True)]
    assert sorted((r.doc_id, r.edited_sha256) for r in fuzzy_hash.compare_with_edits(odd).collect()) == sorted(expected)
    assert fuzzy_hash.compare_with_edits(none).count() == 0


def test_repetitive_texts_stay_alike_under_edits():
    for word in ("Bever ", "Retionly ", "Errest "):
        text = words(15, 60) + word * 1500
        marks = [fuzzy_hash.fingerprint(x.encode()) for x in (text, text[:4000] + "edit " + text[4000:])]
        assert len(marks[0].split(":")[1]) >= fuzzy_hash.SIGNATURE // 2 and fuzzy_hash.likeness(*marks) > 0.9


@pytest.mark.parametrize("part", ["Errest ", "ab", "x", "one two three four ", words(21, 40) + " "])
def test_signatures_of_long_repetitive_texts_are_short(part):
    text = part * (10_000_000 // len(part))
    marks = [fuzzy_hash.fingerprint(x.encode()) for x in (text, text[:4_000_001] + "an edit" + text[4_000_001:])]
    assert all(len(m) <= 2 * fuzzy_hash.LONGEST + 12 for m in marks)
    assert fuzzy_hash.likeness(*marks) > 0.9


def test_edit_distance_equals_table():
    rng = random.Random(5)
    for _ in range(50):
        a, b = ("".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in "ab")
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] if x == y else 99))
        assert fuzzy_hash.edit_distance(a, b) == row[-1]


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='sidebar'><p>Other words here</p></div>"
            "<article><h1>Title &amp; more</h1><p>First <a href=x>linked</a> paragraph\n of this article, with enough words.</p>"
            "<script>var x = '<p>no</p>'</script><p>Second.</p></article><div id=comments><p>I do not agree with any of this</p></div>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id long, html string")
    found = {r.page_id: r.main_text for r in main_text.extract(rows).collect()}
    assert found[1] == "Title & more\nFirst linked paragraph of this article, with enough words.\nSecond."
    assert found[2] == found[3] == ""


def test_main_text_up_to_the_end_of_the_page():
    tree, long = main_text.block_tree(), words(11, 40)
    assert main_text.main_text(f"<p>{long}</p>", tree) == long
    assert main_text.main_text(f"<article><p>{long}</p><p>The end.</p></article>", tree) == f"{long}\nThe end."
    page = f"<article><h1>A title</h1><p><a href=x>By someone</a></p><p>{long}</p><p>Good night.</p></article><footer><a href=y>Home</a></footer>"
    assert main_text.main_text(page, tree) == f"A title\n{long}\nGood night."
    assert main_text.main_text(f"<div>{long}</div><div>All rights reserved</div>", tree) == long


def test_hidden_elements_without_end_tag():
    tree, long = main_text.block_tree(), words(12, 40)
    for before in ("<html><head><title>T</title><meta charset=utf-8><body>", "<head><title>T</title>", "<svg class=icon />",
                   "<svg><title>x</title><svg/><svg><text>a</text></svg><text>b</text></svg>", "<button>", "<object data=x>",
                   "<script>if (a<b) {} // don't</script><p title='x'>"):
        assert main_text.main_text(f"{before}<article><p>{long}</p></article><svg><text>c</text></svg>", tree) == long
    assert main_text.main_text(f"<p>{long}</p><script>var x = '<p>{long}</p>'", tree) == long


def test_classes_that_mark_other_content():
    tree, long, other = main_text.block_tree(), words(13, 40), words(14, 30)
    for name in ("content has-sidebar", "navy", "promotion", "no-comments"):
        assert main_text.main_text(f"<div class='{name}'><p>{long}</p></div>", tree) == long
    for name in ("sidebar", "x widget"):
        assert main_text.main_text(f"<div class='{name}'><article><p>{long}</p></article></div>", tree) == long
        assert main_text.main_text(f"<div class='{name}'><main><p>{long}</p></main></div>", tree) == long
    for name in ("sidebar", "site-footer", "cookie-banner", "x related-posts", "navbar", "comment-list", "ad-1234"):
        assert main_text.main_text(f"<p>{long}</p><div class='{name}'><p>{other}</p></div>", tree) == long
        assert main_text.main_text(f"<article>{long}</article><div id='{name.split()[-1]}'><article>{other}</article></div>", tree) == long


def test_quality_network_on_held_out_texts(odd):
    good = [words(i, 60).encode() for i in range(160)]
    bad = [(words(i, 30) + " " + "BUY!! NOW!! " * 8).encode() for i in range(160)]
    network = quality.train(good[:120] + bad[:120], np.repeat([1.0, 0.0], 120).astype(np.float32))
    assert sum(network.score(x) > 0.5 for x in good[120:]) >= 38 and sum(network.score(x) < 0.5 for x in bad[120:]) >= 38
    long = b"ab cd " * 9000
    assert np.allclose(network.pooled(long), network.responses(network.inputs(quality.padded(long))).max(0), atol=1e-4)
    assert quality.score(odd, network).filter("quality_score between 0 and 1").count() == odd.count()


def test_toxicity_from_positive_and_unlabelled_texts(odd):
    rng = random.Random(1)
    toxic = lambda i: (words(i, 50) + " " + rng.choice(["grobfest", "grobian", "schmolk"])).encode()
    model = toxicity.train([toxic(i) for i in range(200)], [words(i, 50).encode() for i in range(1000, 1900)] + [toxic(i) for i in range(900, 1000)], 0.1)
    assert sum(model.score(toxic(i)) >= 0.7 for i in range(3000, 3100)) >= 95
    assert sum(model.score(words(i, 50).encode()) < 0.7 for i in range(4000, 4100)) >= 95
    assert toxicity.score(odd, model).filter("toxicity between 0 and 1").count() == odd.count()


def test_rare_languages_are_learnt(spark):
    rows = spark.range(3000).selectExpr("id as doc_id", "concat('text ', id) as text", "if(id = 1234, 'rare', 'common') as lang")
    assert language.fit(rows, max_documents=20).languages == ["common", "rare"]
    assert language.sample_languages(rows, 20, 1000).count() == 20
    few = language.sample_languages(rows, 4000, 100).groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in few} == {"rare": 1, "common": 100}


def test_language_gradients_and_held_out_texts(odd):
    network, rng = language.LanguageNetwork.untrained(["a", "b"]), np.random.default_rng(0)
    windows, target = rng.integers(1, 255, (9, 4)).astype(np.uint8), np.array([0, 1, 1, 0])
    loss = lambda: -np.log(network.probabilities(windows)[:, target, np.arange(4)].astype(float)).sum()
    for name, slope in language.gradients(network, windows, target, np.ones((9, 4), np.float32)).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value = network.weights[name][at]
        network.weights[name][at] = value + 0.01
        more = loss()
        network.weights[name][at] = value - 0.01
        less = loss()
        network.weights[name][at] = value
        assert abs((more - less) / 0.02 - slope[at]) < 0.02 * abs(slope[at]) + 0.01
    texts = [words(i, 40).encode() for i in range(200)]
    texts = [x if i % 2 else x.replace(b"a", b"qu").replace(b"e", b"w") for i, x in enumerate(texts)]
    names = ["one" if i % 2 else "two" for i in range(200)]
    network = language.train(texts[:150], names[:150], steps=120)
    got = network.predict(texts[150:]).argmax(1)
    assert np.mean([network.languages[g] == n for g, n in zip(got, names[150:], strict=True)]) > 0.9
    found = {r.doc_id: r.language for r in language.identify(odd, network).collect()}
    assert found[0].code == found[1].code == found[2].code == "und" and found[4].code in ("one", "two")
