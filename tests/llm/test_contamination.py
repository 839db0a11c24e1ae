"""Benchmark search against a plain comparison of every phrase with every place."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from replyclock.llm import contamination
from replyclock.session import new_run_folder


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def matches(words: list[str], phrase: list[str], counts: Counter, slack: int) -> set[int]:
    """Starts at which every word of the phrase stands at most `slack` words off, seen from its rarest word."""
    rarest = min(range(len(phrase)), key=lambda i: (counts[phrase[i]], phrase[i].encode(), i))
    starts = [at - rarest for at, w in enumerate(words) if w == phrase[rarest]]
    return {s for s in starts if all(w in words[max(0, s + i - slack) : max(0, s + i + slack + 1)] for i, w in enumerate(phrase))}


def made_up_tables():
    """Made-up texts over few words, with whole, changed and cut passages of the items, odd rows and a repeated row."""
    rng = random.Random(8)
    prose = lambda n: rng.choices("ab cd ef gh ij kl mn op qu rs tü vw xy 12".split(), k=n)
    items = [prose(n) for n in (30, 20, 14, 13, 12, 5, 3)]
    texts = []
    for _ in range(250):
        passage = list(rng.choice(items))
        for _ in range(rng.choice([0, 0, 1, 2])):
            at = rng.randrange(len(passage))
            passage[at : at + rng.choice([0, 1])] = rng.choice([[], ["new"], ["ab"]])
        texts.append(rng.choice([" ", ", "]).join(prose(rng.randint(0, 30)) + passage[rng.choice([0, 0, 3]) :] + prose(rng.randint(0, 60))))
    rows = [*enumerate([*texts, None, "", "..."]), (None, texts[0]), (3, texts[3]), (4, "other text with a repeated id")]
    benchmark = [(f"i{n}", " ".join(words).upper()) for n, words in enumerate(items)] + [("none", None), ("dots", "..."), (None, "mn OP")]
    return rows, benchmark


def test_overlap_equals_brute_force(spark):
    rows, benchmark = made_up_tables()
    folder = new_run_folder(spark, "overlap-test")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    counts = Counter(w for _, text in rows for w in plain_words(text))
    expected, seen_near = [], 0
    for doc_id, text in rows:
        words, hit, exact, near = plain_words(text), set(), set(), set()
        for item, item_text in benchmark:
            item_words = plain_words(item_text)
            for i in range(max(1, len(item_words) - 12) if item_words else 0):
                phrase = item_words[i : i + 13]
                for start in matches(words, phrase, counts, 0):
                    hit.update(range(start, start + len(phrase)))
                    exact.add(item or "")
                if matches(words, phrase, counts, contamination.SLACK):
                    near.add(item or "")
        seen_near += bool(near - exact)
        expected.append((str(doc_id), len(words), len(hit), len(exact), hashlib.sha256(",".join(sorted(exact)).encode()).hexdigest(),
                         len(hit) > 0 and 20 * len(hit) >= len(words), sorted(near - exact)))
    assert seen_near > 20
    found = [(str(r[0]), *r[1:]) for r in contamination.benchmark_overlap(spark, folder).collect()]
    assert sorted(found) == sorted(expected)
