"""The URL filter against plain Python versions of its rules and models.

All addresses here are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest

from replyclock.llm import urls

SCHEMA = "page_id long, url string, address string, score int"


def made_up(n):
    rng = random.Random(5)
    hosts = ["news.example.com", "EXAMPLE.org", "a.b.example.org", "example.net", "forexample.org", "shop.test"]
    paths = ["/de/", "/fr/", "/es/", "/en/1", "/en/2", "/", "", "/fr"]
    return [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.randint(0, 99) or ''}{rng.choice(['', '?a=/de/', '#x'])}"
            for _ in range(n)]


def expected_rule(url):
    if not url or "://" not in url:
        return "", "", None, None
    parts = urlsplit(url)
    host, path = parts.netloc.lower(), parts.path
    fits = [(len(h + p), h + p, v) for h, p, v in urls.RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_verdicts(spark):
    texts = [None, "", "no address", "https://x.org", "ftp://q.com/fr/" + "é🙂" * 20_000, *made_up(400)]
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(texts)] + [(9, texts[9], "x", 1)], SCHEMA)
    found = urls.judge_urls(pages)
    assert found.columns == ["page_id", "url", "score", "address"]
    rows = found.collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        host, path, rule, verdict = expected_rule(row.url)
        assert (row.address.host, row.address.path, row.address.rule) == (host, path, rule)
        assert row.address.verdict == verdict if rule else row.address.verdict in urls.VERDICTS
    assert urls.judge_urls(pages.limit(0)).count() == 0


def chances(addresses):
    """Probability of a group's last character after the others, by recursion over shorter contexts."""
    counts = defaultdict(Counter)
    for url in addresses:
        marked = "\x02" * urls.ORDER + url + "\x03"
        for i in range(urls.ORDER, len(marked)):
            for size in range(urls.ORDER + 1):
                counts[marked[i - size : i]][marked[i]] += 1

    def chance(context, character, sizes):
        less = chance(context[1:], character, sizes - 1) if sizes else 1 / urls.ALPHABET
        seen = counts.get(context)
        return (seen[character] + len(seen) * less) / (seen.total() + len(seen)) if seen else less

    return lambda group: chance(group[:-1], group[-1], urls.ORDER)


@pytest.mark.parametrize("frequent", [1 << 16, 200, 1])
def test_scores_equal_plain_models(spark, monkeypatch, frequent):
    monkeypatch.setattr(urls, "FREQUENT", frequent)
    monkeypatch.setattr(urls, "HELD_OUT", 1 << 40)  # all addresses are counted
    texts = made_up(120)
    verdicts = [expected_rule(u)[3] for u in texts]
    allow, block = (chances([u for u, v in zip(texts, verdicts, strict=True) if v == kind]) for kind in urls.VERDICTS)
    found = urls.url_scores(spark.createDataFrame(list(zip(texts, verdicts, strict=True)), "url string, verdict string"))
    scores = {r.url: r.score for r in found.collect()}
    assert scores.keys() == set(texts)
    for url, score in scores.items():
        marked = "\x02" * urls.ORDER + url + "\x03"
        groups = [marked[i : i + urls.ORDER + 1] for i in range(len(url) + 1)]
        assert score == pytest.approx(sum(math.log(allow(g) / block(g)) for g in groups) / len(groups))


def test_models_tell_unseen_addresses_apart(spark):
    rng = random.Random(8)
    good = [f"https://library.test/reading/{rng.randint(0, 10**6)}" for _ in range(300)]
    bad = [f"https://casino.test/win/{rng.randint(0, 10**6)}" for _ in range(300)]
    unseen = ["https://other.test/reading/5", "https://other.test/win/5"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*good, *bad, *unseen])], "page_id long, url string")
    rules = [("library.test", "/", "allow"), ("casino.test", "/", "block")]
    found = {r.url: r.address for r in urls.judge_urls(pages, rules).collect()}
    assert [found[u].verdict for u in unseen] == ["allow", "block"]
    assert found[unseen[0]].rule is None
