"""Waits, sittings, standing and past rankings against plain Python versions on random posts, made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from replyclock.plans import authors, waits
from tests.test_activity import SCHEMA

START = datetime(2019, 1, 1, tzinfo=timezone.utc)


def instant(text):
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f").replace(tzinfo=timezone.utc) if text and len(text) == 23 else None
    except ValueError:
        return None


def seconds(text):
    found = instant(text)
    return None if found is None else math.floor(found.timestamp())


@pytest.fixture(scope="module")
def rows():
    """Versions of posts: (id, type, accepted, parent, created, owner, last active)."""
    rng, made = random.Random(4), []

    def text(when):
        return rng.choice([None, "oops", ""]) if rng.random() < 0.04 else when.strftime("%Y-%m-%dT%H:%M:%S.") + f"{rng.randint(0, 999):03d}"

    for i in range(0, 900, 3):
        asked = START + timedelta(seconds=rng.randint(0, 3 * 365 * 86400) // 600 * 600)
        owner = rng.choice([None, 0, -1, *range(1, 12)])
        answers = range(i + 1, i + 1 + rng.randint(0, 2))
        for _ in range(rng.choice([1, 1, 2, 3])):
            accepted = rng.choice([None, *answers, *answers, rng.randint(0, 900)])
            made.append((i, rng.choice([1] * 12 + [5]), accepted, None, text(asked), owner, text(asked + timedelta(days=rng.randint(0, 900)))))
        for answer in answers:
            at = asked + timedelta(seconds=rng.choice([3, 5, 100, 1000, 1799, 1800, 3600, 40_000, 9_000_000]))
            for _ in range(rng.choice([1, 1, 2])):
                made.append((answer, 2, None, i, text(at), rng.choice([7, 7, owner, None, rng.randint(0, 12)]), text(at + timedelta(days=rng.randint(0, 500)))))
    return made + made[:40]


@pytest.fixture(scope="module")
def posts(spark, rows):
    return spark.createDataFrame([(i, kind, accepted, parent, created, owner, 0, None, None, 0, None, None, None, active)
                                  for i, kind, accepted, parent, created, owner, active in rows], SCHEMA).repartition(5).checkpoint()


def preferred(row):
    """A version's place among those of its post: the highest is the current one."""
    active = instant(row[6])
    return (active is not None, active or START, *[(x is not None, x if x is not None else 0) for x in row[1:4]],
            (row[4] is not None, row[4] or ""), (row[5] is not None, row[5] or 0))


@pytest.fixture(scope="module")
def current(rows):
    found = {}
    for row in rows:
        if row[0] not in found or preferred(row) > preferred(found[row[0]]):
            found[row[0]] = row
    return found


def first_waits(current):
    """(asked, wait or None) of each dated question."""
    waits_of = defaultdict(list)
    for row in current.values():
        question = current.get(row[3])
        if row[1] == 2 and question and question[1] == 1 and None not in (seconds(row[4]), seconds(question[4])):
            wait = seconds(row[4]) - seconds(question[4])
            if wait >= 5:
                waits_of[row[3]].append(wait)
    return [(r[4], min(waits_of[i], default=None)) for i, r in current.items() if r[1] == 1 and seconds(r[4]) is not None]


def pairs(current):
    """(asker, answer author, seconds) of accepted answers."""
    found = []
    for row in current.values():
        answer = current.get(row[2])
        if row[1] == 1 and row[2] is not None and answer and answer[1] == 2 and answer[5] is not None:
            if None not in (seconds(row[4]), seconds(answer[4])) and seconds(answer[4]) - seconds(row[4]) >= 5:
                found.append((row[5], answer[5], seconds(answer[4]) - seconds(row[4])))
    return found


def test_waiting_curve(posts, current):
    end = max(seconds(r[4]) for r in current.values() if seconds(r[4]) is not None)
    known = [(wait if wait is not None else end - seconds(asked), wait is not None) for asked, wait in first_waits(current)]
    share, expected = 1.0, {}
    for t in sorted({t for t, answered in known if answered}):
        first = sum(answered and s == t for s, answered in known)
        share *= 1 - first / sum(s >= t for s, _ in known)
        hour = -(-t // 3600)
        expected[hour] = (expected.get(hour, (0,))[0] + first, share)
    found = {r.hours: (r.answered_count, r.waiting_share) for r in waits.waiting_curve(posts).collect()}
    assert found.keys() == expected.keys()
    for hour, (count, share) in expected.items():
        assert found[hour] == (count, pytest.approx(share, abs=1e-12))


def test_open_questions(posts, current):
    changes = Counter()
    for asked, wait in first_waits(current):
        changes[seconds(asked)] += 1
        if wait is not None:
            changes[seconds(asked) + wait] -= 1
    total, expected = 0, []
    for at in sorted(changes):
        total += changes[at]
        if changes[at]:
            expected.append((at, total))
    assert sorted(map(tuple, waits.open_questions(posts).collect())) == expected


def test_medians_of_month_spans(spark, posts, current, monkeypatch):
    for size in (400, 20):
        monkeypatch.setattr(waits, "SUMMARY_SIZE", size)
        by_month = defaultdict(list)
        for asked, wait in first_waits(current):
            if wait is not None:
                by_month[asked[:7]].append(wait)
        found = waits.span_medians(waits.summarize_months(posts)).collect()
        assert {(r.first_month, r.last_month) for r in found} == {(a, b) for a in by_month for b in by_month if a <= b}
        for r in found:
            own = [w for month, some in by_month.items() if r.first_month <= month <= r.last_month for w in some]
            slack = 0.01 if size == 400 else 0.06
            assert r.answered_count == len(own)
            assert sum(w < r.median_wait for w in own) <= (0.5 + slack) * len(own)
            assert sum(w <= r.median_wait for w in own) >= (0.5 - slack) * len(own)


def test_steady_speeds(posts, current):
    logs = defaultdict(list)
    for _, owner, wait in pairs(current):
        logs[owner].append(math.log(wait))
    n, k = sum(map(len, logs.values())), len(logs)
    mean = sum(map(sum, logs.values())) / n
    means = {o: sum(x) / len(x) for o, x in logs.items()}
    within = sum((y - means[o]) ** 2 for o, x in logs.items() for y in x) / (n - k)
    between = (sum(len(x) * (means[o] - mean) ** 2 for o, x in logs.items()) - (k - 1) * within) / (n - sum(len(x) ** 2 for x in logs.values()) / n)
    found = authors.steady_speeds(posts).collect()
    assert found == sorted(found, key=lambda r: (r.steady_time, r.owner_user_id)) and len(found) == k
    for r in found:
        size = len(logs[r.owner_user_id])
        share = size * between / (size * between + within) if between > 0 else 0
        assert r.answer_count == size and r.own_time == pytest.approx(math.exp(means[r.owner_user_id]))
        assert r.steady_time == pytest.approx(math.exp(mean + (means[r.owner_user_id] - mean) * share))
    assert authors.steady_speeds(posts.limit(0)).count() == 0


def test_helper_scores(posts, current):
    votes = Counter((asker, helper) for asker, helper, _ in pairs(current) if asker is not None and asker != helper)
    users = sorted({u for pair in votes for u in pair})
    given = Counter()
    for (asker, _), n in votes.items():
        given[asker] += n
    score = dict.fromkeys(users, 1 / len(users))
    for _ in range(300):
        idle = sum(score[u] for u in users if not given[u])
        score = {u: 0.15 / len(users) + 0.85 * (idle / len(users) + sum(score[a] * n / given[a] for (a, b), n in votes.items() if b == u))
                 for u in users}
    found = authors.helper_scores(posts).collect()
    assert sorted(r.user_id for r in found) == users
    for r in found:
        assert r.votes_received == sum(n for (_, b), n in votes.items() if b == r.user_id)
        assert r.score == pytest.approx(score[r.user_id], rel=2e-4)
    assert authors.helper_scores(posts.limit(0)).count() == 0


@pytest.mark.parametrize("stretch", [30 * 86_400, 2000, 700])
def test_answer_sessions(posts, current, monkeypatch, stretch):
    monkeypatch.setattr(authors, "STRETCH", stretch)
    times = defaultdict(list)
    for row in current.values():
        if row[1] == 2 and row[5] is not None and seconds(row[4]) is not None:
            times[row[5]].append(seconds(row[4]))
    expected = []
    for owner, own in times.items():
        for at in sorted(own):
            if expected and expected[-1][0] == owner and at - expected[-1][2] < 1800:
                expected[-1] = (*expected[-1][:2], at, expected[-1][3] + 1)
            else:
                expected.append((owner, at, at, 1))
    assert sorted(map(tuple, authors.answer_sessions(posts).collect())) == sorted(expected)


def test_retention(posts, current):
    months = defaultdict(set)
    for row in current.values():
        if row[1] in (1, 2) and row[5] is not None and seconds(row[4]) is not None:
            months[row[5]].add(int(row[4][:4]) * 12 + int(row[4][5:7]) - 1)
    active, size = Counter(), Counter()
    for own in months.values():
        first = min(own)
        size[first] += 1
        active.update((first, m) for m in own)
    expected = [(f"{f // 12:04d}-{f % 12 + 1:02d}", m - f, n, size[f]) for (f, m), n in active.items()]
    assert sorted(map(tuple, authors.retention(posts).collect())) == sorted(expected)


def test_rankings_of_past_years(posts, rows):
    years = sorted({int(r[4][:4]) for r in rows if seconds(r[4]) is not None})
    versions = defaultdict(list)
    for row in rows:
        versions[row[0]].append(row)
    expected = []
    for year in years:
        standing = {}
        for post, own in versions.items():
            own = sorted(own, key=preferred)
            dated = [r for r in own if instant(r[6]) is None or instant(r[6]).year <= year]
            oldest = [r for r in own if preferred(r)[:2] == preferred(own[0])[:2]]
            row = dated[-1] if dated else oldest[-1]
            if seconds(row[4]) is not None and int(row[4][:4]) <= year:
                standing[post] = row
        speeds = defaultdict(list)
        for _, owner, wait in pairs(standing):
            speeds[owner].append(wait)
        ranked = sorted((sum(w) / len(w), owner, len(w)) for owner, w in speeds.items())
        expected += [(year, i, owner, n, speed) for i, (speed, owner, n) in enumerate(ranked, 1)]
    assert sorted(map(tuple, authors.yearly_rankings(posts).collect())) == expected
    assert authors.yearly_rankings(posts.limit(0)).count() == 0
