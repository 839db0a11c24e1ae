"""The chance of a quick answer on questions whose tag and length decide it, made up for the test."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from replyclock.plans import chances
from tests.test_activity import SCHEMA


def made_up(n, decided):
    """Questions over three years, most quick under one tag and most slow under the other; and whether each is quick."""
    rng, rows, quick = random.Random(6), [], {}
    for i in range(n):
        tag = rng.choice(["<easy>", "<hard>"])
        asked = datetime(2020, 1, 1) + timedelta(minutes=i * 3 * 365 * 1440 // n)
        quick[2 * i] = rng.random() < (0.9 if tag == "<easy>" else 0.2) if decided else True
        answered = asked + timedelta(hours=5 if quick[2 * i] else 50)
        text = [when.strftime("%Y-%m-%dT%H:%M:%S.000") for when in (asked, answered)]
        rows.append((2 * i, 1, None, None, text[0], 5, i % 7, 3, 1, 0, "title", tag, "body", text[0]))
        rows.append((2 * i + 1, 2, None, 2 * i, text[1], 6, 0, None, None, 0, None, None, None, text[1]))
    return rows, quick


def test_chances_follow_what_decides(spark):
    rows, quick = made_up(1500, True)
    found = chances.quick_chances(spark.createDataFrame(rows, SCHEMA)).collect()
    assert 450 < len(found) < 550
    assert all(r.was_quick == quick[r.question_id] and 0 < r.chance < 1 for r in found)
    loss = -sum(math.log(r.chance if r.was_quick else 1 - r.chance) for r in found) / len(found)
    assert loss < 0.5  # 0.69 for a guess, about 0.41 at best


def test_later_scores_and_acceptances_change_nothing(spark):
    rows, _ = made_up(300, True)
    changed = [(*r[:2], r[0] + 1, *r[3:6], 99, 99, 99, 99, *r[10:]) if r[1] == 1 else r for r in rows]
    before, after = (sorted(map(tuple, chances.quick_chances(spark.createDataFrame(x, SCHEMA)).collect())) for x in (rows, changed))
    assert before == after


def test_one_outcome_or_no_older_questions(spark):
    rows, _ = made_up(60, False)
    assert {r.chance for r in chances.quick_chances(spark.createDataFrame(rows, SCHEMA)).collect()} == {1.0}
    assert {r.chance for r in chances.quick_chances(spark.createDataFrame(rows[-30:], SCHEMA)).collect()} == {0.5}
    assert chances.quick_chances(spark.createDataFrame([], SCHEMA)).count() == 0
