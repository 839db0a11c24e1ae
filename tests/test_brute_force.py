"""The three presets against a brute-force Python reading of the rules, on random data."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from replyclock.plans.ranking import rank_answerers, user_latency_sums
from replyclock.rules import HIVE, MAPREDUCE, RDD

# Made-up dates: valid ones near the 5 s boundary plus each kind of damage.
DATES = [
    "2020-01-01T00:00:00.000", "2020-01-01T00:00:04.200", "2020-01-01T00:00:04.999",
    "2020-01-01T00:00:05.000", "2020-01-01T00:00:05.001", "2020-01-01T00:00:10.900",
    "2020-01-01T00:01:00.500", "2021-06-30T12:00:00.000", "2020-02-29T23:59:59.999",
    None, "", " ", "oops", "2020-13-01T00:00:00.000", "2020-01-01T00:00:05",
    "2020-01-01T00:00:05.000Z", " 2020-01-01T00:00:05.000 ",
]
SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")


def _millis(text):
    if text is None or not SHAPE.fullmatch(text):
        return None
    try:
        t = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return int(t.timestamp() * 1000 + 0.5) if t.microsecond else int(t.timestamp()) * 1000


def _time(text, rules):
    ms = _millis(text)
    blank = text is None or text.strip() == ""
    if ms is not None:
        return ms // 1000 if rules.precision == "seconds" else ms
    choice = rules.on_missing_date if blank else rules.on_malformed_date
    return 0 if choice == "zero" else None


def brute_force(posts, users, rules):
    totals = defaultdict(lambda: [0, 0])
    for q in posts:
        q_id, q_type, q_acc, q_date, _ = q
        if q_acc is None or (rules.require_question_type and q_type != 1):
            continue
        if rules.on_missing_date == "drop" and (q_date is None or q_date.strip() == ""):
            continue
        for a in posts:
            a_id, a_type, _, a_date, a_owner = a
            if a_id != q_acc or a_type != 2 or a_owner is None:
                continue
            if rules.on_missing_date == "drop" and (a_date is None or a_date.strip() == ""):
                continue
            qt, at = _time(q_date, rules), _time(a_date, rules)
            if qt is None or at is None or at - qt < rules.min_latency:
                continue
            totals[a_owner][0] += 1
            totals[a_owner][1] += at - qt
    out = []
    people = set(users) if rules.collapse_duplicate_users else users
    for uid, name in people:
        if uid in totals and not (rules.drop_user_zero and uid == 0):
            n, s = totals[uid]
            mean = float(s) / float(n)
            if rules.units_per_second != 1:
                mean = mean / 1000.0
            out.append((uid, name, mean))
    return sorted(out, key=lambda r: (r[2], r[0], r[1] is not None, (r[1] or "").encode()))


post_rows = st.lists(
    st.tuples(
        st.integers(1, 12),                       # post_id, repeats allowed
        st.sampled_from([1, 2, 2, 3, None]),      # post_type_id
        st.one_of(st.none(), st.integers(1, 12)),  # accepted_answer_id
        st.sampled_from(DATES),                   # creation_date
        st.sampled_from([None, 0, -1, 5, 6, 7, 7, 99]),  # owner_user_id
    ),
    max_size=30,
)
user_rows = st.lists(
    st.tuples(st.sampled_from([-1, 0, 5, 6, 7, 8]), st.sampled_from([None, "", "Ann", "ann", "Bo"])),
    max_size=10,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(posts=post_rows, users=user_rows)
def test_presets_match_brute_force(spark, posts, users):
    p = spark.createDataFrame(posts, "post_id bigint, post_type_id int, accepted_answer_id bigint, "
                                     "creation_date string, owner_user_id bigint")
    u = spark.createDataFrame(users, "user_id bigint, display_name string")
    for rules in (HIVE, MAPREDUCE, RDD):
        got = [tuple(r) for r in rank_answerers(p, u, rules).collect()]
        assert got == brute_force(posts, users, rules)
    sums = {r["owner_user_id"]: (r["answer_count"], r["total_latency_ms"]) for r in user_latency_sums(p).collect()}
    expected = brute_force(posts, [(o, None) for o in {x[4] for x in posts if x[4] is not None}],
                           RDD.with_options(drop_user_zero=False, collapse_duplicate_users=True))
    assert set(sums) == {r[0] for r in expected}


def _profile_brute_force(posts, rules):
    per_owner = defaultdict(list)
    for q in posts:
        q_id, q_type, q_acc, q_date, _ = q
        if q_acc is None or (rules.require_question_type and q_type != 1):
            continue
        for a in posts:
            a_id, a_type, _, a_date, a_owner = a
            if a_id != q_acc or a_type != 2 or a_owner is None:
                continue
            qt, at = _time(q_date, rules), _time(a_date, rules)
            if qt is None or at is None or at - qt < rules.min_latency:
                continue
            zero = _millis(q_date) is None or _millis(a_date) is None
            per_owner[a_owner].append((at - qt, zero))
    return per_owner


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(posts=post_rows)
def test_latency_profile_matches_brute_force(spark, posts):
    from replyclock.plans.ranking import latency_profile

    p = spark.createDataFrame(posts, "post_id bigint, post_type_id int, accepted_answer_id bigint, "
                                     "creation_date string, owner_user_id bigint")
    got = {r["owner_user_id"]: r for r in latency_profile(p, MAPREDUCE).collect()}
    want = _profile_brute_force(posts, MAPREDUCE)
    assert set(got) == set(want)
    for owner, pairs in want.items():
        lat = sorted(x for x, _ in pairs)
        row = got[owner]
        n = len(lat)
        assert row["answer_count"] == n
        assert row["fastest_seconds"] == lat[0] / 1000 and row["slowest_seconds"] == lat[-1] / 1000
        assert row["answer_speed"] == float(sum(lat)) / float(n) / 1000.0
        assert row["epoch_zero_pairs"] == sum(1 for _, z in pairs if z)
        for p_, col in ((0.5, "median_seconds"), (0.9, "p90_seconds")):
            v = row[col] * 1000
            assert sum(x < v for x in lat) <= p_ * n and sum(x <= v for x in lat) >= p_ * n
