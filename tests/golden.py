"""A small posts and users fixture whose rankings are worked out by hand.

Every row is made up for the tests. Each post exercises one rule: the 5 s
boundary, whole-second truncation, negative latency, missing accepted
answers, other post types, bad dates, users 0 and -1, a duplicated user, a
user without a name and two questions accepting one answer.
"""

from __future__ import annotations

POSTS_DDL = "post_id bigint, post_type_id int, accepted_answer_id bigint, creation_date string, owner_user_id bigint"
USERS_DDL = "user_id bigint, display_name string"

D = "2020-01-01T00:"
POSTS = [
    (1, 1, 2, D + "00:00.000", None),
    (2, 2, None, D + "01:00.000", 10),       # 60 s
    (3, 1, 4, D + "00:00.000", None),
    (4, 2, None, D + "02:00.500", 10),       # 120 s or 120.5 s
    (5, 2, None, D + "00:30.000", 10),       # never accepted
    (6, 1, 7, D + "00:00.000", 11),
    (7, 2, None, D + "00:05.000", 11),       # self-answer at exactly 5 s
    (8, 1, 9, D + "00:10.900", None),
    (9, 2, None, D + "00:15.100", 12),       # 4.2 s counts as 5 s only in whole seconds
    (10, 1, 11, D + "00:00.000", None),
    (11, 2, None, D + "00:04.999", 11),      # just under
    (12, 1, 13, D + "10:00.000", None),
    (13, 2, None, D + "00:00.000", 11),      # negative
    (14, 1, None, D + "00:00.000", None),    # no accepted answer
    (15, 1, 999, D + "00:00.000", None),     # accepted answer does not exist
    (16, 1, 17, D + "00:00.000", None),
    (17, 2, None, D + "01:00.000", None),    # answer without an owner
    (18, 1, 19, D + "00:00.000", None),
    (19, 2, None, D + "01:00.000", 404),     # owner not in users
    (20, 3, 21, D + "00:00.000", None),      # not a question
    (21, 2, None, D + "00:40.000", 13),
    (22, 1, 23, "oops", None),               # malformed date
    (23, 2, None, D + "00:00.000", 14),
    (24, 1, 25, D + "00:00.000", None),
    (25, 2, None, D + "00:20.000", 0),       # user 0
    (26, 1, 27, D + "00:00.000", None),
    (27, 2, None, D + "00:30.000", -1),      # user -1
    (28, 1, 29, D + "00:00.000", None),
    (29, 2, None, D + "01:40.000", 15),      # duplicated user
    (30, 1, 31, D + "00:00.000", None),
    (31, 2, None, D + "03:20.000", 15),
    (32, 1, 33, D + "00:00.000", None),
    (33, 2, None, D + "00:50.000", 16),      # user without a name
    (34, 1, 36, D + "00:00.000", None),
    (35, 1, 36, D + "00:20.000", None),      # second question accepting the same answer
    (36, 2, None, D + "01:00.000", 17),      # 60 s and 40 s
]

USERS = [
    (-1, "Community"), (0, "Zero"), (10, "Ada"), (11, "Bo"), (12, "Cy"), (13, "Di"),
    (14, "Ed"), (15, "Twin"), (15, "Twin"), (16, None), (17, "Юра & Co"), (18, "Idle"),
]

HIVE = [
    (11, "Bo", 5.0), (12, "Cy", 5.0), (0, "Zero", 20.0), (-1, "Community", 30.0),
    (16, None, 50.0), (17, "Юра & Co", 50.0), (10, "Ada", 90.0), (15, "Twin", 150.0),
]
MAPREDUCE = [
    (11, "Bo", 5.0), (0, "Zero", 20.0), (-1, "Community", 30.0), (16, None, 50.0),
    (17, "Юра & Co", 50.0), (10, "Ada", 90.25), (15, "Twin", 150.0), (15, "Twin", 150.0),
    (14, "Ed", 1577836800.0),
]
RDD = [
    (11, "Bo", 5.0), (-1, "Community", 30.0), (13, "Di", 40.0), (16, None, 50.0),
    (17, "Юра & Co", 50.0), (10, "Ada", 90.25), (15, "Twin", 150.0), (15, "Twin", 150.0),
    (14, "Ed", 1577836800.0),
]


def frames(spark):
    return (
        spark.createDataFrame(POSTS, POSTS_DDL),
        spark.createDataFrame(USERS, USERS_DDL),
    )


def to_dump_line(row: dict, attributes: list[tuple[str, str]]) -> str:
    """Render a row as a dump line (absent attribute for null)."""
    from xml.sax.saxutils import quoteattr

    parts = [f"{attr}={quoteattr(str(row[col]))}" for attr, col in attributes if row.get(col) is not None]
    return "  <row " + " ".join(parts) + " />"
