"""Merged posts, response times and top answerers on hand-worked rows (made up for the tests)."""

from replyclock.plans import activity, dumps
from replyclock.schemas import POSTS, USERS
from replyclock.streaming import dump_stream
from replyclock.plans.dumps import dump_lines
from replyclock.sources import xml_dump

SCHEMA = ("post_id long, post_type_id int, accepted_answer_id long, parent_id long, creation_date string, "
          "owner_user_id long, score int, view_count int, answer_count int, comment_count int, title string, "
          "tags string, body string, last_activity_date string")


def _posts(spark, *rows):
    """(id, type, accepted, parent, seconds after noon, owner, tags, body, day of last activity)"""
    def full(i, kind, accepted, parent, second, owner, tags, body, day):
        date = None if second is None else f"2020-01-31T12:00:{second:02d}.000"
        active = f"2020-02-{day:02d}T00:00:00.000" if isinstance(day, int) else day
        return (i, kind, accepted, parent, date, owner, 0, None, None, 0, None, tags, body, active)
    return spark.createDataFrame([full(*r) for r in rows], SCHEMA)


ROWS = (
    (1, 1, 2, None, 0, 5, "<a><b><a>", "old", 1),
    (1, 1, 3, None, 0, 5, "<a><b><a>", "new", 2),
    (1, 1, 2, None, 0, 5, "<c>", "bad date", "9999"),
    (2, 2, None, 1, 4, 7, None, "too soon", 1),
    (3, 2, None, 1, 10, 8, None, None, 1),
    (3, 2, None, 1, 10, 8, None, "", 1),
    (4, 1, None, None, 20, 5, "", None, 1),
    (5, 2, None, 4, 40, 0, None, None, 1),
    (6, 1, 5, None, 30, 5, "x<b>y<>", None, 1),
    (7, 1, None, None, None, 5, "<a>", None, 1),
)


def test_merged_posts(spark):
    posts = _posts(spark, *ROWS)
    merged = activity.merge_posts(posts)
    assert merged.columns == posts.columns
    assert {r.post_id: r.body for r in merged.collect()} == {
        1: "new", 2: "too soon", 3: "", 4: None, 5: None, 6: None, 7: None}
    again = activity.merge_posts(merged.unionByName(posts))
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))


def test_response_times(spark):
    found = activity.response_times(_posts(spark, *ROWS)).collect()
    # Question 1 waits 10 s, question 4 waits 20 s; question 6 accepted an answer to another question.
    assert [tuple(r) for r in found] == [("2020-01", 3, 2, 1, 15.0)]


def test_top_answerers(spark):
    found = activity.top_by_tag(_posts(spark, *ROWS)).collect()
    assert sorted(map(tuple, found)) == [("a", 1, 8, 1, 10.0), ("b", 1, 0, 1, 10.0), ("b", 2, 8, 1, 10.0)]
    assert len(activity.top_by_tag(_posts(spark, *ROWS), places=1).collect()) == 2


def _same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_streamed_line_tables(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    for _ in range(2):  # the second run finds no new files
        dump_stream.ingest_line_tables(spark, folder, scratch)
        for layout, lines in zip((POSTS, USERS), dump_lines(spark, folder), strict=True):
            output = f"{scratch}/tables"
            assert _same(dump_stream.streamed_rows(spark, output, layout), xml_dump.ingest_rows(lines, layout))
            assert _same(dump_stream.streamed_quarantine(spark, output, layout), xml_dump.quarantined_lines(lines, layout))
            assert _same(dump_stream.streamed_line_counts(spark, output, layout), xml_dump.line_counts(lines, layout))


def test_ranking_from_ingested_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = dumps.ranking_from_ingested_tables(spark, folder).collect()
    assert found and found == dumps.fastest_answerers_from_dumps(spark, folder).collect()
