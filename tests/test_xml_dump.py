"""Classifying and ingesting line-per-row dumps."""

from __future__ import annotations

import os

import pytest

from replyclock.schemas import POSTS, USERS
from replyclock.sources import xml_dump

# Made-up dump lines covering framing, rows and several kinds of damage.
USERS_LINES = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<users>",
    '  <row Id="1" DisplayName="A &amp; B&#x9;c" Reputation="7" Unknown="z" />',
    '  <row Id="x" DisplayName=" pad " />',
    '  <row Id="3" DisplayName="" AccountId=" 12 " />',
    '  <row Id="4" Disp',
    '  <row Id="5" />',
    '  <row Id="+6" DisplayName="null" Location="a&#xA;b" Views="2147483648" AccountId="+7" />',
    '  <row Id="7" DisplayName="x" /> trailing text',
    '  <row Id="8" DisplayName="a < b" />',
    '  <row Id="9" DisplayName="a & b" />',
    '  <row Id="10" DisplayName="dup" DisplayName="dup2" />',
    '  <row Id="11" DisplayName="&bogus;" />',
    '<row Id="9223372036854775808" DisplayName=\'single &quot;q&quot; &#x1F600;\' />',
    '<row Id="" DisplayName="  " />',
    "  <row/>",
    "",
    "   ",
    "</users>",
    "<users>",
    "some stray text",
    '  <row Id="12" DisplayName="Tamsin Orlevy" />',
    '  <row Id="12" DisplayName="Tamsin Orlevy" />',
]


@pytest.fixture
def users_lines(spark):
    return spark.createDataFrame([(line,) for line in USERS_LINES], "value string")


def test_line_kinds(users_lines):
    kinds = [r["kind"] for r in xml_dump.classify_lines(users_lines, USERS).collect()]
    assert kinds == [
        "framing", "framing", "row", "row", "row", "broken", "row", "row", "broken", "broken",
        "broken", "broken", "broken", "row", "row", "broken", "framing", "framing", "framing",
        "framing", "other", "row", "row",
    ]


def test_ingest_users(users_lines):
    rows = [r.asDict() for r in xml_dump.ingest_users(users_lines).collect()]
    assert [r["user_id"] for r in rows] == [1, None, 3, 5, 6, None, None, 12, 12]
    first = rows[0]
    assert first["display_name"] == "A & B\tc" and first["reputation"] == 7
    assert rows[1]["display_name"] == " pad "
    assert rows[2]["display_name"] == "" and rows[2]["account_id"] is None
    assert rows[3]["display_name"] is None
    assert rows[4]["display_name"] == "null" and rows[4]["location"] == "a\nb"
    assert rows[4]["views"] is None and rows[4]["account_id"] == 7
    assert rows[5]["display_name"] == 'single "q" \U0001F600'
    assert list(rows[0]) == USERS.columns


def test_quarantine_and_counts(users_lines):
    quarantined = [r["line"] for r in xml_dump.quarantined_lines(users_lines, USERS).collect()]
    assert quarantined == [USERS_LINES[i] for i in (5, 8, 9, 10, 11, 12, 15)]
    counts = xml_dump.line_counts(users_lines, USERS).first().asDict()
    assert counts == {
        "dump": "users", "total_lines": 23, "row_lines": 9, "framing_lines": 6,
        "broken_lines": 7, "other_lines": 1,
    }


def test_bad_ids(users_lines):
    got = sorted(
        (r["attribute"], r["raw_text"]) for r in xml_dump.bad_ids(users_lines, USERS).collect()
    )
    assert got == [("AccountId", " 12 "), ("Id", "9223372036854775808"), ("Id", "x")]


def test_require_clean_ids(users_lines, spark):
    with pytest.raises(xml_dump.BadIdError, match="not a 64-bit integer"):
        xml_dump.require_clean_ids(xml_dump.bad_ids(users_lines, USERS))
    clean = spark.createDataFrame([('<row Id="1" />',)], "value string")
    xml_dump.require_clean_ids(xml_dump.bad_ids(clean, USERS))


def test_posts_columns(spark):
    line = (
        '  <row Id="1" PostTypeId="1" AcceptedAnswerId="2" ParentId="x" '
        'CreationDate="2020-01-01T00:00:00.000" Score="-3" ViewCount="10" '
        'Body="&lt;p&gt;hi&lt;/p&gt;" OwnerUserId="-1" LastActivityDate="2020-01-02T00:00:00.000" '
        'Title="T" Tags="&lt;a&gt;&lt;b&gt;" AnswerCount="1" CommentCount="0" />'
    )
    row = xml_dump.ingest_posts(spark.createDataFrame([(line,)], "value string")).first().asDict()
    assert row == {
        "post_id": 1, "post_type_id": 1, "accepted_answer_id": 2, "parent_id": None,
        "creation_date": "2020-01-01T00:00:00.000", "owner_user_id": -1, "score": -3,
        "view_count": 10, "answer_count": 1, "comment_count": 0, "title": "T",
        "tags": "<a><b>", "body": "<p>hi</p>", "last_activity_date": "2020-01-02T00:00:00.000",
    }


def test_ingest_dump_folder(spark, scratch):
    dump = os.path.join(scratch, "users_dump")
    os.makedirs(dump)
    half = len(USERS_LINES) // 2
    # A dump spanning two files.
    for i, part in enumerate((USERS_LINES[:half], USERS_LINES[half:])):
        with open(os.path.join(dump, f"Users-{i}.xml"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(part) + "\n")
    table = os.path.join(scratch, "users")
    quarantine = os.path.join(scratch, "quarantine")
    result = xml_dump.ingest_dump(spark, dump, USERS, table, quarantine)
    assert (result.total_lines, result.row_lines, result.broken_lines) == (23, 9, 7)
    assert result.skipped_lines == 14
    assert spark.read.parquet(table).count() == 9
    assert spark.read.parquet(quarantine).count() == 7
    with pytest.raises(Exception):
        xml_dump.ingest_dump(spark, dump, USERS, table)
    with pytest.raises(xml_dump.BadIdError):
        xml_dump.ingest_dump(spark, dump, USERS, os.path.join(scratch, "strict"), strict_ids=True)


def test_posts_dump_matches_table(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{data_dir}/posts_xml.parquet")
    ingested = xml_dump.ingest_posts(lines)
    table = spark.read.parquet(f"{data_dir}/posts.parquet")
    # The dump renders the table; only rows damaged in the dump may differ.
    differ = ingested.exceptAll(table).count() + table.exceptAll(ingested).count()
    assert differ <= 0.01 * table.count()
    assert ingested.columns == POSTS.columns


def test_quarantine_pass_with_and_without_parse_failures(spark, scratch):
    # Made-up dumps: only truncated rows, then also a well-shaped row with a bad entity.
    for name, lines, broken in (
        ("cut", ['<row Id="1" />', '<row Id="2', "<users>"], ['<row Id="2']),
        ("entity", ['<row Id="1" />', '<row Id="2', '<row Id="3" DisplayName="&x;" />'],
         ['<row Id="2', '<row Id="3" DisplayName="&x;" />']),
    ):
        dump = os.path.join(scratch, name)
        os.makedirs(dump)
        with open(os.path.join(dump, "d.xml"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        quarantine = os.path.join(scratch, name + "_q")
        result = xml_dump.ingest_dump(spark, dump, USERS, os.path.join(scratch, name + "_t"), quarantine)
        assert result.broken_lines == len(broken)
        assert sorted(r["line"] for r in spark.read.parquet(quarantine).collect()) == sorted(broken)


@pytest.mark.parametrize(
    "line,kind",
    [
        ('<row Id="1" />', "row"),
        ('\t<row Id="1" Ünï="x"/>  ', "row"),
        ("<row Id='1' Title='say \"hi\" /> ok' />", "row"),
        ('<row Id="1"/> x/>', "broken"),
        ('<row Id="1"/><row Id="2"/>', "broken"),
        ('<row Id=1 />', "broken"),
        ('<row Id="1"Title="x" />', "broken"),
        ('<row Id="1" Title="a &lt; b" / >', "broken"),
        ('<row Id="1" Title="a\u0001b" />', "broken"),
        ("<rows>", "broken"),
        ("<posts>", "other"),
        ('<rowx Id="1" />', "broken"),
    ],
)
def test_row_line_edges(spark, line, kind):
    # Made-up lines probing the edges of a well-formed row element.
    df = spark.createDataFrame([(line,)], "value string")
    assert xml_dump.classify_lines(df, USERS).first()["kind"] == kind


def test_kinds_do_not_depend_on_decoded_attributes(spark, data_root):
    for table, layout in (("posts_xml", POSTS), ("users_xml", USERS)):
        lines = spark.read.parquet(f"{data_root}/odd/{table}.parquet")
        full = xml_dump.classify_lines(lines, layout).select("value", "kind")
        for attributes in ((), layout.id_attributes):
            narrow = xml_dump.classify_lines(lines, layout, attributes).select("value", "kind")
            assert full.exceptAll(narrow).count() == 0 and narrow.exceptAll(full).count() == 0


def test_byte_order_mark_at_file_start(spark):
    # Made-up first lines of dump files that begin with a byte-order mark.
    lines = ['\ufeff<?xml version="1.0" encoding="utf-8"?>', "\ufeff<users>", '\ufeff  <row Id="1" />']
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    assert [r["kind"] for r in xml_dump.classify_lines(df, USERS).collect()] == ["framing", "framing", "row"]
    assert [r["user_id"] for r in xml_dump.ingest_users(df).collect()] == [1]


@pytest.mark.parametrize("suffix,opener", [(".xml.gz", "gzip"), (".xml.bz2", "bz2")])
def test_compressed_dump_files(spark, scratch, suffix, opener):
    import bz2
    import gzip

    folder = os.path.join(scratch, "compressed")
    os.makedirs(folder)
    module = gzip if opener == "gzip" else bz2
    with module.open(os.path.join(folder, "Users" + suffix), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(USERS_LINES) + "\n")
    result = xml_dump.ingest_dump(spark, folder, USERS, os.path.join(scratch, "t"), os.path.join(scratch, "q"))
    assert (result.total_lines, result.row_lines, result.broken_lines) == (23, 9, 7)


def test_tables_by_name_from_the_catalog(spark):
    from replyclock.sources.tables import read_table

    spark.createDataFrame([(1, "a")], "user_id bigint, display_name string").createOrReplaceTempView(
        "replyclock_test_users"
    )
    try:
        assert read_table(spark, "replyclock_test_users").count() == 1
    finally:
        spark.catalog.dropTempView("replyclock_test_users")


def test_attribute_names_match_exactly(spark):
    """Made-up lines with names that differ by case only; text within values stays as it is."""
    lines = [
        '<row Id="1" id="5" Body="see id=\'7\' and ID = 8"/>',
        '<row id="5" ID="6" Body=\'an id="9"\' />',
        '<row id="5" id="6" Body="twice"/>',
        '<row body="x" Id = "3" Title="BODY= id="/>',
    ]
    posts = xml_dump.ingest_posts(spark.createDataFrame([(x,) for x in lines], "value string"), ("post_id", "body", "title"))
    assert {tuple(r) for r in posts.select("post_id", "body", "title").collect()} == {
        (1, "see id='7' and ID = 8", None), (None, 'an id="9"', None), (3, None, "BODY= id=")}
