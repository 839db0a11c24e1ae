"""Line-per-row XML dumps: reading, classifying and ingesting.

A dump is text with one ``<row Attr="…" … />`` element per line, framed by an
XML declaration and root start and end tags; a dump may span several files,
so framing can repeat. Each line is classified as

* ``row`` – after leading white space, one complete, well-formed empty
  ``row`` element with attributes;
* ``broken`` – starts with ``<row`` but is not a row line (cut off,
  unterminated, bad entity, duplicate attribute, trailing text …);
* ``framing`` – blank, an XML declaration, or a root start or end tag;
* ``other`` – anything else.

Row lines are decoded with Spark's ``from_xml`` against an all-string schema
holding only the dump's known attributes (unknown ones are ignored), so
entities and character references are decoded in the JVM and an absent
attribute is null; the XML parser rejects anything not well-formed. It does
accept text after the element, so a shape check guards it: the line opens a
``row`` element, holds exactly one ``<`` (attribute values may not contain
one), and after the closing quote of its last attribute has nothing but
``/>`` and white space. The check reads the line's ends and searches it for
``<``; it never walks the line with a regular expression, which on long
bodies would cost as much as the parse. Integer columns then go through
the strict parse of :mod:`replyclock.functions.ids`.

Everything here is a lazy DataFrame transformation over a ``value`` column of
lines, so it reads from ``spark.read.text`` folders and from tables of lines
alike, and it partitions like its input: no step needs a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replyclock.functions.dates import is_blank
from replyclock.functions.ids import is_long_text, parse_integer
from replyclock.schemas import POSTS, USERS, DumpLayout

# A file may begin with a byte-order mark; it counts as leading white space.
# After leading white space the line starts a row element.
ROW_START = r"^\uFEFF?\s*<row"
# A row element's name is followed by white space before its attributes.
ROW_OPEN = r"^\uFEFF?\s*<row\s"
# What may follow the closing quote of the last attribute: the end of the
# empty element and white space.
ROW_CLOSE = r"^\s*/>\s*\z"
BLANK_LINE = r"^\uFEFF?\s*\z"
DECLARATION = r"^\uFEFF?\s*<\?xml\s[^>]*\?>\s*\z"

KINDS = ("row", "framing", "broken", "other")

_FROM_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def read_dump_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a dump file or folder (or several) as text lines in a ``value`` column."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths)


def _root_tag(layout: DumpLayout) -> str:
    return rf"^\uFEFF?\s*</?{layout.root}\s*>\s*\z"


def _parse_schema(attributes) -> str:
    fields = "".join(f"`_{attr}` STRING, " for attr in attributes)
    return f"{fields}`_corrupt_record` STRING"


def _attributes_for(layout: DumpLayout, columns=None) -> list[str]:
    """The dump attributes behind ``columns`` (all of them when None)."""
    if columns is None:
        return [attr for attr, _, _ in layout.attributes]
    return [attr for attr, column, _ in layout.attributes if column in columns]


def row_shaped(value: Column) -> Column:
    """True when a line is shaped like one empty row element and nothing else.

    Together with a successful XML parse this makes a row line.
    """
    after_double = F.substring_index(value, '"', -1)
    after_single = F.substring_index(value, "'", -1)
    # The text after the last quote must be "/>" and white space. Such text
    # holds no quote, so whichever kind of quote matches is the last one.
    closed = after_double.rlike(ROW_CLOSE) | after_single.rlike(ROW_CLOSE)
    return (
        value.rlike(ROW_OPEN)
        # Exactly one "<": a split on it, stopped after three pieces, gives two.
        & (F.size(F.split(value, "<", 3)) == 2)
        & closed
    )


def with_exact_names(value: Column, attributes) -> Column:
    """The line with attributes renamed that differ from a wanted one in case only.

    ``from_xml`` matches names by the session's case setting, while XML names
    differ by case: ``id`` is not ``Id``. Few lines have such a name, and
    only those are rewritten.
    """
    names = "|".join(attributes)
    if not names:
        return value
    other_case = rf"(?!(?:{names})[\s=])(?i:{names})(?=\s*=)"
    text = r"""(?:"[^"]*+"|'[^']*+')"""
    # Each match goes on where the last one ended and passes over whole attributes, so no value is touched.
    before = rf"""\G((?:^\uFEFF?\s*<row|\s*=\s*{text})(?:\s+[^\s="'<>]++\s*=\s*{text})*?\s+)"""
    renamed = F.regexp_replace(value, f"{before}({other_case})", "$1unknown-$2")
    return F.when(value.rlike(rf"\s{other_case}"), renamed).otherwise(value)


def classify_lines(lines: DataFrame, layout: DumpLayout, attributes=None) -> DataFrame:
    """Add ``kind``, ``shaped`` and the parsed attributes (struct ``attrs``) to each line.

    ``shaped`` tells whether the line passed :func:`row_shaped`; ``attrs``
    holds the decoded texts of ``attributes`` (all of the layout's when None)
    for row lines and is null for every other kind. The whole line is
    checked either way; naming fewer attributes only saves decoding them,
    which on long bodies is a third of the parse.
    """
    if attributes is None:
        attributes = _attributes_for(layout)
    shaped_lines = lines.select("value", row_shaped(F.col("value")).alias("shaped"))
    value, shaped = F.col("value"), F.col("shaped")
    parsed = F.when(shaped, F.from_xml(with_exact_names(value, attributes), _parse_schema(attributes), _FROM_XML_OPTIONS))
    # The parse happens inside a generator: Catalyst cannot push later filters
    # or inline later field references through it, so every line is parsed
    # exactly once however many attributes and conditions use the result.
    with_parse = shaped_lines.select(
        F.inline(F.array(F.struct(value.alias("value"), shaped.alias("shaped"), parsed.alias("_parsed"))))
    )
    is_row = F.col("_parsed").isNotNull() & F.col("_parsed._corrupt_record").isNull()
    kind = (
        F.when(is_row, F.lit("row"))
        .when(value.rlike(ROW_START), F.lit("broken"))
        .when(
            value.rlike(BLANK_LINE) | value.rlike(DECLARATION) | value.rlike(_root_tag(layout)),
            F.lit("framing"),
        )
        .otherwise(F.lit("other"))
    )
    return with_parse.select(
        value,
        kind.alias("kind"),
        shaped,
        F.when(is_row, F.col("_parsed")).alias("attrs"),
    )


def attribute(attr: str) -> Column:
    """The decoded text of one attribute of a classified line (null if absent)."""
    return F.col(f"attrs.`_{attr}`")


def typed_columns(layout: DumpLayout, columns=None) -> list[Column]:
    """Columns of the typed table (or just ``columns``), built from the parsed attributes."""
    out = []
    for attr, column, kind in layout.attributes:
        if columns is not None and column not in columns:
            continue
        raw = attribute(attr)
        typed = raw if kind == "string" else parse_integer(raw, kind)
        out.append(typed.alias(column))
    return out


def ingest_rows(lines: DataFrame, layout: DumpLayout, columns=None) -> DataFrame:
    """The typed table of a dump: one row per row line, in the layout's schema.

    With ``columns``, only those columns are decoded and returned; which
    lines count as rows does not change.
    """
    classified = classify_lines(lines, layout, _attributes_for(layout, columns))
    return classified.where(F.col("kind") == "row").select(*typed_columns(layout, columns))


def ingest_posts(lines: DataFrame, columns=None) -> DataFrame:
    """Typed posts from posts dump lines (optionally only some columns)."""
    return ingest_rows(lines, POSTS, columns)


def ingest_users(lines: DataFrame, columns=None) -> DataFrame:
    """Typed users from users dump lines (optionally only some columns)."""
    return ingest_rows(lines, USERS, columns)


def quarantined_lines(lines: DataFrame, layout: DumpLayout) -> DataFrame:
    """Lines that start like a row but are not one: ``(dump, line)``, as stored."""
    classified = classify_lines(lines, layout, attributes=())
    return classified.where(F.col("kind") == "broken").select(
        F.lit(layout.name).alias("dump"), F.col("value").alias("line")
    )


def parsed_lines(lines: DataFrame, layout: DumpLayout) -> DataFrame:
    """(kind, row, line): each line's kind, the typed ``row`` of a row line, and the text of a broken one.

    Persist this to write typed rows, quarantine and counts from one parse.
    """
    classified, kind = classify_lines(lines, layout), F.col("kind")
    return classified.select(
        kind,
        F.when(kind == "row", F.struct(*typed_columns(layout))).alias("row"),
        F.when(kind == "broken", F.col("value")).alias("line"),
    )


def count_kinds(classified: DataFrame, layout: DumpLayout) -> DataFrame:
    """One row with the number of lines of each ``kind``."""
    kind = F.col("kind")
    return classified.agg(
        F.count(F.lit(1)).alias("total_lines"), *[F.count_if(kind == k).alias(f"{k}_lines") for k in KINDS]
    ).select(F.lit(layout.name).alias("dump"), "*")


def line_counts(lines: DataFrame, layout: DumpLayout) -> DataFrame:
    """One row accounting for every line of a dump by kind."""
    return count_kinds(classify_lines(lines, layout, attributes=()), layout)


def bad_ids(lines: DataFrame, layout: DumpLayout) -> DataFrame:
    """Id attributes of row lines whose text is present, not blank and not a 64-bit integer.

    Columns ``(dump, attribute, raw_text, line)``; one row per offending
    (line, attribute).
    """
    classified = classify_lines(lines, layout, layout.id_attributes).where(F.col("kind") == "row")
    checks = F.array(
        *[
            F.struct(F.lit(attr).alias("attribute"), attribute(attr).alias("raw_text"))
            for attr in layout.id_attributes
        ]
    )
    exploded = classified.select(F.col("value").alias("line"), F.inline(checks))
    raw = F.col("raw_text")
    return exploded.where(~is_blank(raw) & ~is_long_text(raw)).select(
        F.lit(layout.name).alias("dump"), "attribute", "raw_text", "line"
    )


class BadIdError(ValueError):
    """Raised by strict ingestion when a dump holds an id that is not an integer."""


def require_clean_ids(report: DataFrame) -> None:
    """Fail, naming the first reported line, when a bad-id report has any row."""
    first = report.take(1)
    if first:
        row = first[0]
        raise BadIdError(
            f"{row['dump']} dump: attribute {row['attribute']} holds {row['raw_text']!r}, "
            f"not a 64-bit integer, in line: {row['line']}"
        )


@dataclass(frozen=True)
class IngestResult:
    """Line accounting of one ingestion run."""

    dump: str
    total_lines: int
    row_lines: int
    framing_lines: int
    broken_lines: int
    other_lines: int

    @property
    def skipped_lines(self) -> int:
        return self.total_lines - self.row_lines


def ingest_dump(
    spark: SparkSession,
    dump_path: str | list[str],
    layout: DumpLayout,
    table_path: str,
    quarantine_path: str | None = None,
    strict_ids: bool = False,
) -> IngestResult:
    """Ingest a dump folder into a typed Parquet table.

    The typed rows are written to ``table_path`` and, when given, the broken
    lines to ``quarantine_path``; neither may exist yet. Each line is parsed
    once: what comes of it is kept on the executors' disks until both tables are
    written, and parsed again only if an executor is lost. With ``strict_ids`` the
    run fails before writing when any id attribute is not integer text.
    """
    lines = read_dump_lines(spark, dump_path)
    if strict_ids:
        require_clean_ids(bad_ids(lines, layout))
    parsed = parsed_lines(lines, layout).persist(StorageLevel.DISK_ONLY)
    parsed.where("kind = 'row'").select("row.*").write.mode("errorifexists").parquet(table_path)
    if quarantine_path is not None:
        parsed.where("kind = 'broken'").select(F.lit(layout.name).alias("dump"), "line").write.mode("errorifexists").parquet(quarantine_path)
    counts = count_kinds(parsed, layout).first()
    parsed.unpersist()
    return IngestResult(**counts.asDict())
