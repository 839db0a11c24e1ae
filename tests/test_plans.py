"""Plan shape: pruned and filtered scans, no Python in the ranking, no cross joins."""

from __future__ import annotations

import contextlib
import io

from replyclock.plans import rankings


def _explain(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


def test_ranking_plan(spark, data_root):
    df = rankings.fastest_answerers(spark, f"{data_root}/sf0.01")
    plan = _explain(df)
    for slow in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert slow not in plan
    # Scans read only the columns the ranking needs and push the post-type filters.
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas and not any("body" in s or "title" in s for s in read_schemas)
    assert "EqualTo(post_type_id,1)" in plan and "EqualTo(post_type_id,2)" in plan


def test_aggregation_is_partial(spark, data_root):
    plan = _explain(rankings.fastest_answerers_millis_tables(spark, f"{data_root}/sf0.01"))
    assert "partial_sum" in plan and "partial_count" in plan


def test_each_dump_line_is_parsed_once(spark, data_root):
    from replyclock.plans.dumps import dump_lines, rank_dumps
    from replyclock.rules import HIVE
    from replyclock.sources import xml_dump

    posts_lines, users_lines = dump_lines(spark, f"{data_root}/sf0.01")
    ingest = xml_dump.ingest_posts(posts_lines).where("post_id > 10 AND owner_user_id IS NOT NULL")
    assert _explain(ingest, "simple").count("from_xml(") == 1
    # The posts side is parsed once into a checkpoint; the plan parses users once.
    ranked = rank_dumps(posts_lines, users_lines, HIVE)
    assert _explain(ranked, "simple").count("from_xml(") == 1
