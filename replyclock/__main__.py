"""Command line: run the ranking jobs on a cluster with spark-submit or locally.

    python -m replyclock mapreduce-ranking POSTS_DUMP USERS_DUMP OUTPUT [--strict-ids]
    python -m replyclock rdd-ranking USERS_DUMP POSTS_DUMP OUTPUT [--strict-ids]
    python -m replyclock ingest POSTS_DUMP USERS_DUMP TABLES_FOLDER [--strict-ids]
    python -m replyclock rank DATA_DIR OUTPUT [--rules hive|mapreduce|rdd]
    python -m replyclock ingest-stream posts|users DUMP_FOLDER OUTPUT CHECKPOINT [--every "5 minutes"]

Dumps are files or folders of line-per-row XML. Outputs must not exist yet.
The exit code is 0 on success and 1 on failure.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m replyclock", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    mr = sub.add_parser("mapreduce-ranking", help="dumps in, five sorted text files out")
    mr.add_argument("posts_dump")
    mr.add_argument("users_dump")
    mr.add_argument("output")
    mr.add_argument("--strict-ids", action="store_true", help="fail where the original job would stop on an id")
    rdd = sub.add_parser("rdd-ranking", help="users path, posts path, output path; one file of tuples")
    rdd.add_argument("users_dump")
    rdd.add_argument("posts_dump")
    rdd.add_argument("output")
    rdd.add_argument("--strict-ids", action="store_true", help="fail where the original program would stop on an id")
    ingest = sub.add_parser("ingest", help="dumps to typed Parquet tables and quarantined lines")
    ingest.add_argument("posts_dump")
    ingest.add_argument("users_dump")
    ingest.add_argument("folder")
    ingest.add_argument("--strict-ids", action="store_true", help="fail on any id that is not an integer")
    stream = sub.add_parser("ingest-stream", help="ingest new files of a dump folder as they land")
    stream.add_argument("dump", choices=("posts", "users"))
    stream.add_argument("dump_folder")
    stream.add_argument("output")
    stream.add_argument("checkpoint")
    stream.add_argument("--every", default=None,
                        help="keep running with this trigger interval; by default process what is new and stop")
    rank = sub.add_parser("rank", help="rank from a folder of posts and users Parquet tables")
    rank.add_argument("data_dir")
    rank.add_argument("output")
    rank.add_argument("--rules", choices=("hive", "mapreduce", "rdd"), default="hive")
    return parser


def run(argv: list[str], spark: SparkSession | None = None) -> int:
    """Run one command; returns the exit code."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"replyclock {args.command}").getOrCreate()
    try:
        if args.command == "mapreduce-ranking":
            from replyclock.plans.mapreduce_chain import mapreduce_ranking

            mapreduce_ranking(spark, args.posts_dump, args.users_dump, args.output,
                              strict_ids=args.strict_ids)
        elif args.command == "rdd-ranking":
            from replyclock.plans.rdd_program import rdd_ranking

            rdd_ranking(spark, args.users_dump, args.posts_dump, args.output, strict_ids=args.strict_ids)
        elif args.command == "ingest":
            from replyclock.plans.dumps import ingest_dump_folders

            results = ingest_dump_folders(spark, args.posts_dump, args.users_dump, args.folder,
                                          strict_ids=args.strict_ids)
            for result in results.values():
                print(f"{result.dump}: {result.total_lines} lines, {result.row_lines} rows, "
                      f"{result.skipped_lines} skipped ({result.framing_lines} framing, "
                      f"{result.broken_lines} broken, {result.other_lines} other)")
        elif args.command == "ingest-stream":
            from replyclock.schemas import POSTS, USERS
            from replyclock.streaming import stream_dump

            layout = POSTS if args.dump == "posts" else USERS
            query = stream_dump(spark, args.dump_folder, layout, args.output, args.checkpoint,
                                processing_time=args.every)
            query.awaitTermination()
        elif args.command == "rank":
            from replyclock.plans.dumps import store_ranking
            from replyclock.plans.ranking import rank_answerers
            from replyclock.rules import PRESETS
            from replyclock.sources.tables import read_tables

            posts, users = read_tables(spark, args.data_dir, "posts", "users")
            store_ranking(rank_answerers(posts, users, PRESETS[args.rules], ordered=False),
                          path=args.output)
    except Exception as exc:  # the exit code is the command's interface
        print(f"{args.command} failed: {exc}", file=sys.stderr)
        return 1
    return 0


def main() -> None:
    sys.exit(run(sys.argv[1:]))


if __name__ == "__main__":
    main()
