"""replyclock: how fast do question-and-answer site members write accepted answers?

The library loads posts and users from typed tables or from line-per-row XML
dumps, pairs each question with its accepted answer, drops pairs less than
five seconds apart, averages the response time per author, and writes the
ranking as a table or as sorted text files. Every step is a DataFrame
transformation built from Spark's own expressions, so Catalyst plans the
whole job and it runs on any cluster size.
"""

__version__ = "0.1.0"

from replyclock.plans.dumps import rank_dumps
from replyclock.plans.ranking import rank_answerers
from replyclock.rules import HIVE, MAPREDUCE, PRESETS, RDD, RankingRules
from replyclock.sources.xml_dump import ingest_dump, ingest_posts, ingest_users, read_dump_lines

__all__ = [
    "HIVE",
    "MAPREDUCE",
    "PRESETS",
    "RDD",
    "RankingRules",
    "ingest_dump",
    "ingest_posts",
    "ingest_users",
    "rank_answerers",
    "rank_dumps",
    "read_dump_lines",
]
