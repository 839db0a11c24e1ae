"""Tables that a stream adds to batch by batch, with every batch counted once.

Spark runs a batch again if a query stopped in it. Each run of a batch therefore
writes to folders of its own, and only when all its tables are complete is it named
in ``commits``, a single small file that appears whole or not at all. Readers take
the first committed run of each batch; what an interrupted run left behind is never
read, and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT = "source string, batch long, run string"


class BatchTables:
    """The tables under ``folder``. ``source`` names the stream that a batch belongs to."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def runs(self) -> DataFrame:
        """(source, batch, run): the run that counts of each finished batch."""
        try:
            commits = self.spark.read.schema(COMMIT).parquet(f"{self.folder}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT)
        return commits.groupBy("source", "batch").agg(F.min("run").alias("run"))

    def add(self, source: str, batch: int, tables: dict[str, DataFrame]) -> None:
        """Write one batch's rows of each table, unless an earlier run has finished it."""
        if not self.runs().where((F.col("source") == source) & (F.col("batch") == batch)).isEmpty():
            return
        run = f"run-{uuid.uuid4().hex}"
        for name, rows in tables.items():
            rows.write.parquet(f"{self.folder}/{name}/source={source}/batch={batch}/run={run}")
        self.spark.createDataFrame([(source, batch, run)], COMMIT).coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")

    def read(self, name: str, source: str | None = None, latest: bool = False) -> DataFrame:
        """The rows of all finished batches (of one source), or with ``latest`` of the last one."""
        runs = self.runs() if source is None else self.runs().where(F.col("source") == source)
        if latest:
            runs = runs.orderBy(F.desc("batch")).limit(1)
        paths = [f"{self.folder}/{name}/source={r.source}/batch={r.batch}/run={r.run}" for r in runs.collect()]  # one per batch
        if not paths:
            raise ValueError(f"no batch of {name} is finished under {self.folder}")
        return self.spark.read.parquet(*paths)
