"""Where jobs keep what they write.

Jobs that must leave files behind (text parts, SequenceFiles, stored
tables) and have no output path from the caller write under the shared
folder the cluster names in ``spark.checkpoint.dir``, the same folder
``DataFrame.checkpoint`` uses. Each run takes a new, uniquely named folder
there, so runs never collide and nothing existing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class MissingSharedFolder(RuntimeError):
    """Raised when the session names no shared folder for job output."""


def shared_folder(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise MissingSharedFolder(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder for one run of job ``label``."""
    return f"{shared_folder(spark)}/replyclock/{label}-{uuid.uuid4().hex}"
