"""Tables written between the steps of a long job.

A step that many later steps read is written once as Parquet in the folder
that all machines share, so a lost executor costs a re-read and no recompute.
"""

from __future__ import annotations

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tiltwatch.sources.sinks import runs_on_one_machine


@functools.cache
def _own_folder() -> str:
    return tempfile.mkdtemp(prefix="tiltwatch-")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local session without it gets one of its own."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not runs_on_one_machine(spark):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return _own_folder()


#: Jobs begun inside the innermost ``temporary_tables`` block.
_begun: ContextVar[list[Staging] | None] = ContextVar("begun", default=None)


@contextlib.contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete, when the block ends, whatever jobs begun inside it have stored.

    For operators whose result reads their staged tables: store the result inside the block.
    """
    jobs: list[Staging] = []
    outer = _begun.set(jobs)
    try:
        yield
    finally:
        _begun.reset(outer)
        for job in jobs:
            job.delete(job.root)


class Staging:
    """Intermediate tables of one run of a job, in a folder of their own."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        self.count = 0
        if (jobs := _begun.get()) is not None:
            jobs.append(self)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` and return the stored table."""
        self.count += 1
        path = f"{self.root}/{self.count:03d}-{name}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        table.staged_at = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables that ``write`` returned and that nothing reads any more."""
        for table in tables:
            self.delete(table.staged_at)

    def delete(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
