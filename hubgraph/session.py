"""Where the library keeps the tables it writes between Spark jobs.

Iterative searches and file-producing jobs cut their lineage by writing
tables. Those tables live under the session's checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which on a
cluster must be a shared file system. Only a local-mode session without one
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, creating one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: iterative jobs write their "
            "intermediate tables there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hubgraph-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job.

    Nothing is created here; Spark writers create the folder. The path is never
    reused, so a lazy DataFrame that reads from it stays valid after the call.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` has finished; a killed one leaves no success mark."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


class RunFolder:
    """The tables of one run of a job. A table counts once it is written to the end.

    A job that asks ``read`` before it makes and writes a table can be started again at any
    time and goes on from the tables it has. Spark knows the sizes of written tables, so it
    broadcasts the small ones by its own threshold.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def read(self, name: str) -> DataFrame | None:
        folder = f"{self.path}/{name}"
        return self.spark.read.parquet(folder) if is_complete(self.spark, folder) else None

    def write(self, df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def read_all(self, names: list[str], schema) -> DataFrame:
        """The rows of several tables of one schema."""
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{name}" for name in names])
