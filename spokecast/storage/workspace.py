"""Scratch space in a shared folder accessible from every node in the cluster."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from spokecast.session import with_session_conf
from spokecast.storage.folders import Folder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Where it is unset, a session on one machine gets a temporary folder. A cluster gets an error,
    because its executors could not see such a folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokecast-"))
    return sc.getCheckpointDir()


def generate_workspace_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/spokecast-{label}-{uuid.uuid4().hex[:12]}"


class ScratchFolder(Folder):
    """A new, empty subfolder of the shared folder, deleted when the application exits."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, generate_workspace_path(spark, label))
        self.create()
        self._files.deleteOnExit(self._at(""))


def materialise(df: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Write `df` to a `ScratchFolder` as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the output is
    columnar, so later scans benefit from column pruning. With `release_shuffles`, Spark deletes
    the write's shuffle files immediately instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    path = ScratchFolder(spark, "rows").path_of("table")
    source_df = (
        with_session_conf(df, {SHUFFLE_CLEANUP_CONF_KEY: "true"})
        if release_shuffles
        else df
    )
    source_df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
