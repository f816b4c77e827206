"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from contextlib import nullcontext
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import is_local_master, setting, enable_concurrent_writers

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_process_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="vitrine-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave that unset. It gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_master(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _get_process_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse with a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def working_table(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet, which also resets Spark's size estimates and enables column pruning."""
    return _written(rows, new_scratch_path(rows.sparkSession, "working"))


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Workspace:
    """Tracks the intermediate tables of a multi-step job so that disk space can be reclaimed as steps finish.

    With `drops_shuffles`, Spark also deletes the shuffle files used to compute each table. This relies on
    a session-wide setting, so jobs that write tables from multiple threads must disable it.
    """

    def __init__(self, spark: SparkSession, drops_shuffles: bool = True):
        self._spark = spark
        self._drops_shuffles = drops_shuffles
        self._tables: dict[str, DataFrame] = {}

    def table(self, rows: DataFrame) -> DataFrame:
        """Write an intermediate table and read it back."""
        path = new_scratch_path(self._spark, "working")
        with (
            setting(self._spark, _SHUFFLE_CLEANUP_KEY, "true")
            if self._drops_shuffles
            else nullcontext()
        ):
            self._tables[path] = _written(rows, path)
        return self._tables[path]

    def split(self, rows: DataFrame, column: str) -> DataFrame:
        """Write an intermediate table partitioned by a low-cardinality column to enable partition pruning."""
        path = new_scratch_path(self._spark, "working")
        enable_concurrent_writers(self._spark)
        rows.write.parquet(path, partitionBy=column)
        self._tables[path] = self._spark.read.schema(rows.schema).parquet(path)
        return self._tables[path]

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete all of this workspace's tables except `retained_dfs`. Deleted tables must not be read afterwards."""
        for path, df in list(self._tables.items()):
            if not any(df is retained_df for retained_df in retained_dfs):
                hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                hadoop_path.getFileSystem(
                    self._spark._jsc.hadoopConfiguration()
                ).delete(hadoop_path, True)
                del self._tables[path]
