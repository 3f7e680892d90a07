"""The shared workspace directory for checkpoints and intermediate files.

Data written here survives executor loss, so only the tasks that were running on a lost executor
need to be rerun.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tabsift.session import is_local
from tabsift.sources.paths import is_inside

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_folder_lock = threading.Lock()


def get_workspace_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A session on a single machine may leave the setting out and gets a temporary folder that lasts
    until the process ends. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if current_dir and (
            not configured_dir or is_inside(spark, current_dir, configured_dir)
        ):
            return current_dir
        base_dir = configured_dir or _get_temp_dir(spark)
        sc.setCheckpointDir(base_dir)
        return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the workspace directory."""
    return f"{get_workspace_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the workspace directory and truncate its lineage."""
    get_workspace_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if estimate_size_bytes(checkpointed_df) < 1 << 63:
        return checkpointed_df
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop the digit count
    # would grow exponentially until planning stalls, so discard the estimate once it no longer fits in a long.
    java_rdd = checkpointed_df._jdf.queryExecution().toRdd()
    java_schema = checkpointed_df._jdf.schema()
    return DataFrame(
        df.sparkSession._jsparkSession.internalCreateDataFrame(
            java_rdd, java_schema, False
        ),
        df.sparkSession,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size of ``df`` as estimated from plan statistics, without running a job."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def _get_temp_dir(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tabsift-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
