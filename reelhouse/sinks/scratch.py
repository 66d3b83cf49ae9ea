"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor, so losing one never loses a result that has been computed.
"""

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sinks.storage import Storage

# Maps each saved DataFrame that is still referenced to its storage and path.
_saved = weakref.WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. It must be configured unless the session is local."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/reelhouse/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` for reuse by multiple downstream steps."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def save(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` like ``checkpoint``, but as Parquet so the planner sees the actual size.

    A checkpoint inherits its plan's size estimate. Use this function in loops, where each join
    would otherwise multiply that estimate again.
    """
    spark = rows.sparkSession
    scratch_dir = f"{get_checkpoint_dir(spark)}/reelhouse"
    storage = Storage(spark, scratch_dir)
    path = storage.new_path(scratch_dir, "rows-")
    rows.write.parquet(path)
    saved_df = spark.read.schema(rows.schema).parquet(path)
    _saved[saved_df] = storage, path
    return saved_df


def discard(saved_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by ``save``. It must not be read afterwards."""
    storage, path = _saved.pop(saved_df)
    storage.remove_own(path)
