"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job needs. Dates and months are computed from epoch seconds
# without a time zone, but timestamps such as fetched_at are shown in UTC.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings the library depends on, also on a given session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "chainledger", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests; clusters bring their own."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it, so that an
    executor lost mid-job never takes state with it. A session that runs in one
    local process gets a temporary folder where none is set.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="chainledger-")  # one process: every task sees it
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


_open_scopes: list[list[str]] = []  # the folders named since each open ``work_folders``


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run of a job.

    It stays until the caller's ``work_folders`` ends, as results are read from it.
    """
    path = f"{shared_dir(spark)}/chainledger-{label}-{uuid.uuid4().hex[:12]}"
    if _open_scopes:
        _open_scopes[-1].append(path)
    return path


@contextmanager
def work_folders(spark: SparkSession) -> Iterator[None]:
    """Delete the work folders that queries made inside this block when it ends, also after an error.

    Use or save all results before it ends. Tables written to a folder that the caller named stay.
    """
    made: list[str] = []
    _open_scopes.append(made)
    try:
        yield
    finally:
        _open_scopes.remove(made)
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
