"""Session helpers: where durable intermediate data goes.

Iterative jobs cut their lineage by writing each round to storage.  On a cluster
that storage is the shared folder named by ``spark.checkpoint.dir``; it is read
from the session and never replaced.  Only a local-mode session without that
setting (tests, a laptop) gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_REMOVAL_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making it the context's checkpoint dir."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        f"set {CHECKPOINT_CONF} to a folder shared by all executors; "
        "iterative jobs write their rounds there"
    )


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists.

    Planning a read lists the path on the driver and fails for a missing one;
    no Spark job is launched.
    """
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException:
        return False


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its final name; ``target`` must not exist yet.

    One step on HDFS and local disks.  An object store copies file by file instead, so readers
    there should start after the move.
    """
    files, path = _file_system(spark, source)
    if not files.rename(path(source), path(target)):
        raise OSError(f"could not move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Make ``path`` and its parents where they are missing."""
    files, as_path = _file_system(spark, path)
    files.mkdirs(as_path(path))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    files, as_path = _file_system(spark, path)
    if not files.exists(as_path(path)):
        return []
    return [entry.getPath().getName() for entry in files.listStatus(as_path(path)) if entry.isDirectory()]


def _file_system(spark: SparkSession, path: str):
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    return as_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), as_path


def checkpoint_laid_out(df):
    """Checkpoint ``df`` keeping its hash partitioning visible to later plans.

    An adaptive plan reports its output partitioning as unknown, so a checkpoint
    taken from it would make every later join shuffle the data again.  The
    layout is therefore planned without adaptive execution; the setting is put
    back right after.
    """
    checkpoint_root(df.sparkSession)
    with _without_adaptive_plans(df.sparkSession):
        return df.checkpoint(eager=True)


_pause = threading.Lock()
_paused: dict[tuple[int, str], tuple[int, str]] = {}


@contextmanager
def _held(spark: SparkSession, key: str, value: str, *default: str) -> Iterator[None]:
    """A setting of the session for a while; the last of several jobs at once puts it back.

    ``default`` is for settings that not every Spark version knows.
    """
    held = (id(spark._jsparkSession), key)
    with _pause:
        jobs, before = _paused.get(held) or (0, spark.conf.get(key, *default))
        _paused[held] = (jobs + 1, before)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _pause:
            jobs, before = _paused.pop(held)
            if jobs > 1:
                _paused[held] = (jobs - 1, before)
            else:
                spark.conf.set(key, before)


def _without_adaptive_plans(spark: SparkSession) -> AbstractContextManager[None]:
    return _held(spark, "spark.sql.adaptive.enabled", "false")


@contextmanager
def fixed_plans(spark: SparkSession, partitions: int) -> Iterator[None]:
    """No adaptive execution, and ``partitions`` for every shuffle: data stays where it lies."""
    with _without_adaptive_plans(spark), _held(spark, "spark.sql.shuffle.partitions", str(partitions)):
        yield


@contextmanager
def passing_steps(spark: SparkSession, label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that saves a step of a job and returns it as read from its files.

    The shuffle files of a step go as soon as it is saved, where a checkpoint leaves them until
    the driver happens to collect its garbage.  The saved steps go when the block ends.
    """
    folder = scratch_dir(spark, label)

    def saved(step: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex[:12]}"
        with _held(spark, SHUFFLE_REMOVAL_CONF, "true", "false"):
            step.write.parquet(path)
        return spark.read.schema(step.schema).parquet(path)

    try:
        yield saved
    finally:
        files, as_path = _file_system(spark, folder)
        files.delete(as_path(folder), True)
