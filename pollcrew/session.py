"""Spark session setup, and storage for intermediate results that survives executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pollcrew.errors import ConfigurationError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams keep state for every volunteer indefinitely, which is too much to hold in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A run has many short stages. These settings reduce the per-stage overhead.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Paths created by `checkpoint_dataframe` and `stored` within the current `temporary_results_scope`.
_scoped_temp_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Any other session produces the same results."""
    builder = SparkSession.builder.appName("pollcrew").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder for the life of the
    process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
            )
        folder = tempfile.mkdtemp(prefix="pollcrew-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, grouped by application ID for cleanup with the application."""
    return f"{get_shared_folder(spark).rstrip('/')}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared folder, for plans that read it repeatedly."""
    get_shared_folder(frame.sparkSession)
    checkpointed = frame.checkpoint()
    if (temp_paths := _scoped_temp_paths.get()) is not None:
        temp_paths.append(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
    return checkpointed


def stored(frame: DataFrame) -> DataFrame:
    """Like `checkpoint_dataframe`, but materialise as Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which every join inflates. Prefer this
    function for results that may be small enough to broadcast, and inside loops, where the
    estimates would compound.
    """
    path = new_scratch_path(frame.sparkSession, "table")
    if (temp_paths := _scoped_temp_paths.get()) is not None:
        temp_paths.append(path)
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_results_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that `checkpoint_dataframe` and `stored` wrote within the block.

    Running each micro-batch in this scope keeps a stream's scratch space bounded.
    """
    temp_paths: list[str] = []
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for folder in temp_paths:
            _delete_folder(spark, folder)


class ScratchFolderManager:
    """Allocates scratch folders under `parent`, and deletes only those it allocated.

    Folders from earlier runs or other writers are never deleted, whatever name is passed in.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._made = set()

    def new(self, prefix: str) -> str:
        """Allocate and return a unique folder name, without creating the folder."""
        self._made.add(name := f"{prefix}-{uuid.uuid4().hex[:12]}")
        return name

    def path(self, name: str) -> str:
        """Return the full path of the named folder, whether or not this manager allocated it."""
        return f"{self._parent}/{name}"

    def release(self, name: str, subfolder: str | None = None) -> bool:
        """Delete a folder allocated by `new`, or one of its subfolders. Return False for any other name."""
        if name not in self._made:
            return False
        _delete_folder(
            self._spark, self.path(name if subfolder is None else f"{name}/{subfolder}")
        )
        if subfolder is None:
            self._made.remove(name)
        return True


def _delete_folder(spark: SparkSession, owned_folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(owned_folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def persistent_results_scope() -> Iterator[None]:
    """Exempt results written in the block, such as a lazily built index, from `temporary_results_scope` cleanup."""
    token = _scoped_temp_paths.set(None)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if automatic broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that small jobs don't leave cores idle.

    Returns their results in order. If a step fails, its exception is raised after all steps finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
