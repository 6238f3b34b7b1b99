"""Shared storage: scratch directories, checkpoints and a commit log.

All I/O uses the Hadoop FileSystem API, so it works on any storage accessible to all executors.
Existing data is never overwritten or deleted.
"""

import json
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_ENV_VAR = "GROVECAST_SHARED_DIR"


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared folder named in ``spark.checkpoint.dir``.

    Where that is unset, the context's checkpoint folder or the environment variable
    ``GROVECAST_SHARED_DIR`` may name one. A session with none of the three is refused.
    """
    sc = spark.sparkContext
    root = get_configured_root(spark)
    if not root:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def get_configured_root(spark: SparkSession) -> str | None:
    """Return the shared storage root, or None if it is not configured."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or os.environ.get(SHARED_DIR_ENV_VAR)
    )


def make_unique_path(parent_dir: str, purpose: str) -> str:
    """Return a unique path under ``parent_dir``."""
    return f"{parent_dir}/{purpose}-{uuid.uuid4().hex}"


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared storage root."""
    return make_unique_path(f"{get_shared_root(spark)}/grovecast", purpose)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``materialize``, but write Parquet to allow column pruning and predicate pushdown."""
    path = make_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path or glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document to a new file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON document."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


class CheckpointStore:
    """Named results that are committed atomically so an interrupted job can resume.

    Each attempt writes to its own directory, then creates an empty commit marker. Readers only use
    entries with a marker, so they never see partial output. The store assumes a single writer at
    a time, so the writer only needs to list the markers once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self.refresh()

    def refresh(self) -> None:
        """Reload the commit markers to pick up entries committed by another writer."""
        attempts = list_names(self._spark, f"{self._path}/finished")
        self._entries = {
            name.rpartition("-")[0]: f"{self._path}/data/{name}" for name in attempts
        }

    def entries(self) -> Mapping[str, str]:
        """Return a mapping of committed entry names to their directories."""
        return self._entries

    @contextmanager
    def writing(self, name: str) -> Iterator[str]:
        """Yield a new directory path and commit it as entry ``name`` if the block succeeds."""
        attempt_id = f"{name}-{uuid.uuid4().hex}"
        attempt_dir = f"{self._path}/data/{attempt_id}"
        yield attempt_dir
        fs, marker = _get_filesystem_and_path(
            self._spark, f"{self._path}/finished/{attempt_id}"
        )
        fs.create(marker, False).close()
        self._entries[name] = attempt_dir
