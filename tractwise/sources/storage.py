"""Where the library stores the tables it writes, through Hadoop's FileSystem.

Stored tables live under one shared root: the folder named by the session's
``spark.checkpoint.dir`` setting, else Spark's warehouse folder. Each write goes
to a fresh version folder and is served only once Spark's commit protocol has
left its ``_SUCCESS`` marker, so a write stopped part way is never read and
no earlier copy is destroyed before a new one is complete.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: ``spark.checkpoint.dir``, else the warehouse folder.

    On a cluster, a warehouse on the local disk of one machine is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared root if it has no folder yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{storage_root(spark)}/_checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Sorted full paths of the folders directly under ``path``."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(
        str(status.getPath().toString())
        for status in fs.listStatus(jpath)
        if status.isDirectory()
    )


def new_version_path(spark: SparkSession, table: str, root: str | None = None) -> str:
    """A folder no earlier run used; names sort in creation order."""
    base = (root or storage_root(spark)).rstrip("/")
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{base}/{table}/v-{stamp}"


def latest_complete_version(spark: SparkSession, table: str, root: str | None = None) -> str | None:
    """Newest complete version folder of ``table``, or None when there is none."""
    base = (root or storage_root(spark)).rstrip("/")
    versions = [
        p for p in list_subfolders(spark, f"{base}/{table}") if p.rsplit("/", 1)[-1].startswith("v-")
    ]
    for path in reversed(versions):
        if is_complete(spark, path):
            return path
    return None


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders that they wrote themselves in the same run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def first_lines(spark: SparkSession, folder: str) -> dict[str, str | None]:
    """The first line of every file below ``folder``, None for an empty one; hidden files are left out."""
    fs, jpath = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    files, found = fs.listFiles(jpath, True), {}
    while files.hasNext():
        path = files.next().getPath()
        if not path.getName().startswith(("_", ".")):
            lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
            found[path.toString()] = lines.readLine()
            lines.close()
    return dict(sorted(found.items()))
