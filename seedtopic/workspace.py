"""Where jobs keep the tables and models they write.

Jobs write intermediate tables, models and checkpoints under the shared folder
that the cluster names in ``spark.checkpoint.dir``.  Only a local session with no
such setting gets a private folder of its own; on a cluster the setting is
required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for this session, choosing one only for local runs."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder (HDFS, S3, ...) on a cluster")
        root = tempfile.mkdtemp(prefix="seedtopic-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return f"{shared_root(spark)}/seedtopic/runs/{name}-{uuid.uuid4().hex[:12]}"


def keyed_dir(spark: SparkSession, kind: str, *parts: object) -> str:
    """A stable folder for an artefact derived from the given inputs and settings
    (and the library version, so artefacts of another version are not reused)."""
    from seedtopic import __version__

    digest = hashlib.sha1("\x1f".join(map(str, (__version__, *parts))).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/seedtopic/{kind}/{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def remove_job_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run got from ``job_dir`` and no longer needs."""
    if not path.startswith(f"{shared_root(spark)}/seedtopic/runs/"):
        raise ValueError(f"not a folder of a run: {path}")
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, used to mark a folder as completely written."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """Identify input files by path, length and modification time."""
    items = []
    for p in sorted(paths):
        fs, jpath = _fs(spark, p)
        st = fs.getFileStatus(jpath)
        if st.isDirectory():
            for child in fs.listStatus(jpath):
                items.append(f"{child.getPath()}:{child.getLen()}:{child.getModificationTime()}")
        else:
            items.append(f"{p}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(items)).encode()).hexdigest()


READY = "_READY"


def new_version(base: str) -> str:
    """A fresh version folder under ``base``; names sort by creation time."""
    return f"{base.rstrip('/')}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def mark_ready(spark: SparkSession, version: str) -> None:
    write_marker(spark, f"{version}/{READY}")


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest completely written version under ``base``, or None.

    Stored artefacts are never overwritten: each write makes a new version and
    readers take the newest one whose ready marker exists.
    """
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("v-") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}/{READY}")):
            return f"{base.rstrip('/')}/{name}"
    return None


def require_version(spark: SparkSession, base: str) -> str:
    found = latest_version(spark, base)
    if found is None:
        raise FileNotFoundError(f"nothing stored under {base}")
    return found
