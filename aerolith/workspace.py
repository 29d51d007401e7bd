"""Where jobs keep tables, checkpoints and staging data.

Jobs that write (streaming sinks, published tables, lineage cuts) put their
files under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared working folder of this session.

    Reads ``spark.checkpoint.dir``; on a local master without it, creates a
    temporary folder and records it as the session's checkpoint folder.
    """
    conf_dir = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(
        _CHECKPOINT_KEY, None
    )
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for this cluster"
        )
    local_dir = tempfile.mkdtemp(prefix="aerolith-")
    spark.conf.set(_CHECKPOINT_KEY, local_dir)
    spark.sparkContext.setCheckpointDir(local_dir)
    return local_dir


def job_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared root; ``fresh`` appends a unique run id."""
    path = "/".join([shared_root(spark), "aerolith", *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex}"
    return path


def source_tag(spark: SparkSession, path: str) -> str:
    """A short name for what is stored at ``path``.

    A single file gets another name once it is replaced; a folder, which may
    grow, keeps its name.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    state = ""
    if fs.exists(hpath) and (status := fs.getFileStatus(hpath)).isFile():
        state = f"|{status.getLen()}|{status.getModificationTime()}"
    return hashlib.sha1(f"{path}{state}".encode()).hexdigest()[:16]


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
