"""Where jobs write their intermediate and published tables.

Tables that cut lineage or are shared between jobs are written under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system
on a cluster). When it is unset, a local session gets a fresh temporary
folder; a cluster session must set it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            sc.setCheckpointDir(d)
            d = sc.getCheckpointDir() or d
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")
        d = tempfile.mkdtemp(prefix="workforge-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run, below the shared folder."""
    return join(shared_dir(spark), "workforge", purpose, uuid.uuid4().hex)


def join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def folder_state(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of the files up to two levels below ``path``, as one string."""
    p, fs = _fs(spark, path)
    found = []
    for s in fs.listStatus(p) if fs.exists(p) else []:
        for f in fs.listStatus(s.getPath()) if s.isDirectory() else [s]:
            found.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return "\n".join(sorted(found))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder and all below it. Only for folders that the caller has made itself in the same run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)
