"""Where jobs keep the tables they write: a shared folder named by the session.

Jobs write under ``spark.marquee.workDir`` when it is set, else under the
cluster's ``spark.checkpoint.dir``; both must be a folder that every executor
can reach (HDFS, object store or a shared mount). Each run writes into a new
sub-folder, so a job never overwrites another run's output.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write under; also makes sure DataFrame checkpoints have a home."""
    sc = spark.sparkContext
    root = None
    for key in ("spark.marquee.workDir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            root = value.rstrip("/")
            break
    if root is None and sc.getCheckpointDir():
        root = sc.getCheckpointDir().rstrip("/")
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (or spark.marquee.workDir) to a shared folder")
        # A single-machine session: its own disk is the shared folder.
        root = tempfile.mkdtemp(prefix="marquee-work-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/checkpoints")
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the work root for one run of job ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_status(spark: SparkSession, path: str):
    """What the file system that holds ``path`` says of it, or None if nothing is there."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return system.getFileStatus(target) if system.exists(target) else None


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to the folder ``path`` has completed."""
    return hadoop_status(spark, f"{path}/_SUCCESS") is not None


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Have ``write`` fill the folder ``path``, unless an earlier attempt has done so.

    It writes to another name, and the whole folder then gets its own by a
    rename. So a folder of this name is always complete, whenever the job was
    stopped and whether or not the store keeps ``_SUCCESS`` files. One job may
    write to a path at a time.
    """
    status = hadoop_status(spark, path)
    if status is None:
        parent, name = path.rstrip("/").rsplit("/", 1)
        attempt = f"{parent}/_{name}-{uuid.uuid4().hex[:12]}"
        write(attempt)
        source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (attempt, path))
        if not target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).rename(source, target):
            raise OSError(f"could not rename {attempt} to {path}")
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a single-machine session.

    On a cluster, ship the package with ``spark-submit --py-files marquee.zip``
    (or ``spark.submit.pyFiles``); nothing is done here. In a local session
    the package is zipped once per application and handed to ``addPyFile``,
    so workers started from any folder can import it.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    import marquee

    root = os.path.dirname(os.path.abspath(marquee.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="marquee-pkg-"), "marquee.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("marquee", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
