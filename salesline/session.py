"""Session helpers: building a session and finding the shared work folder.

Jobs that must cut lineage or write intermediate tables put them under the
folder the cluster names in ``spark.checkpoint.dir``. Only when that setting
is absent (a laptop, a test) is a private folder created and registered.
"""

from __future__ import annotations

import logging
import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "salesline",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering one if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # Spark appends a per-application folder; use its parent.
            root = current.rsplit("/", 1)[0]
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="salesline-")
        log.warning("spark.checkpoint.dir is unset; using private folder %s", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


class Scratch:
    """A scope whose intermediate folders are removed when it ends.

    Every folder ``materialize`` creates while the scope is active (in this
    thread) is recorded, and deleted on exit. Only folders made inside the
    scope are touched. Use it where nothing read from those folders outlives
    the scope, such as one micro-batch of a stream.
    """

    _local = threading.local()

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    @classmethod
    def active(cls, around: bool = False) -> "Scratch | None":
        """The innermost scope, or the one ``around`` it."""
        stack = getattr(cls._local, "stack", [])[:-1 if around else None]
        return stack[-1] if stack else None

    def __enter__(self) -> "Scratch":
        if not hasattr(self._local, "stack"):
            self._local.stack = []
        self._local.stack.append(self)
        return self

    def __exit__(self, *exc) -> None:
        self._local.stack.remove(self)
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.paths:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)

    def record(self, path: str) -> str:
        self.paths.append(path)
        return path
