"""Session helpers: the shared work folder that jobs write their tables to.

Jobs that persist intermediate tables (the features table, the training table,
models, metrics) write them under the cluster's shared checkpoint folder, the
one named by ``spark.checkpoint.dir``. That folder is visible to every executor
and survives executor loss, so a written table is a safe place to cut lineage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


#: Version of the stored tables and searches; raise it with every change to how they are computed.
RESULTS_VERSION = 2


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir).
    Only a local-mode session without one gets a fresh folder of its own; a
    cluster session without a shared folder is an error, because a
    machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tickvol-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def local_session(app_name: str = "tickvol", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for command-line runs and tests, with AQE on and no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's FileSystem so any shared store works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def create_mark(spark: SparkSession, path: str) -> None:
    """Creates an empty file, with its folders, in one step; an existing one stays."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(p)


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the results' version and of the names, sizes and modification times of every file under ``paths``.

    Stored results keyed by it are reused only while their inputs and the way they are computed are unchanged.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha1(f"version {RESULTS_VERSION}".encode())
    for path in sorted(paths):
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            digest.update(f"{path}:missing".encode())
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()[:16]


def complete_table(spark: SparkSession, store: str, name: str) -> str | None:
    """Path of a completely written table ``name`` in any of the run folders under ``store``.

    Every run writes to a folder of its own, so what an interrupted run left behind is
    never in the way: it lacks the success mark and is passed over.
    """
    found = matching_paths(spark, f"{store}/*/{name}/_SUCCESS")
    return found[0].removesuffix("/_SUCCESS") if found else None


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths in a shared store that match a pattern, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def new_run(store: str) -> str:
    """A run folder of its own under ``store``."""
    return f"{store}/run-{uuid.uuid4().hex[:12]}"
