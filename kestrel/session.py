"""Spark session set-up shared by jobs, tests and command-line runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "kestrel", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    ANSI mode stays on: operators use ``try_divide`` and friends where a NULL
    is the intended answer, so a silent overflow is never mistaken for data.
    Adaptive execution coalesces small shuffle partitions and splits skewed
    join partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.legacy.javaCharsets", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` as the cluster sets it. Only
    when it is unset (a local run or a test) a fresh folder is made and set.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="kestrel-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder name under the shared checkpoint folder for one job's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas UDFs and stateful streams).

    When the package is not already on the workers' path (an installed wheel or
    ``--py-files``), it is zipped once per session and added with ``addPyFile``;
    Spark then distributes it to every executor.
    """
    if spark.conf.get("kestrel.shipped", "false") == "true":
        return
    import importlib.util
    import os
    import zipfile

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if importlib.util.find_spec("kestrel") is not None and not os.path.isdir(os.path.join(root, "kestrel")):
        spark.conf.set("kestrel.shipped", "true")
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="kestrel-pkg-"), "kestrel.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(os.path.join(root, "kestrel")):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("kestrel.shipped", "true")
