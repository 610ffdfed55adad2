"""Session helpers shared by jobs: a sensible local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "riskframe", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (UI off, UTC, adaptive execution on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir`` (or the context's checkpoint folder); jobs that
    need durable scratch space or streaming checkpoints write below it. Raises when unset,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for state")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root, unique to this run."""
    ensure_checkpoint_dir(spark)
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes sure reliable checkpoints have a home and returns it.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir``. Only a local-mode
    session (one machine, nothing to lose to a failed executor) without either gets a
    fresh scratch folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
    elif sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return sc.getCheckpointDir()


def cut_lineage(df):
    """Materializes a DataFrame into reliable checkpoint storage and returns the re-read
    result, so later plans start from stored rows instead of re-planning their lineage.
    Survives executor loss, unlike local checkpoints."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df, name: str = "rows"):
    """Writes a large table to a fresh scratch folder and returns the stored rows.

    Like ``cut_lineage``, but as Parquet: that takes a fraction of a checkpoint's space, and later
    steps read only the columns they use."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package=None) -> None:
    """Makes a Python package importable in executor Python workers (once per context).

    Jobs that run Python on executors (pandas functions) call this, so they also work when
    the package is on the driver's path only; the zip travels through ``addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    if package is None:
        import riskframe as package
    root = os.path.dirname(os.path.abspath(package.__file__))
    key = (id(spark.sparkContext), root)
    if key in _SHIPPED:
        return
    base = os.path.dirname(root)
    path = os.path.join(tempfile.mkdtemp(prefix="pkg-"), f"{os.path.basename(root)}.zip")
    with zipfile.ZipFile(path, "w") as z:
        for dirpath, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, base))
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(key)
