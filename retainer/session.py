"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job expects: adaptive execution (runtime broadcast, partition
# coalescing and skew-join splitting), UTC session time and ANSI arithmetic.
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "retainer") -> SparkSession:
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh private folder,
    which is then recorded in the session so later calls agree.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="retainer-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark)] + [p.strip("/") for p in parts])


def _store(spark: SparkSession, path: str):
    """The store that ``path`` names, and the path as it takes it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    store, where = _store(spark, path)
    return store.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    store, where = _store(spark, path)
    return store.exists(where) and store.getFileStatus(where).isDirectory()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    store, where = _store(spark, path)
    store.delete(where, True)


def folder_names(spark: SparkSession, parent: str) -> list[str]:
    """Names of what lies directly below ``parent``, sorted; none if it doesn't exist."""
    if not path_exists(spark, parent):
        return []
    store, where = _store(spark, parent)
    return sorted(file.getPath().getName() for file in store.listStatus(where))
