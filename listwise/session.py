"""Session settings and lineage cutting.

``session`` builds a session with the settings the jobs are tuned for; on a
cluster the same keys go into ``spark-defaults.conf`` instead.

Lineage is cut by writing a table into the shared folder the cluster names
in ``spark.checkpoint.dir``, or into the session's warehouse folder where no
checkpoint folder is set and the warehouse is not on a local disk of a cluster.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution (runtime coalescing, skew
# splitting, broadcast conversion of small shuffled sides), UTC dates, and
# ANSI parsing kept on (every text parse in the library is a try_ variant).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def session(master: str | None = "local[*]", app: str = "listwise",
            shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``master=None`` keeps the one spark-submit set."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, or None when none is set."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def _one_machine(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def _table_root(spark: SparkSession) -> str:
    """Where intermediate tables go: the checkpoint folder, or without one the warehouse.

    Raises on a cluster whose warehouse is a plain local path, as each executor may write to a disk of its own there.
    """
    root = checkpoint_dir(spark)
    if root is None:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith("file:") and not _one_machine(spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/tables"


_written: set[str] = set()  # intermediate tables of this process that still exist


def new_table_path(spark: SparkSession) -> str:
    """A path for one more intermediate table, which is deleted when the Python process ends."""
    path = f"{_table_root(spark)}/{uuid.uuid4().hex}"
    _written.add(path)
    return path


def cut_lineage_at(df: DataFrame) -> tuple[DataFrame, str]:
    """``cut_lineage`` that also returns the written table's path."""
    spark = df.sparkSession
    path = new_table_path(spark)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared working folder and read it back.

    The returned frame's plan starts at that file scan, so later jobs never
    recompute (or re-plan) what came before, and a lost executor costs only
    a re-read. Written once, columnar and compressed, this is cheaper than
    an RDD checkpoint, which computes its input twice and stores Java rows.
    Callers must not rely on the partitioning of the result. The table is
    deleted when the Python process ends, or before by ``drop_cut``.
    """
    return cut_lineage_at(df)[0]


def drop_cut(spark: SparkSession, *paths: str | None) -> None:
    """Delete tables that ``cut_lineage_at`` wrote in this process, once nothing reads them.

    Any other path is left alone.
    """
    jvm = spark.sparkContext._jvm
    for path in paths:
        if path in _written:
            found = jvm.org.apache.hadoop.fs.Path(path)
            found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(found, True)
            _written.discard(path)


def replace_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Replace the Parquet tables at the given paths, and touch none of them before all new ones are written.

    The new tables are written beside the old ones and then take their place. An old table stays under its
    own path with ``.replaced-<id>`` added, for the owner to delete: should a rename fail, nothing is lost.
    """
    mark = uuid.uuid4().hex
    for path, df in tables.items():
        df.write.parquet(f"{path.rstrip('/')}.new-{mark}")
    jvm = spark.sparkContext._jvm
    for path in tables:
        path = path.rstrip("/")
        old, new, aside = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{path}.new-{mark}", f"{path}.replaced-{mark}"))
        files = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(old) and not files.rename(old, aside):
            raise OSError(f"could not move {path} aside; its new table is at {path}.new-{mark}")
        if not files.rename(new, old):
            raise OSError(f"could not put the new table in place; it is at {path}.new-{mark}, the old one at {path}.replaced-{mark}")
        spark.catalog.refreshByPath(path)


@atexit.register
def _drop_all() -> None:
    spark = SparkSession.getActiveSession()
    if spark is not None and spark.sparkContext._jsc is not None:
        drop_cut(spark, *list(_written))
