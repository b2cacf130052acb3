"""Session helpers: a local session for tests and tools, and the shared
folder where jobs write intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job in this library relies on.  UTC keeps the instants
#: of parsed text times independent of the machine; LAST_WIN keeps a JSON
#: object with a repeated key from failing a whole job when it is read as a
#: map (the document is still checked by the strict parser), and as a VARIANT.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "arenastat") -> SparkSession:
    """A local session configured like the cluster jobs expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        # Without the place in the code that each column comes from, large expressions build several times faster.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the session settings the jobs depend on (idempotent)."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    A cluster names it in ``spark.checkpoint.dir``; only when that setting is
    absent (a local test session) is a fresh scratch folder created for it.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="arenastat-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


_WRITTEN: dict[str, list[str]] = {}


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    read it back.

    This cuts the lineage (a lost executor re-reads files instead of
    re-parsing JSON), evaluates expensive expressions exactly once, and gives
    later stages a columnar, splittable input with statistics.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark)
    path = os.path.join(base, "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    _WRITTEN.setdefault(spark.sparkContext.applicationId, []).append(path)
    return spark.read.parquet(path)


_TABLES: dict[str, list[str]] = {}


def materialize_bucketed(df: DataFrame, name: str, keys: list[str], buckets: int | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table bucketed and sorted by ``keys``
    under the shared checkpoint folder, and read it back as a table.

    Two tables bucketed the same way on the same keys join on those keys
    without a shuffle (and filters and projections keep the bucketing), so
    documents that are always joined by match can be co-located once here.
    The bucket count defaults to ``spark.sql.shuffle.partitions``; each
    bucket is written by one task, one file per bucket.  Tables meant to
    join must use the same count.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = ensure_checkpoint_dir(spark)
    token = uuid.uuid4().hex
    path = os.path.join(base, "tables", f"{name}-{token}")
    table = f"arenastat_{name.replace('-', '_')}_{token}"
    df.repartition(n, *keys).write.bucketBy(n, *keys).option("path", path).format("parquet").saveAsTable(table)
    app = spark.sparkContext.applicationId
    _WRITTEN.setdefault(app, []).append(path)
    _TABLES.setdefault(app, []).append(table)
    return spark.table(table)


def release_materialized(spark: SparkSession) -> int:
    """Delete the intermediate tables ``materialize`` wrote in this
    application (and nothing else); return how many were removed."""
    from arenastat.sources.files import delete_tree

    for table in _TABLES.pop(spark.sparkContext.applicationId, []):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    paths = _WRITTEN.pop(spark.sparkContext.applicationId, [])
    for path in paths:
        delete_tree(spark, path)
    return len(paths)


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keyed stream state grows with the number of keys (one entry per
    match); keep it in RocksDB on local disk instead of the JVM heap unless
    the session already names a state store provider.  It applies to new
    checkpoints; an existing checkpoint keeps the provider it started with."""
    key = "spark.sql.streaming.stateStore.providerClass"
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(key, default) == default:
        spark.conf.set(key, ROCKSDB_STATE_STORE)


_SHIPPED: set[str] = set()

#: Bytes of rows that go to a Python worker at once.  Spark counts only rows by
#: default, and 10,000 long texts can take more memory than a task has.
BATCH_BYTES = 4 << 20


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (needed by the Pandas
    stateful operators): zip it in memory, write the zip to the shared
    checkpoint folder and register it with ``addPyFile``, as ``--py-files``
    would.  Rows then go to the workers in batches of ``BATCH_BYTES``."""
    import io
    import zipfile

    from arenastat.sources.files import write_bytes

    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    target = f"{ensure_checkpoint_dir(spark).rstrip('/')}/arenastat-{uuid.uuid4().hex}.zip"
    write_bytes(spark, target, buffer.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
