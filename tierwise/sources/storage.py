"""Where jobs write: the shared work folder and versioned catalog tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, used for lineage cuts and job output.

    On a cluster this must be shared storage named by ``spark.checkpoint.dir``
    (or set with ``SparkContext.setCheckpointDir``). Only a local-mode session
    without one gets a fresh temporary folder, since every task then runs on
    this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierwise-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder on shared storage before running this job"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark).rstrip('/')}/tierwise/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def _warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def replace_table(df: DataFrame, name: str, location_root: str | None = None) -> DataFrame:
    """Create or replace catalog table ``name`` with the rows of ``df``.

    The rows are first written in full to a new version folder. Only after that
    write has committed does the table switch to it, in one catalog update, so a
    reader sees either the old or the new contents and a failed run leaves the
    previous version in place. A rerun writes a new version instead of
    appending, so the table always holds exactly one copy of each row. Earlier
    version folders are kept for rollback.
    """
    spark = df.sparkSession
    root = (location_root or f"{_warehouse_root(spark)}/{name}").rstrip("/")
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{root}/version={stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    exists = spark.catalog.tableExists(name)
    if exists and spark.table(name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        # A new location alone would keep the old columns. Dropping an external
        # table keeps its files.
        if exists:
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=version, source="parquet")
    return spark.table(name)


def fresh_table(spark: SparkSession, name: str) -> DataFrame:
    """Read catalog table ``name`` after dropping this session's cached file listing.

    Needed after another session (for example a streaming micro-batch) has
    switched or appended to the table.
    """
    spark.catalog.refreshTable(name)
    return spark.table(name)


def append_table(df: DataFrame, name: str, location_root: str | None = None) -> None:
    """Append rows to catalog table ``name``, creating it on first use."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        df.write.mode("append").insertInto(name)
        spark.catalog.refreshTable(name)
        return
    root = (location_root or f"{_warehouse_root(spark)}/{name}").rstrip("/")
    df.write.mode("append").parquet(root)
    spark.catalog.createTable(name, path=root, source="parquet")


def table_for(name: str, data_dir: str) -> str:
    """Default name of the table that keeps the rows of one source folder between runs."""
    return f"{name}_{hashlib.sha256(data_dir.encode()).hexdigest()[:10]}"


def table_property(spark: SparkSession, table: str, key: str, default: str) -> str:
    """A property stored with ``table``; the first call stores ``default``."""
    known = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    if key not in known:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{key}' = '{default}')")
    return known.get(key, default)


def progress_dir(spark: SparkSession, table: str) -> str:
    """Folder of the progress of the stream that fills ``table``, the same for every run.

    The table names it, so a table that is gone takes its progress with it.
    """
    return table_property(spark, table, "stream_progress", work_dir(spark, table))


def stream_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder in the warehouse where a stream over one source folder keeps its output and progress.

    It is the same for every run, so a later run goes on where the last one stopped.
    """
    return f"{_warehouse_root(spark)}/{table_for(name, data_dir)}"


def bucketed_table(
    spark: SparkSession,
    name: str,
    schema,
    buckets: int,
    bucket_col: str = "bucket",
    location_root: str | None = None,
) -> int:
    """Number of hash buckets of table ``name``; creates it, empty, if there is none.

    The number is stored with the table. Rows written with one number are only
    found again with the same, whatever the default has become since.
    """
    if spark.catalog.tableExists(name):
        rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
        stored = [int(r["value"]) for r in rows if r["key"] == "hash_buckets"]
        if not stored:
            raise ValueError(f"table {name} exists but has no stored number of hash buckets")
        return stored[0]
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    root = (location_root or f"{_warehouse_root(spark)}/{name}").rstrip("/")
    root = f"{root}/table={stamp}-{uuid.uuid4().hex[:8]}"
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {name} ({fields}, `{bucket_col}` INT) USING parquet "
        f"PARTITIONED BY (`{bucket_col}`) LOCATION '{root}' TBLPROPERTIES ('hash_buckets' = '{buckets}')"
    )
    return buckets


def publish_buckets(
    df: DataFrame, name: str, buckets: list[int], bucket_col: str = "bucket"
) -> None:
    """Write the rows of the given buckets as a new version and switch those partitions to it.

    Each partition switch is one catalog update, so a reader sees a bucket's
    old or new rows, never a mix; buckets not listed are left untouched.
    """
    spark = df.sparkSession
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    root = location["data_type"].rstrip("/")
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{root}/version={stamp}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(bucket_col).parquet(version)
    existing = {
        int(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    new = [b for b in sorted(buckets) if b not in existing]
    if new:
        specs = " ".join(
            f"PARTITION (`{bucket_col}`={b}) LOCATION '{version}/{bucket_col}={b}'" for b in new
        )
        spark.sql(f"ALTER TABLE {name} ADD {specs}")
    for b in sorted(set(buckets) & existing):
        path = f"{version}/{bucket_col}={b}"
        spark.sql(f"ALTER TABLE {name} PARTITION (`{bucket_col}`={b}) SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


__all__ = [
    "append_table",
    "bucketed_table",
    "checkpoint_root",
    "fresh_table",
    "publish_buckets",
    "progress_dir",
    "replace_table",
    "stream_dir",
    "table_for",
    "table_property",
    "work_dir",
]
