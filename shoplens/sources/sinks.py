"""Publishing: temp views, full-refresh tables, run-partitioned results."""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CURRENT = "current.json"


def publish_view(df: DataFrame, name: str) -> None:
    """Expose a model to SQL without storing it."""
    df.createOrReplaceTempView(name)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a working folder that the caller made in this run."""
    fs, hpath = _jvm_fs(spark, path)
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small marker file through the cluster file system.

    The text goes to a new file that is then renamed over the old one, so a stop leaves one or the
    other, never a part.
    """
    fs, _ = _jvm_fs(spark, path)
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    written = hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    out = fs.create(written, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    replace = sc._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    target = hadoop.Path(path)
    hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration()).rename(written, target, replace)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a marker file, or None if there is none. An empty marker is damaged and raises."""
    fs, hpath = _jvm_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        text = str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    if not text.strip():
        raise ValueError(f"marker file {path} is empty")
    return text


class RepeatedKeyError(RuntimeError):
    """Raised when a table to be published has several rows for one key."""


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, keys: dict[str, list[str]] | None = None,
                   schema: str | dict[str, str] | None = None,
                   accept: Callable[[dict[str, DataFrame]], None] | None = None) -> dict[str, str]:
    """Write every table of one refresh, then make them current together.

    Each table is written in full to a new version folder below ``root``. Only after all writes
    succeed is the file that names the current version replaced, so readers see either the previous
    complete set or the new one, never a mix. Returns the path of each published table.

    ``keys`` names the columns that identify a row of a table; NULL counts as a value. If a written
    table repeats a key, an error is raised and the previous set stays current. So it does if
    ``accept``, which is given the written tables, raises an error.

    With ``schema``, one for all or one for each table, the tables can also be queried by name. Their
    views look up the current version in that same file, so all names in all schemas switch at once.
    """
    version, root = f"v-{uuid.uuid4().hex}", root.rstrip("/")
    # a table that changes its columns gets another folder, since a folder's versions are read as one table
    folders = {name: f"{root}/{name}-{zlib.crc32(df.schema.json().encode()):08x}" for name, df in tables.items()}
    paths = {name: f"{folder}/published_version={version}" for name, folder in folders.items()}
    for name, df in tables.items():
        df.write.parquet(paths[name])
    written = {name: spark.read.schema(df.schema).parquet(paths[name]) for name, df in tables.items()}
    for name, key in (keys or {}).items():
        if not written[name].groupBy(*key).count().where("count > 1").isEmpty():
            raise RepeatedKeyError(f"{name} has several rows for one ({', '.join(key)})")
    if accept:
        accept(written)
    write_text(spark, f"{root}/{CURRENT}", json.dumps({"version": version, "paths": paths}))
    for name, df in tables.items() if schema else ():
        home = schema if isinstance(schema, str) else schema[name]
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{home}`")
        spark.sql(f"""CREATE OR REPLACE VIEW `{home}`.`{name}` AS SELECT {", ".join(f"`{c}`" for c in df.columns)}
            FROM parquet.`{folders[name]}`
            WHERE published_version = (SELECT get_json_object(value, '$.version') FROM text.`{root}/{CURRENT}`)""")
    return paths


def current_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """The path of each table that is currently published below ``root``; empty if there is none."""
    state = read_text(spark, f"{root.rstrip('/')}/{CURRENT}")
    return json.loads(state)["paths"] if state else {}


def append_results(df: DataFrame, target: str, run_id: str) -> None:
    """Write a run's results into a table partitioned by run_id.

    Dynamic partition overwrite replaces only this run's partition, so a retried
    run replaces its own results and leaves other runs alone.
    """
    from pyspark.sql import functions as F

    (df.withColumn("run_id", F.lit(run_id))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(target))


def publish_table(df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> str:
    """Store a mart as a catalog table ``layer.name`` by full refresh.

    The schema (namespace) is created when missing; the table is replaced
    in full, optionally partitioned so readers can prune by those columns.
    Returns the qualified table name.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}`")
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    qualified = f"`{layer}`.`{name}`"
    writer.saveAsTable(qualified)
    return qualified
