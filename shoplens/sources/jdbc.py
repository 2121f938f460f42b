"""Reading from and loading into an operational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 8,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A table or query result read in parallel slices.

    ``table_or_query`` is a table name or a parenthesised query with an
    alias. With a numeric, date or timestamp ``partition_column`` the range
    between the bounds is cut into ``num_partitions`` slices, each read by
    its own task; when the bounds are not given they are read first with one
    small aggregate query. Without a partition column the result is read by
    one task, which suits only small tables.
    """
    options = {"url": url, "dbtable": table_or_query, "fetchsize": str(fetch_size), **(properties or {})}
    reader = spark.read.format("jdbc").options(**options)
    if partition_column is None:
        return reader.load()
    if lower_bound is None or upper_bound is None:
        bounds = (
            spark.read.format("jdbc")
            .options(**{**options, "dbtable": f"(SELECT MIN({partition_column}) AS lo, "
                                              f"MAX({partition_column}) AS hi FROM {table_or_query}) t"})
            .load()
            .first()
        )
        lower_bound, upper_bound = bounds["lo"], bounds["hi"]
        if lower_bound is None:
            return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def write_database(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = 10_000,
                   properties: dict | None = None, truncate: bool = True) -> None:
    """Bulk-load a DataFrame into a database table in batches of ``batch_size`` rows.

    ``overwrite`` with ``truncate`` keeps the table definition and replaces
    its rows. Each task writes its partition in its own transaction; there is
    no transaction across tasks or tables.
    """
    (
        df.write.format("jdbc")
        .options(url=url, dbtable=table, batchsize=str(batch_size), truncate=str(truncate).lower(),
                 **(properties or {}))
        .mode(mode)
        .save()
    )
