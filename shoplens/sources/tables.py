"""Raw tables of the shop, its clickstream and its job scheduler.

Each raw table has a declared schema. ``read_raw`` scans a table from a
directory of landing files; column pruning and filters reach the Parquet
scan because nothing here forces the columns to materialise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, T = StringType(), DoubleType(), IntegerType(), LongType(), TimestampNTZType()

RAW_SCHEMAS: dict[str, StructType] = {
    "products": _schema(("product_id", S), ("product_name", S), ("category", S), ("price", D)),
    "shop_customers": _schema(
        ("customer_id", S), ("email", S), ("signup_date", T), ("country", S), ("city", S), ("age", I)
    ),
    "customer_extracts": _schema(
        ("extract_ts", T), ("customer_id", S), ("email", S), ("country", S), ("city", S),
        ("age", I), ("updated_at", T),
    ),
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_date", T), ("status", S),
        ("total_amount", D), ("loaded_at", T),
    ),
    "order_lines": _schema(
        ("item_id", S), ("order_id", S), ("product_id", S), ("quantity", L),
        ("unit_price", D), ("total_price", D), ("loaded_at", T),
    ),
    "web_events": _schema(
        ("event_id", S), ("customer_id", S), ("event_type", S), ("page", S), ("timestamp", T),
        ("product_id", S), ("price", D), ("received_at", T),
    ),
    "task_runs": _schema(
        ("attempt_id", L), ("dag_id", S), ("run_id", S), ("task_id", S), ("try_number", I),
        ("started_at", T), ("finished_at", T), ("state", S),
    ),
    "check_specs": _schema(
        ("check_id", L), ("suite", S), ("table_name", S), ("check_type", S), ("column_name", S),
        ("mostly", D), ("value_set", ArrayType(S)),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table's landing files below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Full scan of a raw table, typed by its declared schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    return conform(df, schema, name)


def conform(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Select the declared columns in declared order and types.

    A missing column, or a stored type that cannot be read as the declared
    one, raises; extra columns are dropped.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{name}: missing column(s) {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        stored = present[field.name]
        if stored != field.dataType and not _widens(stored, field.dataType):
            raise TypeError(f"{name}.{field.name}: stored {stored.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
        col = df[field.name]
        cols.append(col if stored == field.dataType else col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _widens(stored, declared) -> bool:
    """Lossless reads only: a narrower integer into a wider one, int into double."""
    widening = {
        ("int", "bigint"), ("smallint", "int"), ("smallint", "bigint"), ("tinyint", "int"),
        ("tinyint", "bigint"), ("int", "double"), ("float", "double"),
    }
    return (stored.simpleString(), declared.simpleString()) in widening


def read_landing(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read landing files of a raw table and conform them to its declared schema.

    Each file of a format that stores its schema is checked by itself: read together, a column that
    one file lacks would be NULL for its rows.
    """
    landed = spark.read.format(fmt).load(path)
    if fmt in ("parquet", "orc"):
        for file in landed.inputFiles():
            conform(spark.read.format(fmt).load(file), RAW_SCHEMAS[name], f"{name} ({file})")
    return conform(landed, RAW_SCHEMAS[name], name)
