"""Source tables with declared schemas.

Every reader takes the folder that holds the tables; nothing here names a
particular location. Declared schemas mean no inference pass over the data and
a clear failure when an extract changes shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw sales extract: every field except the line position arrives as text
# (the account number is numeric in the till export).
RAW_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), True),
        T.StructField("invoice_no", T.StringType(), True),
        T.StructField("stock_code", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("quantity", T.StringType(), True),
        T.StructField("invoice_date", T.StringType(), True),
        T.StructField("unit_price", T.StringType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("country", T.StringType(), True),
    ]
)

MEASUREMENTS_SCHEMA = T.StructType(
    [
        T.StructField("specimen_id", T.LongType(), True),
        T.StructField("sepal_length_cm", T.DoubleType(), True),
        T.StructField("sepal_width_cm", T.DoubleType(), True),
        T.StructField("petal_length_cm", T.DoubleType(), True),
        T.StructField("petal_width_cm", T.DoubleType(), True),
        T.StructField("species_id", T.LongType(), True),
    ]
)

SPECIES_SCHEMA = T.StructType(
    [
        T.StructField("species_id", T.LongType(), True),
        T.StructField("species_name", T.StringType(), True),
    ]
)

BASKETS_SCHEMA = T.StructType(
    [
        T.StructField("basket_id", T.LongType(), True),
        T.StructField("items", T.ArrayType(T.StringType(), True), True),
    ]
)

SCHEMAS = {
    "invoice_lines": RAW_EXTRACT_SCHEMA,
    "measurements": MEASUREMENTS_SCHEMA,
    "species": SPECIES_SCHEMA,
    "baskets": BASKETS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_raw_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw invoice extract with its declared schema."""
    return read_table(spark, tables_dir, "invoice_lines")
