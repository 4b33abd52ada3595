"""Typed access to the eight raw marketplace tables.

Every table is read with a declared schema and its columns are bound by
name, so a file with extra or reordered columns still yields the same typed
table. Values are kept exactly as stored: cleaning is the later jobs' work.
"""

from __future__ import annotations

import os
from functools import reduce
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

S, I, M = StringType(), IntegerType(), DecimalType(12, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


# Declared input schemas: column names and types of each raw table.
SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", M), ("freight_value", M),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", M),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", I), ("product_photos_qty", I), ("product_weight_g", I),
    ),
    "buyers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "category_names": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "state_regions": _schema(("customer_state", S), ("region", S)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Text tokens that a CSV export uses for a missing value.
CSV_NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# What the CSV reader puts for a quoted empty text, to tell it from a missing value.
_EMPTY_TEXT = "\ue000"
_CSV_QUOTING = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def bind_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type.

    ``try_cast`` turns a value that does not fit the type into NULL instead of
    failing the job, which matters for text sources. A missing column is an
    error.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(
        *[
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table and bind it to its declared schema."""
    return bind_schema(spark.read.parquet(path), SCHEMAS[name])


def csv_scan(
    spark: SparkSession, path: str, name: str, multi_line: bool = False, null_tokens: tuple[str, ...] = CSV_NULL_TOKENS
) -> DataFrame:
    """Read one CSV export with a header row and bind it to its declared schema.

    Everything is read as text first so that columns bind by name. Empty
    fields and ``null_tokens`` become NULL, then values are cast. Without
    tokens every text stays as it is, a quoted empty one too. Quoted fields may
    hold commas and doubled quotes; set ``multi_line`` when they also hold line
    breaks (such files cannot be split across tasks).
    """
    raw = spark.read.options(**_CSV_QUOTING, multiLine=multi_line, emptyValue=_EMPTY_TEXT).csv(path)
    texts = {c.removeprefix("\ufeff"): F.when(F.col(f"`{c}`") == _EMPTY_TEXT, "").otherwise(F.col(f"`{c}`")) for c in raw.columns}
    cleaned = raw.select(*[(F.when(~t.isin(*null_tokens), t) if null_tokens else t).alias(c) for c, t in texts.items()])
    return bind_schema(cleaned, SCHEMAS[name])


def write_csv_export(tables: RawTables, folder: str) -> None:
    """Write every table as ``<name>.csv``, which :func:`load_tables` reads back unchanged.

    NULL is an empty field and an empty text is ``""``; texts with commas,
    double quotes or line breaks are quoted, with inner quotes doubled.
    """
    for name, table in tables.tables.items():
        table.write.options(**_CSV_QUOTING, emptyValue='""').csv(os.path.join(folder, f"{name}.csv"))


@dataclass
class RawTables:
    """The eight typed raw tables of one data folder."""

    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def orders(self) -> DataFrame:
        return self.tables["shop_orders"]

    @property
    def reviews(self) -> DataFrame:
        return self.tables["order_reviews"]

    @property
    def items(self) -> DataFrame:
        return self.tables["order_items"]

    @property
    def payments(self) -> DataFrame:
        return self.tables["order_payments"]

    @property
    def products(self) -> DataFrame:
        return self.tables["products"]

    @property
    def buyers(self) -> DataFrame:
        return self.tables["buyers"]

    @property
    def category_names(self) -> DataFrame:
        return self.tables["category_names"]

    @property
    def state_regions(self) -> DataFrame:
        return self.tables["state_regions"]


def file_state(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Bytes, files and modification time of a file or folder in any store that Spark reads; None if absent."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(location):
        return None
    content = store.getContentSummary(location)
    return content.getLength(), content.getFileCount(), store.getFileStatus(location).getModificationTime()


def load_tables(spark: SparkSession, data_dir: str, fmt: str | None = None) -> RawTables:
    """Load the eight tables from ``data_dir`` (``<name>.parquet`` or ``<name>.csv``).

    Without ``fmt``, a folder that has CSV files and no Parquet ones is read
    as CSV. Only review comments may hold line breaks there, so the files of
    all other tables stay splittable.
    """
    if fmt is None:
        found = [f for f in ("parquet", "csv") if file_state(spark, os.path.join(data_dir, f"{TABLE_NAMES[0]}.{f}"))]
        fmt = found[0] if found else "parquet"
    out = {}
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.{fmt}")
        out[name] = read_table(spark, path, name) if fmt == "parquet" else csv_scan(spark, path, name, name == "order_reviews", ())
    return RawTables(out)


def table_shapes(tables: RawTables) -> DataFrame:
    """One row per table: its name, rows read (repeats and nulls included) and declared columns."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols")
        )
        for name, df in tables.tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(tables: RawTables) -> DataFrame:
    """Rows, NULLs, characters and extremes of every column, to compare two copies of the tables.

    Values count as text; numbers are compared as numbers, texts by their bytes.
    """
    parts = []
    for name, table in tables.tables.items():
        columns = [
            F.struct(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col(c).isNull()).alias("n_nulls"),
                F.coalesce(F.sum(F.length(F.col(c).cast("string"))), F.lit(0)).cast("long").alias("n_chars"),
                F.min(c).cast("string").alias("min_value"), F.max(c).cast("string").alias("max_value"),
            )
            for c in table.columns
        ]
        parts.append(table.agg(F.array(*columns).alias("columns")).select(F.inline("columns")))
    return reduce(DataFrame.unionByName, parts)


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables with their declared schemas and report their shapes."""
    return table_shapes(load_tables(spark, data_dir))
