"""Table registry: explicit schemas for every table of the rental store and the shop.

Types are fixed here instead of inferred per file, so a day's extract can never change a column's type,
codes keep their leading zeros and money stays exact decimal.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A table: its name, schema (DDL), key columns and whether equal keys are always copies."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    notes: str = ""
    partition_hint: tuple[str, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        # rental store
        TableSpec("category", "category_id BIGINT, name STRING, last_update TIMESTAMP_NTZ", ("category_id",)),
        TableSpec(
            "film",
            "film_id BIGINT, title STRING, description STRING, release_year INT, rental_duration INT, "
            "rental_rate DECIMAL(4,2), length INT, last_update TIMESTAMP_NTZ",
            ("film_id",),
        ),
        TableSpec("film_category", "film_id BIGINT, category_id BIGINT, last_update TIMESTAMP_NTZ"),
        TableSpec("actor", "actor_id BIGINT, first_name STRING, last_name STRING, last_update TIMESTAMP_NTZ",
                  ("actor_id",)),
        TableSpec("film_actor", "actor_id BIGINT, film_id BIGINT, last_update TIMESTAMP_NTZ"),
        TableSpec("inventory", "inventory_id BIGINT, film_id BIGINT, store_id BIGINT, last_update TIMESTAMP_NTZ",
                  ("inventory_id",)),
        TableSpec(
            "patron",
            "customer_id BIGINT, store_id BIGINT, first_name STRING, last_name STRING, email STRING, active INT, "
            "address_id BIGINT, address STRING, postal_code STRING, phone STRING, city_id BIGINT, city STRING, "
            "create_date TIMESTAMP_NTZ, last_update TIMESTAMP_NTZ",
            ("customer_id",),
        ),
        TableSpec(
            "rental",
            "rental_id BIGINT, rental_date TIMESTAMP_NTZ, inventory_id BIGINT, customer_id BIGINT, "
            "return_date TIMESTAMP_NTZ, staff_id BIGINT, last_update TIMESTAMP_NTZ",
            ("rental_id",),
            notes="rows equal in rental_id are copies",
        ),
        TableSpec(
            "payment",
            "payment_id BIGINT, customer_id BIGINT, staff_id BIGINT, rental_id BIGINT, amount DECIMAL(10,2), "
            "payment_date TIMESTAMP_NTZ",
            ("payment_id",),
            notes="rows equal in payment_id are copies",
        ),
        # shop
        TableSpec("product", "product_id BIGINT, product_name STRING, aisle_id BIGINT, department_id BIGINT",
                  ("product_id",)),
        TableSpec(
            "shop_order",
            "order_id BIGINT, order_date DATE, client_id BIGINT, product_id BIGINT, quantity INT, "
            "exported_at TIMESTAMP_NTZ",
            ("order_id",),
            notes="rows equal in order_id are copies",
        ),
        TableSpec("client", "client_id BIGINT, full_name STRING, email STRING", ("client_id",)),
        TableSpec("aisle", "aisle_id BIGINT, aisle STRING", ("aisle_id",)),
        TableSpec("department", "department_id BIGINT, department STRING", ("department_id",)),
        TableSpec(
            "stock_feed",
            "fetch_id BIGINT, feed_id BIGINT, batch_date DATE, fetched_at TIMESTAMP_NTZ, status INT, body STRING",
            ("fetch_id",),
        ),
    ]
}

RENTAL_TABLES = ("category", "film", "film_category", "actor", "film_actor", "inventory", "patron", "rental",
                 "payment")
SHOP_TABLES = ("product", "shop_order", "stock_feed")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one registered table stored as ``<root>/<name>.parquet`` with its registry schema."""
    spec = TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    # Cast to the registry types (no-op when the file already has them) and fix column order.
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def load_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Read several registered tables; returns name -> DataFrame (lazy, nothing is scanned yet)."""
    return {name: read_table(spark, root, name) for name in (names or TABLES)}


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Register each DataFrame as a temporary view under its name, for SQL reports."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
