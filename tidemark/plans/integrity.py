"""Foreign-key reports over a site's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import ORDER_ITEMS, ORDERS, REGISTRY, USERS
from tidemark.operators.integrity import held_back, orphans
from tidemark.sources.tables import read_table, use_utc


def site_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored tables of a site; products are the ids of the latest products snapshot.

    Soft-deleted products still count as present.
    """
    use_utc(spark)
    products = (
        read_table(spark, folder, "product_snapshots").filter(F.col("snapshot_id") == 2).select("id").distinct()
    )
    return {
        "users": read_table(spark, folder, "rep_users"),
        "orders": read_table(spark, folder, "rep_orders"),
        "order_items": read_table(spark, folder, "rep_order_items").dropDuplicates(),
        "products": products,
    }


def _child_id(table: str):
    if table == "order_items":
        return F.col("order_id").alias("child_id"), F.col("item_id").alias("item_id")
    return F.col("id").alias("child_id"), F.lit(None).cast("long").alias("item_id")


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per child row and failing reference, with the missing value."""
    parts = []
    for spec in (ORDERS, ORDER_ITEMS):
        for ref in spec.references:
            bad = orphans(tables[spec.name], ref.column, tables[ref.parent].select(ref.parent_key))
            parts.append(bad.select(
                F.lit(spec.name).alias("child_table"), *_child_id(spec.name),
                F.lit(ref.column).alias("fk_column"), F.col(ref.column).cast("long").alias("missing_value"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose references point at missing parents; null references pass."""
    return foreign_key_orphans(site_tables(spark, folder))


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'orders' AS child_table, o.id AS child_id, NULL::BIGINT AS item_id, 'user_id' AS fk_column, o.user_id AS missing_value
FROM rep_orders o WHERE o.user_id IS NOT NULL AND o.user_id NOT IN (SELECT id FROM rep_users)
UNION ALL
SELECT DISTINCT 'order_items', i.order_id, i.item_id, 'order_id', i.order_id
FROM rep_order_items i WHERE i.order_id IS NOT NULL AND i.order_id NOT IN (SELECT id FROM rep_orders)
UNION ALL
SELECT DISTINCT 'order_items', i.order_id, i.item_id, 'product_id', i.product_id
FROM rep_order_items i WHERE i.product_id IS NOT NULL
  AND i.product_id NOT IN (SELECT id FROM product_snapshots WHERE snapshot_id = 2)
"""


def orphan_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every row held back by a missing or held-back parent, at any depth."""
    held = held_back(site_tables(spark, folder), [USERS, ORDERS, ORDER_ITEMS, REGISTRY["products"]])
    parts = []
    for name, df in held.items():
        parts.append(df.select(F.lit(name).alias("table_name"), *[
            c.alias(a) for c, a in zip(_child_id(name), ("row_id", "item_id"))], "depth"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
