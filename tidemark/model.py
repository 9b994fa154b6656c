"""Table registry: the replicated tables, their keys, columns and references.

Every replicated table carries three replication columns besides its business
columns: ``version`` (a counter raised on each local write), ``updated_at`` and
``updated_by`` (the site that made the last write).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def struct_type(columns) -> T.StructType:
    """A schema from ``(name, type)`` pairs of simple type names, without a running session."""
    return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in columns])


def parse_columns(ddl: str) -> tuple[tuple[str, str], ...]:
    """``"a long, b string"`` as ``(("a", "long"), ("b", "string"))``."""
    return tuple(tuple(part.split()) for part in ddl.split(","))


REPLICATION_COLUMNS = (("version", "long"), ("updated_at", "timestamp"), ("updated_by", "string"))

# The operations a change event may carry; case matters.
OPERATIONS = ("INSERT", "UPDATE", "DELETE")

# Application name of the replication consumer; writes made under it are not captured again.
REPLICATOR_WRITER = "replicator_consumer"

# Conflict policies understood by the apply engine.
POLICIES = ("last_write_wins", "skip", "error")


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``columns`` of the child point at ``parent_key`` of ``parent``."""

    column: str
    parent: str
    parent_key: str = "id"


@dataclass(frozen=True)
class TableSpec:
    """A replicated table: name, key columns, typed columns and how it is captured."""

    name: str
    key: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]
    polled: bool = False
    references: tuple[Reference, ...] = field(default_factory=tuple)

    @property
    def topic(self) -> str:
        return f"{self.name}_changes_periodic" if self.polled else f"{self.name}_changes"

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def value_columns(self) -> list[str]:
        """Columns an event image may write; key columns never change."""
        return [c for c, _ in self.columns if c not in self.key]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    @property
    def schema(self) -> T.StructType:
        return struct_type(self.columns)


USERS = TableSpec(
    "users",
    ("id",),
    (("id", "long"), ("name", "string"), ("email", "string")) + REPLICATION_COLUMNS,
)

ORDERS = TableSpec(
    "orders",
    ("id",),
    (
        ("id", "long"),
        ("user_id", "long"),
        ("status", "string"),
        ("total", "double"),
        ("currency", "string"),
    )
    + REPLICATION_COLUMNS,
    references=(Reference("user_id", "users"),),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    ("order_id", "item_id"),
    (
        ("order_id", "long"),
        ("item_id", "long"),
        ("product_id", "long"),
        ("quantity", "int"),
        ("unit_price", "double"),
    )
    + REPLICATION_COLUMNS,
    references=(Reference("order_id", "orders"), Reference("product_id", "products")),
)

PRODUCTS = TableSpec(
    "products",
    ("id",),
    (("id", "long"), ("name", "string"), ("price", "double"), ("deleted_at", "timestamp"))
    + REPLICATION_COLUMNS,
    polled=True,
)

REGISTRY: dict[str, TableSpec] = {s.name: s for s in (USERS, ORDERS, ORDER_ITEMS, PRODUCTS)}


def spec_for(name: str) -> TableSpec:
    try:
        return REGISTRY[name]
    except KeyError:
        raise ValueError(f"table {name!r} is not registered for replication") from None
