"""Schemas, constraints and defaults of the migrated tables. Every job is derived from these definitions.

Jobs process all tables in one plan, with rows keyed by ``table_name`` and ``id``. Stored tables and results use
the *named layout*: the union of all tables' columns, null where a column does not apply. Operators use the *packed
layout*, in which columns of the same type that never occur in the same table share a *slot*. This nearly halves
the width of shuffled rows and keeps generated code small enough for the JVM to compile.
"""

from collections.abc import Iterable
from dataclasses import dataclass

TIMESTAMP_COLUMNS = ["created_at", "updated_at"]


@dataclass(frozen=True)
class Column:
    """A value column. ``default`` is a SQL literal; ``parent`` is the table referenced by a foreign key."""

    name: str
    type: str
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    default: str | None = None
    parent: str | None = None
    cascades: bool = False


@dataclass(frozen=True)
class Table:
    """A source table with the primary key ``id``. ``amount`` names the column whose total is audited."""

    name: str
    columns: tuple[Column, ...]
    amount: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def data_columns(self) -> list[Column]:
        """The writable columns: all except the audit timestamps."""
        return [
            column for column in self.columns if column.name not in TIMESTAMP_COLUMNS
        ]

    @property
    def schema(self) -> str:
        return ", ".join(
            ["id bigint", *(f"{column.name} {column.type}" for column in self.columns)]
        )

    @property
    def clock(self) -> str:
        """The name of the last-modified timestamp column."""
        return "updated_at" if "updated_at" in self.column_names else "created_at"

    @property
    def topic(self) -> str:
        return f"postgres.public.{self.name}"


_CREATED_AT = Column("created_at", "timestamp")
_UPDATED_AT = Column("updated_at", "timestamp")
_STATUS = Column("status", "string", max_length=20, default="'PENDING'")
_ORDER_ID = Column("order_id", "bigint", required=True, parent="orders", cascades=True)

CUSTOMERS = Table(
    "customers",
    (
        Column("name", "string", required=True, max_length=100),
        Column("email", "string", required=True, unique=True, max_length=150),
        Column("phone", "string", max_length=20),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)
PRODUCTS = Table(
    "products",
    (
        Column("name", "string", required=True, max_length=200),
        Column("category", "string", max_length=50),
        Column("price", "decimal(10,2)", required=True),
        Column("stock", "int", default="0"),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)
ORDERS = Table(
    "orders",
    (
        Column(
            "customer_id", "bigint", required=True, parent="customers", cascades=True
        ),
        _STATUS,
        Column("total_amount", "decimal(12,2)", default="0"),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    amount="total_amount",
)
ORDER_ITEMS = Table(
    "order_items",
    (
        _ORDER_ID,
        Column("product_id", "bigint", required=True, parent="products"),
        Column("quantity", "int", required=True),
        Column("unit_price", "decimal(10,2)", required=True),
        _CREATED_AT,
    ),
)
PAYMENTS = Table(
    "payments",
    (
        _ORDER_ID,
        Column("payment_method", "string", required=True, max_length=20),
        Column("amount", "decimal(12,2)", required=True),
        _STATUS,
        Column("transaction_ref", "string", max_length=100),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    amount="amount",
)

# Dependency order: parent tables come before their children.
TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)
TABLE_NAMES = [table.name for table in TABLES]
TOPICS = [table.topic for table in TABLES]
AUDITED_TABLES = [table for table in TABLES if table.amount]
FOREIGN_KEYS = [
    (table, column) for table in TABLES for column in table.columns if column.parent
]

# Heartbeat row: applications update this order continuously to verify that changes are replicating.
MARKER_ID = 999_999
MARKER_STATUS = "PAID"
IS_MARKER = f"(table_name = '{ORDERS.name}' AND id = {MARKER_ID})"

CONSUMER_GROUP = "cdc-consumer-group"
CHUNK_WIDTH = 10_000
COPY_WORKERS = 8
CHECKSUM_WIDTH = 100_000


def get_tables_with_column(column_name: str) -> list[Table]:
    """Return the tables that contain the given column."""
    return [table for table in TABLES if column_name in table.column_names]


def _assign_slots(column_types: dict[str, str]) -> dict[str, list[str]]:
    """Assign each column to the first slot of the same type that none of its tables already uses."""
    slots: list[list[str]] = []
    for name in column_types:
        conflicts = {
            other
            for table in get_tables_with_column(name)
            for other in table.column_names
        }
        available = [
            slot
            for slot in slots
            if column_types[slot[0]] == column_types[name]
            and conflicts.isdisjoint(slot)
        ]
        if available and name not in TIMESTAMP_COLUMNS:
            available[0].append(name)
        else:
            slots.append([name])
    return {"_or_".join(slot): slot for slot in slots}


KEY = ["table_name", "id"]
# Key order for joins, aggregations and windows. Spark sorts on the first column before comparing full rows, so
# the high-cardinality column should come first.
KEY_ID_FIRST = ["id", "table_name"]
COLUMN_TYPES = {
    column.name: column.type for table in TABLES for column in table.data_columns
}
COLUMN_TYPES |= dict.fromkeys(TIMESTAMP_COLUMNS, "timestamp")
VALUE_COLUMNS = list(COLUMN_TYPES)
MONEY_COLUMNS = [
    name for name, dtype in COLUMN_TYPES.items() if dtype.startswith("decimal")
]
ROW_COLUMNS = [*KEY, *VALUE_COLUMNS]
ROW_SCHEMA = "table_name string, id bigint, " + ", ".join(
    f"{name} {dtype}" for name, dtype in COLUMN_TYPES.items()
)

SLOT_COLUMNS = _assign_slots(COLUMN_TYPES)
SLOT_BY_COLUMN = {name: slot for slot, names in SLOT_COLUMNS.items() for name in names}
SLOT_TYPES = {slot: COLUMN_TYPES[name] for name, slot in SLOT_BY_COLUMN.items()}
SLOTS = list(SLOT_COLUMNS)
DATA_SLOTS = [slot for slot in SLOTS if slot not in TIMESTAMP_COLUMNS]
VERSION_COLUMNS = [*SLOTS, "source_ts"]


def get_slots(column_names: Iterable[str]) -> list[str]:
    """Return the distinct slots that store the given columns."""
    return list(dict.fromkeys(SLOT_BY_COLUMN[name] for name in column_names))
