"""Synthetic data for migration rehearsals, with the source schemas and valid foreign keys.

Values are derived from a hash of the seed, the column and the id, so the output does not depend on partitioning.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from keyferry.catalog import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TABLES,
    Table,
)
from keyferry.functions.expressions import epoch_micros, quote_literals

# Categorical values used by the source e-commerce database.
CATEGORIES = [
    "Electronics",
    "Books",
    "Clothing",
    "Home",
    "Sports",
    "Food",
    "Toys",
    "Beauty",
    "Auto",
    "Garden",
]
ORDER_STATUSES = ["PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED"]
PAYMENT_STATUSES = ["PENDING", "COMPLETED", "FAILED", "REFUNDED"]
PAYMENT_METHODS = ["CREDIT_CARD", "DEBIT_CARD", "PAYPAL", "BANK_TRANSFER", "CASH"]

# Row counts for a standard migration rehearsal.
DEFAULT_SIZES = {
    "customers": 300_000,
    "products": 100_000,
    "orders": 1_000_000,
    "order_items": 2_000_000,
    "payments": 600_000,
}

_SYLLABLES = [consonant + vowel for consonant in "bdfklmnprstvz" for vowel in "aeiou"]
_FIRST_CREATED = datetime(2024, 1, 1, tzinfo=UTC)
_LAST_CREATED = datetime(2025, 1, 1, tzinfo=UTC)
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 4_000_000


def resolve_table_sizes(sizes: Mapping[str, int]) -> dict[str, int]:
    """Return the row count for every table, using 0 for any table with an empty parent table."""
    resolved: dict[str, int] = {}
    for table in TABLES:
        parents_populated = all(
            resolved[column.parent] for column in table.columns if column.parent
        )
        resolved[table.name] = sizes.get(table.name, 0) if parents_populated else 0
    return resolved


def generate_table(
    spark: SparkSession, table: Table, sizes: Mapping[str, int], seed: int
) -> DataFrame:
    """Generate one table's rows, with ids starting at 1. ``sizes`` should come from ``resolve_table_sizes``."""
    row_count = sizes[table.name]
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    ids = spark.range(
        1,
        row_count + 1,
        numPartitions=max(parallelism, row_count // _MAX_ROWS_PER_TASK + 1),
    )
    sampler = _UniformSampler(seed, table)
    created_at = f"timestamp_micros({sampler.number('created', *map(epoch_micros, (_FIRST_CREATED, _LAST_CREATED)))})"
    column_exprs = {
        "created_at": created_at,
        "updated_at": created_at,
        **_build_column_exprs(sampler, sizes)[table],
    }
    return ids.selectExpr(
        "id",
        *(
            f"CAST({column_exprs[c.name]} AS {c.type}) AS {c.name}"
            for c in table.columns
        ),
    )


class _UniformSampler:
    """Builds SQL expressions that sample uniformly for one table. Samples with different labels are independent."""

    def __init__(self, seed: int, table: Table):
        self._stream = f"{seed}:{table.name}"

    def number(self, label: str, min_value: int, max_value: int) -> str:
        return f"({min_value}L + pmod(xxhash64('{self._stream}:{label}', id), {max_value - min_value + 1}L))"

    def money(self, label: str, min_cents: int, max_cents: int) -> str:
        return f"int({self.number(label, min_cents, max_cents)}) * 0.01"

    def one_of(self, label: str, values: Sequence[str]) -> str:
        return f"array({quote_literals(values)})[int({self.number(label, 0, len(values) - 1)})]"

    def word(self, label: str) -> str:
        return f"concat({', '.join(self.one_of(f'{label}{i}', _SYLLABLES) for i in range(3))})"

    def digits(self, label: str, count: int) -> str:
        return f"lpad({self.number(label, 0, 10**count - 1)}, {count}, '0')"

    def uuid(self, label: str) -> str:
        """Build an expression for a UUIDv4-formatted string. It ends with the row id, which guarantees uniqueness."""
        hash_hex = f"lpad(hex(xxhash64('{self._stream}:{label}', id)), 16, '0')"
        id_hex = "lpad(hex(id), 15, '0')"
        return (
            f"lower(concat(substr({hash_hex}, 1, 8), '-', substr({hash_hex}, 9, 4), '-4', substr({hash_hex}, 13, 3),"
            f" '-8', substr({id_hex}, 1, 3), '-', substr({id_hex}, 4)))"
        )


def _build_column_exprs(
    sampler: _UniformSampler, sizes: Mapping[str, int]
) -> dict[Table, dict[str, str]]:
    name = f"initcap(concat({sampler.word('first')}, ' ', {sampler.word('second')}))"
    phone = ", ".join(
        [
            sampler.digits("area", 3),
            sampler.digits("exchange", 3),
            sampler.digits("line", 4),
        ]
    )
    price = sampler.money("price", 1_00, 999_99)
    amount = sampler.money("amount", 10_00, 5000_00)
    return {
        CUSTOMERS: {
            "name": name,
            "email": f"concat({sampler.word('first')}, '.', id, '@example.com')",
            "phone": f"concat_ws('-', {phone})",
        },
        PRODUCTS: {
            "name": name,
            "category": sampler.one_of("category", CATEGORIES),
            "price": price,
            "stock": sampler.number("stock", 0, 1000),
        },
        ORDERS: {
            "customer_id": sampler.number("customer", 1, sizes[CUSTOMERS.name]),
            "status": sampler.one_of("status", ORDER_STATUSES),
            "total_amount": amount,
        },
        ORDER_ITEMS: {
            "order_id": sampler.number("order", 1, sizes[ORDERS.name]),
            "product_id": sampler.number("product", 1, sizes[PRODUCTS.name]),
            "quantity": sampler.number("quantity", 1, 10),
            "unit_price": price,
        },
        PAYMENTS: {
            "order_id": f"(id - 1) % {sizes[ORDERS.name]}L + 1",
            "payment_method": sampler.one_of("method", PAYMENT_METHODS),
            "amount": amount,
            "status": sampler.one_of("status", PAYMENT_STATUSES),
            "transaction_ref": sampler.uuid("transaction"),
        },
    }
