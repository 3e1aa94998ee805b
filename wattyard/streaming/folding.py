"""Incremental processing helpers: retractable tables, per-order aggregates and running totals."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.operators.sets import union_by_name
from wattyard.plans.lineage import checkpoint, materialize
from wattyard.sources.store import Table, TableStore

Fold = Callable[[Column | str], Column]

# Maps each aggregate function to its row-wise equivalent.
_PAIRWISE_FUNCTIONS = {F.min: F.least, F.max: F.greatest}


def retractable_table(
    name: str, bucket_by: str | None = None, span: int | None = None
) -> Table:
    """Define a table of distinct rows in which appending a row with ``sign`` -1 retracts it."""
    return Table(
        name, bucket_by, span, fold=lambda rows: net_changes(rows).drop("sign")
    )


def net_changes(rows: DataFrame) -> DataFrame:
    """Sum ``sign`` per distinct row and drop rows that net to zero. A null sign is an insert."""
    sign = F.sum(F.coalesce("sign", F.lit(1))).alias("sign")
    return rows.groupBy(*rows.drop("sign").columns).agg(sign).filter("sign != 0")


def lookup_rows(
    store: TableStore, table: Table, keys: DataFrame, like: DataFrame
) -> DataFrame:
    """Return the rows matching ``keys``, materialized for reuse and accurate size statistics."""
    rows = store.matching(table, keys, like)
    return materialize(rows) if store.has(table) else rows


def overwrite_rows(
    store: TableStore,
    table: Table,
    rows: DataFrame,
    keys: DataFrame | None = None,
    unique_keys: bool = False,
) -> None:
    """Overwrite the given ``keys``, or the whole table, with ``rows``, writing only net changes."""
    if keys is None:
        existing = store.read_or_empty(table, rows)
    else:
        existing = store.matching(table, keys, rows, unique_keys)
    replace_rows(store, table, existing, rows)


def replace_rows(
    store: TableStore, table: Table, existing: DataFrame, rows: DataFrame
) -> None:
    """Retract the ``existing`` rows and insert ``rows``, writing only net changes."""
    store.append(
        table,
        net_changes(union_by_name([rows, existing.withColumn("sign", F.lit(-1))])),
    )


def upsert_order_facts(
    store: TableStore,
    batch: DataFrame,
    facts: DataFrame,
    agg_fn: Fold,
    condense: bool = False,
) -> DataFrame:
    """Upsert a ``batch``'s ``facts`` into one stored row per ``order_id`` and return the changelog.

    ``agg_fn`` is ``min`` or ``max``, so out-of-order and duplicate events do not affect the result.
    Each changed order yields its new facts with ``sign`` 1 and, unless the order is new, its
    previous facts with ``sign`` -1. The ``other`` column of each row holds the opposite version.

    With ``condense``, the batch is scanned once and materialized as one row per order, which also
    provides the lookup keys. Use it for batches with several facts per order.
    """
    columns = facts.drop("order_id").columns
    aggregations = [agg_fn(c).alias(c) for c in columns]

    def aggregate_by_order(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_id").agg(*aggregations)

    table = Table("order_facts", bucket_by="order_id", fold=aggregate_by_order)
    incoming = aggregate_by_order(facts)
    order_ids = batch.select("order_id")
    if condense and store.has(table):
        incoming = materialize(incoming)
        order_ids = incoming.select("order_id")
    stored = store.matching(table, order_ids, like=facts, unique_keys=condense)
    previous = stored.select("order_id", F.struct(*columns).alias("before"))
    merged = F.struct(
        *(_PAIRWISE_FUNCTIONS[agg_fn](c, f"before.{c}").alias(c) for c in columns)
    )
    changed = checkpoint(
        incoming.join(previous, "order_id", "left")
        .select("order_id", merged.alias("now"), "before")
        .filter("now IS DISTINCT FROM before")
    )
    store.append(table, changed.select("order_id", "now.*"))
    changelog_expr = "stack(2, 1, now, before, -1, before, now) AS (sign, facts, other)"
    # stack() requires identical struct types, including field nullability.
    return (
        changed.withColumn(
            "before", F.col("before").cast(changed.schema["now"].dataType)
        )
        .selectExpr("order_id", changelog_expr)
        .filter(F.isnotnull("facts"))
        .select("order_id", "sign", "facts.*", "other")
    )


@dataclass(frozen=True)
class IncrementalTotals:
    """A table of sums grouped by ``keys``, updated incrementally without rereading earlier data."""

    name: str
    keys: Sequence[str]
    bucket_by: str | None = None
    span: int | None = None

    @property
    def table(self) -> Table:
        return Table(
            self.name, self.bucket_by, self.span, partial(_sum_by_keys, keys=self.keys)
        )

    def add(self, store: TableStore, changes: DataFrame) -> None:
        """Add each measure in ``changes``, multiplied by ``sign``. All-zero groups are dropped."""
        measures = changes.drop("sign", *self.keys).schema
        deltas = (
            F.expr(f"sign * {m.name}").cast(m.dataType).alias(m.name) for m in measures
        )
        store.append(
            self.table, _sum_by_keys(changes.select(*self.keys, *deltas), self.keys)
        )


def _sum_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    measures = rows.drop(*keys).schema
    sums = (
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    )
    return (
        rows.groupBy(*keys)
        .agg(*sums)
        .filter(" OR ".join(f"{n} != 0" for n in measures.names))
    )
