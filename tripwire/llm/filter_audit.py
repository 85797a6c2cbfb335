"""How quality filters interact: what each removes, in every order of applying them.

A document is known by the filters that it fails. The matrix of failures (zero
where a filter fails, infinite elsewhere) is combined with the matrix of the
filters' positions in every order by adding and taking the minimum. That gives
the step at which each order removes each kind of document, and all counts
follow from it. Documents are counted by kind first, so the matrices do not
grow with the data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.llm.scratch import written

#: Orders grow with the factorial of the number of filters.
MOST_FILTERS = 7
PARTS_AT_ONCE = 64
COUNTS = ("kept", "removed", "redundant", "unique_fails")


def removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The position at which each order (rows of `positions`: where it applies
    each filter) removes each kind (rows of `fails`: whether it fails each
    filter); infinite for a kind that fails none."""
    cost = np.where(fails, 0.0, np.inf)
    return (cost[:, None, :] + positions[None, :, :]).min(axis=2, initial=np.inf)


class Orders:
    """All orders of a number of filters, and what each does to each kind of document."""

    def __init__(self, filters: int):
        self.orders = np.array(list(permutations(range(filters))), dtype=int)
        self.steps = np.arange(filters)
        kinds = np.arange(1 << filters)
        fails = (kinds[:, None] >> self.steps & 1).astype(bool)
        removed_at = removal_steps(fails, np.argsort(self.orders, axis=1))[:, :, None]
        failing = fails[:, self.orders]
        self.removes = removed_at == self.steps
        self.redundant = failing & (removed_at < self.steps)
        self.unique = failing & (fails.sum(axis=1) == 1)[:, None, None]

    def count(self, weights: np.ndarray, where: np.ndarray) -> np.ndarray:
        """Per part, order and step: the total weight of the kinds for which `where` holds."""
        flat = where.reshape(len(where), -1).astype(np.int64)
        return (weights @ flat).reshape(len(weights), *where.shape[1:])

    def all_orders(self, removed: np.ndarray) -> np.ndarray:
        """`removed` summed over all orders for the filter of each order and step."""
        totals = np.stack([removed[:, self.orders == f].sum(axis=1) for f in self.steps], axis=1)
        return totals[:, self.orders]


def audit_filters(df: DataFrame, filters: Mapping[str, Column], part: str,
                  lost: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per value of `part`, order of the filters (`filter_order`, their
    names) and `step` (from 1), zeros included, with numbers of rows:

    `kept` after the step; `removed` by it; `redundant`, which fail its filter
    but were removed earlier; `unique_fails`, which fail its filter alone; for
    each name in `lost` the removed rows for which its condition holds; and
    `shapley`, removed by the step's filter, summed over all orders.

    `filters` maps names to the conditions on which rows fail; a null condition
    counts as passed, and as false in `lost`. A null part is a part of its own.
    An empty table gives no rows."""
    names, lost = list(filters), dict(lost or {})
    if not 1 <= len(names) <= MOST_FILTERS:
        raise ValueError(f"give 1 to {MOST_FILTERS} filters, not {len(names)}")
    kind = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(filters.values())), F.lit(0))
    rows = df.select(F.col(part).alias("part"), kind.alias("kind"),
                     *[F.when(c, 1).otherwise(0).alias(f"lost_{i}") for i, c in enumerate(lost.values())])
    weights = ["rows", *[f"lost_{i}" for i in range(len(lost))]]
    counted = rows.groupBy("part", "kind").agg(F.count("*").alias("rows"), *[F.sum(w).alias(w) for w in weights[1:]])
    # At most one entry per combination of filters.
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("kind", *weights)).alias("kinds"))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = Orders(len(names))
        order_names = pa.array([[names[f] for f in order] for order in orders.orders], pa.list_(pa.string()))
        for batch in (b.slice(at, PARTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, PARTS_AT_ONCE)):
            held = np.zeros((len(weights), batch.num_rows, 1 << len(names)), np.int64)
            for p, kinds in enumerate(batch.column(1).to_pylist()):
                for entry in kinds:
                    held[:, p, entry["kind"]] = [entry[w] for w in weights]
            removed = [orders.count(w, orders.removes) for w in held]
            kept = held[0].sum(axis=1)[:, None, None] - removed[0].cumsum(axis=2)
            counts = [kept, removed[0], orders.count(held[0], orders.redundant), orders.count(held[0], orders.unique),
                      *removed[1:], orders.all_orders(removed[0])]
            part_at, order_at, step_at = (pa.array(x.ravel()) for x in np.indices(kept.shape))
            yield pa.record_batch([batch.column(0).take(part_at), order_names.take(order_at),
                                   pa.array(step_at.to_numpy() + 1, pa.int32()), *[pa.array(c.ravel()) for c in counts]],
                                  names=out_names)

    out_names = ["part", "filter_order", "step", *COUNTS, *lost, "shapley"]
    schema = ", ".join([f"part {rows.schema['part'].dataType.simpleString()}", "filter_order array<string>", "step int",
                        *[f"`{c}` bigint" for c in out_names[3:]]])
    return parts.mapInArrow(audit, schema)


def mark_copies(df: DataFrame, name: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`df` without `text`, and with the column `name`: whether a row with a
    smaller key has the same text. Null and empty texts are the same; a null
    key is neither smaller nor larger than others."""
    own = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # Two hashes make 128 bits, so that different texts do not meet by chance even in very large corpora.
    rows = written(df.select(*[c for c in df.columns if c != text], F.xxhash64(own).alias("_a"),
                             F.xxhash64(F.lit("second"), own).alias("_b")), "text-hashes")
    firsts = written(rows.groupBy("_a", "_b").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
                     .where("_first < _last").drop("_last"), "first-copies")
    return rows.join(firsts, ["_a", "_b"], "left").withColumn(
        name, F.coalesce(F.col(key) > F.col("_first"), F.lit(False))).drop("_a", "_b", "_first")
