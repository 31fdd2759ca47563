"""Table and rule descriptions as plain data.

A spec names a table's columns, its primary key, the key used to split it out
of a flat export, nullable columns, extra unique keys, value checks, foreign
keys, text length limits and the date column that partitions it by year. The
integrity operators read specs; nothing here touches data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """A value rule on one column. A null value passes, as in SQL CHECK."""

    name: str
    column: str
    allowed: tuple[str, ...] | None = None
    minimum: float | None = None
    strict: bool = False

    def passes(self, col: Column | None = None) -> Column:
        col = F.col(self.column) if col is None else col
        if self.allowed is not None:
            ok = col.isin(*self.allowed)
        elif self.strict:
            ok = col > F.lit(self.minimum)
        else:
            ok = col >= F.lit(self.minimum)
        return col.isNull() | ok


@dataclass(frozen=True)
class ForeignKey:
    """Child columns that must match a parent's columns; nulls pass."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    severity: str = "error"

    @property
    def name(self) -> str:
        return ",".join(self.columns)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    split_key: tuple[str, ...] | None = None
    nullable: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    partition_date: str | None = None
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.nullable)

    @property
    def entity_key(self) -> tuple[str, ...]:
        """Key that identifies one entity when splitting it from a flat export."""
        return self.split_key or self.key

    @property
    def all_unique_keys(self) -> tuple[tuple[str, ...], ...]:
        return (self.key,) + tuple(self.unique)


def load_order(specs: dict[str, TableSpec]) -> list[str]:
    """Table names with every parent before its children (error-severity keys)."""
    order: list[str] = []
    visiting: set[str] = set()

    def visit(name: str) -> None:
        if name in order:
            return
        if name in visiting:
            raise ValueError(f"foreign keys form a cycle through {name}")
        visiting.add(name)
        for fk in specs[name].foreign_keys:
            if fk.parent != name:
                visit(fk.parent)
        visiting.discard(name)
        order.append(name)

    for name in specs:
        visit(name)
    return order


def load_levels(specs: dict[str, TableSpec]) -> list[list[str]]:
    """Tables grouped by depth in the foreign-key DAG: level 0 has no parents,
    each later level only parents in earlier levels. Tables of one level are
    independent of each other."""
    depth: dict[str, int] = {}
    for name in load_order(specs):
        parents = [fk.parent for fk in specs[name].foreign_keys if fk.parent != name]
        depth[name] = 1 + max((depth[p] for p in parents), default=-1)
    return [[n for n in specs if depth[n] == level] for level in range(max(depth.values()) + 1)]
