"""Table specifications: columns, constraints and storage layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame


class Tables(Protocol):
    """A lookup from table name to DataFrame, such as a warehouse or a plain dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ForeignKey:
    """Each non-null value of ``column`` must be a primary key value of the table ``parent``."""

    name: str
    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Constraints are enforced by ``marketmart.quality``, not by Parquet.

    Attributes:
        columns: Column names and Spark types, in file order.
        unique: Columns outside the primary key that must each be unique.
        not_null: Columns outside the primary key that must not be null.
        max_length: Maximum character length per column, ignoring trailing spaces.
        partition_by: A timestamp or yyyymmdd column used to partition the table by month.
        cluster_by: The join key by which rows are sorted, and optionally bucketed, in the files.
        lookup_by: Columns used for point lookups. Each gets Bloom filters, and files are sorted
            by the first unless ``cluster_by`` is set.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: str | None = None
    cluster_by: str | None = None
    lookup_by: tuple[str, ...] = ()

    @classmethod
    def of(cls, name: str, df: DataFrame) -> TableSpec:
        """Create a spec from the schema of ``df``, with no constraints."""
        return cls(name, dict(df.dtypes))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def required_columns(self) -> tuple[str, ...]:
        return self.primary_key + self.not_null

    @property
    def unique_keys(self) -> dict[str, tuple[str, ...]]:
        """The columns of the primary key and of each unique key, by constraint name."""
        keys = {f"pk_{self.name}": self.primary_key} if self.primary_key else {}
        return keys | {f"uq_{self.name}_{column}": (column,) for column in self.unique}
