"""Flatten declared extras into separate Parquet columns.

Parquet supports neither predicate pushdown nor column pruning on individual map keys. Each declared
key is therefore stored as the string column `extra_<key>`, and the stored `extras` map holds only
the remaining entries: keys that no report declares, and keys whose value is null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class ExtrasColumns:
    """The extras `keys` that a table stores as columns. All must be plain identifiers."""

    keys: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [f"extra_{key}" for key in self.keys]

    def split(self, df: DataFrame) -> DataFrame:
        """Move declared values from the map into columns. Rows already split are unchanged."""
        existing_cols = df.columns
        # Spark evaluates this expression once per row; a bare column would be re-read for each key.
        extras_expr = "IF(size(extras) > 0, extras, NULL)"
        flattened_exprs = (
            f"coalesce({extras_expr}['{key}'], {name if name in existing_cols else 'NULL'}) AS {name}"
            for key, name in zip(self.keys, self.names, strict=True)
        )
        is_undeclared = (
            f"k NOT IN ({', '.join(map(repr, self.keys))})" if self.keys else "true"
        )
        remaining_expr = (
            f"map_filter(extras, (k, v) -> v IS NULL OR {is_undeclared}) AS extras"
        )
        other_cols = (
            name for name in existing_cols if name not in ("extras", *self.names)
        )
        return df.selectExpr(*other_cols, remaining_expr, *flattened_exprs)

    def whole_map(self) -> Column:
        """Reconstruct the full `extras` map as it was before `split`."""
        entry_maps = (
            f"IF(extra_{k} IS NULL, map(), map('{k}', extra_{k}))" for k in self.keys
        )
        return expr(f"map_concat({', '.join((*entry_maps, 'extras'))})")

    def map_of(self, keys: Sequence[str]) -> Column:
        """Return a map containing only `keys`, with null values for keys missing from a row.

        The optimizer rewrites lookups in this map to column references, so it is never built.
        """
        value_exprs = {
            key: f"extra_{key}" if key in self.keys else f"extras['{key}']"
            for key in keys
        }
        return expr(
            f"map({', '.join(f'{key!r}, {value}' for key, value in value_exprs.items())})"
        )
