"""Apply lookup tables to a DataFrame: small ones as a map literal, larger ones with a join."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, lit, try_element_at, when

from curbledger.operators.joins import SizedTable

MAX_INLINE_ENTRIES = 256


class Lookup(ABC):
    """A string-to-string lookup that uses exact, case-sensitive matching."""

    @staticmethod
    def from_table(table: DataFrame, max_inline: int = MAX_INLINE_ENTRIES) -> "Lookup":
        """Build a lookup from a ``(key, value)`` table with unique keys and non-null values."""
        return Lookup.from_tables([table], max_inline)[0]

    @staticmethod
    def from_tables(
        tables: Sequence[DataFrame], max_inline: int = MAX_INLINE_ENTRIES
    ) -> list["Lookup"]:
        """Build one lookup per table, in a single job if they total at most ``max_inline`` rows."""
        indexed_dfs = (
            table.select(lit(index), "*") for index, table in enumerate(tables)
        )
        entries = reduce(DataFrame.union, indexed_dfs).coalesce(1).take(max_inline + 1)
        if len(entries) > max_inline:
            return [JoinedLookup(SizedTable.measure(table)) for table in tables]
        return [
            InlineLookup(
                {
                    key: value
                    for table_index, key, value in entries
                    if table_index == index
                }
            )
            for index in range(len(tables))
        ]

    @abstractmethod
    def find(self, df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
        """Add the looked-up value for each ``output column: key column`` pair, null if unmatched."""

    def replace(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace matching values in ``columns`` once, leaving unmatched values unchanged."""
        column_mapping = {f"{name}_replacement": name for name in columns}
        replacements = {
            name: coalesce(output_col, name)
            for output_col, name in column_mapping.items()
        }
        return (
            self.find(df, column_mapping)
            .withColumns(replacements)
            .drop(*column_mapping)
        )


@dataclass(frozen=True)
class InlineLookup(Lookup):
    """A small lookup embedded in the query plan as a single literal to avoid a join."""

    entries: Mapping[str, str]

    def find(self, df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
        lookup_map = from_json(
            lit(json.dumps(dict(self.entries))), "map<string,string>"
        )
        keys = [lit(key) for key in self.entries]

        def get_value(key_col: str) -> Column:
            # Map access is a linear scan, so skip unmatched keys with a hash-based check first.
            return when(col(key_col).isin(keys), try_element_at(lookup_map, key_col))

        return df.withColumns(
            {
                output_col: get_value(key_col)
                for output_col, key_col in column_mapping.items()
            }
        )


@dataclass(frozen=True)
class JoinedLookup(Lookup):
    """A lookup of any size, applied with a left join."""

    table: SizedTable

    def find(self, df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
        for output_col, key_col in column_mapping.items():
            joined_df = self.table.with_names(key_col, output_col).join_to(
                df, [key_col], "left"
            )
            df = joined_df.select(*df.columns, output_col)
        return df
