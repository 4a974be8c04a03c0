"""Column selection, validated dropping and renaming by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def quoted(name: str):
    """A column reference that treats dots in the name literally."""
    return F.col(f"`{name}`")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the integer and floating columns, in source order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep only integer and floating columns, in source order."""
    return df.select(*[quoted(c) for c in numeric_columns(df)])


def select_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Only the columns whose name ends with ``suffix``."""
    return df.select(*[quoted(c) for c in df.columns if c.endswith(suffix)])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop named columns; a name that is not a column is an error.

    ``DataFrame.drop`` ignores unknown names, which hides typos in column lists.
    """
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    drop = set(columns)
    return df.select(*[quoted(c) for c in df.columns if c not in drop])


def drop_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """All columns but those whose name ends with ``suffix``."""
    return drop_columns(df, [c for c in df.columns if c.endswith(suffix)])


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give every column a new name by position, which also separates duplicate names."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def split_target(df: DataFrame, target: str, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Features without the target, and the keys with the target alone."""
    return drop_columns(df, [target]), df.select(*keys, target)
