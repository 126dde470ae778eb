"""Helpers for selecting, renaming and computing columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.errors import MissingInputError
from claimbook.functions.roles import Role


def column_named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def not_null(*names: str) -> Column:
    """Return a predicate requiring all columns to be non-null. Unlike ``dropna``, it is pushed down to the scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in names))


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once, even when reused downstream.

    The optimizer inlines a plain projection into every filter and branch that references it. It does not
    inline through a generator, so the values are produced by a single-row generator.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def select_by_role(df: DataFrame, **roles: Role) -> DataFrame:
    """Select the column matching each role, aliased to the keyword argument's name."""
    resolved = {alias: role.find(df.columns) for alias, role in roles.items()}
    missing_roles = [alias for alias, name in resolved.items() if name is None]
    if missing_roles:
        raise MissingInputError(f"no column for {missing_roles} among {df.columns}")
    return df.select(
        [column_named(name).alias(alias) for alias, name in resolved.items()]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
