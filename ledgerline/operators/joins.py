"""Reference joins: flattening, lookups, and splitting rows by reference.

No join here forces a broadcast of a table that grows with the data. Spark's
planner broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and, with adaptive execution, one
whose measured shuffle output is small; otherwise the join shuffles, and the
adaptive skew handling splits the partitions of hot keys (the settlement
account, the digital-channel branch) into several tasks. It can split only a
shuffle that feeds the join directly, which ``attach_owner`` sees to. Only the state and
city tables, whose size is fixed by the bank's geography, are hinted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_hierarchy(customers: DataFrame, cities: DataFrame, states: DataFrame,
                   null_safe: bool = False) -> DataFrame:
    """Customers with the raw names of their city and state.

    Every customer is kept; a null or unmatched key gives null names. With
    ``null_safe`` a null key matches a null key, as an in-memory merge would.
    """
    city = F.broadcast(cities.select(F.col("city_id").alias("_city_id"), "city_name",
                                     F.col("state_id").alias("_state_id")))
    state = F.broadcast(states.select(F.col("state_id").alias("_sid"), "state_name"))

    def eq(a, b):
        return a.eqNullSafe(b) if null_safe else a == b

    return (customers
            .join(city, eq(customers["city_id"], city["_city_id"]), "left")
            .join(state, eq(F.col("_state_id"), state["_sid"]), "left")
            .select(*customers.columns, "city_name", "state_name"))


def attach_owner(transactions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Transactions with ``customer_id`` and ``account_known`` from a one-row-per-account lookup.

    The lookup comes out of a grouping by its account ids, already partitioned
    by them. Joining on the id and its hash makes Spark shuffle it again, right
    below the join, so that a hot account's transactions can be split over tasks.
    The hash is part of the condition, not a column, so it is never shuffled itself.
    """
    owners = lookup.select(F.col("account_id").alias("_account"), "customer_id", F.lit(True).alias("_known"))
    same = ((F.col("account_id") == F.col("_account"))
            & (F.xxhash64("account_id") == F.xxhash64("_account")))
    return (transactions.join(owners, same, "left")
            .withColumn("account_known", F.coalesce("_known", F.lit(False)))
            .drop("_account", "_known"))


def rows_without_parent(rows: DataFrame, column: str, parents: DataFrame,
                        parent_column: str, include_null: bool) -> DataFrame:
    """Rows whose ``column`` value has no parent (anti join).

    ``include_null`` decides whether rows with a null value count as orphans.
    """
    keys = parents.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    orphans = rows.join(keys, column, "left_anti")
    if not include_null:
        orphans = orphans.where(F.col(column).isNotNull())
    return orphans.select(*rows.columns)


def missing_parent_values(rows: DataFrame, column: str, parents: DataFrame,
                          parent_column: str) -> DataFrame:
    """Distinct non-null values of ``column`` absent from the parent column.

    Values are de-duplicated before the anti join, so a hot value costs one
    row rather than all of its rows.
    """
    values = rows.select(column).where(F.col(column).isNotNull()).distinct()
    keys = parents.select(F.col(parent_column).alias(column))
    return values.join(keys, column, "left_anti")
