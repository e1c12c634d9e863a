"""Grouping records that share values, directly or through others.

Records are linked to the values they hold, not to each other, so a value that
thousands of records share costs one link per record. Groups then grow in
rounds: every group learns the smallest group that any of its values leads to
and joins it as a whole. Neighbouring groups merge in every round, so even long
chains need few. Each round is written to the shared folder: plans stay short,
and a lost executor repeats one round at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import upper_text
from ..session import new_work_dir


def comparable_text(col: Column) -> Column:
    """Text without outer spaces, inner runs of spaces as one, upper-cased; null if nothing is left."""
    text = upper_text(F.trim(F.regexp_replace(col, " +", " ")))
    return F.when(text != "", text)


def linked_groups(records: DataFrame, key: str, values: dict[str, list[Column]]) -> DataFrame:
    """``key``, ``GroupID`` (the smallest key of the group) and ``GroupSize`` of every record.

    ``values`` names the ways to be linked; two records are linked if all columns of one
    way are equal. A null in any of them links nothing. Keys are unique and not null.
    """
    spark = records.sparkSession
    folder = new_work_dir(spark, "linked-groups")

    def keep(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = reduce(DataFrame.unionByName, [
        records.select(F.col(key).alias("id"), F.struct(F.lit(way).alias("way"), F.array(*columns).alias("texts")).alias("value"))
        .where(~F.exists("value.texts", lambda text: text.isNull())) for way, columns in values.items()])
    shared = links.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("n > 1")
    # From here on, the smallest record that holds a value and the way stand for the value.
    links = keep(links.join(shared, "value").select("id", F.struct("value.way", "first").alias("value")), "links")
    groups = keep(links.select("id", F.col("id").alias("group")).distinct(), "groups-0")
    step = 0
    while True:
        step += 1
        held = links.join(groups, "id").select("group", "value").distinct()
        reach = held.groupBy("value").agg(F.min("group").alias("best"))
        # A group that has nowhere to go stays; one that joins another may be sent on with it at once.
        moves = keep(held.join(reach, "value").groupBy("group").agg(F.min("best").alias("best")), f"moves-{step}")
        if moves.where("best < group").isEmpty():
            break
        further = moves.select(F.col("group").alias("best"), F.col("best").alias("further"))
        groups = keep(groups.join(moves.join(further, "best"), "group").select("id", F.col("further").alias("group")), f"groups-{step}")
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    found = groups.join(sizes, "group").select(F.col("id").alias(key), "group", "size")
    return records.select(key).join(found, key, "left").select(
        key, F.coalesce("group", key).alias("GroupID"), F.coalesce("size", F.lit(1)).cast("long").alias("GroupSize"))


def linked_customers(customers: DataFrame) -> DataFrame:
    """Groups of customers that share an email, or both name and address."""
    rows = customers.select(F.col("customer_id").alias("CustomerID"), "email", "customer_name", "address")
    return linked_groups(rows, "CustomerID", {
        "email": [comparable_text(F.col("email"))],
        "household": [comparable_text(F.col("customer_name")), comparable_text(F.col("address"))]})


LINKED_CUSTOMERS_SQL = r"""
WITH RECURSIVE texts AS (
  SELECT customer_id AS id,
         nullif(replace(upper(trim(regexp_replace(email, ' +', ' ', 'g'))), 'ẞ', 'SS'), '') AS email,
         nullif(replace(upper(trim(regexp_replace(customer_name, ' +', ' ', 'g'))), 'ẞ', 'SS'), '') AS name,
         nullif(replace(upper(trim(regexp_replace(address, ' +', ' ', 'g'))), 'ẞ', 'SS'), '') AS address
  FROM bank_customer
),
links AS (
  SELECT a.id AS a, b.id AS b FROM texts a JOIN texts b ON a.email = b.email AND a.id <> b.id
  UNION
  SELECT a.id, b.id FROM texts a JOIN texts b ON a.name = b.name AND a.address = b.address AND a.id <> b.id
),
reach AS (
  SELECT id AS a, id AS b FROM texts
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
)
SELECT a AS CustomerID, min(b) AS GroupID, count(*) AS GroupSize FROM reach GROUP BY a
"""
