"""ledgerline: a Spark-native load of a retail bank's warehouse.

The library reads the bank's operational master tables and three overlapping
transaction feeds (database extract, CSV export, spreadsheet), builds a star
schema (customer, account and branch dimensions plus a transaction fact),
validates it, quarantines orphan transactions and upserts everything into a
Parquet warehouse whose tables switch atomically from one version to the next.
On the warehouse it answers daily-volume, balance and audit reports.

Everything is expressed with Spark DataFrames and SQL so that the work is
partitioned, shuffled and optimised by Spark; Python runs inside tasks only
where a format has no Spark reader (spreadsheet workbooks).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
