"""Customer groups and typical amounts on made-up rows, against plain Python."""

from __future__ import annotations

import collections
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.linking import linked_customers
from ledgerline.plans.screening import typical_amounts, unusual_transactions


def groups(spark, rows):
    customers = spark.createDataFrame(rows, "customer_id long, customer_name string, address string, email string").repartition(5)
    return {r["CustomerID"]: (r["GroupID"], r["GroupSize"]) for r in linked_customers(customers).collect()}


def test_a_long_chain_and_a_value_that_thousands_share(spark):
    order = random.Random(3).sample(range(1, 51), 50)
    # Neighbours in the chain share an email and a household by turns.
    rows = [(i, f"n{(k + 1) // 2}", f"a{(k + 1) // 2}", f"e{k // 2}@x") for k, i in enumerate(order)]
    rows += [(1000 + k, f"other {k}", "b", "info@bank") for k in range(4000)]
    got = groups(spark, rows)
    assert {got[i] for i in order} == {(1, 50)}
    assert {got[1000 + k] for k in range(4000)} == {(1000, 4000)}


def test_values_are_compared_as_text(spark):
    got = groups(spark, [
        (1, "Anna  Groß", "Main St 1", None), (2, " ANNA GROSS", "main st  1 ", " "), (3, "Anna Gross", None, ""), (4, "Anna Gross", None, None),
        (5, None, "Main St 1", "A@x.org"), (6, None, "Main St 1", " a@X.org"), (7, "a@x.org", "a@x.org", "b@x.org")])
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 1), 4: (4, 1), 5: (5, 2), 6: (5, 2), 7: (7, 1)}
    assert groups(spark, []) == {}


def test_typical_amounts_equal_sorted_lists(spark):
    pick = random.Random(1)
    rows = [(account, Decimal(pick.choice([1, 5, 1234, 9999, 10000, 123456789]) * pick.randint(-9, 9)) / 100)
            for account in range(40) for _ in range(pick.randint(1, 30))]
    rows += [(77, Decimal("5.00"))] * 9 + [(77, Decimal("0.00"))] + [(88, Decimal("-9999999999999999.99"))] * 2 + [(None, Decimal(1)), (99, None)]
    amounts = collections.defaultdict(list)
    for account, amount in rows:
        if account is not None and amount is not None:
            amounts[account].append(abs(amount))
    history = spark.createDataFrame(rows, "AccountID long, Amount decimal(18,2)").repartition(3)
    got = {r["AccountID"]: (r["HistoryRows"], r["TypicalAmount"]) for r in typical_amounts(history).collect()}
    assert got == {account: (len(values), sorted(values)[(len(values) - 1) // 2]) for account, values in amounts.items()}


def test_only_new_and_much_larger_amounts_are_unusual(spark):
    schema = "TransactionID long, AccountID long, TransactionDate date, Amount decimal(18,2)"

    def rows(*values):
        return spark.createDataFrame([(i, account, None, None if amount is None else Decimal(amount)) for i, account, amount in values], schema)

    stored = rows(*[(i, 1, 2) for i in range(10)], *[(i, 2, 2) for i in range(20, 29)])
    new = rows((5, 1, 900), (30, 1, 100), (31, 1, "-100.01"), (32, 2, 900), (33, 1, None), (34, None, 900))
    found = unusual_transactions(new, stored)
    assert [(r["TransactionID"], r["TypicalAmount"], r["HistoryRows"]) for r in found.collect()] == [(31, 2, 10)]
    assert unusual_transactions(new.where(F.lit(False)), stored).count() == 0
