"""Quality rules as a ledger of failure bits.

Every text is measured once. Each rule that it fails sets one bit, and the bits
are stored next to the measurements. A policy is a named set of rules, that
is, a bit mask: applying another policy, or asking what a rule alone costs, is
then arithmetic on the ledger and never reads the texts again.

A null text has no words. Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8  # words in a window that counts as repeated when it occurs again

# Rules in the order of their bits; a new rule goes to the end. Percentages are
# compared as whole numbers, so that no rounding decides.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 and 100 * n_dup_lines > 30 * n_lines",
    "shouting": "2 * n_capitals > word_chars",
    "long_words": "word_chars > 40 * n_words",
}
# Policies keep their meaning for good; a change gets a new version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_words"),
    "prose-1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "shouting"),
}


def mask(rules) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _neighbours(values: Column, apart: int) -> Column:
    """Hash each value with the one ``apart`` places after it."""
    count = F.greatest(F.size(values) - apart, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), count), F.slice(values, F.lit(apart + 1), count),
                      lambda a, b: F.xxhash64(a, b))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of measurements per document: counts only, no text."""
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.select("id", F.filter(F.split("text", BLANKS), lambda w: w != "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\f\r"))) > 0).alias("lines"),
                       F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"),
                       F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"))
    # Texts are measured in steps, each passing on no more than the next one needs.
    counts = ["id", "n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines"]
    rows = rows.select("id", F.size("words").cast("long").alias("n_words"),
                       F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       F.col("n_symbols").cast("long").alias("n_symbols"), F.col("n_capitals").cast("long").alias("n_capitals"),
                       F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       _neighbours(F.col("words"), 1).alias("pairs"))
    rows = rows.select(*counts, _neighbours(F.col("pairs"), 2).alias("fours"))
    rows = rows.select(*counts, _neighbours(F.col("fours"), WINDOW // 2).alias("windows"))
    return rows.select(*counts, F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.col("windows")).alias("windows"))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and ``failed`` bits of every document; extra columns are left out.

    Empty and null texts fail ``few_words`` only. Repeated rows are judged alike.
    """
    rows = measure(docs, id_col, text_col)
    # Few texts repeat a window; for the others ``windows`` is null. Sorted by
    # hash, equal windows lie side by side; in order of their places, each
    # repeated one covers WINDOW words or as many as there are up to the next.
    rows = rows.withColumn("ordered", F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.withColumn("places", F.sort_array(F.array_compact(F.transform("ordered", lambda w, k: F.when(
        (w["h"] == F.get("ordered", k - 1)["h"]) | (w["h"] == F.get("ordered", k + 1)["h"]), w["i"])))))
    covered = F.aggregate(F.zip_with(F.slice("places", F.lit(2), F.size("places") - 1), F.slice("places", F.lit(1), F.size("places") - 1),
                                     lambda after, before: F.least(after - before, F.lit(WINDOW))),
                          F.lit(WINDOW), lambda total, words: total + words)
    rows = (rows.withColumn("n_repeat_words", F.when(F.size("places") > 0, covered).otherwise(0).cast("long"))
            .drop("windows", "ordered", "places"))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    rows = rows.withColumn("failed", reduce(Column.bitwiseOR, bits).cast("long"))
    # Unpacking the finished row keeps a later filter on it from being pushed
    # into the steps above, where every use of a column would repeat its work.
    done = F.struct(*[F.col(c) for c in rows.columns if c != "id"])
    return rows.select(F.col("id").alias(id_col), F.inline(F.array(done)))


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(mask(POLICIES[policy])) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those that it alone fails."""
    wanted = mask(POLICIES[policy])
    hits = F.col("failed").bitwiseAND(wanted)
    sets = ledger.groupBy(hits.alias("hits")).agg(F.count("*").alias("n"))  # at most one row per set of rules
    bits = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask([rule])).alias("bit")) for rule in POLICIES[policy]])
    return (sets.select("hits", "n", F.explode(bits).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("hits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("fails"),
                 F.sum(F.when(F.col("hits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("fails_alone")))


def keep_good(docs: DataFrame, policy: str = "prose-1", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass a policy, all columns unchanged."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    return rule_ledger(row, "row", "text").where(passes(policy)).select("row.*")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """The rule ledger of all documents, with the verdict of the current policy."""
    ledger = rule_ledger(spark.read.parquet(f"{tables}/documents.parquet"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base-1")).alias("base_failed"), passes("prose-1").alias("kept"), "n_lines", "n_capitals", "failed")
