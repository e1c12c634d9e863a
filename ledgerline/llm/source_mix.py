"""Mixing sources to target token counts by entropy balancing.

Every document gets a rate: how often the mix should repeat it. Among all
rates between 0 and ``MAX_COPIES`` that give each source its target number of
words, the ones nearest to "take everything once" (least relative entropy) are
an exponential tilt of the document's size,

    rate = MAX_COPIES / (1 + exp(-multiplier * size / mean size)),

with one multiplier per source. The multipliers solve a convex dual problem,
by Newton steps that each sum over all documents on the cluster. The rates are
then rounded to whole copies: size class by size class from the largest down,
carrying what is missing over to the next smaller class, so that a source's
mix misses its target by about one small document.

Only one row per source, and a bounded number of size classes per source, is
ever brought together; documents of a hot source or a hot size stay spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir

MAX_COPIES = 2
WORD = r"[^\x20\x09-\x0D]+"
SALTS = 256
SIZE_BITS = 8          # size classes keep this many leading binary digits
RATE_UNIT = 1 << 20    # rates are summed as whole numbers, so sums do not depend on task order
NEWTON_STEPS = 80
TOLERANCE = 1e-6


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """Id, source key, size in words and size class of every document.

    The source key puts "=" before the name, which leaves "" for a null source.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    return (docs.select(F.col(id_col).alias("id"), size.alias("size"),
                        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"))
            .withColumn("cut", F.greatest(F.length(F.bin("size")) - SIZE_BITS, F.lit(0)))
            .withColumn("level", F.expr("shiftleft(shiftright(size, cut), cut)")).drop("cut"))


def share_targets(sources: DataFrame, weights: Column, share: float) -> DataFrame:
    """Add ``target``: the words each source gives to a mix of ``share`` times all words.

    The words are dealt out by weight; no source gives more than ``MAX_COPIES``
    times what it has, and the excess goes to the others by weight. With the
    sources in order of the words they have per unit of weight, those that hit
    their limit come first, which leaves the words per unit of weight of the
    others as the largest quotient met on the way. There is one row per source
    here, so one ordered pass over them is cheap.
    """
    limit = F.col("source_size") * MAX_COPIES
    before = Window.orderBy("room", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    return (sources.withColumn("weight", weights.cast("double")).withColumn("room", limit / F.col("weight"))
            .withColumn("given", F.coalesce(F.sum(limit).over(before), F.lit(0)))
            .withColumn("used", F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("level", (F.sum("source_size").over(everything) * share - F.col("given"))
                        / (F.sum("weight").over(everything) - F.col("used")))
            .withColumn("target", F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "n_docs", "target"))


def by_turns(weights: list[int]) -> Column:
    """Weights that repeat over the sources in order of their names, no name last."""
    order = Window.orderBy(F.col("source") == "", "source")
    turns = F.array(*[F.lit(w) for w in weights])
    return F.element_at(turns, (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))


def _rate(multiplier: Column) -> Column:
    """The rate of a size class, in whole ``RATE_UNIT`` parts."""
    tilt = MAX_COPIES / (1 + F.exp(-multiplier * F.col("x")))
    return F.round(F.when(F.col("full"), F.lit(float(MAX_COPIES))).otherwise(tilt) * RATE_UNIT).cast("long")


def solve_multipliers(classes: DataFrame, sources: DataFrame, folder: str) -> DataFrame:
    """One multiplier per source, by Newton steps kept inside a shrinking bracket.

    ``classes`` has one row per source and size class. Every step sums the
    words and their derivative over the classes of all sources at once and
    writes the small table of multipliers, which cuts the lineage. A source whose
    target is all it can give needs no multiplier (``full``).
    """
    spark = classes.sparkSession
    none = F.lit(None).cast("double")
    state = sources.select("source", "source_size", "n_docs", "target",
                           (F.col("target") >= F.col("source_size") * MAX_COPIES).alias("full"),
                           F.lit(0.0).alias("multiplier"), none.alias("low"), none.alias("high"), F.lit(1.0).alias("miss"))
    for step in range(NEWTON_STEPS):
        state.write.parquet(f"{folder}/multipliers-{step}")
        state = spark.read.parquet(f"{folder}/multipliers-{step}")
        if (state.where("not full").agg(F.max("miss")).first()[0] or 0) < TOLERANCE:
            break
        part = _rate(F.col("multiplier")).cast("decimal(20,0)")
        slope = (part / RATE_UNIT * (1 - part / (RATE_UNIT * MAX_COPIES)) * F.col("x") * RATE_UNIT).cast("decimal(20,0)")
        sums = (classes.join(state, "source").withColumn("x", _relative_size())
                .groupBy("source").agg(F.sum(part * F.col("words")).cast("double").alias("taken"),
                                       F.sum(slope * F.col("words")).cast("double").alias("slope")))
        m, low, high = F.col("multiplier"), F.col("low"), F.col("high")
        state = (state.join(sums, "source").withColumn("off", F.col("taken") / RATE_UNIT - F.col("target"))
                 .withColumn("low", F.when(F.col("off") < 0, m).otherwise(low))
                 .withColumn("high", F.when(F.col("off") < 0, high).otherwise(m))
                 .withColumn("next", m - F.col("off") * RATE_UNIT / F.greatest("slope", F.lit(1.0)))
                 .withColumn("multiplier", F.when((F.col("next") > F.coalesce(low, m - 4 - F.abs(m)))
                                                  & (F.col("next") < F.coalesce(high, m + 4 + F.abs(m))), F.col("next"))
                             .otherwise((F.coalesce(low, m - 4 - F.abs(m)) + F.coalesce(high, m + 4 + F.abs(m))) / 2))
                 .withColumn("miss", F.abs("off") / F.greatest("target", F.lit(1.0)))
                 .select(*state.columns))
    return state


def _relative_size() -> Column:
    """A size class's size against the mean size of its source."""
    return F.col("level") * F.col("n_docs") / F.greatest("source_size", F.lit(1))


def class_copies(classes: DataFrame, solved: DataFrame) -> DataFrame:
    """How many copies each size class gives, so that its source meets its target.

    A source has at most a few thousand size classes, whatever its size.
    """
    rated = classes.join(solved, "source").withColumn("x", _relative_size())
    lists = (rated.withColumn("want", _rate(F.col("multiplier")) * F.col("words") / RATE_UNIT)
             .groupBy("source", "source_size", "target")
             .agg(F.sort_array(F.collect_list(F.struct("level", "n", "words", "want")), asc=False).alias("classes")))

    def give(so_far, one):
        mean = F.greatest(one["words"] / one["n"], F.lit(1.0))
        copies = F.when(one["words"] == 0, one["n"]).otherwise(
            F.greatest(F.lit(0), F.least(one["n"] * MAX_COPIES, F.round((one["want"] + so_far["carry"]) / mean).cast("long"))))
        return F.struct((so_far["carry"] + one["want"] - copies * mean).alias("carry"),
                        F.concat(so_far["given"], F.array(F.struct(one["level"].alias("level"), one["n"].alias("n"),
                                                                   copies.cast("long").alias("copies")))).alias("given"))

    start = F.struct(F.lit(0.0).alias("carry"),
                     F.array().cast("array<struct<level:bigint,n:bigint,copies:bigint>>").alias("given"))
    return (lists.select("source", "source_size", "target",
                         F.explode(F.aggregate("classes", start, give)["given"]).alias("g"))
            .select("source", "source_size", "target", "g.level", "g.n", "g.copies"))


def mix_sources(docs: DataFrame, weights: Column, share: float, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes every document.

    ``weights`` is a column over one row per source (see ``by_turns``) and
    ``share`` the size of the mix against all words. Returns ``id_col``,
    ``size`` (words; null text 0), ``source_size``, ``target``, ``copies`` (0 to
    ``MAX_COPIES``) and ``taken`` (copies times size). Documents without words
    are taken once. Which documents of a size class get the odd copies
    depends on a hash of the id alone, so reruns agree; of rows that repeat an
    id, any may get it. An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "mix")
    sized_documents(docs, id_col, text_col, source_col).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes").withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    sized.groupBy("source", "level").agg(F.count("*").alias("n"), F.sum("size").alias("words")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    sources = classes.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("n").alias("n_docs"))
    solved = solve_multipliers(classes, share_targets(sources, weights, share), folder)

    # The odd copies of a size class are dealt to its salts by their share, and
    # inside a salt to the first documents in hash order.
    up_to = Window.partitionBy("source", "level").orderBy("salt")
    odd = F.pmod("copies", "n").cast("decimal(19,0)")
    quotas = (sized.groupBy("source", "level", "salt").agg(F.count("*").alias("here"))
              .withColumn("seen", F.sum("here").over(up_to))
              .join(class_copies(classes, solved), ["source", "level"])
              .withColumn("odd", F.floor(odd * F.col("seen") / F.col("n")) - F.floor(odd * (F.col("seen") - F.col("here")) / F.col("n")))
              .select("source", "level", "salt", "source_size", "target", "odd", F.floor(F.col("copies") / F.col("n")).alias("each")))
    order = Window.partitionBy("source", "level", "salt").orderBy(F.xxhash64("id", F.lit(1)), "id")
    return (sized.withColumn("place", F.row_number().over(order)).join(quotas, ["source", "level", "salt"])
            .withColumn("copies", (F.col("each") + (F.col("place") <= F.col("odd")).cast("int")).cast("long"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def repeat_documents(docs: DataFrame, weights: Column, share: float, id_col: str = "doc_id",
                     text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its copies say, all columns unchanged.

    Rows that share an id are told apart by their text's length in words only,
    and get the same number of copies if that is equal too.
    """
    mixed = mix_sources(docs, weights, share, id_col, text_col, source_col)
    copies = mixed.groupBy(F.col(id_col).alias("mixed id"), F.col("size").alias("mixed size")).agg(F.max("copies").alias("copies"))
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("row id"), size.alias("row size"))
    return (rows.join(copies, F.col("row id").eqNullSafe(F.col("mixed id")) & (F.col("row size") == F.col("mixed size")))
            .select("row", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))).select("row.*"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """A mix half as large again as the corpus, its sources weighted 3, 1, 2 in turn."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"), by_turns([3, 1, 2]), 1.5)
