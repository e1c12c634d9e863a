"""Grouping the spelling variants of a corpus' words with an index of variable-length grams.

Two words are near if one inserted, deleted or replaced letter makes them equal. They
are found by the grams that they share. Short grams occur in very many words, so the
dictionary of grams is pruned by frequency: a gram that is common is
left for the longer ones that begin with it. From every letter of a word starts exactly one
gram of the dictionary, the shortest that is not common.

One changed letter affects only the grams that cover it. Their largest number over
all letters is the word's bound: of so many grams and one more, one is in every near word as well, at the same
distance from the beginning or from the end. So each word enters the lists of its rarest grams only, one more
than its bound. Words that meet in a list are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir

SHORTEST, LONGEST = 2, 5  # letters of a gram, word ends included
COMMON = 1 << 16          # a gram is common if it is more than one in so many of its length
EDGE = "\n"               # stands before and after every word


def grams(word: str, common: dict[str, int]) -> list[str]:
    """The gram that starts at each letter of a word and at its front edge: the shortest that is not common."""
    marked = EDGE + word + EDGE
    found = []
    for start in range(len(marked) - SHORTEST + 1):
        end = start + SHORTEST
        while end < len(marked) and end - start < LONGEST and marked[start:end] in common:
            end += 1
        found.append(marked[start:end])
    return found


def most_affected(pieces: list[str]) -> int:
    """How many grams of a word one changed letter affects at most; ``pieces`` start one letter after another."""
    change = [0] * (len(pieces) + LONGEST + 1)
    for start, piece in enumerate(pieces):
        change[max(start, 1)] += 1
        change[min(start + len(piece), len(pieces))] -= 1  # the edges cannot change
    most = now = 0
    for step in change:
        now += step
        most = max(most, now)
    return most


def entries(word: str, common: dict[str, int]) -> list[tuple[str, int]]:
    """The gram lists that a word enters: rarest grams with their distance from the front (0 and up) and from the end (below 0)."""
    pieces = grams(word, common)
    rarest = sorted(range(len(pieces)), key=lambda start: (common.get(pieces[start], 0), pieces[start], start))
    return [(pieces[start], place) for start in rarest[:most_affected(pieces) + 1] for place in (start, start - len(pieces) - 1)]


def common_grams(words: DataFrame) -> dict[str, int]:
    """Grams that are more than one in ``COMMON`` of their length, with their numbers; at most ``COMMON`` of each length."""
    marked = F.concat(F.lit(EDGE), "word", F.lit(EDGE))
    found = {}
    for size in range(SHORTEST, LONGEST + 1):
        cut = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") + 3 - size), lambda at: F.substr(marked, at, F.lit(size)))).alias("gram"))
        counted = cut.groupBy("gram").agg(F.count("*").alias("n"))
        total = words.agg(F.sum(F.length("word") + 3 - size)).first()[0] or 0
        found |= {r["gram"]: r["n"] for r in counted.where(F.col("n") > total / COMMON).collect()}
    return found


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, in both directions: ``word``, ``near`` and ``near_n``; ``words`` has ``word`` and ``n``.

    Words are distinct and have at least ``LONGEST`` letters.
    """
    common = words.sparkSession.sparkContext.broadcast(common_grams(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(gram, place, row) for row, word in enumerate(batch.column(0).to_pylist()) for gram, place in entries(word, common.value)]
            if found:
                texts, places, rows = zip(*found)
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(texts), pa.array(places, pa.int32()), *taken.columns], ["gram", "place", "word", "n"])

    lists = words.select("word", "n").mapInArrow(run, "gram string, place int, word string, n bigint")
    others = lists.withColumnsRenamed({"word": "other", "n": "other_n"})
    near = ((F.col("word") < F.col("other")) & F.abs(F.length("word") - F.length("other")).between(0, 1)
            & (F.levenshtein("word", "other", 1) == 1))
    # A word enters many lists, so they are far larger than the words' files, from which Spark would guess that they can be broadcast.
    pairs = lists.join(others.hint("merge"), ["gram", "place"]).where(near).select("word", "n", "other", "other_n").distinct()
    return pairs.select(F.explode(F.array(F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
                                          F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("p")).select("p.*")


def group_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word; ``words`` has distinct ``word`` and ``n``.

    A word's form is its most frequent near word (ties: the smallest), if that is at
    least ``ratio`` times as frequent as the word; else null. The root is where the forms lead to in the end. Null words are left out.
    """
    spark = words.sparkSession
    folder = new_work_dir(spark, "spelling")

    def keep(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = keep(words.where("word is not null").select("word", "n"), "words")
    best = (near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")))
    good = -F.col("best.order") >= ratio * F.col("n")
    forms = keep(words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                         F.when(good, F.col("best.near")).alias("form"), F.when(good, -F.col("best.order")).alias("form_n")), "forms")
    # A form is more frequent than its word, so there are no circles; every round doubles how far a word can see.
    ahead = keep(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots-0")
    step = 0
    while True:
        step += 1
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = keep(ahead.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
                     f"roots-{step}")
        if ahead.where("moved").isEmpty():
            break
        ahead = ahead.drop("moved")
    return forms.join(ahead.drop("moved").hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def extract_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``word`` of every word in the texts: unbroken runs of Latin letters, A to Z in lower case.

    Null and empty texts have none; repeated rows give theirs each time.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.translate(text_col, capitals, capitals.lower())
    return docs.select(id_col, F.explode(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def count_words(words: DataFrame, shortest: int = LONGEST, fewest: int = 3) -> DataFrame:
    """``word`` and ``n`` for each word of ``shortest`` letters or more that occurs ``fewest`` times or more."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The words of some documents, each with the more frequent spelling that it is a variant of (see ``group_variants``)."""
    return group_variants(count_words(extract_words(docs, id_col, text_col)))
