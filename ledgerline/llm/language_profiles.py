"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector: shifted by their place and multiplied. The sum of these
vectors over a text is its profile, the sum over the texts of a language that
language's. A text gets the language whose profile is nearest by cosine,
after what all languages have in common is taken away. No word list or
alphabet is needed, so any script works.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_batches import slices

SIZE = 512  # numbers in a vector
SEED = 20240607
DENSE = 1 << 24  # up to so many possible triples, a table finds the distinct ones; beyond, a sort
SLICE_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: its number if it is a letter, else 0."""
    return np.array([point if chr(point).isalpha() else 0 for point in range(0x110000)], np.int32)


@lru_cache(maxsize=20_000)
def _vector(letter: int) -> np.ndarray:
    """The random vector of a letter, the same in every task."""
    return np.random.default_rng([SEED, letter]).integers(0, 2, SIZE, np.int8) * np.int8(2) - np.int8(1)


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct letter triples of some texts, one row each; which one stands at
    each place; and where each text begins.

    Anything between two words, also at the ends, counts as one 0.
    """
    parts, bounds = [], [0]
    for text in texts:
        codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
        codes = np.concatenate(([0], codes, [0]))
        codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
        parts.append(codes if codes.any() else codes[:0])
        bounds.append(bounds[-1] + len(parts[-1]))
    codes = np.concatenate(parts)
    letters = np.flatnonzero(np.bincount(codes, minlength=1))
    place = np.zeros(letters.max(initial=0) + 1, np.int64)
    place[letters] = np.arange(len(letters))
    codes = place[codes]
    keys = np.zeros(len(codes), np.int64)  # the last two places of a text hold no triple
    keys[:-2] = (codes[:-2] * len(letters) + codes[1:-1]) * len(letters) + codes[2:]
    if len(letters) ** 3 <= DENSE:
        distinct = np.flatnonzero(np.bincount(keys, minlength=1))
        place = np.zeros(distinct.max(initial=0) + 1, np.int64)
        place[distinct] = np.arange(len(distinct))
        which = place[keys]
    else:
        distinct, which = np.unique(keys, return_inverse=True)
    triples = np.stack([distinct // len(letters) ** 2, distinct // len(letters) % len(letters), distinct % len(letters)], 1) if len(letters) else np.zeros((0, 3), np.int64)
    return letters[triples], which, np.array(bounds)


def _bind(triples: np.ndarray) -> np.ndarray:
    """The vectors of distinct triples, one row each."""
    bound = np.ones((len(triples), SIZE), np.int8)
    for place in range(3 if len(triples) else 0):
        letters, which = np.unique(triples[:, place], return_inverse=True)
        bound *= np.stack([np.roll(_vector(int(letter)), place) for letter in letters])[which]
    return bound


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The profile of every language among the rows that name one.

    Each task adds up its texts per language; Spark adds up the tasks. What
    reaches the driver is one vector per language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for rows in slices(batches, SLICE_BYTES):
            texts, langs = rows.column(1).to_pylist(), np.array(rows.column(0).to_pylist())
            for lang in np.unique(langs):
                triples, which, bounds = _grams([text for text, own in zip(texts, langs) if own == lang])
                whole = np.ones(len(which), bool)
                whole[bounds[1:] - 1] = whole[bounds[1:] - 2] = False
                counts = np.bincount(which[whole], minlength=len(triples)) if len(which) else np.zeros(len(triples))
                sums[str(lang)] = sums.get(str(lang), 0) + counts.astype(np.float64) @ _bind(triples)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "profile": [v.astype(np.int64) for v in sums.values()]})

    rows = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string").alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    parts = rows.mapInArrow(run, "lang string, profile array<bigint>").select("lang", F.posexplode("profile").alias("place", "value"))
    sums = parts.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    profiles = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("profile"))
    return {r["lang"]: np.array([v for _, v in r["profile"]], np.float64) for r in profiles.orderBy("lang").collect()}


def predict_languages(docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[Column], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score``, 0 to 1.

    A text that is null or has no letter gets ``und`` and 0, as does every text
    when no language was learned. Ties go to the first language by name. Only
    the text is looked at.
    """
    names = sorted(profiles)
    units = np.array([profiles[n] / max(np.linalg.norm(profiles[n]), 1e-9) for n in names]).reshape(len(names), SIZE)
    common = units.mean(0) if len(names) > 1 else np.zeros(SIZE)
    apart = (units - common) / np.maximum(np.linalg.norm(units - common, axis=1), 1e-9)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, SLICE_BYTES):
            triples, which, bounds = _grams(rows.column(rows.num_columns - 1).to_pylist())
            vectors = _bind(triples)
            langs, scores = [], []
            for start, end in zip(bounds[:-1], bounds[1:]):
                if start == end or not names:
                    langs.append("und")
                    scores.append(0.0)
                    continue
                counts = np.bincount(which[start:end - 2])
                used = np.flatnonzero(counts)
                own = counts[used].astype(np.float32) @ vectors[used]
                own = own / max(np.linalg.norm(own), 1e-9)
                own = own - common * (own @ common) / max(common @ common, 1e-9)
                near = apart @ own / max(np.linalg.norm(own), 1e-9)
                best = int(near.argmax())
                langs.append(names[best])
                scores.append(float(min(1.0, max(0.0, (1 + near[best]) / 2))))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(langs), pa.array(scores)], [*rows.schema.names[:-1], "lang_pred", "score"])

    rows = docs.select(*keep, F.col(text_col).alias("text for its language"))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{kept}lang_pred string, score double")


def language_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """The language of all documents, learned from three quarters of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out")
    return predict_languages(docs, learn_profiles(docs.where(~held_out)), [F.col("doc_id"), held_out])
