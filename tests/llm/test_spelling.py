"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random

from ledgerline.llm import spelling_variants as sv


def near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def brute_force(counts: dict[str, int]) -> list[tuple]:
    forms, near_counts = {}, {}
    for word, n in counts.items():
        others = [(-counts[o], o) for o in counts if near(word, o)]
        near_counts[word] = len(others)
        best = min(others, default=None)
        forms[word] = best[1] if best and -best[0] >= 2 * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, near_counts[word], counts.get(forms[word])))
    return sorted(rows)


def made_up_words(count: int) -> dict[str, int]:
    pick, found = random.Random(7), {}
    while len(found) < count:
        word = "".join(pick.choice("abenüß") for _ in range(pick.randint(5, 8)))
        found[word] = found.get(word, 0) + pick.choice([3, 3, 4, 7, 15, 40, 500])
    return found | {"x" * 5000: 9, "x" * 5001: 3, "x" * 4999 + "y": 3}


def test_groups_equal_brute_force(spark, monkeypatch):
    counts = made_up_words(700)
    words = spark.createDataFrame([(w, n, "clash") for w, n in [*counts.items(), (None, 5)]], "word string, n long, near string").repartition(3)
    for common in (sv.COMMON, 200, 20):  # without common grams, with some, with nearly all
        monkeypatch.setattr(sv, "COMMON", common)
        got = sorted(tuple(r) for r in sv.group_variants(words).select("word", "form", "root", "n", "n_near", "form_n").collect())
        assert got == brute_force(counts)
    assert sv.group_variants(words.limit(0)).count() == 0


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "w"), (2, "", "w"), (3, "Größe,GRÖßE größe\nshort tiny", "w"), (3, "größe", "w"), (None, "größe!", "w")],
                                 "doc_id long, text string, word string")
    assert sorted(map(tuple, sv.count_words(sv.extract_words(docs)).collect())) == [("größe", 4)]
    assert [tuple(r) for r in sv.spelling_variants(docs).collect()] == [("größe", None, "größe", 4, 0, None)]


def test_gram_lists_are_not_broadcast(spark, workdir):
    spark.createDataFrame([("letter", 5), ("better", 9)], "word string, n long").write.parquet(f"{workdir}/words")
    plan = sv.near_words(spark.read.parquet(f"{workdir}/words"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
