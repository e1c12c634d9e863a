"""Corpus operators on small made-up texts, against brute force and the tokenizer libraries."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (exact_copies, language_profiles, near_copies, piece_encoding, quality_rules, source_mix, surrogates,
                            text_model, token_counts)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, row long"
_choice = random.Random(4)
WORDS = ["".join(_choice.choice("aeioulnrst") for _ in range(_choice.randint(2, 7))) for _ in range(300)]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Odd rows: nulls, empty and blank texts, repeated rows, ties, a very long text."""
    base = prose(1, 200)
    near = base.split()
    near[100] = "other"
    odd = [(1, None), (2, ""), (3, " \t\n"), (4, base), (5, base), (5, base), (6, " ".join(near)), (None, "no id here"), (None, base),
           (7, "x" * 300_000), (8, (prose(2, 30) + "\n") * 5), (9, "two words"), (10, "Two  words"), (11, prose(3, 30_000)), (12, "日本語 ▁ <s> 😀\x00 é")]
    return [(i, t, "xx", None if n % 3 == 0 else f"s{n % 3}", "clash", n) for n, (i, t) in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


def test_exact_copies(docs, texts):
    groups = collections.defaultdict(list)
    for i, text, *_ in texts:
        groups[text or ""].append(i)
    want = sorted((str(i), str(max((x for x in groups[t or ""] if x), default=None)), len(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in texts)
    got = exact_copies.label_copies(docs).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in got) == want
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_copies.label_copies(docs.limit(0)).count() == exact_copies.drop_copies(docs.limit(0)).count() == 0


def test_quality_measurements(docs, texts):
    def measured(text):
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)

    ledger = quality_rules.rule_ledger(docs)
    got = sorted((str(r["doc_id"]), r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) for r in ledger.collect())
    assert got == sorted((str(i), *measured(t or "")) for i, t, *_ in texts)
    alone = {r["rule"]: (r["fails"], r["fails_alone"]) for r in quality_rules.ablation(ledger, "base-1").collect()}
    assert alone == {"few_words": (8, 8), "repeated_words": (1, 1)}
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(n, prose(n, 5 + n * n % 90), "", None if n % 4 == 3 else f"s{n % 4}") for n in range(800)]
    docs = spark.createDataFrame([*rows, (900, None, "", "s0"), (900, None, "", "s0")], "doc_id long, text string, lang string, source string")
    first = source_mix.mix_sources(docs, source_mix.by_turns([3, 1, 2]), 1.5)
    got = first.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()
    assert len(got) == 4 and all(abs(r["taken"] - r["target"]) <= 10 and r["most"] <= 2 for r in got)
    assert abs(sum(r["target"] for r in got) - 1.5 * sum(r["source_size"] for r in got)) < 1
    again = source_mix.mix_sources(docs.repartition(7), source_mix.by_turns([3, 1, 2]), 1.5)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert source_mix.mix_sources(docs.limit(0), source_mix.by_turns([1]), 1.0).count() == 0


def test_encoding_equals_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    pick = random.Random(5)
    table = piece_encoding.load_table(open(path, "rb").read())
    for text in ["".join(pick.choice("ab  ▁\n.,the19éß漢😀<s>") for _ in range(pick.randint(0, 40))) for _ in range(3000)]:
        assert table.encode(text) == library.encode(text, add_eos=True), repr(text)
    got = piece_encoding.encode_documents(docs.where("doc_id <> 7"), path).collect()
    want = {i: library.encode(t or "", add_eos=True) for i, t, *_ in texts}
    assert all(r["ids"] == want[r["doc_id"]] and r["decoded"] == library.decode(want[r["doc_id"]]) for r in got)


def test_token_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, pick = Tokenizer.from_file(path), random.Random(6)
    odd = ["".join(pick.choice("a b\n\t \x85\x1c's.<|endoftext|>") for _ in range(30)) for _ in range(3000)] + ["a <|endoftext|> b"]
    assert token_counts.lengths(odd, open(path, "rb").read()) == [len(e) for e in library.encode_batch(odd, add_special_tokens=False)]
    want = sorted((str(i), len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t, *_ in texts)
    assert sorted((str(r[0]), r[1], r[2]) for r in token_counts.count_tokens(docs, path).collect()) == want


def test_near_copies_equal_a_comparison_of_all_pairs(spark, docs, texts):
    """One text with many copies that each change a few words, so that copies differ more among themselves."""
    rows, base = [(i, t) for i, t, *_ in texts], prose(50, 150).split()
    for n in range(100, 160):
        copy, pick = list(base), random.Random(n)
        for _ in range(pick.randint(1, 4)):
            copy[pick.randrange(len(copy))] = f"w{n}"
        rows.append((n, " ".join(copy)))

    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [(i, shingles(t)) for i, t in rows]
    label = {i: i for i, _ in sets if i is not None}
    for _ in range(6):
        for i, a in sets:
            for j, b in sets:
                if i and j and a & b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = near_copies.label_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id is not null").collect()
    assert {(r["doc_id"], r["component_id"]) for r in got} == set(label.items())
    assert sorted((r["doc_id"], r["n_shingles"]) for r in got) == sorted((i, len(s)) for i, s in sets if i is not None)
    assert near_copies.label_near_copies(docs.limit(0)).count() == 0


def test_near_copies_among_texts_on_one_template(spark):
    """Made-up texts that all resemble each other, but are near copies in pairs only."""
    base, pick, changes = prose(60, 604).split(), random.Random(61), []
    for pair in range(300):
        places = pick.sample(range(5, 600, 5), 20)
        changes += [dict.fromkeys(places[:4], f"p{pair}") | dict.fromkeys(own, f"w{pair}-{own[0]}") for own in (places[4:12], places[12:])]
    rows = [(n, " ".join(c.get(k, w) for k, w in enumerate(base))) for n, c in enumerate(changes)]
    label = list(range(len(rows)))
    for j, b in enumerate(changes):
        for i, a in enumerate(changes[:j]):
            both = 600 - 5 * len({k for k in a.keys() | b.keys() if a.get(k) != b.get(k)})  # every changed word is in five shingles
            if 100 * both >= 75 * (1200 - both):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert len(set(label)) > 250
    got = near_copies.label_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(label))


def test_near_copies_meet_in_the_most_crowded_regions(spark, monkeypatch):
    """Made-up texts on one template, each with one near copy; regions count as crowded by hundreds of thousands."""
    monkeypatch.setattr(near_copies, "CROWDED", 0.1)
    base, pick, rows = prose(62, 604).split(), random.Random(63), []
    for pair in range(200):
        text = list(base)
        for place in pick.sample(range(5, 600, 5), 12):
            text[place] = f"p{pair}"
        rows += [(2 * pair, " ".join(text)), (2 * pair + 1, " ".join([*text, "end"]))]
    signed = near_copies.sign(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    steps = near_copies._Steps(spark)
    signed, apart = signed.select("id", "signature"), signed.selectExpr("id", "id as label")
    pairs = near_copies.region_pairs(near_copies.regions(signed, steps), apart, steps)
    found = near_copies._alike(pairs, signed, near_copies.LIKELY).where("a % 2 = 0 and b = a + 1").count()
    assert found == 200


def test_surrogates_keep_format_and_distinctness(docs):
    # All personal data below is made up for the test.
    key, text = b"test", "Frau Anna Kern, anna.kern@mail.example.com, +1 (743) 555-3824, 10.20.30.40, card 4111 1111 1111 1111, IBAN DE89 3704 0044 0532 0130 00"
    changed, found = surrogates.replace_private(text, key)
    assert [e["kind"] for e in found] == ["person", "email", "phone", "address", "card", "iban"]
    assert not any(part in changed for part in ("Anna", "anna.kern", "555-3824", "10.20.30.40", "4111 1111", "DE89"))
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", changed) and surrogates.replace_private(text, key)[0] == changed
    assert len({surrogates.permute(f"{n:04d}", key, "x") for n in range(10_000)}) == 10_000
    replaced = surrogates.replace_in_documents(docs, key)
    before = docs.select("row", "text").collect()
    assert sorted(map(str, [r["text"] for r in before])) == sorted(str(r["text"]) for r in replaced.collect())


def test_surrogates_inside_rejected_matches():
    """Made-up numbers beside others that seem to belong to them."""
    for text, value in (("12 4111111111111111", "4111111111111111"), ("ES91 2100 0418 4502 0005 1332 EUR", "ES91 2100 0418 4502 0005 1332"),
                        ("4111 1111 1111 1111 27", "4111 1111 1111 1111"), ("555 123 4567 555 123 4568", "555 123 4567")):
        changed, found = surrogates.replace_private(text, b"k")
        assert value not in changed and text[found[0]["start"]:found[0]["end"]] == value and len(changed) == len(text)


def test_surrogates_of_all_mentions_of_a_person(spark):
    """Made-up persons, with and without titles."""
    text = "Kern came. Frau Anna Kern said no. Anna Kern's car and Kern, too. Then Peter Holm left, and Holm slept. Kernel."
    changed, found = surrogates.replace_private(text, b"k")
    assert not re.search(r"\b(Anna|Kern|Peter|Holm)\b", changed) and changed.endswith(" slept. Kernel.") and " said no. " in changed
    spans = collections.defaultdict(set)
    for one in found:
        spans[text[one["start"]:one["end"]]].add(one["surrogate"])
    assert set(spans) == {"Kern", "Anna Kern", "Peter Holm", "Holm"} and all(len(names) == 1 for names in spans.values())
    assert min(spans["Anna Kern"]).endswith(" " + min(spans["Kern"]))
    names = [a + b + c + d for a in "BDKLMPR" for b in "aeiou" for c in "lnrs" for d in "aeiou"] + [n for names in surrogates.GIVEN.values() for n in names]
    people = spark.createDataFrame([(n, f"{title} {name} Kern") for n, name in enumerate(names) for title in [("Herr", "Frau")[n % 2]]], "doc_id long, text string")
    replaced = surrogates.replace_with_digests(people, b"k")
    assert replaced.where("size(entities) = 1").count() == len(names) and surrogates.collisions(replaced).isEmpty()
    same = replaced.withColumn("entities", F.expr("transform(entities, e -> struct(e.kind, e.start, e.end, 'X' as surrogate, e.value))"))
    assert surrogates.collisions(same).count() == 1


def test_surrogates_in_any_script_spacing_and_case():
    """Made-up names and numbers."""
    for name in ("王伟", "Żółć", "Đỗ", "Öz", "Ng", "Иванова", "Παπάς", "כהן"):
        text = f"Frau {name} came."
        changed, found = surrogates.replace_private(text, b"k")
        assert len(found) == 1 and name not in changed and len(changed) == len(text)
    short = [a + b for a in "bcdfghjklmnpqrstvwxyz" for b in "aeiou"]
    for key in (b"1", b"2", b"3"):
        changed = [surrogates.permute(name, key, "name") for name in short]
        assert sorted(changed) == short and not any(map(str.__eq__, changed, short))
    for kind, one, other in (("card", "4111 1111 1111 1111", "4111-1111-1111-1111"), ("phone", "+49 170 555 1234", "+491705551234"),
                             ("iban", "DE89 3704 0044 0532 0130 00", "DE89370400440532013000"), ("person", "Anna Kern", "ANNA KERN")):
        both = [surrogates.surrogate(value, kind, b"k") for value in (one, other)]
        assert re.sub("[ -]", "", both[0]).upper() == re.sub("[ -]", "", both[1]).upper() and both[0] != one
    assert surrogates.replace_private("Dr. Kern met KERN.", b"k")[1][1]["start"] == 13


def test_surrogates_take_linear_time_on_encoded_text():
    start = time.process_time()
    surrogates.replace_private("%D0%BF" * 100_000, b"k")
    assert time.process_time() - start < 5


def test_text_model_beats_word_counts(spark):
    """Two made-up languages: the words before tell which one goes on."""
    def sentence(n):
        pick, ending = random.Random(n), "ou" if n % 2 else "st"
        return " ".join(pick.choice(WORDS[:40]) + ending for _ in range(60))

    docs = spark.createDataFrame([(n, sentence(n)) for n in range(400)], "doc_id long, text string")
    training = docs.where("doc_id < 300")
    counts = text_model.count_words(training.select("text")).cache()
    model = text_model.train(training, F.col("doc_id"), "text", counts)
    assert model.leaf_tokens.sum() == 300 * 61
    odd = docs.where("doc_id >= 300").union(spark.createDataFrame([(None, None), (1, ""), (1, "")], docs.schema))
    got = text_model.score_texts(odd, model, counts, "doc_id", "text").collect()
    assert len(got) == 103 and sum(r["n_tokens"] == 1 for r in got) == 3
    assert sum(r["score"] for r in got) > sum(r["base_score"] for r in got)


def test_text_model_counts_equal_plain_counting(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(text_model, "FREQUENT", 20)  # so that most words are joined
    words = {n: [*re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(WORD.findall(t or ""))).split(" "), "\n"] for n, (_, t, *_) in enumerate(texts)}
    words = {n: [w for w in one if w] for n, one in words.items()}
    learned = collections.Counter(w for n in words if n % 2 for w in words[n])
    training = docs.where("row % 2 = 1")
    counts = text_model.count_words(training.select(F.coalesce("text", F.lit("")).alias("text"))).cache()
    model = text_model.train(training, F.col("row"), "text", counts)
    total = sum(learned.values()) + 0.1 * (len(learned) + 1)
    got = text_model.score_texts(docs, model, counts, "row", "text").collect()
    assert sorted((r["row"], r["n_tokens"], r["n_known"]) for r in got) == [(n, len(one), sum(w in learned for w in one)) for n, one in words.items()]
    for r in got:
        assert r["base_score"] == pytest.approx(sum(math.log10((learned[w] + 0.1) / total) for w in words[r["row"]]))
    for prior in text_model.class_priors(model.leaf_tokens):
        assert np.exp(prior).sum(1) == pytest.approx(1, abs=1e-4)


def test_languages_of_held_out_texts(spark):
    letters = {"la": "aeioulnrst", "ru": "аеиоулнрст", "xx": "bcdfgaeiou"}

    def words(lang, n):
        pick = random.Random(f"{lang}{n}")
        return " ".join("".join(pick.choice(letters[lang]) for _ in range(5)) for _ in range(30))

    docs = spark.createDataFrame([(n, words(lang, n), lang) for n in range(40) for lang in letters], "doc_id long, text string, lang string")
    profiles = language_profiles.learn_profiles(docs.where("doc_id < 20"))
    got = language_profiles.predict_languages(docs.where("doc_id >= 20"), profiles, [F.col("lang")]).collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 .",)], "text string")
    assert {r["lang_pred"] for r in language_profiles.predict_languages(odd, profiles, []).collect()} == {"und"}
    assert {r["lang_pred"] for r in language_profiles.predict_languages(docs, {}, []).collect()} == {"und"}
