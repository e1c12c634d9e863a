"""Token alignment against a plain comparison of all token ends of whole texts."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import token_alignment
from ledgerline.llm.token_alignment import align_tokens, score_links, shared_ends


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


MODELS = path("byte_bpe_50k.tiktoken"), path("piece_bpe_32k.model")


def brute_force(texts):
    """Whole texts encoded at once; groups found by comparing the sets of token ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=MODELS[1])
    first.encode_special_tokens = True
    rows, documents = [], collections.Counter()
    for text in texts:
        groups, plain = [], " " + (text or "")
        if text:
            encoded = first.encode(plain, add_special_tokens=False)
            a, b = list(zip(encoded.ids, map(len, encoded.tokens))), []
            joined = b""
            for i in second.encode(text):
                name = second.id_to_piece(i)
                part = bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()
                joined += part
                b.append((i, len(part)))
            if joined == plain.encode():
                ends = [set(), set()]
                for side, tokens in enumerate((a, b)):
                    at = 0
                    for _, size in tokens:
                        at += size
                        ends[side].add(at)
                cuts = sorted(ends[0] & ends[1])
                groups = [([], []) for _ in cuts]
                for side, tokens in enumerate((a, b)):
                    at = 0
                    for i, size in tokens:
                        at += size
                        groups[next(k for k, cut in enumerate(cuts) if cut >= at)][side].append(i)
        links = collections.Counter((i, j) for left, right in groups for i in left for j in right)
        documents.update(links.keys())
        rows.append((groups, links))
    most = collections.Counter()
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    return sorted((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total(),
                   sum(n for pair, n in links.items() if documents[pair] == most[pair[0]]), sum(n * documents[pair] for pair, n in links.items()),
                   ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)) for groups, links in rows)


def test_equals_whole_texts(spark, monkeypatch):
    pick = random.Random(3)
    words = ["the", "mill", "Straßenbahn", "naïve", "end.", "<|endoftext|>", "<s>", "<0x0A>", "\n", "\t x", " ", "日本語です", "😀👩‍👩‍👧", "x1,000.5", "it's", "internationalisation"]
    texts = [" ".join(pick.choice(words) for _ in range(pick.randint(1, 60))) for _ in range(60)]
    texts += [None, "", " ", "  two  spaces ", " lead", "a mark ▁ here", "\x00 null", "  no break", "x" * 3000, "日本" * 300, texts[0], texts[0]]
    docs = spark.createDataFrame([(n, t, "clash", 1) for n, t in enumerate(texts)], "doc_id long, text string, pairs string, row long").repartition(3)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    want = brute_force(texts)
    for frequent in (token_alignment.FREQUENT, 50, 0.5):  # all pairs are sent to the tasks, then some, then none
        monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
        scored = score_links(align_tokens(docs, *MODELS))
        assert sorted(map(tuple, scored.select(*columns).collect())) == want
    empty = score_links(align_tokens(docs.limit(0), *MODELS))
    assert empty.count() == 0 and empty.columns[0] == "doc_id"
    assert scored.where(F.col("doc_id").isin(60, 61, 65)).agg(F.sum("n_a")).first()[0] == 0


def test_shared_ends():
    pick = random.Random(2)
    for size in range(60):
        a, b = (sorted(pick.sample(range(100), size)) for _ in range(2))
        at, other = shared_ends(np.array(a, int), np.array(b, int))
        assert [a[i] for i in at] == sorted(set(a) & set(b)) == [b[j] for j in other]


def test_large_groups(monkeypatch):
    """Equal tokens are counted first in large groups; the links stay the same."""
    aligner = token_alignment._aligner(*(open(model, "rb").read() for model in MODELS))
    texts = ["日本語の😀👩‍👩‍👧 text" * 9, None, "internationalisation x" * 5]
    plain = aligner.documents(texts)
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 1)
    assert aligner.documents(texts).equals(plain)
