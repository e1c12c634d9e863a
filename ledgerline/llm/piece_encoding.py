"""SentencePiece (byte-pair) encoding with a table of last tokens per prefix.

Merging pairs in order of their score, as byte-pair encoding is defined, has one
property that makes a single pass enough: every prefix of a text has exactly
one possible last token, and two tokens may stand side by side if and only if
merging their joined text gives these two again. So for each position, an automaton lists
the vocabulary entries that end there; the one that is compatible with the last
token of the prefix before it goes into the table. The ids are then read off
backwards from the end.

No vocabulary entry continues past a word mark, so words are encoded one by
one and remembered. Characters outside the vocabulary become their bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_batches import Memo, slices

MARK = "▁"  # stands for a space
WORDS = re.compile(f"{MARK}+[^{MARK}]*")
NORMAL, BYTE = 1, 6  # kinds of vocabulary entries
OUTSIDE = -1


class PieceTable:
    """Encodes and decodes with a byte-pair SentencePiece model given as bytes."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.library = SentencePieceProcessor(model_proto=model)
        spec = proto.normalizer_spec
        if (spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix
                or not spec.escape_whitespaces or proto.trainer_spec.model_type != proto.trainer_spec.BPE
                or any(MARK in p.piece.lstrip(MARK) for p in proto.pieces)):
            raise ValueError("only byte-pair models that leave the text as it is and split at spaces are handled")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.score = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.names = [p.piece for p in proto.pieces]
        self.bytes = [i for i, p in enumerate(proto.pieces) if p.type == BYTE]
        self.parts: dict[str, tuple[str, str]] = {}
        self.end = proto.trainer_spec.eos_id
        self.automaton = ahocorasick.Automaton()
        for piece, number in self.ids.items():
            if self._merge(piece) == [piece]:  # the others can never come out
                self.automaton.add_word(piece, (number, len(piece)))
        self.automaton.make_automaton()
        self.joined = {piece[k:k + 2] for piece in self.ids for k in range(len(piece) - 1)}
        self.fits, self.words, self.runs, self.edges = Memo(2_000_000), Memo(), Memo(), {}

    def _merge(self, text: str) -> list[str]:
        """The definition: join the neighbours with the best score, leftmost first."""
        symbols = list(text)
        while len(symbols) > 1:
            best = max(range(len(symbols) - 1), key=lambda k: (self.score.get(symbols[k] + symbols[k + 1], float("-inf")), -k))
            joined = symbols[best] + symbols[best + 1]
            if joined not in self.score:
                break
            if joined == text:
                self.parts[text] = symbols[best], symbols[best + 1]
            symbols[best:best + 2] = [joined]
        return symbols

    def _edge(self, token: int, side: int) -> list[tuple[str, float]]:
        """The symbols that stand at a token's edge while it is merged, with the score that ends each."""
        if (token, side) not in self.edges:
            found, piece, ends = [], self.names[token], float("-inf")
            while True:
                found.append((piece, ends))
                if piece not in self.parts:
                    break
                ends = max(ends, self.score[piece])
                piece = self.parts[piece][side]
            self.edges[token, side] = found[::-1]
        return self.edges[token, side]

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side.

        Replays the merges at their common border: the tokens part if a pair
        across the border would be joined before either side has moved on.
        """
        before, after = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            across = self.score.get(before[i][0] + after[j][0])
            ends_left, ends_right = before[i][1], after[j][1]
            if across is not None and across > ends_left and across >= ends_right:
                return False
            if i == len(before) - 1 and j == len(after) - 1:
                return across is None
            if j == len(after) - 1 or i < len(before) - 1 and ends_left >= ends_right:
                i += 1
            else:
                j += 1

    def word(self, text: str) -> list[int]:
        """The ids of one word with its leading marks.

        It is cut between characters that no vocabulary entry has side by side,
        such as a letter and a full stop, so that "end." and "end," share "end".
        """
        cuts = [k for k in range(1, len(text)) if text[k - 1:k + 1] not in self.joined]
        found = []
        for start, end in zip([0, *cuts], [*cuts, len(text)]):
            run = text[start:end]
            if run not in self.runs:
                self.runs[run] = self._run(run)
            found += self.runs[run]
        return found

    def _run(self, text: str) -> list[int]:
        last, length = [OUTSIDE] * (len(text) + 1), [1] * (len(text) + 1)
        fits = self.fits
        done = -1
        for end, (token, size) in self.automaton.iter(text):
            if end == done:
                continue
            before = last[end + 1 - size]
            if before != OUTSIDE:
                pair = before, token
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self._fit(before, token)
                if not fit:
                    continue
            last[end + 1], length[end + 1], done = token, size, end
        found, at = [], len(text)
        while at:
            if last[at] == OUTSIDE:
                found += [self.bytes[b] for b in reversed(text[at - 1].encode())]
            else:
                found.append(last[at])
            at -= length[at]
        return found[::-1]

    def encode(self, text: str | None) -> list[int]:
        """All ids of a text, the end id last; null counts as empty."""
        known, found = self.words, []
        if text:
            if "  " in text or MARK in text or text[0] == " " or text[-1] == " ":
                words = WORDS.findall(MARK + text.replace(" ", MARK))
            else:
                words = text.split(" ")
                missing = {w for w in words if w not in known}
                for word in missing:
                    known[word] = self.word(MARK + word)
                found = list(chain.from_iterable(map(known.__getitem__, words)))
                words = ()
            for word in words:
                if word not in known:
                    known[word] = self.word(word)
                found += known[word]
        found.append(self.end)
        for memo in (known, self.runs, self.fits):
            memo.trim()
        return found

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The texts that some lists of ids stand for."""
        return self.library.decode(ids)


@lru_cache(maxsize=2)
def load_table(model: bytes) -> PieceTable:
    """The table of a model, made once per Python process."""
    return PieceTable(model)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` (end id last) and ``decoded`` text of every document.

    Null and empty texts give the end id alone and decode to "". Repeated rows
    are encoded alike, extra columns are left out; texts of any length are taken whole.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = load_table(model.value)
        for rows in slices(batches):
            ids = [table.encode(text) for text in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(table.decode(ids), pa.string())],
                                             ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def piece_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of the ids and of the round trip of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
