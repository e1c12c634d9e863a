"""Replacing personal data by keyed surrogates.

Each detected value is replaced by another of its kind and format: digits stay
digits, letters stay letters of their script, case and sort (vowel or consonant),
separators stay where they are and do not count: a number gets the same surrogate in any
spacing, and a name in any case. The replacement is a keyed permutation of all
values of that format in which none stays as it is. So the same value gets the same surrogate everywhere, which
keeps references between texts, and two values never get the same one, in a
corpus of any size and without a table of what was seen. Without the key it cannot be
undone. Given names are exchanged within lists by gender.

Persons are found by a title or a frequent given name before their name. Every other
mention of a name found in a text, or of a part of it, is replaced too.
"""

from __future__ import annotations

import hmac
import re
import secrets
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_batches import slices
from ledgerline.session import new_work_dir

ROUNDS = 8
# Characters that replace each other. For letters of other scripts, see ``_alphabet``. Everything else in a value stays as it is.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúàèìòùâêîôûäëïöü", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜ",
             "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ")
HEX = {"0123456789abcdef": re.compile("[0-9a-f]+"), "0123456789ABCDEF": re.compile("[0-9A-F]+")}
# Frequent given names, by gender.
GIVEN = {
    "female": "Alice Anna Barbara Carmen Claudia Elena Emma Eva Helen Ingrid Isabel Jane Julia Laura Linda Lucia Maria Marie Mary Nina Olga Paula Sarah Sofia Susan".split(),
    "male": "Albert Andreas Antonio Carlos Daniel David Frank George Hans Ivan James John Jorge Juan Klaus Louis Marco Martin Michael Paul Peter Pierre Robert Thomas William".split(),
}
LISTED = {name: names for names in GIVEN.values() for name in names}
TITLES = "Dr Prof Mr Mrs Ms Herr Frau Monsieur Madame Señor Señora Г-н Г-жа".split()
CAPITAL = "[A-ZÀ-ÖØ-ÞĆČĎĞĚİŁŃŇŐŘŚŞŠŤŰŹŻŽΑ-ΩА-ЯЁ]"
REST = r"[^\W\d_]+(?:['’-][^\W\d_]{2,})*"  # of a name, without a genitive ending
FAMILY = f"{CAPITAL}(?:['’]{CAPITAL})?{REST}"

_KINDS = {
    "email": r"(?<![\w.+%-])[\w.+%-]+@(?:[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}",
    "secret": r"(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b\s*[=:]\s*[\"']?)(?P<secret_value>[A-Za-z0-9+/_-]{12,})",
    "address": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?\b",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?![\w]|[.-]\d)|(?<!\w)\+\d{1,3}(?:[ .-]?\d){7,12}(?!\w)",
    "person": rf"\b(?:(?:{'|'.join(TITLES)})\.? (?P<titled>(?:{FAMILY}|[^\W\d_]{REST})(?: {FAMILY})?)|(?P<named>(?:{'|'.join(LISTED)})(?: {FAMILY})+))",
}
DETECT = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _KINDS.items()))
# What else can begin where a value of a kind was rejected.
OTHERWISE = {kind: re.compile("|".join(f"(?P<{k}>{p})" for k, p in _KINDS.items() if k != kind)) for kind in ("card", "iban")}
# Country codes of phone numbers: those of one digit, of two, and all others.
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
SHORTEST = {"card": 13, "iban": 15}  # digits or letters
DIGIT = re.compile("[0-9]")
PERSON = re.compile("|".join([*TITLES, *(f"{name} " for name in LISTED)]))
SECRET_NAMES = ("token", "secret", "passw", "key")


def may_hold_private(text: str) -> bool:
    """A quick look that most texts fail; they hold nothing that ``DETECT`` could find."""
    if "@" in text or DIGIT.search(text) or PERSON.search(text):
        return True
    lower = text.lower() if "=" in text or ":" in text else ""
    return any(name in lower for name in SECRET_NAMES)


def _number(key: bytes, *parts: str) -> int:
    return int.from_bytes(hmac.new(key, "\0".join(parts).encode(), sha256).digest() * 2, "big")


@lru_cache(maxsize=10_000)
def _alphabet(letter: str, alphabets: tuple[str, ...]) -> str:
    """The characters that ``letter`` can become.

    Letters outside ``alphabets`` become others of their script, among the 128 code points around them.
    """
    def sort(c: str) -> tuple:
        return unicodedata.name(c, "").split(" ")[0], c.upper() == c

    def plain(c: str) -> bool:  # keeps its length and comes back when its case is changed
        return c.isalpha() and c.lower() == c and len(c.upper()) == 1 and c.upper().lower() == c

    for alphabet in alphabets:
        if letter in alphabet:
            return alphabet
    if letter.isascii() or not plain(letter):
        return ""
    first = ord(letter) & ~127
    return "".join(c for c in map(chr, range(max(first, 128), first + 128)) if plain(c) and sort(c) == sort(letter) and not any(c in a for a in alphabets))


def permute(value: str, key: bytes, kind: str, alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """Another value of the same format; distinct values of a format stay distinct.

    The changeable characters are split in two halves, and each half in turn is
    shifted by an amount that depends on the other (a Feistel network), which can be
    walked back and so never joins two values. Half way, one character moves on by one, and
    the same turns are walked back: so no value becomes itself.
    """
    where = [_alphabet(c, alphabets) for c in value]
    places = [i for i, a in enumerate(where) if len(a) > 1]
    if not places:
        return value
    shape = "".join(a[0] if a else c for a, c in zip(where, value))
    halves = places[::2], places[1::2]
    signs = list(value)

    def move(place: int, steps: int) -> None:
        signs[place] = where[place][(where[place].index(signs[place]) + steps) % len(where[place])]

    for turn, way in [*((turn, 1) for turn in range(ROUNDS)), (0, 0), *((turn, -1) for turn in reversed(range(ROUNDS)))]:
        if not way:
            move(places[0], 1)
            continue
        own, other = halves[turn % 2], halves[1 - turn % 2]
        shift = _number(key, kind, shape, str(turn), "".join(signs[i] for i in other))
        for i in own:
            shift, step = divmod(shift, len(where[i])) if shift else divmod(_number(key, kind, shape, str(i), str(turn)), len(where[i]))
            move(i, way * step)
    return "".join(signs)


def _without_separators(value: str) -> str:
    return re.sub(r"[^\w+]", "", value)


def _separated(changed: str, value: str) -> str:
    """``changed`` with the separators of ``value``."""
    signs = iter(changed)
    return "".join(next(signs) if c.isalnum() or c == "+" else c for c in value)


def _check_digit(digits: str) -> str:
    """The last digit of a card number (Luhn)."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _iban_checked(value: str) -> str:
    """An account number, without spaces, with the check digits that its other characters need."""
    body = value[4:] + value[:2] + "00"
    return f"{value[:2]}{98 - int(''.join(str(int(c, 36)) for c in body)) % 97:02d}{value[4:]}"


def _lower(name: str) -> str:
    """A name in lower case, letter by letter; the few letters that would become two stay."""
    return "".join(c.lower() if len(c.lower()) == 1 else c for c in name)


def _name(name: str, key: bytes) -> str:
    """Another name, the same wherever it stands and in the same case: listed ones stay in their list, all others outside the lists."""
    lower, titled = _lower(name), name[:1] + _lower(name[1:])
    if titled in LISTED:
        order = sorted(LISTED[titled], key=lambda n: _number(key, "given", n))
        changed = order[(order.index(titled) + 1) % len(order)]
        return changed.upper() if name.isupper() else changed
    changed = permute(lower, key, "name")
    while changed.capitalize() in LISTED:
        changed = permute(changed, key, "name")
    return "".join(c.upper() if old != low else c for c, old, low in zip(changed, name, lower))


def _digits_of(value: str) -> tuple[str, ...]:
    """The hexadecimal digits that a value consists of, or all alphabets."""
    return tuple(alphabet for alphabet, pattern in HEX.items() if pattern.fullmatch(value))[:1] or ALPHABETS


@lru_cache(maxsize=100_000)
def surrogate(value: str, kind: str, key: bytes) -> str | None:
    """The replacement of a detected value, or None if it is not of that kind after all."""
    plain = _without_separators(value)
    if kind == "card":
        if _check_digit(plain[:-1]) != plain[-1]:
            return None
        changed = permute(plain[:-1], key, kind)
        return _separated(changed + _check_digit(changed), value)
    if kind == "iban":
        if _iban_checked(plain) != plain:
            return None
        return _separated(_iban_checked(plain[:4] + permute(plain[4:], key, kind)), value)
    if kind == "address":
        numbers, changed = [int(n) for n in value.split(".")], []
        for turn in range(ROUNDS):  # the same network over four numbers below 256
            one = turn % 2
            shift = _number(key, kind, str(turn), str(numbers[1 - one]), str(numbers[3 - one]))
            numbers[one], numbers[2 + one] = (numbers[one] + shift) % 256, (numbers[2 + one] + shift // 256) % 256
        return ".".join(map(str, numbers))
    if kind == "email":
        name, _, host = value.lower().partition("@")
        parts = host.rsplit(".", 1)
        changed = f"{permute(name, key, kind)}@{permute(parts[0], key, 'host')}.{parts[1]}"
        return changed.upper() if value.isupper() else changed
    if kind == "secret":
        alphabets = _digits_of(value)
        value = permute(value, key, kind, alphabets)
        while _digits_of(value) != alphabets:  # would be the surrogate of a value with other digits
            value = permute(value, key, kind, alphabets)
        return value
    if kind == "phone":
        country = COUNTRY.match(plain)
        country = country[0] if country else ""
        return _separated(country + permute(plain[len(country):], key, kind + country), value)
    if kind == "person":
        return " ".join(_name(name, key) for name in value.split(" "))
    return permute(value, key, kind)


def replace_private(text: str, key: bytes) -> tuple[str, list[dict]]:
    """A text with surrogates, and where each replaced value stood, of what kind, and its surrogate."""
    if not may_hold_private(text):
        return text, []
    parts, at = [], 0
    found = _find(text, key)
    found = sorted(found + _mentions(text, found, key), key=lambda one: one["start"])
    for one in found:
        parts += text[at:one["start"]], one["surrogate"]
        at = one["end"]
    return "".join([*parts, text[at:]]), found


def _find(text: str, key: bytes) -> list[dict]:
    """The values to replace, in order. Where a match is rejected, its shorter forms, other kinds and later words are tried."""
    found, at = [], 0
    m = DETECT.search(text)
    while m:
        kind = next(k for k in _KINDS if m.groupdict().get(k))
        group = {"secret": "secret_value", "person": "titled" if m.groupdict().get("titled") else "named"}.get(kind, kind)
        start, end = m.span(group)
        new = surrogate(m[group], kind, key)
        if new is None:
            for gap in reversed([g.start() for g in re.finditer("[ -]", m[group])]):
                if sum(map(str.isalnum, m[group][:gap])) >= SHORTEST[kind]:
                    new = surrogate(m[group][:gap], kind, key)
                    if new is not None:
                        end = start + gap
                        break
        if new is not None:
            found.append({"kind": kind, "start": start, "end": end, "surrogate": new})
            at = end
        else:
            other = OTHERWISE[kind].match(text, start)
            if other and not any(other.groupdict().get(k) for k in SHORTEST):
                m = other
                continue
            gap = re.search("[ -]", m[group])
            at = start + gap.end() if gap else end
        m = DETECT.search(text, at)
    return found


def _mentions(text: str, found: list[dict], key: bytes) -> list[dict]:
    """All other places where the persons in ``found`` are named, in full or in part."""
    names = {name for one in found if one["kind"] == "person" for name in text[one["start"]:one["end"]].split(" ") if not name[0].islower()}
    names |= {name.upper() for name in names if len(name) > 2}
    if not names:
        return []
    one_name = "(?:" + "|".join(map(re.escape, sorted(names, key=lambda name: (-len(name), name)))) + r")(?!\w)"
    more, at = [], 0
    pattern = re.compile(rf"(?<!\w){one_name}(?: {one_name})*")
    for start, end in [*((one["start"], one["end"]) for one in found), (len(text), len(text))]:
        more += [{"kind": "person", "start": m.start(), "end": m.end(), "surrogate": surrogate(m[0], "person", key)} for m in pattern.finditer(text, at, start)]
        at = end
    return more


def _digest(value: str, kind: str, key: bytes) -> bytes:
    """A keyed digest of a value; the case of names and mail addresses does not count, nor do separators in numbers."""
    if kind in ("card", "iban", "phone"):
        value = _without_separators(value)
    elif kind in ("email", "person"):
        value = _lower(value)
    return hmac.new(key, value.encode(), sha256).digest()


def replace_with_digests(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``replace_in_documents``, with a keyed digest of the replaced ``value`` in each entity."""
    entity = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("surrogate", pa.string()), ("value", pa.binary())]))

    def replace(text: str | None) -> tuple[str | None, list[dict]]:
        if text is None:
            return None, []
        new, found = replace_private(text, key)
        return new, [one | {"value": _digest(text[one["start"]:one["end"]], one["kind"], key)} for one in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            done = [replace(t) for t in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([t for t, _ in done], pa.string()), pa.array([e for _, e in done], entity)], ["id", "text", "entities"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = "kind:string,start:int,end:int,surrogate:string,value:binary"
    return (rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string, entities array<struct<{fields}>>")
            .withColumnRenamed("id", id_col))


def without_digests(replaced: DataFrame) -> DataFrame:
    """The result of ``replace_with_digests`` without the digests."""
    return replaced.withColumn("entities", F.transform("entities", lambda e: e.dropFields("value")))


def replace_in_documents(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the new ``text`` and the ``entities`` replaced in it.

    Null texts stay null, texts without personal data stay as they are, and
    repeated rows get the same surrogates. Extra columns are left out.
    """
    return without_digests(replace_with_digests(docs, key, id_col, text_col))


def collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates in the result of ``replace_with_digests`` that stand for more than one value; a check that finds none."""
    spans = replaced.select(F.explode("entities").alias("e"))
    surrogate = (F.when(F.col("e.kind").isin("email", "person"), F.lower("e.surrogate"))
                 .when(F.col("e.kind").isin("card", "iban", "phone"), F.regexp_replace("e.surrogate", "[^0-9A-Za-z+]", "")).otherwise(F.col("e.surrogate")))
    return (spans.select("e.kind", surrogate.alias("surrogate"), "e.value").distinct()
            .groupBy("kind", "surrogate").agg(F.count("*").alias("values")).where("values > 1"))


def surrogate_texts(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with personal data replaced, under the key in the setting ``spark.ledgerline.surrogate.key``.

    Without the setting, the run makes a random key and forgets it: surrogates then agree
    within the run only. Fails if two values got the same surrogate.
    """
    key = spark.conf.get("spark.ledgerline.surrogate.key", None) or secrets.token_hex(32)
    docs, folder = spark.read.parquet(f"{tables}/documents.parquet"), new_work_dir(spark, "surrogates")
    replace_with_digests(docs, key.encode()).write.parquet(f"{folder}/replaced")
    replaced = spark.read.parquet(f"{folder}/replaced")
    if not collisions(replaced).isEmpty():
        raise ValueError("two values have the same surrogate")
    return without_digests(replaced).withColumn("n_entities", F.size("entities").cast("long"))
