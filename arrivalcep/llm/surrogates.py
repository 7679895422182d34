"""Replace personal data and secrets by keyed surrogates of the same kind.

Detected values (mail addresses, phone and card numbers, IP addresses, bank
accounts, access tokens, and names behind a title or an introduction, with all
their later mentions in the text) are replaced by made-up ones that a secret key
derives from them.  So a value gets the same surrogate in all
documents, which keeps references to one person intact, and nobody without the
key can recompute it.  A surrogate keeps the value's format and script; a given
name keeps its gender, a card number its check digit.

Two values must not share a surrogate, and no surrogate may be a value that
occurs.  All distinct values are checked for this; those that collide get their
next surrogate until none does.  Given names are checked alike, whatever gender
a title tells, so two people with one surname stay two.  They come from a list
at first, and are made of syllables when the listed ones are taken.  Mail
addresses grow longer then; if another kind has no free surrogate left, that is
an error.

Odd input: null and empty texts come back as empty texts without entities; rows
without an id are left out; repeated ids count once.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcep.llm.documents import batch, map_batches, texts_of
from arrivalcep.session import ship_package

#: Kinds in order of precedence where matches overlap, each with a character that its texts hold.
PATTERNS = (
    ("mail", "@", re.compile(r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+")),
    ("token", "", re.compile(r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{30,}|sk-[A-Za-z0-9]{20,}|(?=[A-Fa-f]*\d)[0-9A-Fa-f]{32,})(?![A-Za-z0-9])")),
    ("account", "", re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")),
    ("address", ".", re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w.]*\d)")),
    ("card", "", re.compile(r"(?<![\w+-])\d(?:[ -]?\d){12,18}(?!\w)")),
    ("phone", "", re.compile(r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?![\w-])|(?<!\w)\+\d{8,15}(?!\w)")),
)
#: Titles, with the gender they tell (f, m or unknown).
TITLES = {
    "Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Dr": "", "Prof": "", "Herr": "m", "Herrn": "m", "Frau": "f", "Monsieur": "m",
    "Madame": "f", "Mme": "f", "Señor": "m", "Señora": "f", "Sr": "m", "Sra": "f", "господин": "m", "госпожа": "f",
}
NAME = re.compile(rf"(?<!\w)({'|'.join(TITLES)})\.? ([^\W\d_]+)(?: ([^\W\d_]+))?")
#: A name that a text introduces without a title.
INTRODUCED = re.compile(
    r"(?<!\w)(?:[Mm]y name is|[Mm]ein Name ist|[Ii]ch hei(?:ß|ss)e|[Jj]e m['’]appelle|[Mm]e llamo|[Мм]еня зовут) ([^\W\d_]+)(?: ([^\W\d_]+))?"
)
#: Shorter names are replaced where they are introduced only: they may be words.
SHORTEST_MENTION = 3
#: Given names to choose from, by script and gender.
GIVEN = {
    ("LATIN", "f"): ("Alice", "Clara", "Elena", "Emma", "Hanna", "Irene", "Julia", "Laura", "Marta", "Nina", "Paula", "Vera"),
    ("LATIN", "m"): ("Albert", "Bruno", "David", "Felix", "Hugo", "Julian", "Leon", "Martin", "Oscar", "Paul", "Simon", "Victor"),
    ("CYRILLIC", "f"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Юлия"),
    ("CYRILLIC", "m"): ("Антон", "Борис", "Виктор", "Иван", "Лев", "Максим", "Олег", "Павел"),
}
#: Attempts to find a free given name in the list, and to find any free surrogate.
LISTED_ATTEMPTS, MOST_ATTEMPTS = 3, 100
#: Lower-case letters by script: consonants, then vowels.
LETTERS = {"LATIN": ("bdfghklmnprstvz", "aeiou"), "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"), "GREEK": ("βγδζκλμνπρστ", "αεηιου")}


@dataclass(frozen=True)
class Entity:
    start: int
    end: int
    kind: str
    value: str

    @property
    def key(self) -> str:
        """What writings of the same value have in common."""
        value = unicodedata.normalize("NFKC", self.value).casefold()
        return f"{self.kind}:{value if self.kind in ('mail', 'address', 'token') else re.sub(r'[^\w]', '', value)}"


def script_of(text: str) -> str:
    return next((unicodedata.name(c, "").split(" ")[0] for c in text if c.isalpha()), "LATIN")


def detect(text: str) -> list[Entity]:
    """The entities of a text in order; none overlap."""
    found: list[Entity] = []
    taken = bytearray(len(text))

    def add(start: int, end: int, kind: str) -> None:
        if not any(taken[start:end]):
            taken[start:end] = b"\1" * (end - start)
            found.append(Entity(start, end, kind, text[start:end]))

    for kind, sign, pattern in PATTERNS:
        if not sign or sign in text:
            for m in pattern.finditer(text):
                octets = m[0].split(".") if kind == "address" else ()
                if all(int(o) < 256 for o in octets):
                    add(m.start(), m.end(), kind)
    for m in NAME.finditer(text):
        names = [k for k in (2, 3) if m[k] and m[k][0].isupper()]
        if names and names[0] == 2:
            if len(names) == 2:
                add(*m.span(2), "given-" + (TITLES[m[1]] or "u"))
            add(*m.span(names[-1]), "surname")
    for m in INTRODUCED.finditer(text):
        if m[1][0].isupper():
            add(*m.span(1), "given-u")
            if m[2] and m[2][0].isupper():
                add(*m.span(2), "surname")
    named = {e.value: e.kind for e in reversed(found) if e.kind.startswith(("given", "surname")) and len(e.value) >= SHORTEST_MENTION}
    for name, kind in named.items():
        at = text.find(name)
        while at >= 0:
            end = at + len(name)
            if not re.match(r"\w", text[end : end + 1]) and not re.match(r"\w", text[max(at - 1, 0) : at]):
                add(at, end, kind)
            at = text.find(name, end)
    return sorted(found, key=lambda e: e.start)


def _stream(secret: bytes, key: str, attempt: int) -> Iterator[int]:
    """Endless bytes that the secret derives from a value's key."""
    block = 0
    while True:
        yield from hmac.new(secret, f"{attempt}:{block}:{key}".encode(), hashlib.sha256).digest()
        block += 1


def _luhn(digits: list[int]) -> int:
    """The sum behind card numbers' check digit; 0 for valid numbers."""
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10


def surrogate(entity: Entity, secret: bytes, attempt: int = 0) -> str:
    """The ``attempt``-th stand-in of a value, in its own format."""
    value, kind = entity.value, entity.kind
    draw = _stream(secret, entity.key, attempt)
    pick = lambda options: options[(next(draw) << 8 | next(draw)) % len(options)]
    if kind.startswith("given-"):
        script = script_of(value)
        names = [n for (s, g), each in GIVEN.items() if s == script and kind[-1] in (g, "u") for n in each]
        if names and attempt < LISTED_ATTEMPTS:
            return pick(names).upper() if value.isupper() and len(value) > 1 else pick(names)
    if kind == "address":
        return ".".join(str(pick(range(1, 255))) for _ in range(4))
    if kind in ("surname", "given-f", "given-m", "given-u"):
        hard, soft = LETTERS.get(script_of(value), (None, None))
        longer = (value.ljust(6) if hard else value) + value[-1] * (attempt // 4)  # so that free names never run out
        letters = [pick((hard, soft)[k % 2]) if hard else pick([chr(c) for c in range(ord(x) & ~63, ord(x) | 63) if chr(c).isalpha()]) for k, x in enumerate(longer)]
        word = "".join(letters)
        return word.upper() if value.isupper() and len(value) > 1 else word.capitalize()
    if kind == "mail":
        value = value[0] * (attempt // 4) + value  # so that short addresses never run out
    keep = value.rfind(".") if kind == "mail" else len(value)  # a mail address keeps its last label
    start = {"token": len(re.match(r"AKIA|gh._|sk-|", value)[0]), "account": 2}.get(kind, 0)
    if kind == "phone" and value.startswith("+"):
        start = re.match(r"\+\d{1,3}(?=\D)|\+\d", value).end()
    hexadecimal = kind == "token" and re.fullmatch(r"[0-9A-Fa-f]+", value)
    out = []
    for k, c in enumerate(value):
        if k < start or k >= keep or not c.isalnum():
            out.append(c)
        elif hexadecimal:
            digit = pick("0123456789abcdef")
            out.append(digit.upper() if value.isupper() or c.isupper() else digit)
        elif c.isdigit():
            out.append(pick("0123456789"))
        else:
            hard, soft = LETTERS.get(script_of(c), LETTERS["LATIN"])
            letter = pick(hard + soft)
            out.append(letter.upper() if c.isupper() else letter)
    if kind == "card":
        places = [k for k, c in enumerate(value) if c.isdigit()]
        if _luhn([int(value[k]) for k in places]) == 0:
            out[places[-1]] = "0"
            out[places[-1]] = str(-_luhn([int(out[k]) for k in places]) % 10)
    return "".join(out)


def _stand_in_key(entity: Entity, secret: bytes, attempt: int) -> str:
    """The key of a surrogate; given names of all genders count as one kind."""
    return re.sub("^given-.", "given", Entity(0, 0, entity.kind, surrogate(entity, secret, attempt)).key)


def attempts_needed(values: DataFrame, secret: bytes) -> DataFrame:
    """``(key, attempt)`` for the values of ``values(key, kind, value)`` whose first surrogate collides."""

    def stand_ins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = list(zip(*(b[c].to_pylist() for c in ("kind", "value", "attempt")), strict=True))
            yield batch(
                key=b["key"], kind=b["kind"], value=b["value"], attempt=b["attempt"],
                stand_in=pa.array([_stand_in_key(Entity(0, 0, k, v), secret, a) for k, v, a in rows], pa.string()),
            )

    schema = "key string, kind string, value string, attempt int, stand_in string"
    tried = map_batches(values.withColumn("attempt", F.lit(0)), stand_ins, schema).checkpoint()
    originals = values.select(F.regexp_replace("key", "^given-.", "given").alias("stand_in"))
    for _ in range(MOST_ATTEMPTS):
        keepers = tried.groupBy("stand_in").agg(F.min(F.struct("attempt", "key")).alias("keeper"), F.count("*").alias("n"))
        shared = tried.join(keepers.where("n > 1"), "stand_in").where("key <> keeper.key").select("key")
        clash = shared.unionByName(tried.join(originals, "stand_in", "left_semi").select("key")).distinct().checkpoint()
        if clash.isEmpty():
            return tried.where("attempt > 0").select("key", "attempt")
        again = tried.join(clash, "key").withColumn("attempt", F.col("attempt") + 1).drop("stand_in")
        tried = tried.join(clash, "key", "left_anti").unionByName(map_batches(again, stand_ins, schema)).checkpoint()
    raise RuntimeError(f"no free surrogate for {clash.count()} values after {MOST_ATTEMPTS} attempts")


def with_surrogates(docs: DataFrame, secret: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, entities)``: each text with its surrogates, and ``entities(start, end, kind)`` of the original."""
    texts = texts_of(docs, id_col, text_col)

    def list_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [(i, e.key, e.kind, e.value) for i, t in zip(b["id"].to_pylist(), b["text"], strict=True) for e in detect(t.as_py())]
            ids, keys, kinds, values = zip(*rows, strict=True) if rows else ((),) * 4
            yield batch(id=pa.array(ids, pa.int64()), **{k: pa.array(v, pa.string()) for k, v in (("key", keys), ("kind", kinds), ("value", values))})

    occurring = map_batches(texts, list_values, "id long, key string, kind string, value string").checkpoint()
    distinct = occurring.groupBy("key").agg(F.min("kind").alias("kind"), F.min("value").alias("value"))
    later = occurring.join(attempts_needed(distinct, secret), "key").groupBy("id").agg(
        F.map_from_entries(F.collect_set(F.struct("key", "attempt"))).alias("attempts")
    )
    ship_package(docs.sparkSession)
    kind = "struct<text: string, entities: array<struct<start: int, end: int, kind: string>>>"

    @F.arrow_udf(kind)
    def replace(texts: pa.Array, attempts: pa.Array) -> pa.Array:
        out = []
        for text, known in zip(texts, attempts, strict=True):
            text, known = text.as_py(), dict(known.as_py() or ())
            found, parts, at = detect(text), [], 0
            for e in found:
                parts += [text[at : e.start], surrogate(e, secret, known.get(e.key, 0))]
                at = e.end
            out.append({"text": "".join(parts) + text[at:], "entities": [{"start": e.start, "end": e.end, "kind": e.kind} for e in found]})
        entity = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
        return pa.array(out, pa.struct([("text", pa.string()), ("entities", pa.list_(entity))]))

    return texts.join(later, "id", "left").select("id", replace("text", "attempts").alias("out")).select("id", "out.*")
