"""Byte-level BPE as a streaming transducer, and decoding as a byte-to-text state machine.

A merge can only be undone by text to its right through a chain of merges that
each came earlier in the merge list, so a fixed number of bytes ahead settles
every token.  That lookahead is computed from the merge list.  Pieces of any
length are encoded in windows: tokens that end farther than the lookahead from
the window's end are emitted, and the next window starts behind them.

Odd input: null and empty texts give no ids; strings of added tokens become
their ids; bytes that are no UTF-8 decode to U+FFFD as the Unicode standard
advises.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from arrivalcep.session import ship_package

#: How byte-level vocabularies cut text into pieces that merges never cross.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A single space between two other characters always starts a piece.
SAFE_CUT = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
#: A space at an end of a text or beside another blank starts no piece of its own.
WIDE_BLANK = re.compile(r"^ | $| \s|\s ")
STRETCH = 1 << 16
NEVER = 1 << 60
#: Pieces and words whose ids a task remembers at most; it starts anew when they are full.
REMEMBERED = 250_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in shown)
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes behind a token that settle it, whatever follows.

    Bytes ahead matter to a merge (u, v) if an earlier merge takes v, or a token
    at v's left edge, for itself; that merge may hang on a still earlier one.
    The longest such chain bounds what has to be seen.
    """
    parts = {u + v: (u, v) for u, v in merges}
    reach: dict[bytes, int] = {}  # by left part: the longest chain that starts with a merge of it
    longest = 1
    for u, v in merges:
        ahead, edge = len(v), v
        while edge:
            ahead = max(ahead, reach.get(edge, 0))
            edge = parts[edge][0] if edge in parts else b""
        reach[u] = max(reach.get(u, 0), len(u) + ahead)
        longest = max(longest, reach[u])
    return longest


class BytePairCodec:
    """A vocabulary file's encoder and decoder."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        letters = byte_letters()
        self.vocabulary = {bytes(letters[c] for c in t): i for t, i in model["vocab"].items() if all(c in letters for c in t)}
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        merges = [tuple(bytes(letters[c] for c in part) for part in pair) for pair in pairs]
        ids = self.vocabulary
        self.ranks = {ids[u] << 32 | ids[v]: rank for rank, (u, v) in reversed(list(enumerate(merges)))}
        self.results = [ids[u + v] for u, v in merges]
        self.bytes_ids = [ids.get(bytes([b]), -1) for b in range(256)]
        self.lookahead = sufficient_lookahead(merges)
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        if any(t.get(k) for t in spec.get("added_tokens", []) for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take blanks or whole words are not supported")
        self.added = {t: np.int32(i).tobytes() for t, i in added.items()}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        by_id = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in added.items()}
        self.spelled = [by_id.get(i, b"") for i in range(max(by_id, default=-1) + 1)]
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}  # by what follows a single space

    def _merged(self, piece: bytes) -> list[int]:
        """Ids of a short piece: merge the pair that is first in the list, leftmost first, until none is left."""
        out = [self.bytes_ids[b] for b in piece]
        rank = self.ranks.get
        ranks = [rank(a << 32 | b, NEVER) for a, b in zip(out, out[1:])]
        while ranks and (best := min(ranks)) != NEVER:
            at = ranks.index(best)
            out[at : at + 2] = [self.results[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(out[at - 1] << 32 | out[at], NEVER)
            if at < len(ranks):
                ranks[at] = rank(out[at] << 32 | out[at + 1], NEVER)
        return out

    def stream(self, piece: bytes) -> Iterator[int]:
        """Ids of a piece of any length, each emitted once it is settled."""
        window, at = 4 * self.lookahead, 0
        while len(piece) - at > window:
            ids, taken = self._merged(piece[at : at + window]), 0
            for i in ids:
                taken += len(self.spelled[i])
                if taken > window - self.lookahead:
                    break
                yield i
                at += len(self.spelled[i])
        yield from self._merged(piece[at:])

    def _remember(self, known: dict[str, bytes], key: str, ids: bytes) -> bytes:
        if len(known) >= REMEMBERED:
            known.clear()
        known[key] = ids
        return ids

    def forget(self) -> None:
        """Free what was remembered; a worker that lives on may serve other work next."""
        self.pieces.clear()
        self.words.clear()

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        return ids if ids is not None else self._remember(self.pieces, piece, array("i", self.stream(piece.encode())).tobytes())

    def _word(self, word: str) -> bytes:
        return self._remember(self.words, word, b"".join([self._piece(p) for p in PIECES.findall(" " + word)]))

    def _stretch(self, text: str) -> bytes:
        first, *words = text.split(" ") if not WIDE_BLANK.search(text) else SAFE_CUT.split(text)
        known = self.words.get
        return b"".join([self._piece(p) for p in PIECES.findall(first)] + [known(w) or self._word(w) for w in words])

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        out = []
        for part in self.added_pattern.split(text) if self.added_pattern else [text]:
            if part in self.added:
                out.append(self.added[part])
                continue
            out += map(self._stretch, _stretches(part))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; a character may span tokens."""
        machine, spelled, ids = codecs.getincrementaldecoder("utf-8")("replace"), self.spelled, list(ids)
        text = [machine.decode(b"".join([spelled[i] for i in ids[k : k + STRETCH]])) for k in range(0, len(ids), STRETCH)]
        return "".join(text) + machine.decode(b"", True)


def _stretches(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > STRETCH and (cut := SAFE_CUT.search(text, at + STRETCH)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


@cache
def _codec(tokenizer_json: str) -> BytePairCodec:
    return BytePairCodec(tokenizer_json)


def encoder(spark: SparkSession, tokenizer_file: str):
    """A function from a text column to its column of token ids.

    ``tokenizer_file`` is read here, once; tasks get its content.
    """
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        content = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(content.value)
        ids = [codec.encode(t.as_py() or "") for t in texts]
        codec.forget()
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))

    return lambda text: encode(F.coalesce(text, F.lit("")))


def decoder(spark: SparkSession, tokenizer_file: str):
    """A function from a column of token ids to its text column."""
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        content = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec = _codec(content.value)
        flat, ends = ids.flatten().to_numpy(), np.cumsum([0, *(len(x) for x in ids)])
        return pa.array([codec.decode(flat[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())

    return lambda ids: decode(F.coalesce(ids, F.array().cast("array<int>")))
