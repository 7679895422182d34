"""Token ids from the tokenizer libraries, which see each distinct word once.

Both kinds of vocabulary used here never join tokens across a single space
between two other characters.  Texts are cut there, and a word's ids are
remembered, so most words cost one dictionary lookup.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from itertools import islice

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from arrivalcep.llm.bpe import SAFE_CUT, byte_letters

#: Characters of new words after which those not met since the last such turn are forgotten.
REMEMBERED = 3_000_000


#: A blank at either edge of a word, in words that NUL separates.
BLANK_EDGE = re.compile(r"(?:^|\0)\s|\s(?:\0|$)")


class WordEncoder:
    """Encodes texts word by word.

    ``encode`` gives the ids of several strings, ``spelled`` the bytes of each
    id, and ``lead`` is what ``encode`` needs before a word that follows a space.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], spelled: list[bytes], lead: str, remembered: int = REMEMBERED):
        self._encode, self.spelled, self._lead, self._remembered = encode, spelled, lead, remembered
        self.sizes = np.array([len(s) for s in spelled])
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._changed: set[str] = set()
        self._size = 0

    def _words(self, text: str) -> tuple[list[str], Iterable[bytes]]:
        """The words of a text, and the ids of each behind a space."""
        words = text.split(" ")
        new = set(words).difference(self._known)
        edges: dict[str, bytes] = {}
        if "" in new or (new and BLANK_EDGE.search("\0".join(new))):
            # Only a space between two other characters is a cut, so a blank may begin or end the text's edges.
            words = SAFE_CUT.split(text)
            edges = {w: self._one(w) for w in {words[0], words[-1]} if _has_blank_edge(w)}
            new = set(words).difference(self._known, edges)
        if new and self._size > self._remembered:
            self._older, self._known, self._size = self._known, {}, 0
            self._changed = {w for w in self._changed if w in self._older}
            new = set(words).difference(edges)
        if self._older and new:
            again = {w for w in new if w in self._older}
            self._known.update((w, self._older[w]) for w in again)
            self._size += sum(map(len, again))
            new -= again
        if new:
            self._learn(list(new))
        return words, [edges.get(w) or self._known[w] for w in words] if edges else map(self._known.__getitem__, words)

    def _one(self, word: str) -> bytes:
        ids = self._encode([self._lead + word])[0]
        if b"".join([self.spelled[i] for i in ids]) != b" " + word.encode():
            self._changed.add(word)
        return np.array(ids, np.uint32).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one text and cut its ids where the words end."""
        self._size += sum(map(len, words))
        ids = self._encode([self._lead + " ".join(words)])[0]
        whole = b"".join([self.spelled[i] for i in ids])
        if whole != b" " + " ".join(words).encode():
            self._known.update((w, self._one(w)) for w in words)
            return
        sizes = np.array([len(w) if w.isascii() else len(w.encode()) for w in words]) + 1
        ends = (np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(sizes)) + 1) * 4
        packed, at = np.array(ids, np.uint32).tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self._known[word] = packed[at:end]
            at = end

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``."""
        words, ids = self._words(text)
        first = np.array(self._encode([words[0]])[0], np.uint32).tobytes()
        return np.frombuffer(b"".join([first, *islice(ids, 1, None)]), np.uint32)

    def encode_after_space(self, text: str) -> np.ndarray | None:
        """The ids of a space and ``text``; None if these don't spell exactly that."""
        words, ids = self._words(text)
        if self._changed and not self._changed.isdisjoint(words):
            return None
        return np.frombuffer(b"".join(ids), np.uint32)


def _has_blank_edge(word: str) -> bool:
    return not word or word[0].isspace() or word[-1].isspace()


def shared_file(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file's content for all tasks; the file is read here, once."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


@cache
def byte_level(content: bytes, plain_specials: bool = False, remembered: int = REMEMBERED) -> WordEncoder:
    """A byte-level vocabulary.  ``plain_specials``: names of special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    library = Tokenizer.from_str(content.decode())
    library.no_truncation()
    library.no_padding()
    library.encode_special_tokens = plain_specials
    letters, added = byte_letters(), {t.content for t in library.get_added_tokens_decoder().values()}
    vocabulary = library.get_vocab(with_added_tokens=True)
    spelled = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        spelled[i] = token.encode() if token in added else bytes(letters[c] for c in token)
    return WordEncoder(
        lambda texts: [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)], spelled, " ", remembered
    )


@cache
def pieces(content: bytes) -> WordEncoder:
    """A vocabulary of pieces that write a space as U+2581 and unknown bytes as ``<0xHH>``."""
    library = SentencePieceProcessor(model_proto=content)
    names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    if any("\u2581" in n.lstrip("\u2581") for n in names):
        raise ValueError("pieces that go on behind a space are not supported")
    spelled = [bytes([int(n[3:5], 16)]) if library.is_byte(i) else n.replace("\u2581", " ").encode() for i, n in enumerate(names)]
    return WordEncoder(lambda texts: library.encode(texts, num_threads=1), spelled, "")
