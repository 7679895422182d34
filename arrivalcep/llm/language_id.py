"""Language identification by mixture inference.

A text is taken as a mixture of languages.  Each language has a distribution
of letter trigrams, learned from labelled texts.  Expectation-maximisation
estimates the proportions of the languages in a text from its trigrams'
likelihoods.  A penalised likelihood then selects the set of languages: one
more has to explain the text better than its own parameter costs.

Trigrams are hashed into a fixed number of cells, so a model's size depends on
the number of languages alone.

Odd input: a text that is null or has no letter is ``und`` with score 0, and so
is every text if nothing could be learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivalcep.llm.documents import batch, map_batches
from arrivalcep.session import ship_package

CELLS = 1 << 16
#: Added to each cell's count; unseen trigrams then count against a language.
SMOOTHING = 0.5
ROUNDS = 30
#: Letters hashed at once; it bounds memory, not the length of a text.
STRETCH = 1 << 20
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """The lower-case form of each letter, and a space for all other characters."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            low = c.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def trigram_counts(text: str | None) -> np.ndarray:
    """``(cell, count)`` rows of a text's letter trigrams; blanks and signs in a row count once."""
    total: dict[int, int] | np.ndarray = np.zeros((0, 2), np.int64)
    for at in range(0, len(text or ""), STRETCH):
        codes = letters()[np.frombuffer(text[at : at + STRETCH].encode("utf-32-le", "replace"), np.uint32)]
        if not (codes != 32).any():
            continue
        codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
        codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
        gram = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA6B) + codes[2:]
        gram = (gram ^ (gram >> np.uint32(15))) * np.uint32(0xC2B2AE35)
        cell, count = np.unique(gram >> np.uint32(16), return_counts=True)
        total = np.concatenate([total, np.stack([cell, count], 1).astype(np.int64)])
    return total


@dataclass
class LanguageModel:
    """Language names, and for each cell its probability in each language."""

    names: list[str]
    chance: np.ndarray

    def _proportions(self, chance: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Expectation-maximisation: the proportions that make the counts likeliest, and their log-likelihood."""
        share = np.full(chance.shape[1], 1 / chance.shape[1])
        for _ in range(ROUNDS):
            mixed = chance @ share
            new = share * (counts / mixed @ chance) / counts.sum()
            done = np.abs(new - share).max() < 1e-3
            share = new
            if done:
                break
        return share, float(counts @ np.log(chance @ share))

    def mixture(self, text: str | None) -> dict[str, float]:
        """The languages of a text and their proportions, largest first; empty without letters."""
        found = trigram_counts(text)
        if not len(found) or not self.names:
            return {}
        chance, counts = self.chance[found[:, 0]], found[:, 1].astype(float)
        price = np.log(counts.sum() + 1) / 2
        alone = counts @ np.log(chance)
        kept, share, best = [int(alone.argmax())], np.ones(1), float(alone.max())
        if len(self.names) > 1:
            all_shares, most = self._proportions(chance, counts)
            ranked = [int(k) for k in np.argsort(-all_shares) if int(k) != kept[0]]
            while ranked and most - best > price:
                trial = [*kept, ranked.pop(0)]
                new_share, new_best = self._proportions(chance[:, trial], counts)
                if new_best - best <= price:
                    break
                kept, share, best = trial, new_share, new_best
        return {self.names[kept[k]]: float(share[k]) for k in np.argsort(-share)}


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn from all rows that have a text and a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, text in zip(b["lang"].to_pylist(), b["text"], strict=True):
                found = trigram_counts(text.as_py())
                np.add.at(total.setdefault(lang, np.zeros(CELLS, np.int64)), found[:, 0], found[:, 1])
        for lang, counts in total.items():
            cell = np.flatnonzero(counts)
            yield batch(lang=pa.array([lang] * len(cell), pa.string()), cell=cell, n=counts[cell])

    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    cells = map_batches(known, count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    # At most CELLS rows for each language, whatever the number of texts.
    table = cells.toArrow()
    names = sorted(set(table["lang"].to_pylist()))
    chance = np.full((CELLS, len(names)), SMOOTHING)
    if names:
        place = {n: k for k, n in enumerate(names)}
        np.add.at(chance, (table["cell"].to_numpy(), [place[n] for n in table["lang"].to_pylist()]), table["n"].to_numpy())
    return LanguageModel(names, chance / chance.sum(0))


def languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A column with each text's languages and proportions, largest first."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<lang: string, share: double>>")
    def mixture(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
        return pa.array([[{"lang": k, "share": v} for k, v in shared.value.mixture(t.as_py()).items()] for t in texts], kind)

    return mixture(F.coalesce(F.col(text_col), F.lit("")))


def main_language(mixture: Column) -> tuple[Column, Column]:
    """The language with the largest proportion, and that proportion; ``und`` and 0 without any."""
    first = F.get(mixture, F.lit(0))
    return F.coalesce(first["lang"], F.lit(UNKNOWN)), F.least(F.coalesce(first["share"], F.lit(0.0)), F.lit(1.0))
