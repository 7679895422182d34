import random

import pytest

from arrivalcep.llm import substring_dedup


def brute(docs, length):
    """Judge every string of ``length`` bytes against all that start earlier."""
    seen, out = set(), {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        gone = [False] * len(data)
        for a in range(len(data) - length + 1):
            if data[a : a + length] in seen:
                gone[a : a + length] = [True] * length
            seen.add(data[a : a + length])
        spans = [k for k in range(len(data)) if gone[k] and (k == 0 or not gone[k - 1])]
        out[i] = (bytes(b for b, g in zip(data, gone, strict=True) if not g), len(spans))
    return out


def found(spark, docs, length=100):
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    return {r.id: (bytes(r.kept), len(r.spans)) for r in substring_dedup.remaining_bytes(df, length).collect()}


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_search_of_every_string(spark, seed):
    rng = random.Random(seed)
    text = lambda n, letters="abcde fghé ": "".join(rng.choices(letters, k=n))
    passages = [text(n) for n in (99, 100, 101, 130, 400, 90, 1500)]
    docs = [None, "", "a", "ab" * 300, "a" * 99, "a" * 100, "a" * 350, text(99), "é" * 120]
    for _ in range(60):
        parts = [text(rng.randrange(0, 300))]
        for _ in range(rng.randrange(4)):
            whole = rng.choice(passages)
            cut = rng.randrange(len(whole)) if rng.random() < 0.4 else 0
            parts += [whole[cut:], text(rng.randrange(0, 120))]
        docs.append("".join(parts))
    docs += docs[-4:]
    rng.shuffle(docs)
    docs = [(k * 2 - 9, t) for k, t in enumerate(docs)]
    expected = brute(docs, 100)
    assert sum(n for _, n in expected.values()) > 30
    assert found(spark, docs) == expected


def test_texts_longer_than_a_slab(spark):
    rng = random.Random(5)
    half = "".join(rng.choices("abcdefgh ", k=900_000))
    docs = [(1, half + "x" + half), (2, half[5000:6000])]
    assert found(spark, docs) == brute(docs, 100)


def test_empty_table(spark):
    assert substring_dedup.remaining_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
