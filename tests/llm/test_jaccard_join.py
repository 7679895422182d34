import random
import re

import numpy as np
import pytest

from arrivalcep.llm import jaccard_join
from arrivalcep.llm.documents import possibly_in


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute(docs, k, percent):
    sets = {i: shingles(t, k) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {(i, len(sets[i]), find(i)) for i in ids}


def corpus(seed, bases=12, copies=9):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    docs = []
    for _ in range(bases):
        words = rng.choices(vocabulary, k=rng.choice([4, 7, 12, 40, 52, 100, 300, 900]))
        for _ in range(copies):
            near = list(words)
            for _ in range(rng.randrange(0, max(2, len(words) // 25))):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                near += rng.choices(vocabulary, k=rng.randrange(1, 1 + len(words) // 8 + 1))
            docs.append(" ".join(near))
    docs += [None, "", "  \n\t", "one", "ONE", "one two", "One  two", "é É", "x" * 5000]
    rng.shuffle(docs)
    return [(i * 3 - 20, t) for i, t in enumerate(docs)]


def groups(spark, docs, **how):
    df = spark.createDataFrame(docs, "doc_id long, text string")
    return {tuple(r) for r in jaccard_join.similar_groups(df, **how).collect()}


@pytest.mark.parametrize(("k", "percent", "block"), [(4, 85, None), (5, 80, None), (4, 85, 600)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, k, percent, block):
    if block:  # families are dealt into blocks and tiles
        monkeypatch.setattr(jaccard_join, "BLOCK_HASHES", block)
    docs = corpus(seed=k + (block or 0))
    expected = brute(docs, k, percent)
    assert len({c for _, _, c in expected}) < len(docs) - 20
    assert groups(spark, docs, shingle_words=k, percent=percent) == expected


def test_empty_table_repeated_ids_and_clashing_columns(spark):
    schema = "doc_id long, text string"
    assert jaccard_join.similar_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f", 0, "x"), (1, "a b c d e f", 0, "x"), (2, "a b c d e f", 1, "y"), (None, "a b c d e f", 1, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, id long, component string")
    assert sorted(map(tuple, jaccard_join.similar_groups(df).collect())) == [(1, 2, 1), (2, 2, 1)]


def test_long_words_of_two_letters_stay_apart(spark):
    # Every hash modulo a power of two takes this word and its mirror image for equal.
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    docs = [(1, word), (2, word.translate(str.maketrans("ab", "ba"))), (3, word.upper())]
    assert groups(spark, docs) == {(1, 1, 1), (2, 1, 2), (3, 1, 1)}


@pytest.mark.parametrize("percent", [80, 85])
def test_sets_that_are_just_similar_enough_share_a_key(percent):
    rng = np.random.default_rng(percent)
    for _ in range(4000):
        size = int(rng.integers(1, 420))
        more = int(rng.integers(0, size * (100 - percent) // percent + 1))
        changed = (100 * size - percent * (size + more)) // (100 + percent)
        hashes = rng.integers(0, 2**64, size + more + changed, dtype=np.uint64)
        one, two = np.sort(hashes[:size]), np.sort(hashes[changed:])
        assert 100 * (size - changed) >= percent * len(hashes)
        assert np.intersect1d(jaccard_join.slice_keys(one, percent), jaccard_join.slice_keys(two, percent)).size


def test_keys_are_packed_by_part_and_none_is_lost():
    rng = np.random.default_rng(1)
    keys = [rng.integers(0, 1 << 64, 5000, np.uint64) for _ in range(20)]
    keys[7][:4000] = keys[3][:4000]
    rows = jaccard_join._unrepeated(keys, list(range(100, 120))).to_pylist()
    assert len(rows) <= 1 << jaccard_join.PART_BITS
    held = [(k % (1 << 64), i) for r in rows for k, i in zip(r["keys"], r["ids"], strict=True)]
    assert {k for k, _ in held} >= {int(k) for some in keys for k in some}
    # Of 4000 shared keys one row each is left, and one more key ties the two texts together.
    assert len(held) == 20 * 5000 - 4000 + 2
    ids_of = {}
    for k, i in held:
        ids_of.setdefault(k, set()).add(i)
    assert [ids for ids in ids_of.values() if len(ids) > 1] == [{103, 107}]


def test_texts_without_a_partner_are_left_out_before_the_join(spark):
    texts = spark.range(-5000, 5000).selectExpr("id", "cast(id as string) as text")
    wanted = spark.range(-5000, 5000, 50)
    kept = {r.id for r in possibly_in(texts, wanted).collect()}
    assert kept >= set(range(-5000, 5000, 50))
    assert len(kept) < 220
    assert possibly_in(texts, wanted.where("id > 9999")).isEmpty()
