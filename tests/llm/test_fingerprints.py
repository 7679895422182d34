import random

import pytest
from pyspark.sql import functions as F

from arrivalcep.llm import fingerprints


def prints(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return df.select("id", fingerprints.fingerprint(F.col("text")).alias("p"))


def test_equal_texts_and_edit_sensitivity(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(5000)}" for _ in range(900)]
    few = list(words)
    for k in range(0, 900, 180):
        few[k] = "new"
    moved = words[450:] + words[:450]
    other = [f"v{rng.randrange(5000)}" for _ in range(900)]
    texts = [" ".join(x) for x in (words, words, few, moved, other)]
    p = prints(spark, texts)
    first = p.where("id = 0").select(F.col("p").alias("q"))
    near = [r[0] for r in p.join(first).orderBy("id").select(fingerprints.likeness(F.col("q"), F.col("p"))).collect()]
    assert near[0] == near[1] == 1
    assert 0.6 < near[2] < 1
    assert near[3] < 1  # the same k-mers in another order
    assert near[4] == 0


def test_half_edited_texts_stay_alike(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(5000)}"
    pairs = []
    for _ in range(200):
        kept = [word() for _ in range(60)]
        pairs += [" ".join(kept + [word() for _ in range(60)]) for _ in range(2)]
    signs = [chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300)]
    pairs += ["".join(signs), "".join(signs[:150] + ["新"] + signs[150:])]
    p = prints(spark, pairs)
    other = p.select((F.col("id") - 1).alias("id"), F.col("p").alias("q"))
    near = [r[0] for r in p.where("id % 2 = 0").join(other, "id").orderBy("id").select(fingerprints.likeness(F.col("p"), F.col("q"))).collect()]
    assert len(near) == 201 and min(near) > 0 and near[-1] > 0.6


def test_odd_texts(spark):
    found = [r.p for r in prints(spark, [None, "", " \n", "one", "one two", "la " * 500, "la " * 400]).orderBy("id").collect()]
    assert found[:3] == [[], [], []]
    assert len(found[3]) == len(found[4]) == 1 and found[3] != found[4]
    assert len(found[5]) > 16  # repeated k-mers are told apart by their number


def test_long_words_stay_whole_and_only_unspaced_scripts_are_cut(spark):
    one, long_word, thai = [r.p for r in prints(spark, ["one", "x" * 21, "ภาษาไทยไม่มีช่องว่าง"]).orderBy("id").collect()]
    assert len(one) == len(long_word) == 1 and len(thai) > 1


@pytest.mark.parametrize("rows", [1, 3, 100])
def test_next_texts_and_swapped_halves(spark, monkeypatch, rows):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", rows)
    texts = {i * i: c * n for i, (c, n) in enumerate([("a", 9), ("é", 4), ("c", 1), ("", 0), ("e", 7), ("f", 20), ("g ", 9)])}
    for some in (texts, {5: "only one"}, {}):
        df = spark.createDataFrame(list(some.items()), "id long, text string").repartition(4)
        order = sorted(some, reverse=True)
        after = dict(zip(order, order[1:] + order[:1], strict=True))
        edited = fingerprints.swapped_half(F.col("text"), F.col("next.text"))
        found = {r.id: r for r in fingerprints.with_next(df).withColumn("edited", edited).collect()}
        assert {i: r.next.id for i, r in found.items()} == after
        assert {i: r.edited for i, r in found.items()} == {i: t[: len(t) - len(t) // 2] + some[after[i]][: len(t) // 2] for i, t in some.items()}
        assert all(found[after[i]].print == r.next.print for i, r in found.items())
