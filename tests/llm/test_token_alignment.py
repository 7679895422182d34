import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from arrivalcep.llm import alignment
from arrivalcep.llm.bpe import byte_letters

ODD = [None, "", " ", "  two  blanks\n\n", "a", "x" * 5000, "é中🙂 <|endoftext|> </s>", "ﬁ ligature ½", "▁ mark", "\x00\x85 ", "la la " * 3000]
BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def expected_groups(text, first, second):
    """The groups of one text, token by token, with the libraries on the whole text."""
    letters = byte_letters()
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
        return []
    groups, own, at_a, at_b = [], ([], []), 0, 0
    a, b = a[::-1], b[::-1]
    while a or b:
        if a and (at_a <= at_b):
            i, t = a.pop()
            own[0].append(i)
            at_a += len(t)
        else:
            i, t = b.pop()
            own[1].append(i)
            at_b += len(t)
        if at_a == at_b:
            groups.append(own)
            own = ([], [])
    return groups


@pytest.fixture(scope="module")
def case(spark):
    first, second, rng = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES), random.Random(5)
    first.encode_special_tokens = True
    texts = ODD + ["".join(rng.choices("abcdetion ,.\n'sS1é中ß", k=rng.randrange(300))) for _ in range(150)] + ["the cat sat", "the cat sat"]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)] + [(None, "no id", 0), (3, "~", 0)], "doc_id long, text string, groups int")
    return docs, [expected_groups(t or "", first, second) for t in texts]


def test_groups_equal_a_walk_over_whole_texts(case):
    docs, expected = case
    rows = {r.id: [(g.a, g.b) for g in r.groups] for r in alignment.aligned_groups(docs, BYTES, PIECES).collect()}
    assert [rows[k] for k in range(len(expected))] == expected


@pytest.mark.parametrize("listed,broadcast", [(1 << 16, 1_000_000), (2, 0)])
def test_links_and_their_support_equal_brute_force(case, monkeypatch, listed, broadcast):
    docs, expected = case
    monkeypatch.setattr(alignment, "LISTED_LINKS", listed)
    links = [Counter((a, b) for own in groups for a in own[0] for b in own[1]) for groups in expected]
    n_docs = Counter(pair for own in links for pair in own)
    most = {}
    for (a, _), n in n_docs.items():
        most[a] = max(most.get(a, 0), n)
    linked = alignment.linked_ids(docs, BYTES, PIECES).checkpoint()
    support = {r.id: r for r in alignment.link_support(linked, alignment.correspondences(linked), broadcast).collect()}
    for r in linked.collect():
        own, groups, s = links[r.id], expected[r.id], support[r.id]
        assert dict(zip(zip(r.a, r.b, strict=True), r.times, strict=True)) == own
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups))
        assert (s.n_links, s.count_sum) == (sum(own.values()), sum(n * n_docs[p] for p, n in own.items()))
        assert s.n_best == sum(n for p, n in own.items() if n_docs[p] == most[p[0]])
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_large_groups_are_counted_by_distinct_ids(monkeypatch):
    class Encoder:
        def __init__(self, ids, sizes):
            self.ids, self.sizes = np.array(ids, np.uint32), np.array(sizes)

        def encode_after_space(self, text):
            return self.ids

    first, second = Encoder([0, 0, 1], [3, 1]), Encoder([2, 1], [0, 2, 5])  # ends 3 6 7 and 5 7: one group
    for limit in (1, 100):
        monkeypatch.setattr(alignment, "LISTED_LINKS", limit)
        pairs, times = next(alignment.Alignment(["text"], first, second).links())
        assert list(zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist(), times.tolist(), strict=True)) == [(0, 1, 2), (0, 2, 2), (1, 1, 1), (1, 2, 1)]


def test_cuts_are_all_shared_values():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 50, 999):
        a, b = (np.unique(rng.integers(0, 2 * n + 1, n)) for _ in range(2))
        if len(b):
            assert a[alignment.shared_cuts(a, b)].tolist() == np.intersect1d(a, b).tolist()


def test_no_documents(spark):
    linked = alignment.linked_ids(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES)
    assert alignment.link_support(linked, alignment.correspondences(linked)).collect() == []
