"""The corpus jobs over stored tables: what their digests and columns promise."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from arrivalcep.llm import queries


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_token_files_job(spark, small):
    library, start = Tokenizer.from_file(queries.tokenizer_file()), 0
    found = {r.doc_id: r for r in queries.documents_in_token_files(spark, small).collect()}
    docs = spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").collect()
    for doc in docs:
        ids = np.array(library.encode(doc.text or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(found[doc.doc_id]) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(found) == len(docs)


def test_alignment_job(spark, small):
    found = queries.tokens_aligned(spark, small)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = found.collect()
    assert len(rows) == spark.read.parquet(f"{small}/documents.parquet").count()
    for r in rows:
        assert r.n_links >= max(r.n_a, r.n_b) >= r.n_groups and r.n_best <= r.n_links <= r.count_sum
        assert bool(r.groups_sha256) == bool(r.n_a)


def test_fingerprint_job(spark, small):
    rows = {r.doc_id: r for r in queries.edit_sensitive_fingerprints(spark, small).collect()}
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    order, by_text = sorted(docs, reverse=True), {}
    assert rows.keys() == docs.keys()
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        half = len(docs[i]) // 2
        edited = docs[i][: len(docs[i]) - half] + docs[after][:half]
        assert rows[i].n_chars == len(docs[i]) and rows[i].edited_sha256 == sha256_of(edited)
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
        assert by_text.setdefault(docs[i], rows[i].fingerprint) == rows[i].fingerprint


def sha256_of(text):
    import hashlib

    return hashlib.sha256(text.encode()).hexdigest()
