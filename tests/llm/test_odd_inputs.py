"""Text and vector operators on empty tables, clean corpora, very long texts and mixed vectors; all rows are made up."""

import hashlib
import time

import numpy as np
import pytest

from traffic_screen.llm import secrets, toxicity
from traffic_screen.llm.embeddings import near_vectors

DOCUMENT = "doc_id long, text string, source string"


@pytest.mark.parametrize("texts", [[], ["plain words only", "and a few more"], [None, ""]])
def test_secret_scan_of_a_clean_corpus_finds_nothing(spark, texts):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCUMENT)
    scan = secrets.SecretScan(docs)
    assert scan.findings(docs).count() == 0
    assert [r.text for r in scan.redacted(docs).orderBy("doc_id").collect()] == texts


def test_many_secrets_in_a_long_text_take_linear_time(spark):
    keys = ["AKIA" + hashlib.sha256(str(i).encode()).hexdigest()[:16].upper() for i in range(40_000)]
    text = " then ".join(f"password={k}" if i % 2 else k for i, k in enumerate(keys))
    docs = spark.createDataFrame([(1, text, "a"), (2, "a card 1234567890123456 " * 20, "b")], DOCUMENT)
    start = time.monotonic()
    masked = {r.doc_id: r.text for r in secrets.SecretScan(docs).redacted(docs).collect()}
    assert masked[1].count("[secret]") == len(keys) and not any(k in masked[1] for k in keys[::1000])
    assert time.monotonic() - start < 90


@pytest.mark.parametrize("text", ["ab" * 700_000 + " stup1d", "1 3 5 " * 200_000 + "1 d 1 0 t", "a" * 1_000_000 + " stup1d"])
def test_long_runs_are_restored_in_linear_time(text):
    import pyarrow as pa

    letters = np.full((64, 64, 64), -3.0)
    start = time.monotonic()
    restored = toxicity.Restorer(letters).texts(pa.array([text]))[0].as_py()
    assert len(restored) > 5 and "1d" not in restored[-8:]
    assert time.monotonic() - start < 60


def test_vectors_of_different_lengths_link_with_their_own_kind(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.standard_normal(n).tolist() for n in (64, 65, 66) * 500]
    vectors += [v[:-1] + [v[-1] * 1.001] for v in vectors[:6]]
    rows = [(i, v) for i, v in enumerate(vectors)]
    got = {r.vec_id: r.n_links for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    for n in (64, 65, 66):
        ids = [i for i, v in rows if len(v) == n]
        own = np.array([vectors[i] for i in ids])
        own /= np.linalg.norm(own, axis=1, keepdims=True)
        assert [got[i] for i in ids] == ((own @ own.T >= 0.9).sum(axis=1) - 1).tolist()
