"""Text operators against plain statements of what they compute, over small made-up rows."""

import hashlib
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from traffic_screen.llm import decontamination, language, mixing, near_duplicates, repeats, secrets, toxicity
from traffic_screen.llm.letters import log_probabilities
from traffic_screen.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abdeinorst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    line = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base = line(120)
    near = []
    for _ in range(25):
        words = base.split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        near.append(" ".join(words))
    shared = line(30)
    odd = [None, "", " \n", "a", "a b c d", "A b C d", "x " * 200, "é" * 300, base, base]
    return odd + near + [line(40) + "\n" + shared + "\n" + line(rng.randint(1, 40)) for _ in range(20)]


def test_near_duplicate_groups(spark, texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(_documents(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


@pytest.mark.parametrize("options", [{}, {"together": 400}])
def test_repeated_passages_equal_brute_force(spark, texts, options):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(raw[p : p + 100])
        left = bytes(c for c, g in zip(raw, gone, strict=True) if not g)
        want[i] = (len(raw), sum(gone), sum(1 for run in bytes(gone).split(b"\0") if run), hashlib.sha256(left).hexdigest())
    got = repeats.without_repeats(_documents(spark, texts), **options).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_long_uniform_text_beside_shorter_runs(spark):
    sizes = [*range(300, 340), (1 << 20) - 1, *range(340, 380)]
    got = {r.doc_id: r.n_removed for r in repeats.without_repeats(_documents(spark, ["-" * n for n in sizes])).collect()}
    assert got == {i: n - (i == 0) for i, n in enumerate(sizes)}


def test_mixture_meets_targets_without_overuse(spark, texts):
    rows = mixing.mixed_documents(_documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    taken = {}
    for r in rows:
        taken[(r.source_size, r.target)] = taken.get((r.source_size, r.target), 0) + r.taken
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items())
    assert sum(target for _, target in taken) == pytest.approx(1.5 * sum(r.size for r in rows))


def test_changed_parameters_are_still_a_leak(spark):
    item = "A tank holds 40 litres and drains 5 litres every minute so when will the tank of 40 litres be empty"
    changed = item.replace("40", "72").replace("5 ", "9 ")
    broken = item.replace("40", "72", 1)  # the same amount twice in the item, two amounts here
    docs = _documents(spark, ["Well now. " + changed + ". And so on it went for a while.", broken, "nothing of that kind at all in here", None, ""])
    items = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.contaminated(docs, items, share=0.9).collect()} == {0}
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_disguised_words_are_restored(spark):
    letters = log_probabilities(_documents(spark, ["the loser and the idiot were so stupid and the moron too " * 5]).select("text"))
    restorer = toxicity.Restorer(letters)
    assert [restorer.word(w) for w in ("l0ser", "1d10t", "stuuuupid", "m o r o n")] == ["loser", "idiot", "stupid", "moron"]


def test_secrets_are_masked_and_card_numbers_stay(spark):
    # Made-up credentials and numbers.
    rng = random.Random(1)
    key = lambda: "AKIA" + "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZ234567") for _ in range(16))
    rows = [f"some words {key()} more words" if i % 2 else f"card {rng.randrange(10**15, 10**16)} was charged" for i in range(60)]
    docs = _documents(spark, [*rows, None, ""])
    masked = {r.doc_id: r.text for r in secrets.SecretScan(docs).redacted(docs).collect()}
    assert all(("[secret]" in masked[i]) == bool(i % 2) for i in range(60))
    assert masked[0] == rows[0] and masked[60] is None and masked[61] == ""


def test_languages_of_held_out_documents(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    rows = language.languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    odd = language.languages(_documents(spark, [None, "", "12 34 — …"]), language.fit(["the and", "der die"], ["en", "de"])).collect()
    assert {r.lang_pred for r in odd} == {"und"}


def test_texts_without_any_labels_are_kept(spark):
    docs = _documents(spark, ["some plain words", "ein paar Worte", "12 34", "", None]).withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id: r.lang_pred for r in language.languages(docs).collect()} == {0: None, 1: None, 2: "und", 3: "und", 4: "und"}
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {0, 1}


def test_passwords_and_capital_keys_are_masked(spark):
    # Made-up credentials and numbers.
    rng = random.Random(4)
    capitals = lambda: "AKIA" + "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZ") for _ in range(16))
    kinds = [lambda: f"login password=hunter{rng.randrange(100)} now", lambda: f'set "password": "p$s-{rng.randrange(100)}é!x" here', lambda: f"key {capitals()} end", lambda: f"card {rng.randrange(10**15, 10**16)} paid"]
    rows = [kinds[i % 4]() for i in range(160)]
    masked = {r.doc_id: r.text for r in secrets.SecretScan(_documents(spark, rows)).redacted(_documents(spark, rows)).collect()}
    want = ["login password=[secret] now", 'set "password": "[secret]" here', "key [secret] end"]
    assert all(masked[i] == (want[i % 4] if i % 4 < 3 else rows[i]) for i in range(160))


def test_lookalikes_count_at_any_place(spark):
    docs = _documents(spark, ["the loser and the idiot were so stupid and the moron too but the pigs sat " * 5])
    restorer = toxicity.Restorer(log_probabilities(docs.select("text")))
    column = pa.array(["the l0s3r", "an idi07 is", "the pi95", "1 d 1 0 t", "the moron!", "in 2013 or 455 of 10 3 4"])
    assert restorer.texts(column).to_pylist() == ["the loser", "an idiot is", "the pigs", "idiot", "the moron!", "in 2013 or 455 of 10 3 4"]


def test_a_leader_is_found_behind_another_text_of_its_id():
    texts = ["a b c d e f", "q r s t u v"]
    one, other = near_duplicates.set_ids(*near_duplicates.shingles(pa.array(texts), near_duplicates.SHINGLE))
    assert one != other
    batch = pa.RecordBatch.from_arrays([pa.array([one] * 2), pa.array([one] * 2), pa.array([texts[0]] * 2), pa.array(texts[::-1])], ["a", "b", "text_a", "text_b"])
    assert [b.num_rows for b in near_duplicates._confirm(iter([batch]))] == [1]


def test_every_byte_of_a_text_without_spaces_counts():
    rng = random.Random(6)
    line = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    model = language.fit([line("山川田水", 200) for _ in range(20)] + [line("のはがに", 200) for _ in range(20)], ["a"] * 20 + ["b"] * 20)
    assert language.label(pa.array(["山川田水" + line("のはがに", 90) + "山川"]), model)[0] == ["b"]


def test_repeats_leave_no_table_that_was_used(spark, texts):
    repeats.without_repeats(_documents(spark, texts))
    newest = max(Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")).glob("repeats-*"), key=lambda p: p.stat().st_mtime)
    assert all(spark.read.parquet(f"{newest}/{name}").isEmpty() for name in ("segments", "shared", "firsts"))
    assert not spark.read.parquet(f"{newest}/spans").isEmpty()


def test_labels_are_dealt_out_by_document_however_few(spark, capsys):
    documents = spark.createDataFrame([(i, f"text {i}") for i in range(30)], "doc_id long, text string")
    known = spark.createDataFrame([(i, i % 2) for i in range(0, 30, 3)], "doc_id long, toxic int")
    rows = toxicity.labelled_texts(documents, known)
    rows.explain()
    assert "Broadcast" not in capsys.readouterr().out
    learned = {i for i in range(0, 30, 3) if zlib.crc32(str(i).encode()) % 3 != 1}
    assert sorted(map(tuple, rows.collect())) == sorted((f"text {i}", i % 2) for i in learned)
