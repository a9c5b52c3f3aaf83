"""Language of every word by a linear-chain conditional random field, and of every text from its words.

A word's features are its affixes, its character trigrams and the word itself
(the lexicon), hashed into one table of weights.  Learned transitions let
neighbours decide about words that several languages share, so text that
switches language is labelled run by run.  Forward-backward gives each word's
probabilities; a text's language has the largest share of them.

The model is fitted on a bounded sample (``TRAIN_TEXTS`` documents of each
language, ``TRAIN_WORDS`` words of each); prediction covers every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traffic_screen.llm.words import BLOCK, U64, buffers, mix, slices, word_hashes, words

TRAIN_TEXTS, TRAIN_WORDS = 400, 160
#: Words of a chain; longer texts are labelled chain by chain.
CHAIN = 32
_TABLE, _AFFIX, _GRAMS = 1 << 16, 4, 8
#: Bytes of a word that its trigrams and affixes reach.
_COVERED = _GRAMS + 3 + _AFFIX
_UNKNOWN = "und"
#: Keeps the features of different kinds apart; all trigrams are of one kind.
_KINDS = mix(np.arange(1, 2 * _AFFIX + 3, dtype=U64))


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray  # a row for each hashed feature; the last is zero and pads
    moves: np.ndarray  # log weight of each transition


def held_out(doc_id: Column) -> Column:
    """Documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def tokens(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, as ``words`` gives them; longer ones than features cover, as in scripts without spaces, are cut between characters."""
    starts, ends, first = words(data, texts)
    size = ends - starts
    parts = np.where(size > _COVERED, -(-size // (_COVERED - 3)), 1)
    word = np.repeat(np.arange(len(starts)), parts)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = starts[word] + nth * (_COVERED - 3)
    for _ in range(3):  # back to the character's first byte
        begin -= (nth > 0) & ((data[begin] & 0xC0) == 0x80)
    end = np.where(nth == parts[word] - 1, ends[word], np.roll(begin, -1))
    return begin, end, np.concatenate([[0], np.cumsum(parts)])[first]


def features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The rows of the weight table that each word uses."""
    n, size = len(starts), ends - starts
    out = np.full((n, 2 * _AFFIX + 1 + _GRAMS), _TABLE, np.int32)
    if not n:
        return out
    low = data | ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    head = tail = np.zeros(n, U64)

    def put(column: int, value: np.ndarray, on: np.ndarray) -> None:
        rows = mix(value + _KINDS[min(column, 2 * _AFFIX + 1)]) % U64(_TABLE)
        np.copyto(out[:, column], rows.astype(np.int32), where=on)

    for k in range(_AFFIX):
        on = size > k
        head = head * U64(257) + low[np.minimum(starts + k, ends - 1)]
        tail = tail * U64(257) + low[np.maximum(ends - 1 - k, starts)]
        put(k, head, on)
        put(_AFFIX + k, tail, on)
    put(2 * _AFFIX, hashes, np.ones(n, bool))
    for k in range(_GRAMS):
        at = np.minimum(starts + 1 + k, np.maximum(ends - 3, starts))
        value = low[at].astype(U64) * U64(65536) + low[np.minimum(at + 1, ends - 1)].astype(U64) * U64(256) + low[np.minimum(at + 2, ends - 1)]
        put(2 * _AFFIX + 1 + k, value, size > k + 3)
    return out


def chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words cut into chains that stay within a text: word positions, which of them exist, and each chain's text."""
    counts = np.diff(first)
    each = -(-counts // CHAIN)
    text = np.repeat(np.arange(len(counts)), each)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    at = (first[:-1][text] + nth * CHAIN)[:, None] + np.arange(CHAIN)
    real = at < first[1:][text][:, None]
    return np.where(real, at, 0), real, text


def forward_backward(scores: np.ndarray, real: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's label probabilities, and what the expected transitions need: forward and backward messages, emissions."""
    n, length, k = scores.shape
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    for t in range(length):
        now = emit[:, t] * (ahead[:, t - 1] @ step if t else 1)
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        then = (emit[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = np.where(real[:, t + 1, None], then / then.sum(axis=1, keepdims=True), 1)
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True), ahead, back, emit


def fit(texts: list[str], labels: list[str], rounds: int = 12, seed: int = 7) -> Model:
    """A model from sample texts in known languages; chains are spliced from several texts so that transitions are learned."""
    languages = sorted(set(labels))
    k = len(languages)
    weights, moves = np.zeros((_TABLE + 1, max(k, 1)), np.float32), np.zeros((k, k), np.float32)
    data, bounds = buffers(pa.array(texts, pa.string()))
    starts, ends, first = tokens(data, bounds)
    if k < 2 or not len(starts):
        return Model(languages, weights, moves)
    used = features(data, starts, ends, word_hashes(data, starts, ends))
    gold = np.repeat([languages.index(x) for x in labels], np.diff(first))
    rng = np.random.default_rng(seed)
    seen, seen_moves = np.full(weights.shape, 1e-6, np.float32), np.full(moves.shape, 1e-6, np.float32)
    spans = np.arange(0, max(len(gold) - 8, 1), 8)
    for _ in range(rounds):
        # Chains of four runs of eight words; most go on in the same text, some switch.
        run = np.stack([rng.permutation(spans)] * 4, axis=1) + np.arange(0, 32, 8)
        switch = rng.random(run.shape) < 0.15
        run = np.where(switch, rng.choice(spans, run.shape), run)
        at = np.minimum((run[:, :, None] + np.arange(8)).reshape(-1, 32), len(gold) - 1)
        for part in np.array_split(at, max(1, len(at) // 256)):
            real = np.ones(part.shape, bool)
            rows, want = used[part], np.eye(k, dtype=np.float32)[gold[part]]
            p, ahead, back, emit = forward_backward(weights[rows].sum(axis=2), real, moves)
            error = (want - p).astype(np.float32)
            slope = np.zeros_like(weights)
            for j in range(k):
                slope[:, j] = np.bincount(rows.reshape(-1), np.repeat(error[:, :, j].reshape(-1), rows.shape[2]), _TABLE + 1)
            pairs = ahead[:, :-1, :, None] * np.exp(moves) * (emit * back)[:, 1:, None, :]
            pairs /= pairs.sum(axis=(2, 3), keepdims=True)
            slope_moves = np.einsum("nti,ntj->ij", want[:, :-1], want[:, 1:]) - pairs.sum(axis=(0, 1))
            slope -= 1e-3 * weights
            for value, grad, sums in ((weights, slope, seen), (moves, slope_moves, seen_moves)):
                sums += grad**2
                value += 0.2 * grad / np.sqrt(sums)
            weights[-1] = 0
    return Model(languages, weights, moves)


def label(column: pa.Array, model: Model) -> tuple[list[str | None], np.ndarray]:
    """Language and its share for each text; None where the model knows no language."""
    data, bounds = buffers(column)
    starts, ends, first = tokens(data, bounds)
    n, k = len(bounds) - 1, len(model.languages)
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    lettered = np.concatenate([[0], np.cumsum(letter)])
    counted = (lettered[ends] > lettered[starts]).astype(np.float32)
    shares = np.zeros((n, k))
    if k and len(starts):
        hashes = word_hashes(data, starts, ends)
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        score = np.empty((len(one), k), np.float32)
        for i in range(0, len(one), BLOCK // 16):
            some = one[i : i + BLOCK // 16]
            score[i : i + len(some)] = model.weights[features(data, starts[some], ends[some], hashes[some])].sum(axis=1)
        at, real, text = chains(first)
        for i in range(0, len(at), 8192):
            here, on = at[i : i + 8192], real[i : i + 8192]
            p = forward_backward(score[which[here]], on, model.moves)[0]
            np.add.at(shares, text[i : i + 8192], (p * (on * counted[here])[:, :, None]).sum(axis=1))
    total = shares.sum(axis=1)
    best = shares.argmax(axis=1) if k else np.zeros(n, int)
    plain = np.diff(np.concatenate([[0], np.cumsum(letter & (data < 128))])[bounds]) > 0
    out = []
    for i in range(n):
        # Other scripts' letters and symbols share their bytes' range; only texts without a-z need a closer look.
        ok = (total[i] > 0 or not k) and (plain[i] or any(c.isalpha() for c in column[i].as_py() or ""))
        out.append((model.languages[best[i]] if k else None) if ok else _UNKNOWN)
        total[i] = shares[i, best[i]] / total[i] if ok and k else 0.0
    return out, np.clip(total, 0, 1)


def learn(documents: DataFrame) -> Model:
    """A model from the documents (doc_id, text, lang) that are not held out."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    known = documents.where("lang is not null and text is not null").where(~held_out(F.col("doc_id")))
    some = known.select("doc_id", "lang", "text").withColumn("rank", rank).where(F.col("rank") <= TRAIN_TEXTS)
    start = F.array_join(F.slice(F.split("text", r"[\x20\x09-\x0D]+"), 1, TRAIN_WORDS), " ")
    rows = some.select("lang", F.substring(start, 1, TRAIN_WORDS * _COVERED).alias("text")).orderBy("lang", "text").collect()
    return fit([r.text for r in rows], [r.lang for r in rows])


def languages(documents: DataFrame, model: Model | None = None) -> DataFrame:
    """doc_id, held_out, lang_pred and score (0 to 1) for each row of ``documents`` (doc_id, text, and lang to learn from).

    Texts that are null or have no letter are ``und`` with score 0.  When there
    is nothing to learn from, all others have a null language and score 0.
    """
    spark = documents.sparkSession
    sent = spark.sparkContext.broadcast(model or learn(documents))  # a table of fixed size

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            names, scores = label(batch.column(2), sent.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    rows = documents.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")
