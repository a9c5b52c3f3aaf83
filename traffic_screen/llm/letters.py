"""How letters follow each other in a corpus: counts of letter trigrams over all texts.

Letters a to z are 1 to 26, whatever their case; 0 stands for everything that
ends a word and 27 for letters outside a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_screen.llm.words import buffers, slices

KINDS = 28
CODES = np.zeros(256, np.int32)
CODES[65:91] = CODES[97:123] = np.arange(1, 27)
CODES[128:] = 27


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(KINDS**3, np.int64)
    for batch in slices(batches, 0):
        code = np.concatenate([[0, 0], CODES[buffers(batch.column(0))[0]], [0]])
        total += np.bincount((code[:-2] * KINDS + code[1:-1]) * KINDS + code[2:], minlength=KINDS**3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], ["gram", "n"])


def log_probabilities(texts: DataFrame) -> np.ndarray:
    """log P(letter | two letters before) over all texts of the one column, as an array of three dimensions."""
    rows = texts.mapInArrow(_count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()  # 28 * 28 * 28 rows at most
    counts = np.full(KINDS**3, 0.0)
    counts[rows["gram"].to_numpy(np.int64)] = rows["n"]
    counts = counts.reshape(KINDS, KINDS, KINDS)
    pairs = counts.sum(axis=0) + 0.5
    shorter = pairs / pairs.sum(axis=1, keepdims=True)
    return np.log((counts + 2 * shorter[None]) / (counts.sum(axis=2, keepdims=True) + 2))
