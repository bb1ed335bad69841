"""Text quality from compressed sizes.

Two zstandard dictionaries are trained, one on text labelled good and one on text labelled
bad.  A text is compressed with both, block by block; good text shrinks more with the good
dictionary.  Logistic regression turns the difference of the two sizes over their sum into a
probability; how far the text shrinks at all, and its length, tell it how much a difference means.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that are compressed together, so that the dictionary counts alike in short and long texts.
BLOCK = 512
DICTIONARY_BYTES = 110 * 1024
#: At most so many labelled documents of each class are used, and so many blocks of each.
DOCS_PER_CLASS, BLOCKS_PER_DOC = 3000, 8


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and regression weights; without dictionaries every text gets ``share``."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    share: float


@lru_cache(maxsize=4)
def _compressors(good: bytes, bad: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    made = []
    for content in (good, bad):
        held = zstandard.ZstdCompressionDict(content)
        held.precompute_compress(level=1)
        made.append(zstandard.ZstdCompressor(level=1, dict_data=held, write_content_size=False, write_checksum=False,
                                             write_dict_id=False))
    return tuple(made)


def _inputs(blocks: Iterable[bytes], good: bytes, bad: bytes) -> list[float]:
    """What the regression sees: size difference, log compression ratio, log length, and their products."""
    first, second = _compressors(good, bad)
    small = large = length = 0
    empty = len(first.compress(b"")) - 1, len(second.compress(b"")) - 1  # the frame around every block
    for block in blocks:
        small += len(first.compress(block)) - empty[0]
        large += len(second.compress(block)) - empty[1]
        length += len(block)
    seen = [1.0, 10 * (large - small) / (large + small), math.log((large + small) / 2 / max(1, length)), math.log(length + 30)]
    return [a * b for a, b in combinations_with_replacement(seen, 2)]


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[i:i + BLOCK] for i in range(0, max(1, len(data)), BLOCK)]


def _logistic(inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-4) -> np.ndarray:
    """Weighted logistic regression by damped Newton steps on scaled inputs."""
    scale = np.maximum(inputs.std(axis=0), 1e-6)
    scale[0] = 1.0
    x, w = inputs / scale, np.zeros(inputs.shape[1])

    def loss(w: np.ndarray) -> float:
        return float(weights @ np.logaddexp(0, (1 - 2 * labels) * (x @ w)) + ridge * weights.sum() * (w @ w) / 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weights * (p - labels)) + ridge * weights.sum() * w
        hessian = (x * (weights * p * (1 - p))[:, None]).T @ x + ridge * weights.sum() * np.eye(len(w))
        step, rate = np.linalg.solve(hessian, gradient), 1.0
        while rate > 1e-4 and loss(w - rate * step) > loss(w):
            rate /= 2
        w = w - rate * step
        if np.abs(rate * step).max() < 1e-6:
            break
    return w / scale


def train_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", docs_per_class: int = DOCS_PER_CLASS) -> QualityModel:
    """Fit a model on labelled documents (label 1 is good, 0 is bad).

    At most ``docs_per_class`` documents of each class are used, chosen by the hash of their
    id, and of each up to eight blocks spread over the whole text: half of the documents
    build the dictionaries, the other half fit the regression.  Rows with a NULL id or label
    are ignored.  With fewer than two documents in a class the model gives every text the
    share of good labels (0.5 without labels).
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)) \
        .groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    total = sum(counts.values())
    share = counts.get(1, 0) / total if total else 0.5
    chosen = [known.where(F.col("label") == c).orderBy(F.xxhash64(id_col), id_col).limit(docs_per_class) for c in (0, 1)]
    data = F.encode(F.col(text_col), "UTF-8")
    step = F.greatest(F.lit(BLOCK), F.ceil(F.octet_length(text_col) / BLOCKS_PER_DOC)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.lit(BLOCKS_PER_DOC - 1)), lambda i: F.substring(data, i * step + 1, F.lit(BLOCK)))
    # At most 2 * docs_per_class ids, so the broadcast and the rows collected are bounded.
    sample = docs.where(F.col(text_col) != "").join(F.broadcast(chosen[0].union(chosen[1])), id_col) \
        .select("label", F.xxhash64(id_col).alias("order"), F.filter(blocks, lambda b: F.length(b) > 0).alias("blocks"))
    rows = sorted(sample.collect(), key=lambda r: (r.label, r.order))
    halves = {(c, half): [[bytes(b) for b in r.blocks] for r in rows if r.label == c][half::2] for c in (0, 1) for half in (0, 1)}
    if not all(halves.values()):
        return QualityModel(b"", b"", (), share)
    bad, good = (_dictionary([b for blocks in halves[c, 0] for b in blocks]) for c in (0, 1))
    fit = [(c, blocks) for c in (0, 1) for blocks in halves[c, 1]]
    given = np.array([c for c, _ in fit], dtype=float)
    weights = np.where(given == 1, share / max(1, given.sum()), (1 - share) / max(1, (1 - given).sum())) * len(given)
    return QualityModel(good, bad, tuple(_logistic(np.array([_inputs(b, good, bad) for _, b in fit]), given, weights)), share)


def _dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: use them as they are
        return b"".join(samples)[-DICTIONARY_BYTES:]


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is good; NULL counts as empty text."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        if not model.weights:
            return pd.Series(model.share, index=texts.index, dtype="float64")
        totals = [float(np.dot(model.weights, _inputs(_blocks(t), model.good, model.bad))) for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(totals, dtype=float), -30, 30))))

    return scores(text)
