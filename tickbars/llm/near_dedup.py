"""Near-duplicate documents by SimHash, found through the anchor points of a covering code.

A fingerprint's 64 bits are cut into parts of 23, 23 and 18 bits.  Two fingerprints at most
four bits apart differ by at most one bit in one of the long parts, or not at all in the
short one (else they would differ in 2 + 2 + 1 bits).  The anchors of a long part are the
4,096 words of the perfect binary Golay code: every 23-bit word lies within 3 bits of exactly
one of them.  Each fingerprint is sent to its own anchor (distance 3 at most) and, as a
guest, to every anchor one bit further away, about 5 in all; the short part is its own
anchor.  So each linked pair meets at an anchor where one of the two is at home, and only
fingerprints that share an anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.links import components
from tickbars.session import checkpoint_root

MAX_BITS = 4
_LONG, _SHORT = 23, 18
#: Generator polynomial of the binary Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GOLAY = 0b101011100011
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of one text as a signed 64-bit number; 0 when it has no words.

    A-Z are lower-cased.  A bit is set if more than half of the shingles' XXH64 values
    (seed 42) have it set; a text shorter than one shingle is a single shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    k, line = min(shingle_words, len(words)), b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - k + 1]
    hash64, counts = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), 100_000):
        spans = zip(starts[at:at + 100_000].tolist(), ends[k - 1 + at:k - 1 + at + 100_000].tolist())
        values = np.array([hash64(line[a:b], 42) for a, b in spans], dtype="<u8").view(np.uint8).reshape(-1, 8)
        counts += np.concatenate([np.bincount(values[:, i], minlength=256) @ _BITS for i in range(8)])
    bits = np.packbits(2 * counts > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of a text column as BIGINT (NULL counts as empty text)."""

    @F.pandas_udf("long")
    def simhashes(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return simhashes(text)


@lru_cache(maxsize=1)
def _golay() -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes by byte; per syndrome the nearest error pattern, and those of weight 4 from first to end."""

    def remainder(word: int) -> int:
        for bit in range(_LONG - 1, 10, -1):
            if word >> bit & 1:
                word ^= _GOLAY << (bit - 11)
        return word

    unit = [remainder(1 << i) for i in range(_LONG)]
    by_byte = [np.array([np.bitwise_xor.reduce([0, *(unit[8 * part + i] for i in range(8)
                                                     if v >> i & 1 and 8 * part + i < _LONG)])
                         for v in range(256)], dtype=np.int64) for part in range(3)]
    nearest, further = np.zeros(2048, dtype=np.int64), []
    for weight in range(5):
        for places in combinations(range(_LONG), weight):
            pattern, syndrome = sum(1 << i for i in places), 0
            for i in places:
                syndrome ^= unit[i]
            if weight < 4:
                nearest[syndrome] = pattern
            else:
                further.append((syndrome, pattern))
    further = np.array(sorted(further), dtype=np.int64)
    first = np.searchsorted(further[:, 0], np.arange(2049))
    return by_byte, nearest, further[:, 1], first


def anchors_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of each fingerprint: (anchor, index of the fingerprint, whether it is at home there)."""
    by_byte, nearest, further, first = _golay()
    prints = prints.astype(np.int64).view(np.uint64)
    row, out = np.arange(len(prints)), []
    for part in range(2):
        word = ((prints >> np.uint64(part * _LONG)) & np.uint64((1 << _LONG) - 1)).astype(np.int64)
        syndrome = by_byte[0][word & 255] ^ by_byte[1][word >> 8 & 255] ^ by_byte[2][word >> 16]
        out.append(((word ^ nearest[syndrome]) * 4 + part, row, np.ones(len(row), dtype=bool)))
        many = first[syndrome + 1] - first[syndrome]
        owner = np.repeat(row, many)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
        out.append(((word[owner] ^ further[first[syndrome][owner] + nth]) * 4 + part, owner, np.zeros(len(owner), dtype=bool)))
    out.append(((prints >> np.uint64(2 * _LONG)).astype(np.int64) * 4 + 2, row, np.ones(len(row), dtype=bool)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        anchor, owner, home = anchors_of(prints)
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(prints[owner]), pa.array(home)],
                                         names=["anchor", "print", "home"])


def _forest(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``size`` nodes reaches over the links (left, right)."""
    root = np.arange(size)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while not np.array_equal(shorter := root[root], root):
            root = shorter
        open_ = root[left] != root[right]
        left, right = left[open_], right[open_]
    return root


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int, pairs_at_once: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each anchor; rows must come ordered by cell.

    Returns a spanning forest of the links found, at most one row per fingerprint and step.
    """

    def links(cell: np.ndarray, prints: np.ndarray, home: np.ndarray) -> Iterator[pa.RecordBatch]:
        start = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.zeros(0, dtype=np.int64)
        size = np.diff(np.r_[start, len(cell)])
        hosts = np.flatnonzero(home & (np.repeat(size, size) > 1))
        group = np.searchsorted(start, hosts, side="right") - 1
        ends = np.cumsum(size[group])
        at = 0
        while at < len(hosts):
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + pairs_at_once, side="right")))
            many = size[group[at:end]]
            left = np.repeat(hosts[at:end], many)
            right = np.repeat(start[group[at:end]] - (np.cumsum(many) - many), many) + np.arange(len(left))
            near = (np.bitwise_count(prints[left] ^ prints[right]) <= max_bits) & (prints[left] != prints[right])
            if near.any():
                nodes, index = np.unique(np.concatenate([prints[left[near]], prints[right[near]]]), return_inverse=True)
                root = _forest(len(nodes), *np.split(index, 2))
                moved = root != np.arange(len(nodes))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[moved].view(np.int64)), pa.array(nodes[root[moved]].view(np.int64))],
                                                 names=["a", "b"])
            at = end

    rest: list[np.ndarray] | None = None
    for batch in batches:
        new = [batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64),
               batch.column(2).to_numpy(zero_copy_only=False)]
        rest = new if rest is None else [np.concatenate(x) for x in zip(rest, new)]
        whole = int(np.searchsorted(rest[0], rest[0][-1])) if len(rest[0]) else 0  # the last cell may go on
        yield from links(*(x[:whole] for x in rest))
        rest = [x[whole:] for x in rest]
    if rest is not None:
        yield from links(*rest)


def near_links(prints: DataFrame, column: str, *, max_bits: int = MAX_BITS, cell_rows: int = 20_000) -> DataFrame:
    """(a, b) links that join every two distinct fingerprints at most ``max_bits`` apart, directly or over others.

    An anchor with more than ``cell_rows`` rows is split: its rows are dealt into k parts
    and every two parts meet in a cell of their own, so no task holds a whole hot anchor.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover distances up to {MAX_BITS} bits")
    distinct = prints.select(F.col(column).alias("print")).where("print IS NOT NULL").distinct()
    rows = distinct.mapInArrow(_to_anchors, "anchor long, print long, home boolean")
    # At most one row for each anchor there is: 2 * 2**12 + 2**18 of them.
    crowded = rows.groupBy("anchor").count().where(F.col("count") > cell_rows) \
        .select("anchor", F.ceil(F.col("count") / cell_rows).cast("int").alias("parts"))
    dealt = rows.join(F.broadcast(crowded), "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
    cells = dealt.withColumn("with", F.explode(F.expr("sequence(0, parts - 1)"))) \
        .withColumn("cell", F.xxhash64("anchor", F.least("part", "with"), F.greatest("part", "with")))
    return cells.repartition("cell").sortWithinPartitions("cell").select("cell", "print", "home") \
        .mapInArrow(lambda batches: _compare(batches, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint BIGINT, component_id) for every document.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits``
    differing bits, the document's own included.  Equal texts share a fingerprint; texts
    without words (NULL, empty) have fingerprint 0 and link like any other.  NULL ids get a
    row too but never name a component; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    hashed = docs.select(F.col(id_col).alias("_id"), fingerprint(F.col(text_col), shingle_words).alias("print")).checkpoint()
    least = hashed.groupBy("print").agg(F.min("_id").alias("least"))
    roots = components(near_links(hashed, "print", max_bits=max_bits), "a", "b")
    linked = roots.union(roots.select("root", "root").distinct()).toDF("print", "root")
    named = linked.join(least, "print")
    labels = named.join(named.groupBy("root").agg(F.min("least").alias("component")), "root").select("print", "component")
    groups = least.join(labels, "print", "left").select("print", F.coalesce("component", "least").alias("component_id"))
    return hashed.join(groups, "print").select(F.col("_id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each component, the one with the smallest id.

    All columns stay.  Rows that repeat a kept id count as one document; rows with a NULL id
    cannot be named in a component and stay as they are.
    """
    groups = near_duplicates(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words, max_bits=max_bits)
    kept = groups.select(F.col("component_id").alias(id_col)).where(F.col(id_col).isNotNull()).distinct()
    named = docs.join(kept, id_col, "left_semi").dropDuplicates([id_col]).select(docs.columns)
    return named.union(docs.where(F.col(id_col).isNull()))
