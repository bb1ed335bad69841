"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut one byte string, a space and the text, into tokens.  Where a token of the
first and a token of the second end at the same byte, the text falls apart into groups: the
tokens of both sides within a group cover exactly the same bytes.  All tokens of a group are
linked with each other, and how many documents link two ids tells which ids correspond.

The common ends come from a galloping intersection: the shorter list of ends drives, and each
of its ends is searched in the longer list by doubling steps and then by halving.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.tokens import encode, token_bytes
from tickbars.session import scratch_dir

#: Texts are aligned together until they hold this many characters.
_CHARS_AT_ONCE = 1_000_000
#: In larger groups, repeated ids are multiplied instead of paired one by one.
_PLAIN_LINKS = 4096
#: So many link counts are sent to the executors at a time (17 bytes each).
COUNTS_AT_ONCE = 4_000_000


def _places(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each value of ``a``, the first index in ``b`` whose value is not less; both ascend.

    Every eighth value is searched first; the others start from the place of the last of those.
    From there each one gallops: steps double up to a value that is not less, then halve.
    """
    start = np.repeat(_places(a[::8], b), 8)[:len(a)] if len(a) > 8 else np.zeros(len(a), dtype=np.int64)
    below, high = start - 1, np.full(len(a), len(b))
    todo, step = np.arange(len(a)), 1
    while len(todo):
        at = below[todo] + step
        less = at < len(b)
        less[less] = b[at[less]] < a[todo[less]]
        high[todo[~less]] = np.minimum(at[~less], len(b))
        below[todo[less]] = at[less]
        todo, step = todo[less], step * 2
    while len(todo := np.flatnonzero(high - below > 1)):
        middle = (below[todo] + high[todo]) // 2
        less = b[middle] < a[todo]
        below[todo[less]], high[todo[~less]] = middle[less], middle[~less]
    return high


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices in ``a`` and in ``b`` of every value that both strictly ascending arrays hold."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    place = _places(a, b)
    found = np.flatnonzero(place < len(b))
    found = found[b[place[found]] == a[found]]
    return found, place[found]


class _Aligner:
    """One pair of tokenizers: byte-level BPE by a rank file (a) and a sentence piece model (b)."""

    def __init__(self, ranks_file: str, piece_model: str):
        self.ranks_file = ranks_file
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.a_bytes = token_bytes(ranks_file)
        self.b_bytes = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.a_size, self.b_size = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        #: Each id as text with what follows it: ids within a group, last ids of a group.
        self.labels = [f"{i}{end}" for table, ends in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for end in ends for i in range(len(table))]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of both sides; none if the text is empty or one side spells other bytes."""
        a, b = (encode(f" {text}", self.ranks_file), self.pieces.encode(text, num_threads=1)) if text else ([], [])
        spelt = b"".join([self.b_bytes[i] for i in b])
        return (a, b) if b"".join([self.a_bytes[i] for i in a]) == spelt and (not text or spelt == f" {text}".encode()) else ([], [])

    def align(self, texts: list[str]) -> pa.StructArray:
        """The alignment of each text; see :func:`align_tokens`."""
        both = [self.tokens(text) for text in texts]
        (a, a_from), (b, b_from) = ((np.fromiter(chain.from_iterable(side), dtype=np.int64), np.cumsum([0, *map(len, side)]))
                                    for side in ([x for x, _ in both], [x for _, x in both]))
        # Texts stand one behind the other: both sides end together at the end of each text.
        a_last, b_last = common_ends(np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b]))
        a_first, b_first = np.r_[0, a_last + 1][:-1], np.r_[0, b_last + 1][:-1]
        a_count, b_count = a_last + 1 - a_first, b_last + 1 - b_first
        group_from = np.searchsorted(a_first, a_from)
        links_to = np.r_[0, np.cumsum(a_count * b_count)]
        pairs, times, pairs_from = self._links(a, b, a_first, b_first, a_count, b_count, group_from)
        digests = self._digests(a, b, a_last, b_last, a_count, b_count, a_from + b_from)
        lists = pa.array(pairs_from, pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(a_from)), pa.array(np.diff(b_from)), pa.array(np.diff(group_from)), pa.array(np.diff(links_to[group_from])),
             pa.array(digests, pa.string()), pa.ListArray.from_arrays(lists, pa.array(pairs)), pa.ListArray.from_arrays(lists, pa.array(times))],
            names=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    def _links(self, a, b, a_first, b_first, a_count, b_count, group_from) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct linked id pairs of each text, how often each occurs, and where each text's pairs begin."""
        width, all_pairs = len(self.b_bytes), len(self.a_bytes) * len(self.b_bytes)
        text = np.repeat(np.arange(len(group_from) - 1), np.diff(group_from))
        size = a_count * b_count
        plain = np.flatnonzero(size <= _PLAIN_LINKS)
        group = np.repeat(plain, size[plain])
        nth = np.arange(len(group)) - np.repeat(np.cumsum(size[plain]) - size[plain], size[plain])
        i, j = np.divmod(nth, b_count[group])
        keys, times = np.unique(text[group] * all_pairs + a[a_first[group] + i] * width + b[b_first[group] + j], return_counts=True)
        if len(plain) < len(size):
            more = Counter()
            for g in np.flatnonzero(size > _PLAIN_LINKS).tolist():
                right = Counter(b[b_first[g]:b_first[g] + b_count[g]].tolist())
                for x, m in Counter(a[a_first[g]:a_first[g] + a_count[g]].tolist()).items():
                    for y, n in right.items():
                        more[int(text[g]) * all_pairs + x * width + y] += m * n
            keys, where = np.unique(np.r_[keys, list(more)], return_inverse=True)
            weights, times = np.r_[times, list(more.values())], np.zeros(len(keys), dtype=np.int64)
            np.add.at(times, where, weights)
        owner, pair = np.divmod(keys, all_pairs)
        left, right = np.divmod(pair, width)
        return left << 32 | right, times, np.searchsorted(owner, np.arange(len(group_from)))

    def _digests(self, a, b, a_last, b_last, a_count, b_count, text_from) -> list[str]:
        """Digest of each text's groups, written ``a1,a2|b1;a3|b2``; empty for a text without tokens."""
        # In writing, each group's ids of a come before its ids of b.
        labels = np.zeros(len(a) + len(b), dtype=np.int64)
        a_at = np.arange(len(a)) + np.repeat(b_last + 1 - b_count, a_count)
        b_at = np.arange(len(b)) + np.repeat(a_last + 1, b_count)
        labels[a_at], labels[b_at] = a, b + 2 * len(self.a_bytes)
        labels[a_at[a_last]] += len(self.a_bytes)
        labels[b_at[b_last]] += len(self.b_bytes)
        return [hashlib.sha256("".join([self.labels[i] for i in labels[x:y].tolist()])[:-1].encode()).hexdigest() if x < y else ""
                for x, y in zip(text_from[:-1].tolist(), text_from[1:].tolist())]


@lru_cache(maxsize=2)
def _aligner(ranks_file: str, piece_model: str) -> _Aligner:
    return _Aligner(ranks_file, piece_model)


def align_tokens(docs: DataFrame, ranks_file: str, piece_model: str, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``alignment``: a struct of the token counts, groups and links of each text.

    Its fields are n_a, n_b, n_groups, n_links, groups_sha256 (digest of the ids of all groups,
    written ``a1,a2|b1;a3|b2``) and the linked id pairs: ``pairs``, with the id of the first
    tokenizer in the upper 32 bits, and ``times``, how many token pairs each stands for.  Texts
    that are NULL, empty, or that a tokenizer cannot spell byte for byte have zeros, an empty
    digest and no pairs.  Every row stays.  Both files must be readable on every executor.
    """

    @F.arrow_udf("struct<n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string,pairs:array<long>,times:array<long>>")
    def align(texts: pa.Array) -> pa.Array:
        aligner, done, waiting, chars = _aligner(ranks_file, piece_model), [], [], 0
        for text in texts:
            waiting.append(text.as_py() or "")
            chars += len(waiting[-1])
            if chars > _CHARS_AT_ONCE:
                done.append(aligner.align(waiting))
                waiting, chars = [], 0
        return pa.concat_arrays([*done, aligner.align(waiting)])

    return docs.withColumn("alignment", align(F.col(text_col)))


def link_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n_docs, best): how many documents link two ids; best marks the greatest count of the first id, ties included."""
    counts = aligned.select(F.explode("alignment.pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("a")).agg(F.max("n_docs").alias("most"))
    return counts.join(most, first == F.col("a")).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def _ranges(counts: DataFrame, size: int) -> list[tuple[int, int]]:
    """Ranges of first ids with about ``size`` pairs each."""
    per_id = counts.groupBy(F.shiftright("pair", 32).cast("int").alias("a")).count().orderBy("a").collect()
    out, start, total = [], 0, 0
    for row in per_id:
        if total and total + row["count"] > size:
            out.append((start, row.a))
            start, total = row.a, 0
        total += row["count"]
    return [*out, (start, 1 << 31)]


def with_link_support(docs: DataFrame, ranks_file: str, piece_model: str, *, text_col: str = "text",
                      counts_at_once: int = COUNTS_AT_ONCE) -> DataFrame:
    """``docs`` with the alignment of each text and how well the whole corpus supports its links.

    ``n_best`` counts the links whose id pair is the most frequent one of its first id,
    ``count_sum`` adds up the document counts of all links.  Both are columns beside those of
    :func:`align_tokens`.  The text column is left out; all other columns stay, except that
    those named like a new one are replaced.

    The counts go to the executors in ranges of at most about ``counts_at_once`` pairs, each
    with its own pass over the links.  The number of ranges is bounded by the two vocabularies,
    not by the corpus.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "alignment")
    new = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    own = [c for c in docs.columns if c not in (text_col, *new)]
    packed = docs.select(F.struct(*own).alias("row") if own else F.lit("").alias("row"), F.col(text_col).alias("text"))
    align_tokens(packed, ranks_file, piece_model).select("row", "alignment", F.monotonically_increasing_id().alias("number")) \
        .write.option("compression", "zstd").parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    link_counts(rows).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    def support(low: int, high: int) -> DataFrame:
        part = counts.where(F.shiftright("pair", 32).between(low, high - 1)).toArrow()
        order = np.argsort(part["pair"].to_numpy())
        table = spark.sparkContext.broadcast(tuple(part[c].to_numpy()[order] for c in ("pair", "n_docs", "best")))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, n_docs, best = table.value
            for batch in batches:
                ends = np.cumsum(np.r_[0, batch["pairs"].value_lengths().to_numpy(zero_copy_only=False)])
                pairs, times = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("pairs", "times"))
                mine = np.flatnonzero((pairs >= low << 32) & (pairs < high << 32))
                at = np.searchsorted(keys, pairs[mine])
                sums = []
                for value in (best[at], n_docs[at]):
                    total = np.zeros(len(pairs) + 1, dtype=np.int64)
                    total[mine + 1] = times[mine] * value
                    total = np.cumsum(total)
                    sums.append(pa.array(total[ends[1:]] - total[ends[:-1]]))
                yield pa.RecordBatch.from_arrays([batch["number"], *sums], names=["number", "n_best", "count_sum"])

        return rows.select("number", "alignment.pairs", "alignment.times").mapInArrow(add_up, "number long, n_best long, count_sum long")

    sums = reduce(DataFrame.union, [support(*r) for r in _ranges(counts, counts_at_once)]) \
        .groupBy("number").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(sums, "number").select(
        *[F.col("row").getField(c).alias(c) for c in own], *[F.col("alignment").getField(c).alias(c) for c in new[:5]], "n_best", "count_sum")
