"""Find benchmark items inside documents.

Every item has a SimHash of its word shingles.  In a document, windows as long as an item
get a SimHash too; a multi-index over blocks of the fingerprint returns every item within
``MAX_BITS`` of a window, because fingerprints that differ in at most r bits agree on at
least one of r + 1 blocks.  Each candidate is then confirmed by the exact similarity of the
two shingle multisets (sum of minima over sum of maxima of the counts).

Windows are only hashed where the document shares so many shingles with items of that length
that the similarity can be reached, so nothing is lost.  A document with fewer words than the
item is one window, which is compared exactly, without fingerprints.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickbars.llm.wordhash import Words, text_slices, windows_hash

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: At similarity 0.8 fingerprints differ in about 10 of 64 bits, with a deviation of about 3.
MAX_BITS = 20
#: Items held in memory at a time; larger benchmarks take one pass over the documents for each block.
ITEMS_PER_PASS = 50_000


def _simhashes(shingles: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """SimHash of ``count`` consecutive shingles from each start."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    total = np.zeros((len(shingles) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=total[1:])
    set_ = 2 * (total[starts + count] - total[starts]) > count
    return np.packbits(set_, axis=1, bitorder="little").view("<u8").ravel()


class BlockIndex:
    """Fingerprints by the value of each of their blocks."""

    def __init__(self, prints: np.ndarray, max_bits: int = MAX_BITS):
        edges = np.linspace(0, 64, max_bits + 2).astype(int)
        self.prints, self.max_bits = prints, max_bits
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges, edges[1:])]
        self.owners: list[dict[int, list[int]]] = []
        for shift, mask in self.blocks:
            table = defaultdict(list)
            for i, value in enumerate((prints >> shift & mask).tolist()):
                table[value].append(i)
            self.owners.append(table)

    def near(self, fingerprint: int) -> list[int]:
        """Every indexed fingerprint within ``max_bits``."""
        found = {i for (shift, mask), table in zip(self.blocks, self.owners)
                 for i in table.get(fingerprint >> int(shift) & int(mask), ())}
        return [i for i in found if (int(self.prints[i]) ^ fingerprint).bit_count() <= self.max_bits]


class Benchmark:
    """Benchmark items prepared for matching: shingles, fingerprints and an index for each length."""

    def __init__(self, texts: list[str], shingle_words: int = SHINGLE_WORDS):
        encoded = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
        words = Words(np.frombuffer(b"".join(encoded), dtype=np.uint8), np.cumsum([0, *map(len, encoded)]))
        hashes = words.hashes()
        self.lengths = np.diff(words.first)
        self.shingles: list[Counter] = []
        self.owners: dict[int, dict[int, list[int]]] = {}
        prints = np.zeros(len(texts), dtype=np.uint64)
        for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
            if a == b:
                self.shingles.append(Counter())
                continue
            width = min(shingle_words, int(b - a))
            own = windows_hash(hashes[a:b], width)
            prints[i] = _simhashes(own, np.zeros(1, dtype=np.int64), len(own))[0]
            self.shingles.append(Counter(own.tolist()))
            for s in self.shingles[-1]:
                self.owners.setdefault(width, {}).setdefault(s, []).append(i)
        #: Sorted shingle hashes by shingle width, to find shared shingles in one step.
        self.known = {width: np.array(sorted(table), dtype=np.uint64) for width, table in self.owners.items()}
        self.of_length = {int(n): np.flatnonzero(self.lengths == n) for n in np.unique(self.lengths) if n}
        self.index = {n: BlockIndex(prints[items]) for n, items in self.of_length.items()}
        self.shingle_words = shingle_words

    def matches(self, hashes: np.ndarray, width: int, shared: np.ndarray, min_similarity: float) -> Iterator[tuple[int, float, int]]:
        """(item, similarity, first word) of the best window for each item found in one document.

        ``hashes`` are the document's shingles of ``width`` words, ``shared`` the places of
        those that some item has too.
        """
        places: dict[int, list[int]] = defaultdict(list)
        longer: Counter = Counter()
        for at in shared.tolist():
            for item in self.owners[width][int(hashes[at])]:
                length = int(self.lengths[item])
                if length - width + 1 > len(hashes):
                    longer[item] += 1
                else:
                    places[length].append(at)
        best: dict[int, tuple[float, int]] = {}
        whole = Counter(hashes.tolist()) if longer else Counter()
        for item, most in longer.items():
            both = len(hashes) + int(self.lengths[item]) - width + 1
            if most / (both - most) >= min_similarity:  # the shared places are at least the common shingles
                common = (whole & self.shingles[item]).total()
                if common / (both - common) >= min_similarity:
                    best[item] = common / (both - common), 0
        for length, hits in places.items():
            count = length - width + 1
            hits = np.unique(hits)
            starts = np.unique((hits[:, None] - np.arange(count)).ravel())
            starts = starts[(starts >= 0) & (starts + count <= len(hashes))]
            most = np.searchsorted(hits, starts + count) - np.searchsorted(hits, starts)
            starts = starts[most / (2 * count - most) >= min_similarity]
            for at in range(0, len(starts), 20_000):
                some = starts[at:at + 20_000]
                # Only the part of the document that these windows cover is expanded to bits.
                runs = np.split(some, np.flatnonzero(np.diff(some) > 4 * count) + 1)
                prints = np.concatenate([_simhashes(hashes[r[0]:r[-1] + count], r - r[0], count) for r in runs])
                for start, fingerprint in zip(some.tolist(), prints.tolist()):
                    near = self.index[length].near(fingerprint)
                    if not near:
                        continue
                    window = Counter(hashes[start:start + count].tolist())
                    for item in self.of_length[length][near].tolist():
                        common = (window & self.shingles[item]).total()
                        similarity = common / (2 * count - common)
                        if similarity >= min_similarity and similarity > best.get(item, (0.0, 0))[0]:
                            best[item] = similarity, start
        for item, (similarity, start) in sorted(best.items()):
            yield item, similarity, start


def _match(batches: Iterator[pa.RecordBatch], benchmark: Benchmark, item_ids: list, min_similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column("text")):
            words = Words(data, offsets)
            hashes, found = words.hashes(), []
            for width, known in benchmark.known.items():
                shingles = windows_hash(hashes, width)
                slot = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                shared = np.flatnonzero(known[slot] == shingles)
                text = np.searchsorted(words.first, shared, side="right") - 1
                whole = shared + width <= words.first[text + 1]  # not over the end of a text
                shared, text = shared[whole], text[whole]
                for doc in np.unique(text).tolist():
                    first, last = int(words.first[doc]), int(words.first[doc + 1])
                    own = shingles[first:last - width + 1]
                    for item, similarity, start in benchmark.matches(own, width, shared[text == doc] - first, min_similarity):
                        found.append((row + doc, item_ids[item], similarity, start, min(int(benchmark.lengths[item]), last - first)))
            if found:
                rows, items, similarities, starts, lengths = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), pa.array(items, pa.int64()), pa.array(similarities, pa.float64()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                    names=["id", "item", "similarity", "first_word", "n_words"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text",
                      min_similarity: float = MIN_SIMILARITY, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """(id, item id, similarity, first_word, n_words): each benchmark item found in a document, at its best place.

    Texts compare by lower-cased words in shingles of five; an item of fewer words is one
    shingle.  ``n_words`` is the length of the place: the item's, or the document's if that is
    shorter.  NULL and empty texts match nothing, on either side; an empty benchmark gives an
    empty result.  Rows with the same id each give their own matches.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    shape = f"id {id_type}, item long, similarity double, first_word long, n_words long"
    items = benchmark.where(F.col(item_text_col).isNotNull()) \
        .select(F.col(item_id_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    found = spark.createDataFrame([], shape)
    for block in _blocks(items, items_per_pass):
        held = spark.sparkContext.broadcast((Benchmark([r.text for r in block]), [r.item for r in block]))
        found = found.union(texts.mapInArrow(
            lambda batches, held=held: _match(batches, *held.value, min_similarity), shape))
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "similarity", "first_word", "n_words")


def _blocks(items: DataFrame, size: int) -> Iterator[list[Row]]:
    """The items in blocks of at most ``size`` rows, one block at a time on the driver."""
    rows = items.toLocalIterator()
    while block := list(islice(rows, size)):
        yield block


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                        **options) -> DataFrame:
    """The documents that hold no benchmark item, all columns unchanged.

    Documents with a NULL id cannot be named in the matches; they are kept.
    """
    hit = benchmark_matches(docs, benchmark, id_col=id_col, text_col=text_col, **options).select(id_col).distinct()
    return docs.join(hit, id_col, "left_anti").select(docs.columns)
