"""Group the spelling variants of a corpus.

Two words are near if one edit turns one into the other: a letter inserted, deleted or
replaced.  A word that is near a much more frequent one is taken for a variant of it.

Comparing all words with each other is out of the question, and joining all possible edits
with the vocabulary would shuffle hundreds of rows for each word.  So every edit is first
probed against Bloom filters of the vocabulary, one for each word length.  Only the edits that
may be words are shuffled to the vocabulary, and the join drops those that are none.

A filter is an array of 64-bit blocks; a word sets five bits of one block.  Word hashes are
sums over letters and places, so the hash of an edited word takes one or two additions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.wordhash import mix
from tickbars.session import checkpoint_root

#: All filters together have at most this many blocks (8 bytes each).  A larger vocabulary
#: gets fewer bits for each word, so that more edits reach the join; none is lost.
MAX_BLOCKS = 4_000_000
_WORDS_PER_BLOCK = 4
_COUNTED_AT_ONCE = 500_000
_LETTER_VALUE = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def word_counts(docs: DataFrame, *, text_col: str = "text", min_length: int = 1) -> DataFrame:
    """(word, n): how often each word occurs in all texts.

    Words are unbroken runs of the letters A to Z and U+00C0 to U+00FF, with A to Z in lower
    case, of at least ``min_length`` letters.  NULL and empty texts have none.  Each task adds
    up its own texts before anything is shuffled.
    """
    run = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # One byte for each character; those outside Latin-1 become a question mark.
                counts.update(run.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(counts) > _COUNTED_AT_ONCE:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _hashes(letters: np.ndarray) -> np.ndarray:
    """Sum of letter value times place value, for each row of a letter matrix."""
    return (_LETTER_VALUE[letters] * _powers(_BASE, letters.shape[1])).sum(axis=1, dtype=np.uint64)


def _block_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    spread = mix(hashes)
    bits = np.zeros_like(spread)
    for k in range(5):
        bits |= np.uint64(1) << (spread >> np.uint64(6 * k) & np.uint64(63))
    return ((spread >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, letter matrix) of the words of each length, in parts of bounded size."""
    texts = [word.encode("latin-1") for word in words.to_pylist()]
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        step = max(1, 100_000 // max(1, length))
        for part in (rows[i:i + step] for i in range(0, len(rows), step)):
            yield part, np.frombuffer(b"".join([texts[i] for i in part.tolist()]), dtype=np.uint8).reshape(len(part), length)


def build_filters(words: DataFrame, max_blocks: int = MAX_BLOCKS) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of the words of each length, filled by all tasks together."""
    per_length = {r.length: r["count"] for r in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    share = min(1 / _WORDS_PER_BLOCK, max_blocks / max(1, sum(per_length.values())))
    sizes = {length: max(1, int(n * share)) for length, n in per_length.items()}

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0)):
                length = letters.shape[1]
                block, bits = _block_and_bits(_hashes(letters), sizes[length])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(block), length), pa.int32()), pa.array(block), pa.array(bits.view(np.int64))],
                                                 names=["length", "block", "bits"])

    filled = words.select("word").mapInArrow(fill, "length int, block long, bits long").groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (filled[c].to_numpy() for c in ("length", "block", "bits"))
    filters = {}
    for own, size in sizes.items():
        filters[own] = np.zeros(size, dtype=np.uint64)
        mine = length == own
        filters[own][block[mine]] = bits[mine].view(np.uint64)
    return filters


def _may_hold(blocks: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    if blocks is None:
        return np.zeros(hashes.shape, dtype=bool)
    block, bits = _block_and_bits(hashes, len(blocks))
    return blocks[block] & bits == bits


def _edits(letters: np.ndarray, alphabet: list[int], filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, int | None]]:
    """(row, place, new letter) of the edits that may be words; no letter stands for a deletion.

    Only half of all edits are tried, as the other word of each pair finds the rest: letters
    are deleted but not inserted, and replaced only by later ones.
    """
    size = letters.shape[1]
    values, place = _LETTER_VALUE[letters], _powers(_BASE, size)
    terms = values * place
    total = terms.sum(axis=1, dtype=np.uint64)[:, None]
    upto = np.cumsum(terms, axis=1, dtype=np.uint64)
    # Letters behind the deleted one move up by one place.
    shorter = upto - terms + (total - upto) * np.uint64(_INVERSE)
    # Deleting any letter of a run of equal ones gives the same word.
    first = np.ones(letters.shape, dtype=bool)
    first[:, 1:] = letters[:, 1:] != letters[:, :-1]
    yield *np.nonzero(first & _may_hold(filters.get(size - 1), shorter)), None
    for letter in alphabet:
        row, at = np.nonzero(letters < letter)
        replaced = total[row, 0] + (_LETTER_VALUE[letter] - values[row, at]) * place[at]
        hit = _may_hold(filters.get(size), replaced)
        yield row[hit], at[hit], letter


def _probe(batches: Iterator[pa.RecordBatch], alphabet: list[int], filters: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, letters in _by_length(batch.column(0)):
            for row, at, letter in _edits(letters, alphabet, filters.value):
                new = b"" if letter is None else bytes([letter])
                edited = []
                for r, i in zip(row.tolist(), at.tolist()):
                    word = letters[r].tobytes()
                    edited.append((word[:i] + new + word[i + 1:]).decode("latin-1"))
                own = batch.take(pa.array(rows[row]))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(edited, pa.string())], names=["word", "n", "near"])


def near_words(counts: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """(word, near, near_n) for every two words of ``counts`` (word, n) that are one edit apart, in both directions."""
    # At most 90 letters occur.
    letters = counts.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = sorted(ord(r.letter) for r in letters if r.letter)
    filters = counts.sparkSession.sparkContext.broadcast(build_filters(counts, max_blocks))
    maybe = counts.select("word", "n").mapInArrow(lambda batches: _probe(batches, alphabet, filters), "word string, n long, near string")
    found = maybe.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    return found.select(F.inline(F.array(F.struct("word", "near", "near_n"),
                                         F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form, where root is the last form of the chain.

    Each round doubles the steps taken; forms get more frequent with every step, so few rounds do.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, *, ratio: float = 2, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """``counts`` (word, n; one row for each word) with the spelling that each word is a variant of.

    ``form`` is the near word with the greatest n, ties to the smallest word, if its n (``form_n``)
    is at least ``ratio`` times the word's own; otherwise both are NULL.  ``root`` follows the
    forms to the last one and is the word itself where there is none.  ``n_near`` counts the
    near words.  Words consist of letters up to U+00FF; NULL words are left out.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.where("word IS NOT NULL").select("word", "n").checkpoint()
    best = near_words(counts, max_blocks).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    judged = counts.join(best, "word", "left").withColumn("frequent", -F.col("best.rank") >= ratio * F.col("n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(F.col("frequent"), F.col("best.near")).alias("form"), F.when(F.col("frequent"), -F.col("best.rank")).alias("form_n")).checkpoint()
    return judged.join(_roots(judged.where("form IS NOT NULL")), "word", "left") \
        .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
