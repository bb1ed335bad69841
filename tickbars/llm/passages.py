"""Remove passages that occur more than once in a corpus.

A window is ``size`` consecutive words of one text.  A window is repeated if the same word
sequence also starts anywhere else, in the same text or another; every word that a repeated
window covers is removed.

Comparing all windows would shuffle one row per word.  Instead each window is represented by
its anchor, the run of ``ANCHOR_WORDS`` words in it with the smallest hash.  Neighbouring
windows mostly share an anchor, so a text splits into segments of about a dozen windows with
one anchor each, and equal windows always have equal anchors.  Counting then takes two steps:

1. Segments whose anchor occurs once hold no repeated window.  Segments that occur as a whole
   more than once consist of repeated windows.
2. What is left, mostly the edges of repeated passages, is compared window by window with one
   copy of each other segment of the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.wordhash import Words, spans_hash, text_slices, windows_hash
from tickbars.session import stored

ANCHOR_WORDS = 10
_KEY = ["text_hash", "text_length"]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    low, span = values, 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    return np.minimum(low[:len(low) - (width - span)], low[width - span:]) if span < width else low


def _segments(words: Words, size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (text, first window, number of windows, anchor hash, hash of all its words).

    Windows are numbered by their first word among all words of the slice.
    """
    hashes, text = words.hashes(), words.text_of()
    none = np.zeros(0, dtype=np.int64)
    if len(hashes) < size:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    width = min(ANCHOR_WORDS, size)
    grams = windows_hash(hashes, width)
    # Order by the upper bits, then by place: equal windows choose the same place within them.
    place_bits = np.uint64(max(1, int(len(grams)).bit_length()))
    ranked = (grams >> place_bits << place_bits) | np.arange(len(grams), dtype=np.uint64)
    place = (_lowest(ranked, size - width + 1) & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    inside = text[:len(place)] == text[size - 1:]
    new = inside & np.r_[True, (place[1:] != place[:-1]) | (text[1:len(place)] != text[:len(place) - 1])]
    start = np.flatnonzero(new)
    last = np.flatnonzero(inside & np.r_[new[1:] | ~inside[1:], True])
    return text[start], start, last - start + 1, grams[place[start]], spans_hash(hashes, start, last + size)


def _emit_segments(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column("text")):
            words = Words(data, offsets)
            text, start, count, anchor, whole = _segments(words, size)
            keys = [batch.column(k).slice(row, end - row).take(pa.array(text)) for k in _KEY]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array((start - words.first[text]).astype(np.int32)), pa.array(count.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                names=[*_KEY, "start", "windows", "anchor", "whole"])


def _emit_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One row for each window of the listed segments of each text."""
    for batch in batches:
        listed = batch.column("unsure")
        for row, end, data, offsets in text_slices(batch.column("text")):
            words = Words(data, offsets)
            hashes = windows_hash(words.hashes(), size)
            spans = listed.slice(row, end - row)
            text = np.repeat(np.arange(end - row), spans.value_lengths().to_numpy(zero_copy_only=False))
            flat = spans.flatten()
            start, count = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            owner = np.repeat(np.arange(len(start)), count)
            at = start[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            keys = [batch.column(k).slice(row, end - row).take(pa.array(text[owner])) for k in _KEY]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(at.astype(np.int32)), pa.array(hashes[at + words.first[text[owner]]].view(np.int64))],
                names=[*_KEY, "start", "window"])


def _strip(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Replace each text by what is left after removing the words that its repeated windows cover."""
    for batch in batches:
        at, listed = batch.schema.get_field_index("text"), batch.column("repeated")
        for row, end, data, offsets in text_slices(batch.column("text")):
            words, kept, totals, removed = Words(data, offsets), [], [], []
            for i in range(end - row):
                own = words.words(i)
                change = np.zeros(len(own) + 1, dtype=np.int64)
                for span in listed[row + i].as_py() or ():
                    change[span["start"]] += 1
                    change[span["start"] + span["windows"] + size - 1] -= 1
                covered = np.cumsum(change[:-1]) > 0
                kept.append(b" ".join([w for w, c in zip(own, covered.tolist()) if not c] if covered.any() else own).decode())
                totals.append(len(own))
                removed.append(int(covered.sum()))
            out = [batch.column(i).slice(row, end - row) for i in range(batch.num_columns - 1)]
            out[at] = pa.array(kept, pa.string())
            yield pa.RecordBatch.from_arrays([*out, pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                                             names=[*batch.schema.names[:-1], "n_words", "n_removed"])


def repeated_windows(texts: DataFrame, size: int) -> DataFrame:
    """(text_hash, text_length, repeated: array of (start, windows)) for texts that hold repeated windows.

    ``texts`` has text_hash, text_length and text, one row for each document.
    """
    segments = texts.mapInArrow(partial(_emit_segments, size=size),
                                "text_hash long, text_length int, start int, windows int, anchor long, whole long")
    shared = segments.groupBy("anchor").count().where("count > 1").select("anchor")
    same = ["anchor", "whole", "windows"]
    # Copies of a text fold into one row here, before anything is gathered by text.
    found = stored(segments.join(shared, "anchor", "left_semi").groupBy(*_KEY, "start", *same).agg(F.count("*").alias("copies")), "segments")
    kinds = found.groupBy(*same).agg(F.sum("copies").alias("copies"), F.min(F.struct(*_KEY, "start")).alias("first"))
    variants = kinds.groupBy("anchor").agg(F.count("*").alias("variants"))
    judged = found.drop("copies").join(kinds, same).join(variants, "anchor") \
        .withColumn("sure", F.col("copies") > 1) \
        .withColumn("unsure", (F.col("variants") > 1) & (~F.col("sure") | (F.struct(*_KEY, "start") == F.col("first"))))
    span = F.struct("start", "windows")
    lists = stored(judged.where("sure OR unsure").groupBy(*_KEY).agg(
        F.collect_list(F.when(F.col("sure"), span)).alias("sure"), F.collect_list(F.when(F.col("unsure"), span)).alias("unsure")), "segment_lists")
    # Copies of one text repeat these rows, but all of their windows are repeated anyway.
    # Only this part of the lists is stored again: while it is small, no text needs to move to it.
    unsure = stored(lists.where("size(unsure) > 0").drop("sure"), "unsure_segments")
    windows = stored(texts.join(unsure, _KEY).select(*_KEY, "text", "unsure")
                     .mapInArrow(partial(_emit_windows, size=size), "text_hash long, text_length int, start int, window long"), "windows")
    again = windows.groupBy("window").count().where("count > 1").select("window")
    single = windows.join(again, "window", "left_semi").select(*_KEY, F.struct("start", F.lit(1).alias("windows")).alias("span")) \
        .groupBy(*_KEY).agg(F.collect_set("span").alias("edges"))
    return lists.select(*_KEY, "sure").join(single, _KEY, "left") \
        .select(*_KEY, F.concat("sure", F.coalesce("edges", F.array().cast("array<struct<start:int,windows:int>>"))).alias("repeated")) \
        .where("size(repeated) > 0")


def remove_repeated_passages(docs: DataFrame, *, text_col: str = "text", size: int = 35) -> DataFrame:
    """``docs`` with each text cut down to the words outside repeated passages, joined by one space.

    Adds ``n_words`` (words before) and ``n_removed``.  All copies of a passage go, the first
    one too; windows are judged on the input, not on what is left.  Words are runs of
    anything but space and TAB to CR and compare exactly.  NULL and empty texts give an empty
    text and no words.  Every row and every other column stays; columns named like the new
    ones are replaced.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    others = [c for c in columns if c != text_col]
    keyed = docs.select(F.struct(*others).alias("row") if others else F.lit(None).cast("string").alias("row"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .withColumns({"text_hash": F.xxhash64("text"), "text_length": F.octet_length("text")})
    repeated = repeated_windows(keyed.select(*_KEY, "text"), size)
    joined = keyed.join(repeated, _KEY, "left").select("row", "text", "repeated")
    row_type = joined.schema["row"].dataType.simpleString()
    out = joined.mapInArrow(partial(_strip, size=size), f"row {row_type}, text string, n_words long, n_removed long")
    return out.select(*[F.col("row").getField(c).alias(c) if c != text_col else F.col("text").alias(c) for c in columns],
                      "n_words", "n_removed")
