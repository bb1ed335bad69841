"""I-Match fingerprints of documents.

The lexicon holds the terms whose inverse document frequency lies in a chosen band: very
common terms say little about a text, very rare ones change with every small edit.  A text
is reduced to its sorted distinct lexicon terms and hashed over several randomised subsets
of the lexicon, one signature each.  Two texts are alike in so far as their signatures agree.

A fixed subset would hold no term of a short text and hundreds of a long one.  So each
random subset comes as a chain in which every link keeps half of the one before, and a text
is hashed over the smallest link that still holds one of its terms.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms found in more than a tenth or less than one in 2,000 of the documents are left out.
MIN_IDF, MAX_IDF = 2.3, 7.6
SUBSETS = 16
#: The lexicon's terms lie in so many buckets, to be found quickly.
BUCKETS = 1 << 14


def _terms(text: Column) -> Column:
    """Hashes of the distinct lower-cased runs of letters and digits."""
    runs = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(runs, lambda t: t != ""), lambda t: F.xxhash64(t)))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once for each row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def build_lexicon(docs: DataFrame, *, text_col: str = "text", min_idf: float = MIN_IDF, max_idf: float = MAX_IDF) -> Column:
    """The lexicon of a corpus as one constant: buckets of term hashes.

    Counts every term of every document.  A term of the lexicon stands in at least one of
    ``exp(max_idf)`` documents.  So there are at most ``exp(max_idf)`` times as many terms as an
    average document has, however large the corpus is.  An empty corpus gives an empty lexicon.
    """
    total = docs.count()
    idf = F.log(F.lit(float(max(1, total))) / F.col("count"))
    known = docs.select(F.explode(_terms(F.col(text_col))).alias("term")).groupBy("term").count().where(idf.between(min_idf, max_idf))
    buckets: list[list[int]] = [[] for _ in range(BUCKETS)]
    for (term,) in known.select("term").collect():
        buckets[term & (BUCKETS - 1)].append(term)
    return F.from_json(F.lit(json.dumps([sorted(b) for b in buckets], separators=(",", ":"))), "array<array<bigint>>")


def fingerprint(text: Column, lexicon: Column, subsets: int = SUBSETS) -> Column:
    """The signatures of a text as an array of BIGINT.

    Equal texts have equal signatures.  A text without lexicon terms is hashed over all of its
    terms; texts without any term (NULL, empty, punctuation only) share one fingerprint.
    """

    def in_lexicon(term: Column) -> Column:
        return F.array_contains(F.get(lexicon, term.bitwiseAND(BUCKETS - 1).cast("int")), term)

    def signature(terms: Column, subset: Column) -> Column:
        ranks = F.transform(terms, lambda t: F.shiftrightunsigned(F.xxhash64(t, subset), 2))
        return _let(ranks, lambda own: _let(
            F.call_function("shiftleft", F.lit(1).cast("long"), (F.floor(F.log2(F.greatest(F.array_min(own), F.lit(1)))) + 1).cast("int")),
            lambda edge: F.xxhash64(F.filter(own, lambda r: r < edge))))

    return _let(_terms(text), lambda every: _let(
        F.filter(every, in_lexicon), lambda known: _let(
            F.array_sort(F.when(F.size(known) > 0, known).otherwise(every)),
            lambda terms: F.transform(F.sequence(F.lit(1), F.lit(subsets)), lambda subset: signature(terms, subset)))))


def likeness(left: Column, right: Column) -> Column:
    """Share of signatures that agree, from 0 to 1."""
    same = F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda s: s)
    return F.size(same) / F.size(left)


def as_text(signatures: Column) -> Column:
    """A fingerprint as hexadecimal text, 8 digits for each signature."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.lower(F.hex(s.bitwiseAND(0xFFFFFFFF))), 8, "0")), "")
