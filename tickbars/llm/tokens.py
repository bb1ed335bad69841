"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The pattern that splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 50_000
#: What the pattern counts as white space; Python's own class also holds U+001C to U+001F.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No piece spans a place between other text and the white space after it.
_SAFE_CUT = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")
#: The pattern engine runs out of memory on very long white space, which is one piece anyway.
_LONG_WHITE = re.compile(f"[{WHITE}]{{10000,}}")


@lru_cache(maxsize=4)
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text at places where the split pattern ends a piece anyway."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str, ranks_file: str) -> list[int]:
    """The token ids of one text, without special tokens."""
    encoding, ids, start = _encoding(ranks_file), [], 0
    for run in _LONG_WHITE.finditer(text):
        # The last white character before other text belongs to the next piece.
        end = run.end() - (run.end() < len(text))
        for part in parts(text[start:run.start()]):
            ids += encoding.encode_ordinary(part)
        ids += encoding._encode_single_piece(text[run.start():end])
        start = end
    for part in parts(text[start:]):
        ids += encoding.encode_ordinary(part)
    return ids


def decode(ids: list[int], ranks_file: str) -> bytes:
    """The bytes that the ids stand for; they need not be valid UTF-8."""
    return _encoding(ranks_file).decode_bytes(ids)


def token_bytes(ranks_file: str) -> list[bytes]:
    """What each token id spells, by id; ids without a token spell nothing."""
    encoding = _encoding(ranks_file)
    table = [b""] * (encoding.max_token_value + 1)
    for token, rank in encoding._mergeable_ranks.items():
        table[rank] = token
    return table


def encode_and_decode(docs: DataFrame, ranks_file: str, *, text_col: str = "text",
                      ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with the token ids of each text (INT array) and the bytes decoded from them.

    NULL and empty texts have no ids and decode to no bytes.  Every row stays; columns named
    like the new ones are replaced.  ``ranks_file`` must be readable at the same path on
    every executor.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids, decoded = [], []
        for text in texts:
            own = encode(text.as_py() or "", ranks_file)
            decoded.append(decode(own, ranks_file))
            ids.append(np.array(own, dtype=np.int32))
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        flat = pa.array(np.concatenate([np.zeros(0, dtype=np.int32), *ids]))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(decoded, pa.binary())],
                                          names=["ids", "decoded"])

    coded = docs.withColumn("_coded", round_trip(F.col(text_col)))
    return coded.withColumns({ids_col: F.col("_coded.ids"), decoded_col: F.col("_coded.decoded")}).drop("_coded")
