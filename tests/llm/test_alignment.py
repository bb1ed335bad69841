"""Token alignment, compared with a byte-by-byte walk over both tokenizers' output."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickbars.llm import alignment
from tickbars.llm.alignment import common_ends, with_link_support
from tickbars.llm.queries import piece_model, ranks_file

PARTS = ["a", "foo", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "▁", "é", "日本", "<|endoftext|>", "<s>", "1234", "it's", "!?", "　", "😀", "\x00", "abab", "===="]


def test_common_ends():
    rng = random.Random(5)
    for _ in range(500):
        a, b = (sorted(rng.sample(range(90), rng.randrange(70))) for _ in range(2))
        i, j = common_ends(np.array(a, dtype=np.int64), np.array(b, dtype=np.int64))
        assert [(a[x], b[y]) for x, y in zip(i, j)] == [(v, v) for v in sorted({*a} & {*b})]


@pytest.fixture(scope="module")
def walk():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    tables = alignment._Aligner(ranks_file(), piece_model())

    def groups(text):
        """Groups of ids, found by adding single tokens to the side that is behind."""
        ids = [whole.encode(f" {text}", add_special_tokens=False).ids, tables.pieces.encode(text)] if text else [[], []]
        spelt = [[table[i] for i in own] for own, table in zip(ids, (tables.a_bytes, tables.b_bytes))]
        if not text or not b"".join(spelt[0]) == b"".join(spelt[1]) == f" {text}".encode():
            return []
        out, own, at, ends = [], ([], []), [0, 0], [0, 0]
        while at[0] < len(ids[0]) or at[1] < len(ids[1]):
            side = int(ends[0] > ends[1])
            own[side].append(ids[side][at[side]])
            ends[side] += len(spelt[side][at[side]])
            at[side] += 1
            if ends[0] == ends[1]:
                out.append(own)
                own = ([], [])
        return out

    return groups


@pytest.mark.parametrize("plain_links, counts_at_once", [(4096, 4_000_000), (1, 40)])
def test_alignment_matches_a_walk(spark, walk, monkeypatch, plain_links, counts_at_once):
    monkeypatch.setattr(alignment, "_PLAIN_LINKS", plain_links)
    rng = random.Random(plain_links)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 20))) for _ in range(300)] + [None, "", " ", "ab" * 4000, "foo it's", "foo it's"]
    rows = {i: walk(t) for i, t in enumerate(texts)}
    links = {i: Counter((a, b) for x, y in own for a in x for b in y) for i, own in rows.items()}
    docs = Counter(pair for own in links.values() for pair in own)
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    got = with_link_support(spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3),
                            ranks_file(), piece_model(), counts_at_once=counts_at_once).collect()
    assert len(got) == len(texts)
    for r in got:
        own, text = rows[r.doc_id], ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in rows[r.doc_id])
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own))
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if own else "")
        assert r.n_links == sum(links[r.doc_id].values())
        assert r.count_sum == sum(n * docs[p] for p, n in links[r.doc_id].items())
        assert r.n_best == sum(n for p, n in links[r.doc_id].items() if docs[p] == most[p[0]])


def test_no_rows(spark, walk):
    assert with_link_support(spark.createDataFrame([], "doc_id long, text string"), ranks_file(), piece_model()).count() == 0
