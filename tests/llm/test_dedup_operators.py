"""Near-duplicates, repeated passages and benchmark leaks against brute-force versions on invented texts."""

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tickbars.llm.decontamination import benchmark_matches, remove_contaminated
from tickbars.llm.links import components
from tickbars.llm.near_dedup import keep_one_of_each, near_duplicates, near_links, simhash
from tickbars.llm.passages import remove_repeated_passages

WORDS = [f"w{i}" for i in range(300)]
ODD_TEXTS = [None, "", " \t\n", "one", "a " * 60, "x" * 50_000, "long " * 20_000]


def table(spark, texts):
    """Texts with ids and two columns whose names operators use themselves."""
    rows = [(i, t, "kept", i % 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, n_words int").repartition(3)


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_simhash_counts_repeated_shingles():
    text = "A b\tC d e a B c d"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), seed=42) for i in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash(text) % 2 ** 64 == expected
    assert simhash("Two words") % 2 ** 64 == xxhash.xxh64_intdigest("two words", seed=42)
    assert simhash(None) == simhash(" ") == 0


@pytest.mark.parametrize("cell_rows", [20_000, 10])
def test_links_join_all_close_fingerprints(spark, cell_rows):
    rng = random.Random(1)
    prints = [0, -1]
    for _ in range(60):
        base = rng.getrandbits(64)
        prints += [base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(4)]
    prints = [p - (p >> 63 << 64) if p > 0 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in prints + prints[:5] + [None]], "print long")
    roots = {r.node: r.root for r in components(near_links(df, "print", cell_rows=cell_rows), "a", "b").collect()}
    expected = smallest_reachable(set(prints), lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4)
    assert {p: roots.get(p, p) for p in set(prints)} == expected


def test_components_of_a_chain_and_odd_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 50), (None, 3), (60, 61), (61, 60)]
    got = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {(i, 1) for i in range(2, 41)} | {(61, 60)}


def test_near_duplicates_keep_the_smallest_id(spark):
    rng = random.Random(2)
    base = [rng.choice(WORDS) for _ in range(400)]
    near = base[:399] + ["changed"]
    texts = [*ODD_TEXTS, " ".join(base), " ".join(near), " ".join(base), " ".join(rng.sample(WORDS, 200))]
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    expected = smallest_reachable(range(len(texts)), lambda a, b: ((simhash(texts[a]) ^ simhash(texts[b])) & (2 ** 64 - 1)).bit_count() <= 4)
    assert {i: r.component_id for i, r in rows.items()} == expected
    kept = keep_one_of_each(docs.union(docs.where("doc_id = 7")).union(docs.where("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long"))))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect() if r.doc_id is not None)) == sorted(set(expected.values()))
    assert kept.where("doc_id IS NULL").count() == 1
    assert near_duplicates(docs.limit(0)).count() == 0


def without_repeats(texts, size):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for words in split:
        covered = {k for i in range(len(words) - size + 1) if seen[tuple(words[i:i + size])] > 1 for k in range(i, i + size)}
        out.append((len(words), len(covered), b" ".join(w for i, w in enumerate(words) if i not in covered).decode()))
    return out


@pytest.mark.parametrize("size", [35, 6])
def test_repeated_passages_match_brute_force(spark, size):
    rng = random.Random(size)
    source = [rng.choice(WORDS) for _ in range(400)]
    texts = [*ODD_TEXTS[:5], " ".join(["x"] * size), " ".join(["y"] * (size + 1))]
    for _ in range(50):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(150))]
        start = rng.randrange(300)
        words[len(words) // 2:len(words) // 2] = source[start:start + rng.randrange(5, 100)] * rng.choice([0, 1, 1, 2])
        texts.append(" ".join(words))
    texts += texts[-4:] + texts[-1:]
    got = remove_repeated_passages(table(spark, texts), size=size)
    assert {r.doc_id: (r["n_words"], r.n_removed, r.text) for r in got.collect()} == dict(enumerate(without_repeats(texts, size)))
    assert {r.fingerprint for r in got.select("fingerprint").collect()} == {"kept"}


def shingles(words):
    width = min(5, len(words))
    return Counter(tuple(words[i:i + width]) for i in range(len(words) - width + 1))


def test_benchmark_matches_equal_brute_force(spark):
    rng = random.Random(5)
    items = [(i, " ".join(rng.choice(WORDS) for _ in range(rng.choice([1, 4, 5, 7, 16, 30, 59])))) for i in range(25)]
    texts = [*ODD_TEXTS]
    for i in range(120):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(80))]
        passage = items[rng.randrange(25)][1].split()
        for _ in range(rng.randrange(4)):
            passage[rng.choice([0, -1, rng.randrange(len(passage))])] = rng.choice(WORDS)
        words[len(words) // 2:len(words) // 2] = passage
        texts.append(" ".join(words).upper() if i % 5 == 0 else " ".join(words))
    expected = {}
    for doc, text in enumerate(texts):
        words = (text or "").lower().split()
        for item, body in items:
            own, n = shingles(body.split()), len(body.split())
            best = max((((w := shingles(words[i:i + n])) & own).total() / (w | own).total() for i in range(len(words) - n + 1)), default=0)
            if best >= 0.8:
                expected[doc, item] = pytest.approx(best)
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    docs = table(spark, texts)
    for items_per_pass in (50_000, 10):
        got = benchmark_matches(docs, benchmark, items_per_pass=items_per_pass)
        assert {(r.doc_id, r.item_id): r.similarity for r in got.collect()} == expected
    kept = remove_contaminated(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {doc for doc, _ in expected}
    assert kept.columns == docs.columns
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_items_longer_than_the_document_are_found(spark):
    words = [f"{WORDS[i % len(WORDS)]}{i}" for i in range(50)]
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:6]))], "item_id long, text string")
    docs = table(spark, [" ".join(words[:-1]), " ".join(words[10:]), " ".join(words[:38])])
    got = {(r.doc_id, r.item_id): (r.similarity, r.first_word, r.n_words) for r in benchmark_matches(docs, benchmark).collect()}
    assert got == {(0, 1): (45 / 46, 0, 49), (0, 2): (1.0, 0, 6), (2, 2): (1.0, 0, 6)}  # 36 of 46 shingles are too few
