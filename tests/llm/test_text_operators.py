"""Fingerprints, surrogates, quality, tokens, main text, shards and URL verdicts on invented rows."""

import math
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import encode_tokens
from tickbars.llm import fingerprints, tokens
from tickbars.llm.html_text import main_text
from tickbars.llm.neighbours import with_next
from tickbars.llm.quality import quality_score, train_quality
from tickbars.llm.sharding import hilbert_index, hilbert_shards, step_edges, write_shards
from tickbars.llm.surrogates import draw_surrogates, replace_personal_data
from tickbars.llm.url_filter import Rule, judge_urls, labels_by_host_words

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re", "sto") for b in ("den", "fi", "gar", "hul", "ix", "jom", "q", "rt")]


def test_fingerprints_follow_the_terms(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(60)) for _ in range(200)]
    edited = [" ".join(t.split()[:55] + ["new"] * 5) for t in texts]
    odd = [None, "", "...", "The", "the", "x" * 100_000]
    docs = spark.createDataFrame(list(zip(texts + odd, edited + odd)), "text string, edited string").repartition(3)
    lexicon = fingerprints.build_lexicon(docs)
    rows = docs.select("text", fingerprints.fingerprint(F.col("text"), lexicon).alias("a"), fingerprints.fingerprint(F.col("edited"), lexicon).alias("b")) \
        .withColumn("near", fingerprints.likeness(F.col("a"), F.col("b"))).collect()
    by_text = {r.text: r for r in rows}
    assert by_text[None].a == by_text[""].a == by_text["..."].a
    assert by_text["The"].a == by_text["the"].a
    assert all(r.near == 1 for r in rows if r.text in odd)
    assert np.mean([r.near for r in rows if r.text not in odd]) > 0.5
    other = [np.mean(np.array(by_text[a].a) == np.array(by_text[b].a)) for a, b in zip(texts, texts[1:])]
    assert np.mean(other) < 0.3
    assert fingerprints.build_lexicon(docs.limit(0)) is not None


def test_lexicon_holds_exactly_the_terms_of_the_band(spark):
    # Every text has many terms of its own; none of them may enter the lexicon.
    texts = [" ".join(["all", *(w for j, w in enumerate(WORDS) if i % (j + 2) == 0), *(f"rare{i}x{k}" for k in range(300))]) for i in range(90)]
    docs = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string")
    found = Counter(term for t in texts for term in set(t.split()))
    band = {term for term, n in found.items() if 1.0 <= math.log(len(texts + ["", ""]) / n) <= 3.5}
    assert band and "all" not in band
    lexicon = fingerprints.build_lexicon(docs, min_idf=1.0, max_idf=3.5)
    held = spark.range(1).select(F.flatten(lexicon)).first()[0]
    hashes = spark.createDataFrame([(t,) for t in band], "t string").select(F.xxhash64("t")).collect()
    assert sorted(held) == sorted(h for (h,) in hashes)


@pytest.mark.parametrize("ids", [[], [5], [None, 9, 3, 1], list(range(0, 900, 7))])
def test_next_row_in_id_order(spark, ids):
    df = spark.createDataFrame([(i, str(i)) for i in random.Random(1).sample(ids, len(ids))], "id long, t string").repartition(3)
    order = sorted(ids, key=lambda i: (i is not None, i))
    assert {r.id: r.next for r in with_next(df, "id", {"next": F.col("t")}, blocks=8).collect()} == \
        {a: str(b) for a, b in zip(order, order[1:] + order[:1])}


def test_surrogates_keep_type_and_coreference(spark):
    # Addresses, numbers and secrets are made up for this test.
    texts = ["Mail ann.b7@mail.example.com or ann.b7@mail.example.com, +1 (988) 555-2485.", "ann.b7@mail.example.com", None, "",
             "In 2024 we sold 12.5 of 1.2.3", 'ip 99.52.99.129, card 4041894974608795, token = "0641917ea4e9feb9cda8"',
             "Mrs. Smith met Mr John Stone; Mrs Smith left", "госпожа Иванова", "x" * 100_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts + texts[:1])], "doc_id long, text string, n_replaced string")
    got = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    assert [got[i].text for i in (2, 3, 4, 8)] == [texts[i] for i in (2, 3, 4, 8)]
    assert [got[i].n_replaced for i in range(8)] == [3, 1, 0, 0, 0, 3, 3, 1]
    mail = got[1].text
    assert mail != texts[1] and mail.endswith(".com") and len(mail) == len(texts[1])
    assert got[0].text == got[9].text and got[0].text.count(mail) == 2 and "+1 (" in got[0].text
    assert "99.52.99.129" not in got[5].text and 'token = "' in got[5].text
    surname = got[6].text.split()[1]
    assert got[6].text.startswith("Mrs. ") and f"Mrs {surname} left" in got[6].text
    assert got[7].text.startswith("госпожа ") and all("а" <= c <= "я" for c in got[7].text.split()[1].lower())
    assert replace_personal_data(docs.limit(0), "key").count() == 0


def test_names_agree_in_all_forms(spark):
    texts = ["Smith came. Mr John Smith met Mrs Anna Stone-Hill. Mr Smith left; Smith's friend John and Hill stayed, Mr John too.",
             "Mr Jack Smith wrote. Stone and Smithers read."]
    got = [r for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    words = re.findall(r"\w+", got[0].text)
    smith, john = words[0], words[3]
    assert words[4] == smith and got[0].text.startswith(f"{smith} came. Mr {john} {smith} met Mrs ")
    assert re.search(rf"Mr {smith} left; {smith}'s friend {john} and \w+ stayed, Mr {john} too\.$", got[0].text)
    assert not re.search("Smith|John|Anna|Stone|Hill", got[0].text)
    assert re.fullmatch(rf"Mr (?!{john}|Jack)\w+ {smith} wrote\. Stone and Smithers read\.", got[1].text)
    assert [r.n_replaced for r in got] == [8, 1]


def test_names_need_evidence(spark):
    # People and the number are made up for this test.
    plain = ["We hire a Sr. Software Engineer. Software and Engineer roles are open.", "Open it in Ms Word or MS Excel.", "On Monday Anna left for New York."]
    named = ["John Smith wrote to Anna Stone.", "Dr. Paul Weber met Prof. Maria Lopez", "SSN 219-09-9999, call.", "Вчера Иван Петров пришёл"]
    got = [r.text for r in replace_personal_data(spark.createDataFrame(list(enumerate(plain + named)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    assert got[:3] == plain
    assert not any(re.search("John|Smith|Anna|Stone|Paul Weber|Maria|Lopez|219-09-9999|Петров", text) for text in got[3:])
    assert re.fullmatch(r"\w+ \w+ wrote to \w+ \w+\.", got[3]) and re.fullmatch(r"Dr\. \w+ \w+ met Prof\. \w+ \w+", got[4])
    assert re.fullmatch(r"SSN \d{3}-\d\d-\d{4}, call\.", got[5])


def test_surrogates_stay_distinct_when_draws_collide(spark):
    # 60 one-letter local parts leave few free surrogates for each draw.
    values = [("email", f"{a}@{b}.org") for a in "abcdefghijklmnopqrst" for b in "xyz"]
    got = draw_surrogates(spark.createDataFrame(values + values[:9], "kind string, value string"), "key").collect()
    assert {(r.kind, r.value) for r in got} == set(values) and len(got) == len(values)
    assert len({r.surrogate for r in got}) == len(values)
    assert not {r.surrogate for r in got} & {v for _, v in values}


def test_surrogates_for_values_without_free_formats(spark):
    # Secrets and numbers are made up for this test; the phone numbers use up their format.
    texts = ["password: ********", "password: ########", "token: 密码密码密码密", "secret=密码密码密码1", "pwd=!!!!!!!7"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}
    assert len(got) == len(set(got.values())) == len(texts)
    assert all(len(got[i]) == len(t) and got[i].startswith(re.match(r"\w+[:=] ?", t)[0]) for i, t in enumerate(texts))
    assert not any(c in "".join(got.values()) for c in "*#密码!")
    used_up = [("secret", f"密{i}") for i in range(10)] + [("phone", f" {i:02}") for i in range(100)] + [("email", f"{c}@1.org") for c in "abcdefghijklmnopqrstuvwxyz"]
    drawn = draw_surrogates(spark.createDataFrame(used_up, "kind string, value string"), "key").collect()
    assert {(r.kind, r.value) for r in drawn} == set(used_up) and len({(r.kind, r.surrogate) for r in drawn}) == len(used_up)
    assert not {(r.kind, r.surrogate) for r in drawn} & set(used_up)
    assert all(r.surrogate.endswith(".org") for r in drawn if r.kind == "email")


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(7)

    def text(good):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(8, 200))]
        return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + "!!%" for w in words)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality(docs.drop("quality"), docs.where("doc_id < 600").select("doc_id", "quality"))
    held = docs.where("doc_id >= 600").withColumn("score", quality_score(F.col("text"), model)).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in held]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("y" * 200_000,)], "text string").select(quality_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd) and odd[0].s == odd[1].s
    unlabelled = train_quality(docs.drop("quality"), docs.limit(0).select("doc_id", "quality"))
    assert {r.s for r in docs.select(quality_score(F.col("text"), unlabelled).alias("s")).collect()} == {0.5}


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def test_tokens_round_trip(spark, ranks):
    texts = [None, "", "it's  a\n\n test\t 12 ", "é日本 \u00a0x", "a  b\n\n c \t" * 9000 + "end", "z" * 60_000 + "  y"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    whole = tokens._encoding(ranks)
    for r in tokens.encode_and_decode(docs, ranks).collect():
        assert r.ids == whole.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")
    assert len(list(tokens.parts(texts[4]))) > 1


def test_prepared_corpus_holds_the_token_ids(spark, ranks):
    docs = spark.createDataFrame([(1, "it's a test"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in encode_tokens(spark, docs, "").collect()}
    assert tokens.decode(got[1].ids, ranks) == bytes(got[1].decoded) == b"it's a test"
    assert got[1].n_tokens == len(got[1].ids) and got[2].ids == []


@pytest.mark.parametrize("html, expected", [
    (None, ""), ("", ""), ("<p>hi", "hi"), ("plain &amp; simple", "plain & simple"),
    ("<article><h1>T</h1><p>a<br>b <b>c</b>d<script>var t='</p>'</script><p>e &eacute;</article><footer>no</footer>", "T a b cd e é"),
    ("<header>Site</header><div class=menu><a href=x>a</a></div><div><h1>Title here</h1><div><p>First para, <a href=1>link</a>.</p>"
     "<p>Second para is longer.</p></div></div><div id=comments><p>Nice post!</p></div>", "Title here First para, link. Second para is longer."),
    ("<nav>menu</nav><form>f</form><style>p{}</style>", ""), ("<div>" * 3000 + "deep", "deep")])
def test_main_text(html, expected):
    assert main_text(html) == expected


def test_main_text_of_several_articles():
    long, short = "The first part goes on for a while. " * 9, "The second is short."
    page = (f"<main><article><h2>One</h2>{f'<p>{long}</p>' * 4}<p>End.</p></article><article><h2>Two</h2><p>{short}</p></article>"
            f"<article><a href=x>Another page</a></article></main><div><p>{long}</p></div>")
    assert main_text(page) == f"One {long * 4}End. Two {short}"


def test_hilbert_curve_steps_to_neighbours():
    for dims, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
        place = hilbert_index(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1).max() == 1


def test_steps_start_at_the_exact_quantiles_of_all_rows(spark):
    values = [i * i % 20011 for i in range(30_000)]
    rows = spark.createDataFrame([(v, f"s{v % 3}") for v in values] + [(None, None)] * 9, "n long, source string").repartition(5)
    ranked = sorted(values)
    assert list(step_edges(rows, "n")) == sorted({ranked[i * (len(ranked) - 1) // 254] for i in range(255)})
    assert list(step_edges(rows, "source")) == ["s0", "s1", "s2"]
    assert len(step_edges(rows.limit(0), "n")) == 0


def test_shards_are_even_and_gapless(spark, tmp_path):
    rows = [(i, "hot" if i % 3 else f"s{i % 11}", None if i % 7 == 0 else i * 37 % 101, i) for i in range(500)] + [(None, None, None, 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long, shard long").repartition(4)
    placed = hilbert_shards(docs, ["source", "n"], 7, tie=["doc_id"])
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, slots.values())) == 503 and {len(s) for s in slots.values()} <= {71, 72}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    write_shards(placed, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 503
    assert hilbert_shards(docs.limit(0), ["source", "n"], 7).count() == 0
    assert sorted(r.slot for r in hilbert_shards(docs.limit(3), ["source", "n"], 7).collect()) == [0, 0, 0]


def test_url_rules_and_classifier(spark):
    rules = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("allow", "org"))
    urls = [None, "", "no scheme", "http://A.Example.NET/en/1?x=1", "http://example.net/de/", "http://net", "https://my.org#t", "http://x.com/a://b",
            *[f"http://h{i}.example.net/{i}{i * 77}/?a={i}&b=2" for i in range(40)], *[f"https://site.org/about{i % 5}" for i in range(40)]]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string"), rules).collect()}
    assert len(got) == len(urls)
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(8)] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/de/", "net/"),
        ("net", "", None), ("my.org", "", None), ("x.com", "/a://b", None)]
    assert {r.verdict for r in got.values()} == {"allow", "block"}
    empty = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(empty, rules).count() == 0


def test_url_trees_learn_from_host_words(spark):
    hosts = [f"site{i}.example.com" for i in range(60)] + [f"www.casino-{'win' * (i % 4 + 1)}{i}.example.com" for i in range(60)]
    urls = spark.createDataFrame([(i, f"https://{h}/en/{i}") for i, h in enumerate(hosts)] + [(-1, None), (-2, "casino")], "page_id long, url string")
    labels = labels_by_host_words(urls)
    assert sorted((r.verdict, r["count"]) for r in labels.groupBy("verdict").count().collect()) == [("allow", 60), ("block", 60)]
    verdicts = {r.page_id: r.verdict for r in judge_urls(urls, (), labelled=labels).collect()}
    assert len(verdicts) == 122 and all(verdicts[i] == ("allow" if i < 60 else "block") for i in range(120))


def test_url_verdicts_do_not_depend_on_the_sample_size(spark):
    # Paths of the same letters look alike to the trees; one in six of the https URLs is labelled block.
    paths = ["".join(p) for p in permutations("abcdef")][:480]
    rows = [(f"{'https' if i % 2 else 'http'}://site.example.com/{p}", "block" if i % 12 == 1 else "allow") for i, p in enumerate(paths)]
    labels = spark.createDataFrame(rows, "url string, verdict string")
    for urls_per_class in (20, 1000):
        assert {r.verdict for r in judge_urls(labels.select("url"), (), labelled=labels, urls_per_class=urls_per_class).collect()} == {"allow"}


def test_main_text_keeps_the_whole_article_and_nothing_else():
    names = ("share-price", "notice-period", "related-work")
    parts = "".join(f'<div class="{name}"><p>A paragraph about {name} in the article.</p></div>' for name in names)
    page = f"""<body><article><h1>Title</h1>{parts}<div class="share-buttons"><p>Tell your friends about this long article now.</p></div></article>
        <div class="teaser"><p>{'Dense text of a teaser that stands beside the article. ' * 5}</p></div></body>"""
    assert main_text(page) == "Title " + " ".join(f"A paragraph about {name} in the article." for name in names)


def test_long_white_space_is_encoded_as_the_pattern_splits_it(ranks):
    whole = tokens._encoding(ranks)
    for text in ("a" + " " * 20_000 + "b", " " * 30_000, "x" + "\n" * 15_000 + " y\x1cz " * 30_000, "\t" * 12_000 + "\x1f" * 3):
        assert tokens.encode(text, ranks) == whole.encode_ordinary(text)
    ids = tokens.encode("a" + " " * 2_000_000 + "b", ranks)
    assert tokens.decode(ids, ranks) == b"a" + b" " * 2_000_000 + b"b"
