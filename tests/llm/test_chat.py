"""Reply trees as conversations, compared with a plain walk through small trees made up for the test."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickbars.llm.chat import branches, format_reply_trees, format_turns, masked_texts, read_turns
from tickbars.llm.queries import formatted_conversations

MARKS = st.lists(st.sampled_from(["<|im_end|>", "<|im_start|>", "<", "\\", "|im_end|>", "\n", "n", "é"]), max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.just("assistant"), MARKS), MARKS), max_size=5))
def test_format_is_reversible(turns):
    text, loss = format_turns(turns)
    assert read_turns(text) == turns
    spans = [{"start": s, "length": n} for s, n in loss]
    assert masked_texts(text, spans) == [t for r, t in turns if r == "assistant"]


def _paths(parents):
    children = defaultdict(list)
    for node, parent in parents.items():
        children[parent if parent in parents else None].append(node)
    open_paths, done = [[root] for root in children[None]], {}
    while open_paths:
        path = open_paths.pop()
        if not children[path[-1]]:
            done[path[-1]] = path
        open_paths += [[*path, child] for child in children[path[-1]]]
    return done


@pytest.mark.parametrize("large_tree", [3, 100_000])
def test_branches_match_a_walk(spark, large_tree):
    rng = random.Random(7)
    trees = {t: {i: rng.choice([None, 99, *range(i)]) if i else None for i in range(rng.randrange(1, 14))} for t in range(12)}
    trees[50] = {i: i - 1 if i else None for i in range(70)}
    trees[51] = {0: None, 1: 0, 5: 6, 6: 5, 7: 6}  # 5 and 6 answer each other, 7 hangs below them
    replies = [(t, i, p) for t, nodes in trees.items() for i, p in nodes.items()] + [(None, 1, None), (3, None, None), (50, 5, 4)]
    table = spark.createDataFrame(replies, "tree long, id long, parent long")
    want = {(t, leaf): path for t, nodes in trees.items() for leaf, path in _paths({i: p for i, p in nodes.items() if not (t == 51 and i > 1)}).items()}
    got = defaultdict(list)
    for r in branches(table).collect():
        got[r.tree, r.leaf].append((r.below, r.id))
    assert {k: [i for _, i in sorted(v, reverse=True)] for k, v in got.items()} == want

    rows = [(t, i, "user" if i % 2 else "assistant", f"{t}.{i}", float(rng.randrange(4))) for t, nodes in trees.items() for i in nodes]
    messages = spark.createDataFrame([*rows, (None, 1, "user", "x", 1.0), (2, None, None, None, None)], "tree long, id long, role string, text string, score double")
    score = {(t, i): s for t, i, _, _, s in rows}
    out = format_reply_trees(messages, table, large_tree=large_tree).collect()
    assert {(r.tree, r.leaf): [text for _, text in read_turns(r.conversation.text)] for r in out} == {k: [f"{k[0]}.{i}" for i in p] for k, p in want.items()}
    mean = {k: sum(score[k[0], i] for i in p) / len(p) for k, p in want.items()}
    best = {t: min((k for k in want if k[0] == t), key=lambda k: (-mean[k], -len(want[k]), k[1]))[1] for t in {k[0] for k in want}}
    assert {r.tree: r.leaf for r in format_reply_trees(messages, table, best=1, large_tree=large_tree).collect()} == best


def test_odd_conversations(spark):
    rows = [(1, 0, "user", None), (1, None, "system", "first"), (1, 1, None, "z" * 300_000), (1, 1, None, "z" * 300_000), (1, 1, "assistant", "b"), (2, 5, "assistant", "")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, tree string")
    got = {r.conv_id: r for r in formatted_conversations(table).collect()}
    assert got[1].n_turns == 5 and got[1].loss_chars == 1 and got[2].n_turns == 1 and got[2].loss_chars == 0
    assert formatted_conversations(table.limit(0)).count() == 0
