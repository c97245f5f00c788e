"""Chosen reply paths by brute force, and formatted conversations read back. All turns are made up."""

import random

from hypothesis import given
from hypothesis import strategies as st

from lendcraft.llm import reply_trees as trees

SPECIAL = st.sampled_from([*trees.CONTROL, "\\", "\n", "ok", "<", "|", "[", "[\\INST]"])
TEXT = st.lists(SPECIAL | st.text(max_size=4), max_size=6).map("".join)


@given(st.lists(st.tuples(TEXT | st.just("assistant"), TEXT), max_size=6))
def test_any_turns_come_back(turns):
    formatted, spans = trees.format_turns(turns)
    assert trees.parse_turns(formatted) == turns
    loss = [trees.unescape(formatted[s["start"] : s["end"]]) for s in spans]
    assert loss == [t for r, t in turns if r == "assistant"]
    for control in trees.CONTROL[3:]:
        assert control not in formatted


def brute_force(rows):
    parent = {i: p for i, p, *_ in rows}
    score = {i: s or 0 for i, *_, s in rows}
    leaves = set(parent) - set(parent.values())
    best = {}
    for leaf in leaves:
        path = [leaf]
        while parent.get(path[-1]) in parent:
            path.append(parent[path[-1]])
        key = (-sum(score[i] for i in path), leaf)
        best[path[-1]] = min(best.get(path[-1], (key, path)), (key, path))
    return sorted(tuple(reversed(path)) for _, path in best.values())


def test_best_paths(spark):
    rng = random.Random(2)
    rows = [(i, rng.randrange(i) if i and rng.random() < 0.9 else None, f"r{i}", f"t{i}", rng.choice([None, 0.0, 1.0, 2.0])) for i in range(200)]
    rows += [(1000 + i, 999 + i if i else None, "user", None, 1.0) for i in range(70)]  # one long thread
    rows += [(2000, 5000, None, "x", None), (3000, 3001, "a", "b", 1.0), (3001, 3000, "a", "b", 1.0)]
    df = spark.createDataFrame(rows, "id long, parent long, role string, text string, points double")
    found = trees.format_paths(df, score_column="points").collect()
    expected = brute_force([r for r in rows if r[0] not in (3000, 3001)])  # these answer each other
    texts = {r[0]: (r[2] or "", r[3] or "") for r in rows}
    assert sorted((r.root, r.path, r.turns) for r in found) == sorted((p[0], p[-1], len(p)) for p in expected)
    turns = {p[-1]: [texts[i] for i in p] for p in expected}
    assert all(trees.parse_turns(r.formatted) == turns[r.path] for r in found)


def test_flat_conversations_keep_their_order(spark):
    rows = [(1, 2, "user", "c"), (1, 0, "system", "a"), (1, 1, None, None), (2, 0, "user", "x"), (2, 0, "user", "x"), (3, None, "user", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = trees.format_paths(trees.replies_in_order(df, "conv_id", ["turn", "role", "text"])).collect()
    read = {r.root.key: trees.parse_turns(r.formatted) for r in found}
    assert read == {1: [("system", "a"), ("", ""), ("user", "c")], 2: [("user", "x")] * 2, 3: [("user", "")]}
    assert trees.format_paths(df.where("false").selectExpr("conv_id id", "turn parent", "role", "text")).collect() == []
