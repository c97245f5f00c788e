"""Near-duplicate groups against all pairs compared by brute force."""

import random
import re

import pytest

from lendcraft.llm.near_duplicates import _differences, _frequent_shingles, _sharing_differences, near_duplicates

SPACE = re.compile("[^\x20\x09-\x0d]+")


def shingles(text, n):
    words = SPACE.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n, percent=80):
    sets = [shingles(t, n) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, (name, _) in enumerate(rows):
        least[root(i)] = min(name, least.get(root(i), name))
    return sorted((name, len(sets[i]), least[root(i)], name == least[root(i)]) for i, (name, _) in enumerate(rows))


def result(df, n):
    return sorted(tuple(r) for r in near_duplicates(df, shingle_words=n).collect())


def corpus(seed=3):
    """Made-up texts: copies changed in a few places, around and across the threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([5, 40, 120, 300]))
        for _ in range(rng.choice([1, 2, 3, 8, 25])):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(words) // 10)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("n", [2, 5])
def test_equals_brute_force(documents, n):
    rows = corpus()
    assert result(documents(rows), n) == brute_force(rows, n)


def test_odd_rows(documents):
    rows = [
        (1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "two one"), (8, "One\ttwo "),
        (9, "x" * 300_000), (10, "x" * 300_000), (11, "é É"), (12, "é é"), (13, "word " * 40_000), (14, "word " * 50_000),
    ]
    assert result(documents(rows), 2) == brute_force(rows, 2)


def test_repeated_and_null_ids(spark, documents):
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c")]
    assert result(documents(rows), 2) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    df = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b")], "doc_id long, text string")
    found = {(r.id, r.component, r.kept) for r in near_duplicates(df).collect()}
    assert found == {(None, None, False), (3, 3, True)}


def test_empty_table(documents, spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_pairs_among_many_texts_of_one_form(documents):
    """Made-up texts that share most words, none similar enough but for planted pairs."""
    rng = random.Random(11)
    form = [f"f{i}" for i in range(175)]
    rows, expected = [], {}
    for i in range(1500):
        # any two texts share 175 of 225 words, planted pairs 180 of 220
        own = [f"o{i}x{k}" for k in range(25)]
        rows.append((i, " ".join(form + own)))
        expected[i] = i
        if i % 15 == 0:
            copy = 10_000 - i
            rows.append((copy, " ".join(form + own[:5] + [f"p{i}x{k}" for k in range(20)])))
            expected[copy] = i
    rng.shuffle(rows)
    found = {r.id: r.component for r in near_duplicates(documents(rows), shingle_words=1).collect()}
    assert found == expected


def test_shingles_of_all_texts_are_counted(spark):
    texts = spark.range(45_000).selectExpr("id", "concat('all ', if(id % 3 = 0, 'third ', ''), 'own', id) AS text")
    shingles, counts = _frequent_shingles(texts, 1)
    assert list(shingles) == sorted(shingles) and sorted(counts) == [15_000, 45_000]


def test_texts_near_a_large_group_meet_only_members_that_differ_alike(spark):
    rng = random.Random(11)
    centre = [f"w{i}" for i in range(100)]
    fresh = iter(range(100, 10_000))

    def edited(words, changes):
        places = set(rng.sample(range(len(words)), changes))
        return [f"w{next(fresh)}" if i in places else w for i, w in enumerate(words)]

    members = [edited(centre, 5) for _ in range(80)]
    # one in four is similar to a member, none to the centre
    outsiders = [edited(members[i], 9) if i % 4 == 0 else edited(centre, 14) for i in range(80)]
    texts = [*members, *outsiders]
    rows = [(0, i, i < 80, " ".join(t), " ".join(centre)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "crowd long, node long, member boolean, text string, centre_text string")
    differences = table.mapInArrow(
        _differences(1, 0.8), "crowd long, node long, member boolean, size long, differing long, left long, shingle long")
    found = {(r.a, r.b) for r in _sharing_differences(differences, 0.8).collect()}
    similar = {(a, b) for a in range(80) for b in range(80, 160)
               if len({*texts[a]} & {*texts[b]}) >= 0.8 * len({*texts[a]} | {*texts[b]})}
    assert len(similar) >= 20
    assert similar <= found
    assert len(found) < 2 * len(similar)
