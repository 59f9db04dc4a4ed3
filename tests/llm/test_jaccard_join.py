import random

import numpy as np

from loadlens.llm import jaccard_join
from loadlens.llm.components import components


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, n, percent):
    sets = [shingles(t, n) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        least[g] = min(least.get(g, doc_id), doc_id)
    return sorted((doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(rows, sets, group))


def variants(n_rows, seed):
    """Made-up copies of one text with a few changed words each, and short texts of the same words."""
    rnd = random.Random(seed)
    base = [f"w{rnd.randrange(400)}" for _ in range(90)]
    rows = []
    for i in range(n_rows):
        words = list(base)
        for _ in range(rnd.choice([0, 1, 2, 4, 8])):
            words[rnd.randrange(90)] = f"x{rnd.randrange(300)}"
        rows.append((i + 3, " ".join(words if i % 5 else words[: rnd.randrange(7)])))
    return [*rows, (500, None), (501, ""), (502, " \n"), (503, "one"), (504, "ONE"), (505, "one")]


def test_groups_equal_brute_force(docs):
    rows = variants(340, 4)
    for n, percent in ((3, 90), (5, 80)):
        found = jaccard_join.join_similar(docs(rows, extra=["key", "group"]), n, percent)
        assert sorted((r.doc_id, r.n_grams, r.component_id) for r in found.collect()) == brute_force(rows, n, percent)


def test_large_families_are_joined_in_blocks(docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NGRAMS", 3000)
    rows = variants(150, 5)
    found = jaccard_join.join_similar(docs(rows), 3, 90).collect()
    assert sorted((r.doc_id, r.n_grams, r.component_id) for r in found) == brute_force(rows, 3, 90)


def test_cells_of_several_topics_link_all_close_pairs():
    rnd = np.random.default_rng(1)
    sets = []
    for topic in range(6):
        base = rnd.choice(10**6, 60, replace=False) + topic * 10**7
        sets += [np.unique(np.r_[rnd.choice(base, 54, replace=False), rnd.integers(10**9, 10**10, 3)]) for _ in range(110)]
    region = jaccard_join.Region(sets, 80)
    region.join(np.arange(len(sets)))
    direct = jaccard_join.Region(sets, 80)
    direct.compare(np.arange(len(sets)), np.arange(len(sets)))
    def parts(r):
        of = {}
        for i in range(len(sets)):
            of.setdefault(r.find(i), []).append(i)
        return sorted(of.values())

    assert parts(region) == parts(direct)


def test_one_of_each_group_stays(docs):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(7, text), (3, text), (3, text), (9, text + " more"), (4, "other words here"), (5, None), (6, ""), (None, "lonely text")]
    kept = jaccard_join.keep_one_of_each(docs(rows, extra=["_id"]))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "5", "6", "None"]
    assert jaccard_join.keep_one_of_each(docs([])).count() == 0


def test_texts_are_shuffled_once_to_keep_one_of_each(docs, spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jaccard_join.keep_one_of_each(docs([(1, "some words"), (2, "other words")]))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Window" in plan.split("SortMergeJoin")[0] and "Exchange" not in plan.split("SortMergeJoin")[0]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(5, 5)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert all(found[k] == 0 for k in range(41)) and all(found[k] == 100 for k in range(100, 160))


def test_a_shared_phrase_does_not_make_a_family(docs):
    """Made-up texts of words of their own. Each has two phrases, one of which the next text has as well."""
    own = [[f"t{i}w{k}" for k in range(60)] for i in range(30)]
    texts = [" ".join([*(f"p{i}x{k}" for k in range(9)), *words, *(f"p{i + 1}x{k}" for k in range(9))]) for i, words in enumerate(own)]
    rows = [*enumerate(texts), (90, texts[4] + " more")]
    sets = jaccard_join.set_summaries(docs(rows), 3, 80).withColumnRenamed("doc_id", "node")
    assert sorted(r.node for r in jaccard_join.families(sets, 80).collect()) == [4, 90]
