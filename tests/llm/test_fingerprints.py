import random

from pyspark.sql import functions as F

from loadlens.llm import fingerprints


def runs(text):
    words = text.lower().split()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or {tuple(words)}


def test_neighbours_edits_and_likeness(docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 7)
    rnd = random.Random(1)
    base = [f"w{k}" for k in range(400)]
    rows = []
    for i in range(40):
        words = list(base)
        for _ in range(rnd.choice([0, 5, 30, 200])):
            words[rnd.randrange(400)] = f"x{rnd.randrange(999)}"
        rows.append((i * i, " ".join(words[: rnd.choice([3, 60, 400])]) + "é" * (i % 2)))
    rows += [(-5, ""), (2000, None)]
    found = {r.doc_id: r for r in fingerprints.compare_with_next(docs(rows, extra=["next_text"])).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    errors = []
    for k, (i, text) in enumerate(order):
        after = order[(k + 1) % len(order)][1]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (found[i].n_chars, found[i].edited_text) == (len(text), edited)
        a, b, c = runs(text), runs(edited), runs(after)
        errors += [abs(found[i].near_edited - len(a & b) / len(a | b)), abs(found[i].near_next - len(a & c) / len(a | c))]
    assert sum(errors) / len(errors) < 0.04 and max(errors) < 0.2


def test_equal_texts_have_equal_fingerprints(docs):
    df = docs([(1, "one two"), (2, "one two"), (3, "two one"), (4, "")]).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f"))
    found = dict(df.collect())
    assert found[1] == found[2] != found[3] and {len(f) for f in found.values()} == {fingerprints.BINS}
    assert fingerprints.compare_with_next(docs([])).count() == 0
    assert [r.near_next for r in fingerprints.compare_with_next(docs([(None, "a b")])).collect()] == [1.0]


def test_short_texts_are_compared_by_all_their_runs(spark):
    rnd, rows = random.Random(5), []
    for i in range(300):
        n = rnd.randrange(5, 21)
        words = [f"w{i}x{k}" for k in range(n)]
        kept = rnd.randrange(n + 1)
        other = words[:kept] + [f"v{i}x{k}" for k in range(n - kept)]
        a, b = runs(" ".join(words)), runs(" ".join(other))
        rows.append((" ".join(words), " ".join(other), len(a & b) / len(a | b)))
    near = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    found = spark.createDataFrame(rows, "a string, b string, share double").select(near, "share").collect()
    assert (sum((x - share) ** 2 for x, share in found) / len(found)) ** 0.5 < 0.05


def test_ids_may_span_all_long_integers(docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 2)
    ids = [-(1 << 63), -(1 << 63) + 1, -5, 0, 7, (1 << 62), (1 << 63) - 2, (1 << 63) - 1]
    found = {r.doc_id: r.edited_text for r in fingerprints.compare_with_next(docs([(i, f"{k}{k}") for k, i in enumerate(ids)])).collect()}
    assert found == {i: f"{k}{(k - 1) % len(ids)}" for k, i in enumerate(ids)}
