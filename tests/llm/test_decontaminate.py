import random
import re

from loadlens.llm import decontaminate


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(rows, items):
    windows = {}
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(item)
    out = []
    for doc_id, text in rows:
        own, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        out.append((doc_id, len(own), len(hit), sorted(found - {None})))
    return out


def test_hits_equal_brute_force(spark, docs):
    rnd = random.Random(6)
    text = lambda n: " ".join(f"w{rnd.randrange(30)}" for _ in range(n))
    items = [("b", text(25)), ("a", text(12)), ("c", text(10)), ("s", "Two words"), ("one", "SINGLE"), ("e", ""), ("n", None), (None, text(11))]
    items.append(("copy", items[0][1]))
    rows = [(0, None), (1, ""), (2, "two, words two words"), (3, "a single, é single")]
    for i in range(4, 60):
        part = words(rnd.choice(items)[1])
        cut = part[rnd.randrange(3) : len(part) - rnd.randrange(3)]
        rows.append((i, f"{text(rnd.randrange(20))} {'; '.join(cut)} {text(rnd.randrange(20))}"))
    rows.append(rows[5])
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.find_passages(docs(rows, extra=["windows", "items"]), benchmark).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == sorted(brute_force(rows, items))
    clean = {i for i, _, n, _ in brute_force(rows, items) if not n}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs(rows), benchmark).collect()} == clean


def test_empty_tables(spark, docs):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r)[:3] for r in decontaminate.find_passages(docs([(1, "a b")]), nothing).collect()] == [(1, 2, 0)]
    assert decontaminate.find_passages(docs([]), nothing).count() == 0
