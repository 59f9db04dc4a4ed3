"""Repaired conversations against a search over all edit lists. All turns are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

from loadlens.llm import turn_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit int, left string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_summary(rows):
    """rows: (turn, role, text) of one conversation, in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(i, last, inserted):
        ways = []
        if i == len(rows) and last in ("", "a"):
            ways.append((0, "", ()))
        made = "a" if last == "u" else "u"

        def add(cost, letter, then, line):
            if then is not None:
                ways.append((cost + then[0], letter + then[1], line + then[2]))

        if inserted < 3:
            add(3, "I", best(i, made, inserted + 1), ({"u": "user:", "a": "assistant:"}[made],))
        if i < len(rows):
            _, role, text = rows[i]
            add(4, "D", best(i + 1, last, 0), ())
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 if faults[i] else 0
                add(3 + extra, "R", best(i + 1, made, 0), (f"{ {'u': 'user', 'a': 'assistant'}[made]}:{text}",))
                if role[:1] and role[:1] in FOLLOWS[last]:
                    add(extra, "K", best(i + 1, role[:1], 0), (f"{role}:{text}",))
        return min(ways) if ways else None

    cost, audit, lines = best(0, "", 0)
    turns = [t for t, _, _ in rows if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len({*turns}) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_conversations(n):
    rnd = random.Random(6)
    out = {}
    for i in range(n):
        own = [(rnd.choice([None, *range(9)]), rnd.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]),
                rnd.choice(["Yes.", "No!", "Why", "well\t", " \n", "", "é?", "Ok. "])) for _ in range(rnd.randrange(1, 12))]
        out[i] = sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    return out


def frame(spark, known):
    rows = [(i, *r, 1, "x") for i, own in known.items() for r in own]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_equals_trying_all_edits(spark):
    known = made_conversations(400)
    found = {r[0]: tuple(r[1:]) for r in turn_repair.summarize_repairs(frame(spark, known)).collect()}
    assert len(found) == len(known)
    for i, rows in known.items():
        assert found[i] == plain_summary(rows), rows


def test_repaired_rows_match_the_summary(spark):
    df = frame(spark, made_conversations(60))
    rows = sorted(turn_repair.repair(df).collect(), key=lambda r: (r.conv_id, r.place))
    for s in turn_repair.summarize_repairs(df).collect():
        own = [r for r in rows if r.conv_id == s.conv_id]
        assert "".join(r.edit for r in own) == s.audit
        left = [r for r in own if r.edit != "D"]
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[:1] for r in left))
        assert hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in left).encode()).hexdigest() == s.repaired_sha256


def test_odd_tables(spark):
    assert turn_repair.repair(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, None, None, 1, "x"), (None, 1, "user", "Hm?", 1, "x"), (7, 1, "user", "a " * 200_000 + ".", 1, "x")]
    found = {r.conv_id: r for r in turn_repair.summarize_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[None].audit, found[None].blank, found[7].audit) == ("DKI", 1, "KI")


def test_a_long_conversation_is_read_a_block_at_a_time(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", 1, "x") for i in range(30_000) if i % 1000 != 7]
    found = turn_repair.summarize_repairs(spark.createDataFrame(rows, SCHEMA)).first()
    assert (found.gaps, found.cost, found.illegal) == (30, 90, 30) and found.audit.count("I") == 30
