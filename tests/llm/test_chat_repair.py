"""Conversation repair against a search through all cheap edits. The chat turns are made up."""

import hashlib
import random
import re

from herdlens.llm import chat_repair

SCHEMA = "conv_id long, turn long, role string, text string, step int, edit string"
WHOLE = re.compile(r"(s?(ua)+)?")


def brute_force(rows, most=40):
    """Cheapest cost, then least letters, over every sequence of edits that could be cheapest."""
    seen, faults = set(), []
    for turn, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else None if last[0] in ".!?" else "truncated")
        seen.add((role, text))
    found = [(most, "", [])]

    def go(i, cost, audit, said):
        if cost > found[0][0]:
            return
        if i == len(rows) and WHOLE.fullmatch("".join(r[:1] for r, _ in said)):
            found[0] = min(found[0], (cost, audit, said))
        if cost + 3 <= found[0][0]:
            for role in ("user", "assistant"):
                if not said or said[-1][0] != role:
                    go(i, cost + 3, audit + "I", [*said, (role, "")])
        if i < len(rows):
            _, role, text = rows[i]
            go(i + 1, cost + 4, audit + "D", said)
            if faults[i] in (None, "truncated"):
                extra = 3 if faults[i] else 0
                go(i + 1, cost + extra, audit + "K", [*said, (role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, cost + 3 + extra, audit + "R", [*said, (new, text)])

    go(0, 0, "", [])
    cost, audit, said = found[0]
    return faults, cost, audit, "\n".join(f"{r}:{t}" for r, t in said)


def random_rows(r, n):
    return [(i, r.choice(["system", "user", "user", "assistant", "assistant", " "]), r.choice(["Yes.", "No", "", "How?", f"Fine {i}."]))
            for i in range(n)]


def test_repairs_equal_a_search_through_all_edits(spark):
    r = random.Random(1)
    chats = {i: random_rows(r, r.randint(1, 5)) for i in range(120)}
    rows = [(c, t, role, text, 1, "x") for c, chat in chats.items() for t, role, text in chat]
    r.shuffle(rows)
    got = {row.conv_id: row for row in chat_repair.report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(chats)
    for c, chat in chats.items():
        faults, cost, audit, text = brute_force(chat)
        row = got[c]
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated"))), chat
        assert (row.cost, row.audit) == (cost, audit), chat
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest(), chat


def test_blocks_do_not_change_the_repair(monkeypatch):
    r = random.Random(2)
    for n in (7, 30, 60):
        rows = [(i, role, text, r.choice([None, None, "blank", "duplicate", "truncated"])) for i, role, text in random_rows(r, n)]
        results = []
        for size in (1, 2, 5, 100):
            monkeypatch.setattr(chat_repair, "ROWS_AT_ONCE", size)
            results.append(list(chat_repair.edits(iter(rows))))
        assert all(result == results[-1] for result in results)


def test_gaps_neighbours_nulls_and_repeated_rows(spark):
    rows = [(1, 4, "user", "Hi.", 1, "x"), (1, 1, "system", "Be kind.", 1, "x"), (1, 9, "assistant", "Hello.", 1, "x"),
            (2, None, None, None, 1, "x"), (2, None, None, None, 1, "x"), (2, None, "user", "So?", 1, "x"), (2, None, "user", "So?", 1, "x"),
            (None, 3, "user", "So?", 1, "x"), (None, 5, "user", "So?", 1, "x")]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (8,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:-1] for r in chat_repair.report(turns, ids).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got[1] == (6, 0, 0, 0, 0, 0, "KKK")
    assert got[2] == (0, 2, 1, 0, 3, 15, "DDKDI")
    assert got[None] == (1, 0, 1, 0, 1, 7, "KDI")
    assert got[8] == (0, 0, 0, 0, 0, 0, "")
    assert chat_repair.report(turns.limit(0)).count() == 0


def test_edit_log_holds_the_repaired_conversation(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "Hi.", 1, "x"), (1, 1, "user", "", 1, "x"), (1, 2, "user", "Bye.", 1, "x")], SCHEMA)
    steps = sorted(map(tuple, chat_repair.repair(turns).collect()))
    assert [s[2] for s in steps] == list("IKDKI")
    assert [(s[4], s[5]) for s in steps if s[2] != "D"] == [("user", ""), ("assistant", "Hi."), ("user", "Bye."), ("assistant", "")]


def test_a_conversation_of_many_rows(spark):
    chat = spark.range(20_000).selectExpr("7 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                          "concat('Line ', id, if(id = 19998, '', '.')) text")
    row = chat_repair.report(chat).first()
    assert row.cost == 3 and row.audit == "K" * 20_000 and row.truncated == 1
