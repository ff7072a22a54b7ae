"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import random
import re
from collections import defaultdict

from tests.llm.plain import sha
from tierwise.llm import conversations, jobs

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def faults_of(rows):
    seen, found = set(), []
    for role, text in rows:
        said = (text or "").strip(" \t\n\v\f\r")
        fault = "b" if not said else "d" if (role, text) in seen else "-" if said[-1] in ".!?" else "t"
        seen.add((role, text))
        found.append(fault)
    return found


def repair_plainly(rows):
    """Least (cost, audit, repaired lines) over all edits of rows in order."""
    faults, best = faults_of(rows), [(4 * len(rows), "D" * len(rows), [])]

    def go(i, cost, audit, turns, inserted):
        if cost > best[0][0]:
            return
        if i == len(rows) and WELL_FORMED.fullmatch("".join((r or "-")[:1] for r, _ in turns)):
            best[0] = min(best[0], (cost, audit, [f"{r}:{t}" for r, t in turns]))
        if inserted < 2:
            for role in ("user", "assistant"):
                go(i, cost + 3, audit + "I", [*turns, (role, "")], inserted + 1)
        if i < len(rows):
            role, text = rows[i]
            go(i + 1, cost + 4, audit + "D", turns, 0)
            if faults[i] not in "bd":
                more = 3 * (faults[i] == "t")
                go(i + 1, cost + more, audit + "K", [*turns, (role, text)], 0)
                for new in ("user", "assistant"):
                    go(i + 1, cost + more + 3, audit + "R", [*turns, (new, text)], 0)

    go(0, 0, "", [], 0)
    return best[0]


def made_up_conversations():
    pick = random.Random(5)
    roles, texts = ["system", "user", "assistant", "tool", None], ["Yes.", "No!", "Why", " ", "", None, "So?", "a.\nb"]
    turns = {i: [(n, pick.choice(roles[: 3 + i % 3]), pick.choice(texts)) for n in range(i % 5)] for i in range(90)}
    turns[200] = [(None, "user", "Hi."), (None, "assistant", "Hi."), (5, "user", "Hi."), (9, "assistant", "Bye.")]
    turns[None] = [(1, "assistant", "Alone.")]
    return turns


def ordered(turns):
    """By turn, role and text, NULL first."""
    return sorted(turns, key=lambda row: [(value is not None, value if value is not None else 0) for value in row])


def check(spark, turns):
    rows = [(i, *row) for i, own in turns.items() for row in own]
    found = jobs.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: r for r in found.collect()}
    assert set(found) == {i for i, own in turns.items() if own}
    for i, row in found.items():
        own = [(role, text) for _, role, text in ordered(turns[i])]
        cost, audit, lines = repair_plainly(own)
        faults = faults_of(own)
        assert (row["cost"], row["audit"], row["repaired_sha256"]) == (cost, audit, sha("\n".join(lines)))
        assert [row["blank"], row["duplicate"], row["truncated"]] == [faults.count(f) for f in "bdt"]
        roles = [(role or "-")[0] for role, _ in own]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        numbers = {turn for turn, _, _ in turns[i]} - {None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_repairs_equal_a_search_over_all_edits(spark):
    check(spark, made_up_conversations())


def test_blocks_of_rows_give_the_same_repairs(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_BITS", 1)
    check(spark, made_up_conversations())


def test_a_long_conversation_is_repaired_in_blocks():
    pick = random.Random(8)
    codes = "".join(pick.choice(["u-", "a-", "s-", "--", "ut", "ab", "ud"]) for _ in range(300))
    whole = conversations.best_repair([codes])
    assert whole == conversations.best_repair([codes[i : i + 64] for i in range(0, len(codes), 64)])


def test_no_conversations(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string, at long")
    assert jobs.repair_conversations(rows).count() == 0


def test_earlier_rows_count_as_said_before(spark):
    turns = defaultdict(list, {1: [(1, "user", "Again."), (1, "user", "Again."), (2, "assistant", "Fine.")]})
    check(spark, turns)
