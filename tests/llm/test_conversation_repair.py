"""Conversation repair against a search over all edits of each conversation."""

import heapq
import random

from detframe.llm.conversation_repair import cheapest_edits, repair_conversations

WHITE = " \t\n\x0b\x0c\r"
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def plain_repair(rows):
    """The cheapest edits of (role, text, fault) rows and the turns they give, by shortest path."""
    waiting, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, said = heapq.heappop(waiting)
        if at == len(rows) and state in (0, 3):
            return cost, audit, list(said)
        if (at, state) in done:
            continue
        done.add((at, state))
        options = [(3, "I", 0, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(waiting, (cost + 4, audit + "D", at + 1, state, said))
            if fault in ("", "truncated"):
                extra = 3 if fault else 0
                options += [(extra, "K", 1, role, text)] + [(3 + extra, "R", 1, r, text) for r in ("user", "assistant")]
        for price, letter, step, role, text in options:
            if (state, role[:1]) in NEXT:
                heapq.heappush(waiting, (cost + price, audit + letter, at + step, NEXT[state, role[:1]], (*said, (role, text))))


def plain_report(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit), repaired turns"""
    rows, seen = [], set()
    filled = [(turn, *(" " if value is None else value for value in said)) for turn, *said in turns]
    for _, role, text in sorted(filled, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2].encode())):
        end = text.strip(WHITE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [fault for _, _, fault in rows]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, said = plain_repair(rows)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), said


def test_repair_equals_search(spark):
    draw = random.Random(11)
    # Made-up conversations with nulls, repeated turns and turn numbers, and one that fills several parts.
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?\n", "cut", "", " \t", None, *(f"Text {n}." for n in range(30))]
    turns = [
        (key, draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(texts))
        for key in [None, *range(150)] for _ in range(draw.randrange(1, 12))
    ]
    turns += [(500, n, ("user", "assistant")[n % 2], f"Turn {n}" + "." * (n % 7 > 0)) for n in range(1500) if n % 11]
    turns += [(501, 1, "user", "x" * 300_000 + "."), (501, 1, "user", "x" * 300_000 + "."), (501, 2, "assistant", "Ok.")]
    frame = spark.createDataFrame([(*turn, 1, "a") for turn in turns],
                                  "conv_id long, turn long, role string, text string, part int, letters string")
    report, repaired = repair_conversations(frame)
    said = {}
    for r in sorted(repaired.collect(), key=lambda r: r["part"]):
        said.setdefault(r["conv_id"], []).extend((t["role"], t["text"]) for t in r["turns"])
    found = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    conversations = {}
    for key, *turn in turns:
        conversations.setdefault(key, []).append(turn)
    assert found.keys() == conversations.keys()
    for key, rows in conversations.items():
        assert (found[key], said.get(key, [])) == plain_report(rows)


def test_shared_symbols_change_nothing():
    draw = random.Random(2)
    rows = ["".join(draw.choices("suaxSUA1", weights=[1, 9, 9, 1, 1, 2, 2, 2], k=draw.randrange(1, 40))) for _ in range(300)]
    rows += ["ua" * 5000, "u" * 1001]
    together = cheapest_edits(rows)
    assert together == [cheapest_edits([row])[0] for row in rows]


def test_repair_of_empty_table(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert [part.collect() for part in repair_conversations(frame)] == [[], []]
