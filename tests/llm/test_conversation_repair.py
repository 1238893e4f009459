"""Conversation repair against a search over all edits. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from pledgeflow.llm.conversation_repair import conversation_audits, repair_report, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string"
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows: list[tuple]) -> tuple:
    """Faults, cost, edits and digest of one conversation by trying edits in order of cost."""
    seen, faults = set(), []
    for role, text in rows:
        ends = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "b" if not ends else "d" if (role, text) in seen else "-" if ends[-1] in ".!?" else "t"
        seen.add((role, text))
        faults.append(fault)
    done, heap = set(), [(0, "", 0, "", ())]
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            break
        due = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, audit + "I", i, due, (*out, NAMES[due] + ":")))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, out))
            if faults[i] in "-t":
                more = cost + 5 * (faults[i] == "t")
                if role[:1] == due or (role[:1] == "s" and not last):
                    heapq.heappush(heap, (more, audit + "K", i + 1, role[:1], (*out, f"{role}:{text}")))
                heapq.heappush(heap, (more + 1, audit + "R", i + 1, due, (*out, f"{NAMES[due]}:{text}")))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return (*(faults.count(f) for f in "bdt"), illegal, cost, audit, digest)


def test_equals_a_search_over_all_edits(spark):
    draw = random.Random(5)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No!", "and then", " ", "Why? ", "Ω…", "x.\n"]
    talks = {i: [(draw.choice(roles), draw.choice(texts) + str(k % 7) * (k % 3) + "." * (k % 2)) for k in range(n)] for i, n in enumerate([1, 2, 3, 5, 8, 8, 13, 70, 150])}
    rows = [(i, k, role, text, "KK") for i, talk in talks.items() for k, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.conv_id: tuple(r)[2:] for r in repair_report(turns, turns).collect()}
    assert found == {i: cheapest(talk) for i, talk in talks.items()}


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "Hi.", None),
        (1, None, "user", "Hi.", None),
        (1, 4, None, None, None),
        (1, 7, "assistant", "Bye.", None),
        (None, 1, "user", "Lost.", None),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    others = spark.createDataFrame([(1,), (2,), (None,)], "conv_id bigint")
    one, two = sorted(repair_report(turns, others).collect())
    assert tuple(one)[:-1] == (1, 2, 1, 1, 0, 3, 4, "KDDK")
    assert tuple(two) == (2, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    left = repaired_turns(turns, conversation_audits(turns)).collect()
    assert [tuple(r) for r in left] == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Bye.")]
    assert repair_report(turns.limit(0), others.limit(0)).count() == 0
