"""Spelling groups against edits looked up in a plain dictionary."""

from __future__ import annotations

import random
from collections import Counter

from pledgeflow.llm.spelling import letter_runs, spelling_groups

LETTERS = [chr(c) for c in (*range(97, 123), *range(0xC0, 0x100))]


def plain_groups(words: list[str], min_length: int) -> dict[str, tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_length and n >= 2}
    forms, found = {}, {}
    for w, n in counts.items():
        cuts = range(len(w) + 1)
        near = {w[:i] + w[i + 1 :] for i in cuts} | {w[:i] + c + w[i + k :] for i in cuts for c in LETTERS for k in (0, 1)}
        near = {x for x in near if x in counts and x != w}
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 10 * n else None
        found[w] = (n, len(near), counts[forms[w]] if forms[w] else None)
    for w, rest in found.items():
        root = w
        while forms[root]:
            root = forms[root]
        found[w] = (forms[w], root, *rest)
    return found


def test_equals_plain_groups_also_with_tiny_filters(spark):
    draw = random.Random(3)
    words = []
    for _ in range(60):
        word = "".join(draw.choice("abcdeéÿ") for _ in range(draw.randint(3, 9)))
        for times in (400, 30, 2):
            words += [word] * times
            i = draw.randrange(len(word))
            word = word[:i] + draw.choice(["", draw.choice("abÀ"), word[i] * 2]) + word[i + 1 :]
    words += ["z" * 3000, "z" * 3000, "z" * 2999, "z" * 2999]
    rows = spark.createDataFrame([(w, 1) for w in words] + [(None, 1), ("no letters!", 1), ("no letters!", 1)], "word string, n int")
    expected = plain_groups(words, 4)
    assert any(root not in (w, form) for w, (form, root, *_) in expected.items())
    for size in (1_000_000, 7):
        found = {r[0]: tuple(r)[1:] for r in spelling_groups(rows, min_length=4, filter_words=size).collect()}
        assert found == expected


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straße, ÉTÉ a1b"), (2, None), (3, "")], "doc_id bigint, text string")
    assert [tuple(r) for r in letter_runs(docs, 2).collect()] == [(1, "straße"), (1, "ÉtÉ")]
    assert spelling_groups(letter_runs(docs.limit(0))).count() == 0
