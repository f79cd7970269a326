"""Periodic runs against a search of all periods. All texts are made up."""

import hashlib
import random

from rendezvous.llm import periodic_runs


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += at == start
    return sorted((start, period, end - start) for (start, end), period in found.items())


def test_runs_equal_those_of_a_plain_search(spark):
    chance, texts = random.Random(1), [None, "", " \n ", "a", "a a a a a a", "a a a a a", "ha " * 5000, "a b " * 3, "a b " * 4, "a b " * 7]
    for _ in range(300):
        words = []
        for _ in range(chance.randint(1, 6)):
            part = [chance.choice("abcd"[: chance.randint(1, 4)]) for _ in range(chance.randint(1, chance.choice([3, 9, 40])))]
            words += (part * chance.randint(1, 9))[: chance.choice([5, 50, 400])]
        texts.append(chance.choice([" ", "\n", "  "]).join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x")], "doc_id long, text string, runs string")
    rows = periodic_runs.find_runs(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(texts)), 5])
    for r in rows:
        words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
        expected = runs_of(words)
        assert [tuple(x) for x in r.runs] == expected
        repeated = {i for start, period, length in expected for i in range(start + period, start + length)}
        assert r.text_sha256 == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in repeated).encode()).hexdigest()


def test_fragments_of_one_run_are_stitched(spark):
    rows = [(1, 3, 0, 30), (1, 3, 20, 50), (1, 3, 48, 70), (1, 6, 0, 50), (2, 3, 20, 50), (1, 3, 90, 110)]
    found = periodic_runs.stitch(spark.createDataFrame(rows, "row long, period long, start long, end long")).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 50, 3), (1, 48, 70, 3), (1, 90, 110, 3), (2, 20, 50, 3)]


def test_an_empty_table(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
