"""Spelling variants against a plain search. All texts are made up."""

import random
from collections import Counter

from rendezvous.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_neighbours_of_words_of_all_lengths(spark):
    chance, words = random.Random(4), set()
    for length in (1, 2, 7, 8, 9, 10, 15, 16, 17, 18, 33, 64, 65, 300):
        for _ in range(6):
            word = "".join(chance.choice("abà") for _ in range(length))
            words.add(word)
            for at in {0, 7, 8, 15, 16, length // 2, length - 1}:
                if at < length:
                    words |= {word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "ä" + word[at + 1 :]}
    words.discard("")
    words = sorted(words)
    ids = dict(zip(spelling.word_ids(words).tolist(), words))
    assert len(ids) == len(words)
    rows = spelling.neighbours(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    found = [(ids[r.id], ids[r.near]) for r in rows]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and a != b and near(a, b)}


def test_counting_words_of_odd_texts(spark):
    texts = [None, "", "short", "Großartig ÀÉÎÕÜÇñ großartig", "x1234567 abcdefg-hijklmn ABCDEFG", "étudiant", "z" * 5000 + " " + "z" * 5000]
    docs = spark.createDataFrame([(t, "n") for t in texts * 2], "text string, word string")
    found = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert found == {"großartig": 4, "ÀÉÎÕÜÇñ": 2, "abcdefg": 4, "hijklmn": 2, "tudiant": 2, "z" * 5000: 4}


def test_forms_and_roots(spark):
    counts = Counter({"receive": 5000, "recieve": 4, "recive": 30, "receve": 300, "recevee": 2, "aaaaaaa": 40, "aaaaaab": 40, "aaaaaac": 4, "alone": 9, "once": 1})
    found = {r.word: tuple(r)[1:] for r in spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert "once" not in found and found["alone"] == (None, "alone", 9, 0, None)
    assert found["aaaaaac"] == ("aaaaaaa", "aaaaaaa", 4, 2, 40)
    assert found["receve"] == ("receive", "receive", 300, 4, 5000)
    assert found["recevee"] == ("receve", "receive", 2, 1, 300)
    assert found["aaaaaaa"] == (None, "aaaaaaa", 40, 2, None)
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0
