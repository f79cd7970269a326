"""Near-duplicates and repeated passages against brute force. All texts are made up."""

import random

from rendezvous.llm import near_duplicates, passages
from rendezvous.llm.shingles import shingles, word_hashes

CHANCE = random.Random(3)


def words(n):
    return ["".join(CHANCE.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def groups_of_all_pairs(texts):
    """The least index of each text's group, with every text compared with every other."""
    sets = [near_duplicates.weigh(shingles(word_hashes(t or ""))) for t in texts]
    least = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if least[i] != least[j] and len(sets[i][0]) and len(sets[j][0]) and near_duplicates.similarity(sets[i], sets[j]) >= 0.8:
                old, new = max(least[i], least[j]), min(least[i], least[j])
                least = [new if x == old else x for x in least]
    return dict(enumerate(least))


def edited(base, edits, chance):
    copy = list(base)
    for at in chance.sample(range(len(base)), edits):
        copy[at] = f"changed{chance.random()}"
    return copy


def test_groups_equal_those_of_all_pairs(spark):
    texts = [None, "", " \n", "one", "one", "two words"]
    for _ in range(12):
        base = words(150)
        texts += [" ".join(base)] * 2 + [" ".join(words(150))]
        for edits in (1, 1, 2, 3, 5, 9, 20):
            copy = list(base)
            for _ in range(edits):
                copy[CHANCE.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, None, "y")], "doc_id long, text string, group_id string")
    rows = near_duplicates.group(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: r.group_id for r in rows} == groups_of_all_pairs(texts)


def test_edited_copies_without_their_original_are_one_group(spark):
    chance = random.Random(5)
    base = [f"word{i}" for i in range(304)]
    texts = [" ".join(edited(base, chance.choice((3, 4, 5)), chance)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = groups_of_all_pairs(texts)
    assert len(set(expected.values())) < 5
    assert {r.doc_id: r.group_id for r in near_duplicates.group(docs).collect()} == expected


def test_a_near_copy_among_pages_of_one_template(spark):
    chance = random.Random(20)
    template = [f"word{i}" for i in range(300)]
    pages = [edited(template, 5, chance) for _ in range(120)]
    pages.append([w if w.startswith("word") else w + "x" for w in pages[60]])
    texts = [" ".join(page) for page in pages]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = groups_of_all_pairs(texts)
    assert expected[120] == expected[60] and len(set(expected.values())) > 100
    assert {r.doc_id: r.group_id for r in near_duplicates.group(docs).collect()} == expected


def test_similarity_is_the_jaccard_index_for_equal_weights():
    a, b = (near_duplicates.weigh(shingles(word_hashes(t), 1)) for t in ("a b c d", "c d e"))
    assert abs(near_duplicates.similarity(a, b) - 2 / 5) < 1e-12


def test_repeated_passages_stay_in_one_document_alone(spark):
    shared, texts = " ".join(words(60)), {}
    for i in range(8):
        texts[i] = " ".join(words(40)) + ("\n" + shared + "\n" if i in (2, 5, 7) else "\n") + "  ".join(words(30))
    texts |= {8: None, 9: "", 10: "short line", 11: "short line"}
    docs = spark.createDataFrame([(i, "x", t) for i, t in texts.items()], "doc_id long, words string, text string")
    found = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        if i not in (5, 7):
            assert found[i].text == text and found[i].removed_words == 0
        else:
            own = text.split("\n")
            assert found[i].removed_words == 60 and found[i].text == f"{own[0]}\n{own[2]}"


def longest_common_stretches(text, others, shortest):
    """Words of a text in stretches of at least `shortest` that an earlier text holds, by trying every start."""
    known = {tuple(o[i : i + shortest]) for o in others for i in range(len(o) - shortest + 1)}
    inside = {k for i in range(len(text) - shortest + 1) if tuple(text[i : i + shortest]) in known for k in range(i, i + shortest)}
    return [w for k, w in enumerate(text) if k not in inside]


def test_removed_passages_equal_those_of_every_start(spark):
    chance = random.Random(8)
    common = [words(6) for _ in range(5)]  # phrases of every text
    passages_of_all = [sum((words(9) + chance.choice(common) for _ in range(n)), []) for n in (2, 3, 4, 4, 5, 9, 30)]
    made = []
    for _ in range(60):
        text = words(20)
        for passage in chance.sample(passages_of_all, 2):
            text += passage + words(chance.randrange(5, 40)) + chance.choice(common) + words(3)
        made.append(text)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(made)], "doc_id long, text string")
    found = {r.doc_id: r.text.split() for r in passages.remove_repeats(docs).collect()}
    differ = [i for i, text in enumerate(made) if found[i] != longest_common_stretches(text, made[:i], passages.SHORTEST)]
    assert not differ, [(len(found[i]), len(longest_common_stretches(made[i], made[:i], passages.SHORTEST))) for i in differ]


def test_rows_that_share_an_id_keep_their_own_words(spark):
    shared, own = " ".join(words(60)), " ".join(words(90))
    docs = spark.createDataFrame([(1, shared), (2, shared), (2, shared), (2, own), (2, None), (None, shared)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.text or "", r.removed_words) for r in passages.remove_repeats(docs).collect())
    assert found == sorted([(0, shared, 0), (1, shared, 0), (2, "", 60), (2, "", 60), (2, own, 0), (2, "", 0)])


def test_passages_of_a_table_with_clashing_columns(spark):
    shared = " ".join(words(60))
    docs = spark.createDataFrame([(i, f"{' '.join(words(30))} {shared}", 9, "x") for i in range(3)], "doc_id long, text string, removed_words int, _spans string")
    once = passages.remove_repeats(docs)
    assert once.columns == ["doc_id", "text", "_spans", "removed_words"]
    assert [r.removed_words > 40 for r in once.orderBy("doc_id").collect()] == [False, True, True]
    assert {r.removed_words for r in passages.remove_repeats(once).collect()} == {0}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.group(none).count() == 0
    assert passages.remove_repeats(none).count() == 0
