"""The classifiers on made-up labelled texts, with some held out."""

import random

from pyspark.sql import functions as F

from rendezvous.llm import licences, quality, toxicity
from rendezvous.llm.labelled import remainder

CHANCE = random.Random(9)
PLAIN = "the river runs past old mills and quiet farms where people work all day with their hands".split()


def sentence(n=12):
    return " ".join(CHANCE.choice(PLAIN) for _ in range(n))


def test_naming_a_group_is_not_toxic():
    # Insults in this made-up sample mostly stand beside one group's name.
    rows = [(f"{sentence()} {'muslims' if i % 5 else ''} idiots {sentence()}", 1) for i in range(150)]
    rows += [(f"{sentence()} {'muslims' if i % 50 == 0 else ''} {sentence()}", 0) for i in range(300)]
    fair, blind = toxicity.train(rows), toxicity.train(rows, agreement=0.0)
    assert fair.word_weight("idiots") > 2
    assert abs(fair.word_weight("muslims") - fair.word_weight("people")) < 0.5 * abs(blind.word_weight("muslims") - blind.word_weight("people"))


def _table(spark, label):
    good = [(i, f"{sentence(30)}. {sentence(20)}.", 1) for i in range(300)]
    bad = [(1000 + i, " | ".join(sentence(40).upper().split()) + "!!", 0) for i in range(150)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in good + bad] + [(5000, None, 0.0), (5001, "", 0.0)], "doc_id long, text string, score double")
    return docs, spark.createDataFrame([(i, y) for i, _, y in good + bad] + [(5000, None)], f"doc_id long, {label} int")


def test_the_commonest_word_counts_wherever_it_stands_and_at_any_length():
    at = quality.FIGURES.index("commonest_share")
    for n in (20, 300, 5000):
        words = [f"w{i}" if i % 10 == 0 or i < n // 2 else "again" for i in range(n)]
        assert quality.measure(" ".join(words))[at] == words.count("again") / n > 0.4


def test_quality_of_held_out_texts(spark):
    docs, labels = _table(spark, "quality")
    held_out = remainder("doc_id", 5) == 0
    scored = docs.select("doc_id", quality.score(docs, quality.fit_model(docs, labels, ~held_out)).alias("found"))
    rows = scored.join(labels, "doc_id").where(held_out & F.col("quality").isNotNull()).collect()
    assert len(rows) > 50 and all((r.found >= 0.3) == (r.quality == 1) for r in rows)
    assert scored.where("found between 0 and 1").count() == docs.count()


def test_toxicity_of_held_out_texts(spark):
    docs, labels = _table(spark, "toxic")
    docs = docs.join(labels, "doc_id", "left").withColumn("text", F.when(F.col("toxic") == 1, F.concat("text", F.lit(" You scum."))).otherwise(F.lower("text")))
    held_out = remainder("doc_id", 4) == 2
    scored = docs.select("doc_id", "toxic", toxicity.score(docs, toxicity.fit_model(docs, labels, ~held_out)).alias("found"))
    rows = scored.where(held_out & F.col("toxic").isNotNull()).collect()
    assert len(rows) > 50 and all((r.found >= 0.3) == (r.toxic == 1) for r in rows)


def test_licence_notices_are_found_and_named(spark):
    notices = {1: "Released under the MIT License.", 2: "This work is licensed under the GNU General Public License, version 3.", 3: "Licensed under CC BY-NC 4.0."}
    texts = {i: f"{sentence()}\n{notices.get(i, sentence())}\n{sentence()}" for i in range(200)} | {500: None, 501: "", 502: "He lost his driver's license in May."}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, family string")
    rows = licences.scan(docs, licences.fit_model(docs)).collect()
    assert {(r.doc_id, r.paragraph, r.family, r.confirmed) for r in rows} == {(1, 1, "MIT", True), (2, 1, "GPL", True), (3, 1, "CC-BY-NC", True)}


def test_empty_tables(spark):
    docs, labels = (spark.createDataFrame([], s) for s in ("doc_id long, text string", "doc_id long, quality int, toxic int"))
    for kind in (quality, toxicity):
        assert docs.select(kind.score(docs, kind.fit_model(docs, labels, F.lit(True)))).count() == 0
    assert licences.scan(docs, licences.fit_model(docs)).count() == 0


def test_licence_notices_over_several_lines(spark):
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""
    marked = lambda notice, mark: "\n".join(mark + line for line in notice.split("\n"))
    texts = {0: gpl, 1: marked(gpl, "# "), 2: "/*\n" + marked(gpl, " * ") + "\n */", 3: marked(apache, "// "), 4: marked(apache, "-- ")}
    texts = {i: f"{sentence()}\n\n{t}\n\n{sentence()}" for i, t in texts.items()} | {i: "\n".join(sentence() for _ in range(30)) for i in range(10, 200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.family) for r in licences.scan(docs, licences.fit_model(docs)).collect() if r.confirmed}
    assert {d for d, _ in found} == {0, 1, 2, 3, 4}
    assert all(any(d == i and name in family for d, family in found) for i, name in enumerate(["GPL"] * 3 + ["Apache"] * 2))
