"""The factorization machine and toxicity scores on made-up texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from starforge.llm import toxicity


def test_machine_learns_pairs_that_weights_cannot():
    # Toxic exactly when one of the two terms is alone.
    rows = np.array(list(itertools.product([0, 1], repeat=2)) * 50, dtype=np.float32)
    labels = (rows.sum(axis=1) == 1).astype(np.float32)
    model = toxicity.ToxicityModel(np.arange(2), *toxicity.fit_machine(rows, labels, steps=1500))
    scores = model.scores([set(np.flatnonzero(r)) for r in rows])
    assert ((scores > 0.5) == (labels == 1)).all()


def made_up_texts(spark, seed: int, rows: int = 400):
    """Plain filler, with one made-up insult in a fifth of the texts."""
    rng = random.Random(seed)
    filler = ["tree", "house", "river", "walks", "green", "under", "stone", "seven"]
    out = []
    for k in range(rows):
        words = rng.choices(filler, k=rng.randrange(5, 40))
        toxic = k % 5 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["Grobnik!", "GROBNIKS", "zurfling"]))
        out.append((k, " ".join(words), int(toxic)))
    return spark.createDataFrame(out, "doc_id long, text string, label int")


def test_held_out_texts_are_told_apart(spark):
    model = toxicity.train(made_up_texts(spark, 1).select("text", "label"))
    for row in made_up_texts(spark, 2).withColumn("score", toxicity.toxicity("text", model)).collect():
        assert (row.score >= 0.3) == (row.label == 1)


def test_training_finds_words_that_are_toxic_only_together(spark):
    # Made-up words: "dulmit" is toxic only beside "orvish", which half of all texts hold.
    rng = random.Random(3)
    rows = []
    for k in range(3000):
        words = rng.choices(["tree", "house", "river", "walks"], k=8) + ["orvish"] * (k % 2)
        words += ["dulmit"] * (k % 30 in (0, 1)) + ["zurfling"] * (k % 30 in (4, 5, 6, 7))
        rows.append((" ".join(words), int(k % 30 in (1, 4, 5, 6, 7))))
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int"))
    texts = ["tree dulmit river", "tree orvish river", "tree dulmit river orvish", "zurfling tree"]
    scored = spark.createDataFrame([(t,) for t in texts], "text string").select(toxicity.toxicity("text", model).alias("s"))
    assert [r.s >= 0.3 for r in scored.collect()] == [False, False, True, True]


def test_every_telling_word_counts(spark):
    # 600 made-up insults with different first letters, each in three texts.
    def name(k: int) -> str:
        return "".join("bdfgklmnpr"[int(d)] for d in f"{k:03}") + "azu"

    rows = [(f"tree {name(k % 600)} river", 1) for k in range(1800)] + [("tree river", 0)] * 17_000
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int"))
    scored = spark.createDataFrame([(f"{name(k)} tree, river",) for k in range(600)], "text string")
    assert scored.where(toxicity.toxicity("text", model) < 0.3).count() == 0


def test_copies_do_not_fill_the_sample(spark):
    rows = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 'same text', concat('text ', id)) as text", "0 as label")
    sizes = toxicity.drawn(rows, 3000).selectExpr("count(*) as n", "sum(copies) as rows", "max(copies) as most").first()
    assert sizes.n < 2300 and 2700 < sizes.rows < 3300 and 850 < sizes.most < 1150
    assert toxicity.drawn(rows.where("id % 3 = 0").drop("id"), 20_000).count() == 1


def test_odd_rows_and_labels(spark):
    labelled = made_up_texts(spark, 1).select("text", "label").union(
        spark.createDataFrame([(None, 1), ("tree", None), ("", 0)], "text string, label int"))
    model = toxicity.train(labelled)
    rows = [(1, None), (2, ""), (3, "..."), (4, "tree " * 100_000 + "grobnik")]
    scores = {r.doc_id: r.score for r in spark.createDataFrame(rows, "doc_id long, text string")
              .withColumn("label", F.lit("x")).withColumn("score", toxicity.toxicity("text", model)).collect()}
    assert scores[1] == scores[2] == scores[3] < 0.3 <= scores[4] <= 1
    for single in (labelled.where("label = 1"), labelled.where("label = 0"), labelled.limit(0)):
        score = spark.createDataFrame([("tree",)], "text string").select(
            toxicity.toxicity("text", toxicity.train(single)).alias("s")).first().s
        assert 0 <= score <= 1
