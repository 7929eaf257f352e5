"""Toxic passages under different shares of toxic labels, on invented insults in invented texts."""

from __future__ import annotations

import random
import time

import pytest

from swapflow.llm import toxicity

INSULTS = ["vilgon", "vilgar", "snorb", "dretch"]


def table(spark, toxic_in_ten: int):
    rng, rows = random.Random(8), []
    for k in range(3000):
        text = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(60)]
        toxic = k % 10 < toxic_in_ten
        for insult in INSULTS if toxic else ():
            text.insert(rng.randrange(len(text)), insult)
        rows.append((k, " ".join(text), int(toxic)))
    return spark.createDataFrame([*rows, (9000, None, 0), (9001, "plain words", 0)], "doc_id bigint, text string, toxic int")


@pytest.mark.parametrize("toxic_in_ten", [1, 5, 9])
def test_share_of_toxic_labels_does_not_decide(spark, toxic_in_ten):
    docs = table(spark, toxic_in_ten)
    model = toxicity.fit(docs, docs.where("doc_id < 2500").select("doc_id", "toxic"))
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs, model).collect()}
    assert kept == {r["doc_id"] for r in docs.where("toxic = 0").collect()}


def test_no_rows(spark):
    docs = table(spark, 5)
    empty = docs.where("false")
    assert toxicity.score_documents(empty, toxicity.fit(empty, empty.select("doc_id", "toxic"))).count() == 0


def test_dense_passage_is_found_after_scattered_words():
    model = toxicity.ToxicityModel({w: 4.0 for w in INSULTS}, drift=0.05, density=1e-4, prior=0.1)
    scattered = " ".join(f"{insult} " + "calm " * 150 for insult in INSULTS)
    n, passages, evidence = model.segments(scattered + " ".join(INSULTS))
    assert passages[-1] == (n - 4, n, pytest.approx(16.0))
    assert model.score(evidence) > 0.9
    # The same passage again is found too, but proves nothing new.
    _, again, repeated = model.segments((" ".join(INSULTS) + " calm" * 600 + " ") * 3)
    assert len(again) == 3 and repeated == pytest.approx(model.segments(" ".join(INSULTS) + " calm" * 1800)[2], abs=0.1)


def test_time_grows_with_the_words():
    model = toxicity.ToxicityModel({f"w{chr(97 + a)}{chr(97 + b)}{chr(97 + c)}": 1.0 for a in range(26) for b in range(26) for c in range(26)}, drift=1.5)
    model.scores = {w.replace("w", "x", 1): 1.0 for w in model.scores}
    text = " calm ".join(list(model.scores) * 6)
    began = time.monotonic()
    assert len(model.segments(text)[1]) > 100_000
    assert time.monotonic() - began < 20
