import random
from collections import Counter
from math import isclose, log10

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import language_model
from shelfwise.llm.language_model import MOST_DISCOUNTED, good_turing, score_documents

END = None


def tokens(text):
    """Words between ASCII white space, A-Z in lower case, and an end."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        lower = lower.replace(blank, " ")
    return [*(w for w in lower.split(" ") if w), END]


class Model:
    """The same model by plain dictionaries."""

    def __init__(self, texts):
        lists = [tokens(t) for t in texts]
        self.words = Counter(w for x in lists for w in x)
        self.pairs = Counter(p for x in lists for p in zip([END, *x[:-1]], x, strict=True))
        often = Counter(self.pairs.values())
        self.discounts = good_turing([often[r] for r in range(1, MOST_DISCOUNTED + 2)])
        self.total = sum(self.words.values())

    def single(self, word):
        return (self.words[word] + 1) / (self.total + len(self.words) + 1)

    def seen(self, before, word):
        count = self.pairs[before, word]
        return self.discounts[min(count, MOST_DISCOUNTED + 1)] * count / (self.words[before] + 1)

    def probability(self, before, word):
        if self.pairs[before, word]:
            return self.seen(before, word)
        after = [w for w in self.words if self.pairs[before, w]]
        return (1 - sum(self.seen(before, w) for w in after)) / (1 - sum(map(self.single, after))) * self.single(word)


def made_up(seed, count):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    return [" ".join(words[int(rng.random() ** 3 * 60)] for _ in range(rng.randrange(30))) for _ in range(count)]


@pytest.mark.parametrize("block_tokens", [150, 500_000])
def test_equals_a_model_by_dictionaries(spark, monkeypatch, block_tokens):
    monkeypatch.setattr(language_model, "_BLOCK_TOKENS", block_tokens)
    learnt = made_up(1, 120) + ["W1 w2 w3\x0bw1 \x00 Ä", "", None, "w1 " * 300]
    fresh = made_up(2, 40) + ["w1 new w2 words", None, "\x00", " \n\t"]
    rows = [(i, text, True, "x") for i, text in enumerate(learnt)] + [(1000 + i, t, False, "x") for i, t in enumerate(fresh)]
    rows += [(1000, fresh[0], False, "x"), (None, "w1 w2", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score string").repartition(3)
    found = score_documents(docs, F.col("learn")).collect()
    assert len(found) == len(rows)
    model = Model(learnt)
    texts = {doc_id: text for doc_id, text, _, _ in rows}
    for r in found:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(model.words[w] > 0 for w in own), model.total)
        assert isclose(r.base_score, sum(log10(model.single(w)) for w in own), rel_tol=1e-9)
        assert isclose(r.score, sum(log10(model.probability(*p)) for p in zip([END, *own[:-1]], own, strict=True)),
                       rel_tol=1e-9)
    for before in ["w1", "w59", END, "new"]:
        assert isclose(sum(model.probability(before, w) for w in [*model.words, "never seen"]), 1, rel_tol=1e-9)


def test_copies_in_other_blocks_are_scored(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_BLOCK_TOKENS", 1)
    docs = spark.createDataFrame([(i, "a b c") for i in range(6)], "doc_id long, text string").repartition(3)
    found = score_documents(docs, F.lit(True)).collect()
    assert len(found) == 6 and len({r.score for r in found}) == 1


def test_without_training_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_tokens, r.score) for r in score_documents(docs, F.lit(False)).collect()} == {(1, 3, 0), (2, 1, 0)}
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0
