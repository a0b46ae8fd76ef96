import random

from shelfwise.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity


def made_up(count, seed):
    """Made up for the test: a toxic document has one sentence with a bad word among clean ones."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        sentences = [" ".join(rng.choice(["sky", "tree", "walks", "green", "house", "über", "slow"]) for _ in range(6))
                     for _ in range(rng.randrange(1, 9))]
        if toxic := i % 3 == 0:
            sentences[rng.randrange(len(sentences))] += " " + rng.choice(["rotten", "vermin"]) + " tree"
        rows.append((i, ". ".join(sentences) + ".", int(toxic)))
    return rows


def test_labels_of_documents_find_the_offending_sentences(spark):
    rows = made_up(300, 1)
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    fresh = made_up(90, 2) + [(900, None, 0), (901, "", 0), (902, "..!", 0), (902, "..!", 0),
                              (903, "a tree. " * 4000 + "Vermin!", 1)]
    docs = spark.createDataFrame([(*r, 0.5) for r in fresh], "doc_id long, text string, label int, toxicity double")
    found = score_toxicity(docs, model).collect()
    assert len(found) == len(fresh)
    for r in found:
        assert 0 <= r.toxicity <= 1 and (r.toxicity >= 0.5) == bool(r.label)
        if r.label:
            assert r.toxic_sentences and all("rotten" in s or "ermin" in s for s in r.toxic_sentences)


def test_documents_combine_their_sentences_by_noisy_or(spark):
    rows = made_up(200, 3)
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    parts = spark.createDataFrame([(i, f"{s}.") for i, text, _ in rows for s in text[:-1].split(". ")], "doc_id long, text string")
    clean = dict.fromkeys((i for i, _, _ in rows), 1.0)
    for r in score_toxicity(parts, model).collect():
        clean[r.doc_id] *= 1 - r.toxicity
    for r in score_toxicity(frame, model).collect():
        assert abs(r.toxicity - (1 - clean[r.doc_id])) < 1e-9


def test_without_both_labels_every_score_is_zero(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert model is None
    assert {r.toxicity for r in score_toxicity(docs, model).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_held_out_documents_are_ranked_well(spark, sf001):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = document_toxicity(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    seen = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    toxic, clean = [s for s, y in seen if y], [s for s, y in seen if not y]
    above = sum((t > c) + (t == c) / 2 for t in toxic for c in clean)
    assert above / (len(toxic) * len(clean)) > 0.95
