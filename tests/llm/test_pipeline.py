import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Made up for the tests: a clean text, a benchmark passage, and words that the labels call toxic.
CLEAN = "a quiet walk along the river on a bright morning with nothing much to report but the light on the water {}"
PASSAGE = "which of these seven metals melts at the lowest temperature under normal pressure on earth"
TOXIC = "you are a vile rotten fool and everyone hates you {}"
CLASHES = ["toxicity", "n_words", "new_spans", "hit_spans", "item_ids", "class_id", "toxic"]


def test_filters_keep_the_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = docs.checkpoint()
    assert before / 2 < docs.count() < before
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert pieces.select("doc_id").distinct().count() == docs.count()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i >= 500)) for i in range(1000)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def documents(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({name: F.concat(F.lit(name), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) for name in CLASHES})


def words(i):
    return " ".join(f"w{i}x{k}" for k in range(12))


@pytest.mark.parametrize("stage,dropped", [
    ("toxicity", {700, 701}), ("near duplicates", {3}), ("benchmark decontamination", {4})])
def test_a_stage_drops_its_documents_and_leaves_the_others_as_they_are(spark, tables, stage, dropped):
    rows = [(i, CLEAN.format(words(i))) for i in range(60)] + [(i, TOXIC.format(words(i))) for i in range(500, 560)]
    if stage == "toxicity":
        rows += [(700, TOXIC.format("indeed")), (701, TOXIC.format("truly"))]
        dropped = dropped | set(range(500, 560))
    else:
        rows = [(1, CLEAN.format("")), (2, words(2)), (3, CLEAN.format("")), (4, f"{words(4)} {PASSAGE.upper()}, {words(5)}")]
    rows += [(90, None), (91, ""), (None, words(92)), (2, rows[1][1] if stage != "toxicity" else rows[2][1])]
    docs = documents(spark, rows)
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, tables)
    assert kept.columns == docs.columns
    found, given = {tuple(r) for r in kept.collect()}, {tuple(r) for r in docs.collect()}
    assert found <= given
    left = {r[0] for r in given - found}
    assert left - {90, 91} == dropped and left & {90, 91} <= ({91} if stage == "near duplicates" else set())


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, tables, stage):
    assert dict(corpus_pipeline.STAGES)[stage](spark, documents(spark, []), tables).count() == 0
