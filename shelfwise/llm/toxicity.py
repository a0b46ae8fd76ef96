"""Toxicity of documents by multiple-instance learning: labels of documents teach a score of sentences.

A sentence's score is logistic in its words and word beginnings; a document is toxic if any sentence is, so the
scores are combined by noisy-or: 1 - product of (1 - score). Training needs no labelled sentence, yet the fitted
model tells which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.batches import small_batches
from shelfwise.llm.words import Words

#: Most labelled documents of each label that a model is fitted on.
SAMPLE_TOXIC = 2000
SAMPLE_CLEAN = 3000
_BEGINNINGS = (4, 5, 6)
_LEAST_DOCUMENTS = 5
_STEPS = 250
_STEP_TEXTS = 200
_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))


class Sentences:
    """Sentences of some texts with the features of each; every text has at least one sentence."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        self.data, self.offsets = words.data, words.offsets
        borders = np.flatnonzero(_SENTENCE_END[words.data]) + 1
        inner = borders[~np.isin(borders, words.offsets)]
        cuts = np.sort(np.concatenate([words.offsets[:-1], inner]), kind="stable")
        self.begins, self.ends = cuts, np.append(cuts[1:], words.offsets[-1])
        #: first sentence of each text; empty texts share a place with the next one
        self.first = np.searchsorted(inner, words.offsets[:-1]) + np.arange(len(words.offsets) - 1)
        count = len(cuts)
        sentence = np.searchsorted(cuts, words.first, side="right") - 1
        columns = [words.hashes()]
        for number, length in enumerate(_BEGINNINGS):
            columns.append(words.hashes(length) + np.uint64(number + 1))
        features = np.stack(columns, axis=1)
        keep = np.ones(features.shape, bool)
        for number, length in enumerate(_BEGINNINGS):
            keep[:, number + 1] = words.last - words.first >= length
        self.features = features[keep]
        self.sentence = np.repeat(sentence, keep.sum(axis=1))
        self.count = count


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def _common_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of at least five texts, the places and sentences where they occur, and the text of each sentence.

    A feature counts once a sentence. Texts are taken a few at a time, so only distinct occurrences are held.
    """
    features, sentences, documents, names, often = [], [], [], [], []
    count = 0
    for start in range(0, len(texts), _STEP_TEXTS):
        found = Sentences(texts.slice(start, _STEP_TEXTS))
        document = np.searchsorted(found.first, np.arange(found.count), side="right") - 1
        own, feature = np.unique(found.features, return_inverse=True)
        pairs = np.unique(feature * np.int64(found.count) + found.sentence)
        feature, sentence = pairs // found.count, pairs % found.count
        owners = np.unique(feature * np.int64(_STEP_TEXTS) + document[sentence]) // _STEP_TEXTS
        names.append(own)
        often.append(np.bincount(owners, minlength=len(own)))
        features.append(own[feature])
        sentences.append((sentence + count).astype(np.int32))
        documents.append(document + start)
        count += found.count
    kept, place = np.unique(np.concatenate(names), return_inverse=True)
    kept = kept[np.bincount(place, np.concatenate(often), len(kept)) >= _LEAST_DOCUMENTS]
    for number, own in enumerate(features):
        place = np.minimum(np.searchsorted(kept, own), max(0, len(kept) - 1))
        some = kept[place] == own if len(kept) else np.zeros(len(own), bool)
        features[number], sentences[number] = place[some], sentences[number][some]
    return kept, np.concatenate(features), np.concatenate(sentences).astype(np.int64), np.concatenate(documents)


def fit_sentence_model(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Features, their weights, and the bias, by gradient steps on the likelihood of the document labels."""
    names, feature, sentence, document = _common_features(texts)
    count = len(document)
    w, w_speed = np.zeros(len(names)), np.full(len(names), 1e-6)
    sentences_each = np.bincount(document, minlength=len(toxic)).mean()
    bias, b_speed = float(np.log(0.1 / sentences_each)), 1e-6
    for _ in range(_STEPS):
        z = bias + np.bincount(sentence, w[feature], count)
        total = np.maximum(np.bincount(document, _softplus(z), len(toxic)), 1e-9)
        slope = weight * np.where(toxic, -1 / np.expm1(np.minimum(total, 500)), 1.0) / weight.sum()
        by_sentence = slope[document] / (1 + np.exp(-z))
        gradient = np.bincount(feature, by_sentence[sentence], len(w))
        w_speed += gradient ** 2
        b_speed += by_sentence.sum() ** 2
        pace = 0.3 / np.sqrt(w_speed)
        w = w - pace * gradient
        w = np.sign(w) * np.maximum(np.abs(w) - pace * 1e-4, 0)  # rare, chance features fall to zero
        bias -= 0.3 * by_sentence.sum() / np.sqrt(b_speed)
    return names[w != 0], w[w != 0], bias


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Fit on at most 2,000 toxic and 3,000 clean documents of ``labels`` (doc_id, toxic), weighted to all labels.

    The sample is drawn by a hash of doc_id and fitted in one task. Null labels are left out. If either label
    has no document, there is nothing to learn and the result is None.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    parts = [labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn(
        "weight", F.lit(max(1.0, sizes.get(toxic, 0) / most))) for toxic, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_CLEAN))]
    sample = docs.select("doc_id", "text").join(F.broadcast(parts[0].union(parts[1])), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or len(set(rows["toxic"].to_pylist())) < 2:
            return
        names, weights, bias = fit_sentence_model(
            rows["text"].combine_chunks(), rows["toxic"].to_numpy() == 1, rows["weight"].to_numpy())
        yield pa.record_batch([pa.array([None, *names.view(np.int64).tolist()], pa.int64()),
                               pa.array([bias, *weights.tolist()])], ["feature", "weight"])

    model = sample.repartition(1).sortWithinPartitions("doc_id").mapInArrow(run, "feature long, weight double").collect()
    if not model:
        return None
    bias = next(r.weight for r in model if r.feature is None)
    pairs = [(r.feature, r.weight) for r in model if r.feature is not None]
    names = np.array([p[0] for p in pairs], np.int64).view(np.uint64)
    order = np.argsort(names)
    return names[order], np.array([p[1] for p in pairs])[order], bias


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float] | None) -> DataFrame:
    """Add to ``docs``: toxicity (0 to 1) and toxic_sentences, those that score at least 0.5 by themselves.

    Whole texts are scored. A null or empty text is one sentence without words; without a model every score is
    0. Columns of the same names are replaced, all others stay.
    """
    added = StructType.fromDDL("toxicity double, toxic_sentences array<string>")
    kept = docs.drop(*added.names)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            scores, offending = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            if shared.value:
                names, weights, bias = shared.value
                found = Sentences(batch.column("text"))
                z = np.full(found.count, bias)
                if len(names):
                    place = np.minimum(np.searchsorted(names, found.features), len(names) - 1)
                    hit = names[place] == found.features
                    pairs = np.unique(place[hit] * np.int64(found.count) + found.sentence[hit])
                    z += np.bincount(pairs % found.count, weights[pairs // found.count], found.count)
                scores = -np.expm1(-np.add.reduceat(_softplus(z), found.first))
                for at in np.flatnonzero(z >= 0).tolist():
                    text = int(np.searchsorted(found.first, at, side="right")) - 1
                    sentence = found.data[found.begins[at]:found.ends[at]].tobytes()
                    offending[text].append(sentence.decode(errors="replace").strip())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array(offending, pa.list_(pa.string()))],
                names=[*batch.schema.names, *added.names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id, whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")
