import hashlib

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.manifest import FIELDS, folded, proof_digest, row_digest, with_proofs

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string"


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes):
    """The top of the tree over ``nodes`` and, for each of them, its siblings from below."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            run = range(place // 8 * 8, min(place // 8 * 8 + 8, len(nodes)))
            siblings[i] += [nodes[other] for other in run if other != place]
            places[i] = place // 8
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0], leaf_of(row)))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = {lang: climb([leaf for _, leaf in sorted(trees[lang])]) for lang in langs}
    root, above = climb([tops[lang][0] for lang in langs])
    return sorted((doc_id, leaf, tops[lang][0], root, h(*below, *above[i]))
                  for i, lang in enumerate(langs) for (doc_id, leaf), below in zip(sorted(trees[lang]), tops[lang][1]))


def proofs(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA)
    return with_proofs(documents.select("*", row_digest(*[F.col(f) for f in FIELDS]).alias("leaf")))


def result(found):
    return sorted(map(tuple, found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path"))).collect()))


def document(i, lang):
    return (i, None if i % 5 == 0 else "web", lang, i % 3 or None, [None, "", "Zeile\n" * 3, "é😀" * i][i % 4], "own")


@pytest.mark.parametrize("sizes", [{"de": 1}, {"de": 8}, {"de": 9}, {"de": 600, None: 1, "": 8, "-": 65, "é": 3, "fr": 7},
                                   {f"x{i}": 1 + i % 2 for i in range(20)}], ids=["one", "eight", "nine", "mixed", "many"])
def test_proofs_equal_a_loop_over_lists(spark, sizes):
    rows = [document(i, lang) for lang, n in sizes.items() for i in range(n)]
    found = proofs(spark, rows).cache()
    assert result(found) == expected(rows)
    assert found.where(folded(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0


def test_repeated_rows_and_ids_are_leaves_of_their_own(spark):
    rows = [document(i % 7, "de") for i in range(30)] + [(3, "other", "de", 1, "text", None), (None, None, None, None, None, None)]
    rows = [r for r in rows if r[0] is not None]
    assert result(proofs(spark, rows)) == expected(rows)


def test_a_changed_row_leads_to_another_root(spark):
    found = proofs(spark, [document(i, "de") for i in range(70)])
    held = found.select((folded(F.sha2("leaf", 256), F.col("path")) == F.col("root")).alias("held"))
    assert {r.held for r in held.collect()} == {False}


def test_no_documents_give_no_proofs(spark):
    assert proofs(spark, []).collect() == []
