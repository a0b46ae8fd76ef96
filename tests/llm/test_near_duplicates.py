import random
import re
from collections import Counter

from shelfwise.llm import near_duplicates
from shelfwise.llm.near_duplicates import bands_and_rows, document_classes, near_duplicate_classes

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ngrams(text, size=5):
    words = WORDS.findall((text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(docs, similarity=0.8):
    """Class and number of links of each row by comparing every pair."""
    sets = [ngrams(text) for _, text in docs]
    links = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= similarity * len(a | b)]
             for i, a in enumerate(sets)]
    group = list(range(len(docs)))
    for _ in docs:
        group = [min([group[i], *(group[j] for j in links[i])], key=lambda g: docs[g][0]) for i in range(len(docs))]
    return Counter((doc_id, docs[g][0], len(x)) for (doc_id, _), g, x in zip(docs, group, links, strict=True))


def made_up(seed, copies=25):
    rng = random.Random(seed)

    def word():
        return "".join(rng.choice("abcdef") for _ in range(3))

    docs = [(0, None), (1, ""), (2, "..."), (3, "two words"), (4, "Two, words!"), (5, "two others"), (5, "two others")]
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(40, 400))]
        for _ in range(rng.choice([1, 2, 3, copies])):
            text = list(base)
            for _ in range(rng.randrange(0, len(base) // 50 + 1)):
                text[rng.randrange(len(text))] = word()
            docs.append((len(docs), " ".join(text)))
    return docs


def check(spark, docs):
    rows = near_duplicate_classes(spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, bands int"),
                                  recall=0.999999).collect()
    assert Counter(map(tuple, rows)) == brute_force(docs)


def test_classes_and_links_equal_those_of_all_pairs(spark):
    check(spark, made_up(1))


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_TEXTS", 6)
    monkeypatch.setattr(near_duplicates, "_COLUMNS", 50)
    check(spark, made_up(2, copies=40))


def test_bands_reach_the_recall():
    for similarity, recall in ((0.8, 0.998), (0.9, 0.99), (0.5, 0.9)):
        bands, rows = bands_and_rows(similarity, recall)
        assert 1 - (1 - similarity ** rows) ** bands >= recall and bands * rows <= 128


def test_no_documents(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_table_of_classes(spark, sf0001):
    rows = document_classes(spark, sf0001).collect()
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    want = brute_force(docs)
    assert sum((Counter(map(tuple, rows)) & want).values()) >= 0.98 * len(docs)


def test_texts_of_one_id_are_compared_each_by_its_own(spark):
    long = [" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc"]
    check(spark, [(5, long[0]), (5, long[1]), (5, long[2]), (7, long[0] + " end"), (8, long[1] + " end"), (3, long[2] + " end"),
                  (9, long[1])])
