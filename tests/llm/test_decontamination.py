import hashlib
import random
import re

from shelfwise.llm import decontamination
from shelfwise.llm.decontamination import benchmark_hits, find_benchmark_passages

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, window=10):
    """Word places that any window of an item covers, and the items with a window in the text."""
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        ids = words_of(item)
        for start in range(max(1, len(ids) - window + 1)) if ids else ():
            part = ids[start:start + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(item_id)
    return len(words), len(hit), sorted(found)


def made_up(seed=3):
    rng = random.Random(seed)

    def word():
        return rng.choice(["the", "of", "a", "Über", "x1", "é", "run", "red", "blue", "sky"])

    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([25, 12, 10, 9, 3, 40, 11])]
    items += [(7, ""), (8, None), (9, "..."), (2, items[0][1]), (None, "the of")]
    docs = [(0, None), (1, ""), (2, items[0][1]), (2, items[0][1])]
    for i in range(3, 40):
        parts = [" ".join(word() for _ in range(rng.randrange(60)))]
        if i % 3 == 0:
            item = items[rng.randrange(7)][1].split()
            parts += [", ".join(item[rng.randrange(3):]).upper(), word()]
        docs.append((i, "\n".join(parts)))
    return docs, items


def check(spark, docs, items):
    rows = find_benchmark_passages(
        spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, item_ids string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    known = [x for x in items if x[0] is not None]
    want = sorted((d, *brute_force(t, known)) for d, t in docs)
    assert sorted((r.doc_id, r.n_words, sum(s.end - s.start for s in r.hit_spans), r.item_ids) for r in rows) == want
    assert any(w[2] for w in want)


def test_hits_equal_a_search_of_every_window(spark):
    check(spark, *made_up())


def test_blocks_of_benchmark_words_give_the_same_hits(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_BLOCK_WORDS", 30)
    check(spark, *made_up(5))


def test_without_items_nothing_is_hit(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, none).first().hit_spans == []
    assert find_benchmark_passages(docs.limit(0), none).count() == 0


def test_table_of_hits(spark, sf0001):
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = benchmark_hits(spark, sf0001).collect()
    assert len(rows) == len(docs)
    for r in [r for r in rows if r.contaminated][:5] + rows[:10]:
        n, hit, found = brute_force(docs[r.doc_id], items)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (n, hit, len(found), digest)


def test_repeated_items_do_not_fill_a_block(spark, monkeypatch):
    sizes, build = [], decontamination.BenchmarkBlock.__init__
    monkeypatch.setattr(decontamination.BenchmarkBlock, "__init__",
                        lambda self, parts, window: sizes.append(len(parts)) or build(self, parts, window))
    monkeypatch.setattr(decontamination, "_BLOCK_WORDS", 1000)
    text = "one two three four five six seven eight nine ten"
    check(spark, [(1, text), (2, "one two")], [(1, text)] * 500 + [(2, "other words")])
    assert sum(sizes) == 2
