import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from shelfwise.llm.packing import pack_documents, packed_documents
from shelfwise.llm.tokens import WordEncoder, tokenizer_file


def _by_document(pieces):
    out = {}
    for row in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        out.setdefault(row.doc_id, []).append(row)
    return out


def test_word_memory_gives_the_ids_of_whole_texts():
    # made up for the test: blanks of several kinds, control strings, accents
    texts = ["a\0b c", " \0 x", "x \0", "a  b   c \n\n d\n \ne\t f  g", "  x", "x  ", "", "\n", "Don't  stop <|endoftext|> ok", "É é ́ x", None,
             "a\x1cb !\x1c! x", "ΣΑΣ ΟΔΟΣ Ｆｏｏ", "one two one two", "one\ntwo\none"] * 2
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = tokenizer_file(name)
        plain = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
        found = [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder(path).encode(texts)]
        assert found == [x.ids for x in plain]


def test_each_id_lies_in_one_piece_and_sequences_have_no_gaps(spark):
    texts = [(1, "word " * 3000, "x"), (2, None, "x"), (3, "", "x"), (4, "a b c", "x"), (4, "a b c", "x"),
             (5, "some longer text here " * 90, "x"), (6, "x" * 5000, "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, ids string").repartition(2)
    path = tokenizer_file("word_bpe_49k.json")
    rows = pack_documents(docs, path).collect()
    found = _by_document(rows)
    for doc_id, text, _ in texts:
        ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [1]
        copies = sum(t[0] == doc_id for t in texts)
        joined = b"".join(r.ids for r in found[doc_id])
        assert len(joined) == 4 * copies * len(ids)
        if copies == 1:
            assert np.frombuffer(joined, "<u4").tolist() == ids
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at == pieces[0].context_size and at <= 2048 and at & (at - 1) == 0


def test_no_documents_give_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_packed_table_holds_every_document(spark, sf001):
    rows = packed_documents(spark, sf001).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    found = _by_document(rows)
    assert found.keys() == docs.keys()
    assert all(sum(r.length for r in pieces) == pieces[0].doc_tokens for pieces in found.values())
    whole = next(p for p in found.values() if len(p) == 1)[0]
    ids = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")).encode(docs[whole.doc_id], add_special_tokens=False).ids
    assert whole.ids_crc32 == zlib.crc32(np.array([*ids, 1], "<u4").tobytes())
    assert len({r.step_group for r in rows}) < len({r.sequence_id for r in rows})
