import glob
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm.id_coder import decode_ids, encode_ids
from shelfwise.llm.token_files import (
    read_segments,
    read_token_files,
    tokenised_document_places,
    write_token_files,
)
from shelfwise.llm.tokens import tokenizer_file
from shelfwise.session import run_dir


@settings(max_examples=25, deadline=None)
@given(st.integers(0, 9000), st.integers(1, 65536), st.integers(0, 99))
def test_coding_is_an_exact_round_trip(length, kinds, seed):
    ids = (np.random.default_rng(seed).zipf(1.3, length) % kinds).astype("<u4")
    assert (decode_ids(*encode_ids(ids), length) == ids).all()


def test_repeated_ids_cost_little_and_damage_is_found():
    ids = np.tile(np.arange(100, dtype="<u4") * 7, 100)
    coded, words, checksums = encode_ids(ids)
    assert coded.nbytes * 8 < 2.5 * len(ids)
    coded[len(coded) // 2] ^= 0x5555  # damaged on purpose for the test
    with pytest.raises(ValueError):
        decode_ids(coded, words, checksums, len(ids))
    with pytest.raises(ValueError):
        encode_ids(np.array([65536], "<u4"))


def test_blocks_take_fewer_bits_than_a_general_packer():
    # Made up for the test: words follow each other by habit, as in texts.
    rng = np.random.default_rng(5)
    after = rng.zipf(1.2, (2000, 8)) % 2000
    ids = [0]
    for choice in rng.integers(0, 8, 60_000).tolist():
        ids.append(int(after[ids[-1], choice]) if choice else choice)
    ids = np.array(ids, "<u4")
    coded, words, checksums = encode_ids(ids)
    assert coded.nbytes < 0.9 * len(zlib.compress(ids.astype("<u2").tobytes(), 9))
    assert (decode_ids(coded, words, checksums, len(ids)) == ids).all()


def test_files_hold_the_ids_of_whole_texts_in_order(spark):
    rows = [(5, "some text\n here", 1), (3, None, 1), (4, "", 1), (1, "again " * 4000, 1), (2, "é\t!", 1), (2, "é\t!", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    path, tokenizer = run_dir(spark, "test"), tokenizer_file("byte_bpe_50k.json")
    write_token_files(docs, tokenizer, path)
    found = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, path).collect()]
    plain = Tokenizer.from_file(tokenizer)
    want = [(d, plain.encode(t or "", add_special_tokens=False).ids + [0]) for d, t, _ in rows]
    assert sorted(found) == sorted(want)
    for file in glob.glob(path.removeprefix("file:") + "/part-*"):
        with open(file, "rb") as f:
            doc_ids = [d for segment in read_segments(memoryview(f.read())) for d in segment[0].tolist()]
        assert doc_ids == sorted(doc_ids)


def test_places_follow_each_other_without_gaps(spark, sf001):
    at = 0
    for r in tokenised_document_places(spark, sf001).orderBy("doc_id").collect():
        assert r.start == at
        at += r.n_tokens


def test_no_documents_make_no_ids(spark):
    path = run_dir(spark, "test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file("byte_bpe_50k.json"), path)
    assert read_token_files(spark, path).count() == 0
