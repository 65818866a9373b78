import os
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelworks.llm import token_files as T
from panelworks.llm.id_coder import decode, encode, id_ranges

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("ids", [
    [], [0], [49_999] * 5_000, list(range(50_000)), [1, 2, 3] * 9_000 + [49_999],
    np.random.default_rng(2).integers(0, 50_000, 70_000), np.random.default_rng(2).zipf(1.3, 70_000) % 50_000])
def test_ids_come_back(ids):
    length, blocks = encode(np.array(ids, dtype=np.int64), 50_000)
    assert decode(blocks, length, 50_000)[:len(ids)].tolist() == list(ids)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(0, 299), max_size=3_000))
def test_ids_of_small_vocabularies_come_back(ids):
    length, blocks = encode(np.array(ids, dtype=np.int64), 300)
    assert decode(blocks, length, 300)[:len(ids)].tolist() == ids


def test_predicted_ids_take_little_room():
    phrase = np.random.default_rng(3).integers(0, 50_000, 50)
    assert sum(map(len, encode(np.tile(phrase, 2_000), 50_000)[1])) < 100_000 * 2 * 0.15


def test_blocks_are_independent_and_damage_is_found():
    ids = np.random.default_rng(4).integers(0, 900, 5_000)
    length, blocks = encode(ids, 900)
    assert decode(blocks[2:3], length, 900).tolist() == ids[2 * length:3 * length].tolist()
    broken = bytearray(blocks[1])
    broken[40] ^= 1
    with pytest.raises(ValueError, match="block 1"):
        decode([blocks[0], bytes(broken)], length, 900)


def test_ranges_cover_the_vocabulary():
    starts = id_ranges(50_000)
    assert starts[:3].tolist() == [0, 1, 2] and np.diff(starts).max() <= 256 and starts[-1] < 50_000


def test_pieces_encode_like_whole_texts():
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = T.Encoder(file.read())
    odd = ["", " ", "a\n b", "a \n b  c\t", "it's  ok,\r\n\r\nyes", "x<|endoftext|> y", "\x1c \x85 a\x85b", "\u2003\u00e9 \u3000\u0436 12",
           "\U0001f600\u2003 x ", "word, W\u00f6rter; x.y ,a \u00bd,5 \u01c5a. \u02b0b", " a", "a", "\u00aa\u00ba."]
    for text in [*odd, "".join(odd)]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), dtype="<i4").tolist() == ids


def test_token_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(T, "FRAME", 2_000)  # several frames a task
    rng = np.random.default_rng(6)
    texts = {k: " ".join(rng.choice(["panel", "years", "hôtel", "42", "x\n"], rng.integers(0, 400))) for k in range(120)}
    rows = [*texts.items(), (500, None), (501, ""), (502, "long " * 40_000), (503, "a <|endoftext|> b")]
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in rows], "doc_id long, text string, row int, digest int").repartition(9)
    T.write_token_ids(docs, VOCABULARY, f"{tmp_path}/ids")
    tokenizer, start = Tokenizer.from_file(VOCABULARY), 0
    found = T.read_token_ids(spark, f"{tmp_path}/ids").orderBy("doc_id").collect()
    assert len(found) == len(rows)
    for row, (doc_id, text) in zip(found, rows, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4").tobytes()
        assert (row["doc_id"], row["start"], crc32(row["ids"])) == (doc_id, start, crc32(ids))
        start += len(ids) // 4


def test_repeated_and_missing_ids_keep_their_rows(spark, tmp_path):
    rows = [(None, "b"), (None, "b"), (1, "a"), (1, "a"), (1, "c c")]
    T.write_token_ids(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), VOCABULARY, f"{tmp_path}/ids")
    found = T.read_token_ids(spark, f"{tmp_path}/ids").orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, None, 1, 1, 1]
    assert [r["start"] for r in found[:3]] == [0, 2, 4] and found[-1]["start"] + len(found[-1]["ids"]) // 4 == 11


def test_no_documents_make_empty_files(spark, tmp_path):
    T.write_token_ids(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY, f"{tmp_path}/ids")
    assert T.read_token_ids(spark, f"{tmp_path}/ids").count() == 0
