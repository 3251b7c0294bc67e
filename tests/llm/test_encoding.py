"""Token ids against the tokenizer libraries on whole texts, and round trips through files."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.llm import bpe, token_files

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 1 << 11), (200, 60), (50, 9)])
def test_encoding_in_chunks_equals_encoding_whole(docs, rows, chunk, overlap):
    encoded = bpe.encode(docs, RANKS, chunk_chars=chunk, overlap=overlap).withColumn("copy", F.col("ids"))
    got = bpe.decode(encoded, RANKS, "copy").collect()
    encoding = bpe.load_encoding(RANKS)
    want = Counter((r[0], tuple(encoding.encode_ordinary(r[1] or "")), (r[1] or "").encode()) for r in rows)
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == want


def test_texts_that_never_fall_into_step(spark):
    texts = ["a" * 500, "'s" * 300, " " * 400 + "x", "ab \n\n" * 90, "''" * 200 + "re" * 50, "日本 " * 120, "x'" * 200 + "ve", "\n" * 300]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoding = bpe.load_encoding(RANKS)
    for r in bpe.encode(df, RANKS, chunk_chars=64, overlap=16).collect():
        assert r.ids == encoding.encode_ordinary(texts[r.doc_id]), texts[r.doc_id][:20]


def test_token_files_round_trip(spark, docs, rows, scratch):
    token_files.write_tokens(docs, f"{scratch}/tokens", VOCABULARY)
    got = sorted(token_files.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(VOCABULARY)
    plain.encode_special_tokens = True
    want = Counter((r[0], zlib.crc32(np.array(plain.encode(r[1] or "", add_special_tokens=False).ids + [0], "<u4").tobytes())) for r in rows)
    assert Counter((r.doc_id, zlib.crc32(r.ids)) for r in got) == want
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids)
    assert [r.start for r in got] == [0, *np.cumsum([len(r.ids) // 4 for r in got])[:-1]]


def test_word_encoder_equals_the_tokenizer_on_odd_spaces():
    encoder, plain = token_files.WordEncoder(VOCABULARY, max_words=3), Tokenizer.from_file(VOCABULARY)
    plain.encode_special_tokens = True
    for text in ["", " ", "a b", " a", "a ", "a  b", "a \n b c", "it's a\n\n b", "a  b 　c", "<|endoftext|> x <|endoftext|>", "one, two. two one"]:
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_word_encoder_splits_marks_like_the_tokenizer():
    encoder, plain = token_files.WordEncoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    plain.encode_special_tokens = True
    # Made-up words with marks and line feeds in odd places.
    for text in ["so what?!", "so 'tis'll, they're.'s", "so ok***\nno$$$,\n...\n.x", "so ...\nno", "\nso \u00e9t\u00e9;: x2% a_b<|>", "so.\nno so\n\nno", "so?'s 's?"]:
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_known_words_are_not_encoded_again(monkeypatch):
    encoder = token_files.WordEncoder(VOCABULARY)
    want = encoder.encode("One two! three")
    encoder.encode("four two\nOne three ***\nfour!")
    monkeypatch.setattr(encoder, "_encode", lambda text: pytest.fail(f"encoded {text!r} again"))
    assert encoder.encode("One two! three") == want
    encoder.encode("four three!\nOne two")


def test_words_of_many_texts_are_encoded_together(monkeypatch):
    encoder, plain = token_files.WordEncoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    plain.encode_special_tokens = True
    # Made-up words, each new to the encoder.
    texts = [f"start{n}! word{n}\nline{n}, 's{n}" for n in range(50)] + ["", "one", "two  spaces", " one", "...\none two", "one", "long" * 20 + " two"]
    calls, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda text: calls.append(text) or encode(text))
    got = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode_all(texts)]
    assert got == [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert len(calls) == 3  # all new words, the text with a longer space, and the long beginning
    assert max(map(len, encoder.words)) < 80


def test_no_documents(spark, no_docs, scratch):
    assert bpe.encode(no_docs, RANKS).count() == 0
    token_files.write_tokens(no_docs, f"{scratch}/none", VOCABULARY)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_a_column_named_like_the_result_is_replaced(spark):
    docs = spark.createDataFrame([(1, "some text", "old")], "doc_id long, text string, decoded string")
    got = bpe.decode(bpe.encode(docs, RANKS), RANKS)
    assert got.columns == ["doc_id", "decoded"] and bytes(got.first().decoded) == b"some text"
