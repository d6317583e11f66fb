"""Token files and byte-level BPE against the tokenizer libraries."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from oracles import SCHEMA, made_up_documents, sha

from macroseries.llm import bytebpe, tokenfiles

TRICKY = ["That's it's I'll, we've  re-done 1234 ...!!,,  \t\n x", "a b c\x1cd\x1fe\x85f", "<|endoftext|> <|startoftext|>", "é É İ ΣΣ ﬁ", " \n \n  a   b \n\n\n c ", "'s 'S a's", "\U0001f600 中文字 x‍y"]


def rows():
    return made_up_documents(seed=8) + [(900 + k, t, "en", "made", 0) for k, t in enumerate(TRICKY)]


def test_token_files_equal_the_tokenizer(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokenfiles, "SEGMENT_TOKENS", 500)
    monkeypatch.setattr(tokenfiles, "SEGMENTS_PER_FILE", 2)
    spark.createDataFrame(rows(), SCHEMA).repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokenfiles.VOCABULARY_FILE))
    tokenizer.encode_special_tokens = True
    want, start = {}, 0
    for d, text, *_ in sorted(rows()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want[d] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    got = {r.doc_id: tuple(r)[1:] for r in tokenfiles.token_file_index(spark, str(tmp_path)).collect()}
    assert got == want


def test_pieces_equal_whole_texts(monkeypatch):
    """Words of every mixture of kinds, met again after most pieces were forgotten."""
    import random

    import pyarrow as pa

    from macroseries.llm.words import PLAIN_LOWER, words

    monkeypatch.setattr(tokenfiles, "KNOWN_PIECES", 300)
    monkeypatch.setattr(tokenfiles, "ENCODED_BYTES", 2000)
    rng = random.Random(5)
    kinds = ["ab", "the", "Q", "é", "ß", "É", "÷", "×", "12", "7", "'s", "'", "'ll", "*", "%%%", ".", "<", "中", "e\u0301", "\u0301", "\0", "\x7f", "\xa0", "ÿ", "ñ"]
    texts = ["".join(rng.choice(kinds) + rng.choice(["", "", "", " ", "\n"]) for _ in range(rng.choice([0, 1, 9, 4000]))) for _ in range(60)]
    tokens = tokenfiles.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], tokenfiles.VOCABULARY_FILE))
    for _ in range(2):
        got = [tokens.encode(found) for found in words(pa.array(texts), PLAIN_LOWER, 5000)]
        want = [x.ids for x in tokens.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        assert np.concatenate([n for _, n in got]).tolist() == [len(x) for x in want]
        assert np.concatenate([ids for ids, _ in got]).tolist() == [i for x in want for i in x]


def test_token_files_odd_rows(spark, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], tokenfiles.VOCABULARY_FILE)
    df = spark.createDataFrame([(2, "b"), (None, "a"), (2, "b"), (1, None)], "doc_id long, text string")
    tokenfiles.write_token_files(df, f"{tmp_path}/a", vocabulary)
    got = sorted(tokenfiles.read_token_files(spark, f"{tmp_path}/a").collect(), key=lambda r: r.start)
    assert [tuple(r)[:3] for r in got] == [(None, 0, 2), (1, 2, 1), (2, 3, 2), (2, 5, 2)]
    tokenfiles.write_token_files(df.limit(0), f"{tmp_path}/b", vocabulary)
    assert tokenfiles.read_token_files(spark, f"{tmp_path}/b").collect() == []


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5000])
def test_segments_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.where(rng.random(n) < 0.95, rng.integers(300, 600, n), rng.integers(0, 2**32, n)).astype(np.uint32)
    part = tokenfiles.Segment(memoryview(tokenfiles.segment(np.array([7]), np.array([n]), ids) + b"\n"), 0)
    assert (part.ids() == ids).all() and part.tokens == n
    for a, b in ((0, n), (n // 3, n // 2), (n // 2, n)):
        assert (part.ids_between(a, b) == ids[a:b]).all()
    if n == 5000:
        assert part.end < 2.5 * n  # about nine bits a value, with exceptions


def test_byte_bpe_equals_the_library(spark, tmp_path):
    spark.createDataFrame(rows(), SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    encoding = bytebpe.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], bytebpe.RANKS_FILE))
    got = {r.doc_id: tuple(r)[1:] for r in bytebpe.encoded_documents(spark, str(tmp_path)).collect()}
    want = {}
    for d, text, *_ in rows():
        ids = encoding.encode_ordinary(text or "")
        want[d] = (len(ids), sha(",".join(map(str, ids))), sha(text or ""))
    assert got == want


def test_long_texts_are_cut_safely():
    encoding = bytebpe.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], bytebpe.RANKS_FILE))
    for text in ["".join(TRICKY) * 20, "word  'll \n\n 12a" * 90, "x" * 700, " " * 700]:
        for size in (1, 7, 100):
            cut = list(bytebpe.parts(text, size))
            assert "".join(cut) == text
            assert [i for p in cut for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_long_white_space_is_one_piece(monkeypatch):
    encoding = bytebpe.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], bytebpe.RANKS_FILE))
    for space in (" " * 2_000_000, "\n" * 1_500_000, " \t\n\u3000" * 400_000):
        text = "a" + space + "b " + space
        assert encoding.decode_bytes(bytebpe.encode(encoding, text)) == text.encode()
    monkeypatch.setattr(bytebpe, "PART_CHARACTERS", 9)
    monkeypatch.setattr(bytebpe, "SPACE_CHARACTERS", 2)
    for text in [*TRICKY, "".join(TRICKY) * 3, "x  \n y", "  \n", "   'll\t\t\t9   ", "a  \x1c  b\x85\x85\xa0c" * 3]:
        assert bytebpe.encode(encoding, text) == encoding.encode_ordinary(text)
