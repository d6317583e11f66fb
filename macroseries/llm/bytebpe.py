"""Byte-level BPE: texts to token ids and back to their bytes."""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How a text is split before its pieces are encoded; belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in parts of about this many characters.
PART_CHARACTERS = 100_000
#: No match of the split pattern goes on from a visible character to a space or line feed.
_SAFE = re.compile(r"(?<=[^\s\x1c-\x1f\x85])(?=[ \n])")
#: The library's pattern search gives up on longer runs of white space, which are encoded as one piece instead.
SPACE_CHARACTERS = 10_000


@functools.lru_cache(maxsize=2)
def load_encoding(ranks_file: str):
    """The tiktoken encoding of a local rank file, without special tokens."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, size: int = PART_CHARACTERS) -> Iterator[str]:
    """Cut a long text where no token can lie across the cut.

    Without such a place the rest stays in one piece.
    """
    at = 0
    while len(text) - at > size and (cut := _SAFE.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode(encoding, text: str | None) -> list[int]:
    """Token ids of a whole text; null is empty.

    A run of white space is one match of the split pattern, but for its last
    character if something follows, which belongs to that.
    """
    text = text or ""
    if len(text) <= PART_CHARACTERS:
        return encoding.encode_ordinary(text)
    ids, at = [], 0
    for run in re.finditer(r"[^\S\x1c-\x1f]{%d,}" % SPACE_CHARACTERS, text):
        end = run.end() - (run.end() < len(text))
        for part in parts(text[at : run.start()]):
            ids += encoding.encode_ordinary(part)
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    for part in parts(text[at:]):
        ids += encoding.encode_ordinary(part)
    return ids


def encode_and_decode(documents: DataFrame, ranks_file: str, *keep: str) -> DataFrame:
    """Encode every text and decode its ids again.

    Takes ``doc_id`` and ``text``; returns for every row ``doc_id``, ``ids``,
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes), then the columns ``keep``.  A null text is empty.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *keep)
    kept = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in texts.schema[2:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some, rows = batch.slice(at, 500), []
                for text in some.column(1):
                    ids = encode(encoding, text.as_py())
                    rows.append((ids, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(encoding.decode_bytes(ids)).hexdigest()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.list_(pa.int32()), pa.int64(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays([some.column(0), *columns, *some.columns[2:]], ["doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256", *keep])

    return texts.mapInArrow(run, "doc_id long, ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string" + kept)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded with the multilingual ranks."""
    return encode_and_decode(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)).drop("ids")
