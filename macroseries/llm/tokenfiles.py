"""Token files: documents as token ids in patched frame-of-reference blocks.

A file is a row of segments, each followed by a line feed.  A segment holds
whole documents in order and, little-endian, in this layout:

    4 bytes      b"PFOR"
    5 x uint64   documents, tokens, blocks, exceptions, bytes of block data
    int64[]      document ids (the smallest int64 for a missing id)
    uint32[]     tokens of each document
    uint64[]     start of each block in the block data
    uint32[]     smallest id of each block
    uint8[]      bits per value of each block
    uint16[]     exceptions of each block
    uint8[]      place of each exception in its block
    uint32[]     value of each exception, less the block's smallest id
    bytes        block data: 256 values a block, less the smallest id, packed

The width of a block is what nine tenths of its values need; the others are
exceptions.  The block starts give access to any place without decoding what
is before it.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.llm.graph import stored
from macroseries.llm.words import BYTE_CODES, PLAIN_LOWER, Words, byte_table, mix, powers, words
from macroseries.session import run_folder

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
BLOCK = 256
FITTING = 0.9
SEGMENT_TOKENS = 1 << 20
SEGMENTS_PER_FILE = 16
#: Pieces of words that a process remembers.
KNOWN_PIECES = 1_000_000
#: Text that is encoded at a time; each distinct piece of it is looked up once.
ENCODED_BYTES = 4 << 20
_MISSING = np.iinfo(np.int64).min
LOWER = byte_table(b"", True)
LOWER[0] = 0


def pack_blocks(values: np.ndarray) -> list[np.ndarray]:
    """Block starts, minima, widths, exception counts, places and values, and the packed data."""
    n = -(-len(values) // BLOCK)
    table = np.full(n * BLOCK, values[-1] if len(values) else 0, dtype=np.uint32)
    table[: len(values)] = values
    table = table.reshape(n, BLOCK)
    low = table.min(axis=1, initial=np.iinfo(np.uint32).max)
    table = table - low[:, None]
    fits = np.partition(table, int(BLOCK * FITTING) - 1, axis=1)[:, int(BLOCK * FITTING) - 1]
    width = np.ceil(np.log2(fits.astype(np.float64) + 1)).astype(np.uint8)
    out = (table >> width[:, None]) > 0
    block, place = np.nonzero(out)
    patches = table[block, place]
    start = np.cumsum(width.astype(np.int64) * (BLOCK // 8)) - width.astype(np.int64) * (BLOCK // 8)
    data = np.zeros(int(width.sum(dtype=np.int64)) * (BLOCK // 8), dtype=np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        bits = np.unpackbits(table[own].astype(">u4").view(np.uint8).reshape(len(own), BLOCK, 4), axis=2)[:, :, 32 - w :]
        data[start[own][:, None] + np.arange(w * (BLOCK // 8))] = np.packbits(bits.reshape(len(own), -1), axis=1)
    return [start.astype("<u8"), low.astype("<u4"), width, np.bincount(block, minlength=n).astype("<u2"), place.astype(np.uint8), patches.astype("<u4"), data]


def unpack_blocks(start, low, width, exceptions, place, patches, data, blocks: np.ndarray | None = None) -> np.ndarray:
    """The values of all blocks, or of the numbered ones, as rows of 256."""
    blocks = np.arange(len(start)) if blocks is None else blocks
    table = np.zeros((len(blocks), BLOCK), dtype=np.uint32)
    for w in np.unique(width[blocks]).tolist():
        own = np.flatnonzero(width[blocks] == w)
        if w:
            packed = data[start[blocks[own]].astype(np.int64)[:, None] + np.arange(w * (BLOCK // 8))]
            bits = np.zeros((len(own), BLOCK, 32), dtype=np.uint8)
            bits[:, :, 32 - w :] = np.unpackbits(packed, axis=1).reshape(len(own), BLOCK, w)
            table[own] = np.packbits(bits, axis=2).view(">u4")[:, :, 0]
    first = np.cumsum(exceptions, dtype=np.int64) - exceptions
    times = exceptions[blocks].astype(np.int64)
    which = np.repeat(first[blocks] - np.cumsum(times) + times, times) + np.arange(times.sum())
    table[np.repeat(np.arange(len(blocks)), times), place[which]] = patches[which]
    return table + low[blocks][:, None]


def segment(doc_ids: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> bytes:
    """One segment of whole documents."""
    parts = pack_blocks(values)
    sizes = np.array([len(doc_ids), len(values), len(parts[0]), len(parts[4]), len(parts[6])], dtype="<u8")
    return b"".join([b"PFOR", sizes.tobytes(), doc_ids.astype("<i8").tobytes(), lengths.astype("<u4").tobytes(), *(x.tobytes() for x in parts)])


class Segment:
    """A segment read from the bytes of a file."""

    def __init__(self, file: memoryview, at: int):
        if file[at : at + 4] != b"PFOR":
            raise ValueError(f"no segment at byte {at}")
        docs, self.tokens, blocks, exceptions, size = np.frombuffer(file, "<u8", 5, at + 4).tolist()
        at += 44
        parts = []
        for kind, n in (("<i8", docs), ("<u4", docs), ("<u8", blocks), ("<u4", blocks), ("u1", blocks), ("<u2", blocks), ("u1", exceptions), ("<u4", exceptions), ("u1", size)):
            parts.append(np.frombuffer(file, kind, n, at))
            at += parts[-1].nbytes
        self.doc_ids, self.lengths, *self.blocks = parts
        self.end = at + 1  # after the line feed

    def ids(self) -> np.ndarray:
        """All token ids."""
        return unpack_blocks(*self.blocks).ravel()[: self.tokens]

    def ids_between(self, first: int, last: int) -> np.ndarray:
        """Token ids from first to last - 1, decoding only the blocks that hold them."""
        blocks = np.arange(first // BLOCK, -(-last // BLOCK))
        return unpack_blocks(*self.blocks, blocks).ravel()[first % BLOCK :][: last - first]


def _byte_letters() -> dict[int, str]:
    """How the vocabulary writes bytes: visible Latin-1 characters as themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + k) for k, b in enumerate(hidden)}


_LETTER, _DIGIT, _SIGN, _OTHER = 1, 2, 3, 4
_KINDS = np.full(256, _OTHER, dtype=np.uint8)
_KINDS[0x21:0x7F] = _SIGN
_KINDS[0x30:0x3A] = _DIGIT
_KINDS[0x61:0x7B] = _LETTER
_KINDS[0x27] = _OTHER  # an apostrophe may belong to the letters after it


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the given spans, one span after another."""
    total = np.cumsum(sizes)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + sizes, sizes)


def word_pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut words where the vocabulary's split pattern does: between letters, signs and single digits.

    Takes bytes with A-Z lower-cased and the bounds of words in them.  Returns
    hash, start and end of every piece, and whether it is plain: ASCII without
    an apostrophe, or a small Latin-1 letter.  A word with anything else stays whole.
    """
    kinds = _KINDS[data]
    two = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x9F) & (data[1:] <= 0xBF) & (data[1:] != 0xB7))
    kinds[two] = kinds[two + 1] = _LETTER
    plain = np.diff(np.append(0, np.cumsum(kinds == _OTHER))[np.stack([start, end])], axis=0)[0] == 0
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)
    whole = ~plain
    cut[_spans(start[whole], (end - start)[whole])] = False
    cut[start] = cut[end] = True
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[start] += 1
    inside[end] -= 1
    begin = np.flatnonzero(cut & (np.cumsum(inside) > 0))
    stop = np.minimum(np.append(begin[1:], len(data)), end[np.searchsorted(start, begin, side="right") - 1])
    sums = np.append(np.uint64(0), np.cumsum(BYTE_CODES[data] * powers(len(data)), dtype=np.uint64))
    hashes = mix((sums[stop] - sums[begin]) * powers(len(data), inverse=True)[begin])
    return hashes, begin, stop, plain[np.searchsorted(start, begin, side="right") - 1]


class WordTokens:
    """Token ids of word pieces, from the tokenizer, remembered for frequent use.

    No token crosses white space or a cut of the split pattern, so a text's ids
    are those of its pieces one after another.  Plain pieces need none of the
    tokenizer's clean-up and go straight to its model.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True  # in a text they are ordinary text
        self.letters, self.model = _byte_letters(), self.tokenizer.model
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.first, self.size, self.met = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.ids = np.zeros(0, dtype=np.uint32)

    def learn(self, hashes: np.ndarray, texts: list[bytes], plain: np.ndarray) -> None:
        """Encode new pieces and put them among the known ones."""
        tokenize, letters = self.model.tokenize, self.letters
        ids = [[t.id for t in tokenize(x.decode() if x.isascii() else x.decode("latin-1").translate(letters))] if p else None for x, p in zip(texts, plain.tolist())]
        rest = [k for k, x in enumerate(ids) if x is None]
        for k, found in zip(rest, self.tokenizer.encode_batch_fast([texts[k].decode() for k in rest], add_special_tokens=False)):
            ids[k] = found.ids
        size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        at = np.searchsorted(self.hashes, hashes)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(size) - size)
        self.hashes, self.size, self.met = np.insert(self.hashes, at, hashes), np.insert(self.size, at, size), np.insert(self.met, at, 0)
        self.ids = np.append(self.ids, np.fromiter(itertools.chain.from_iterable(ids), dtype=np.uint32))

    def forget(self) -> None:
        """Keep the half that was met most often."""
        kept = np.sort(np.argsort(-self.met, kind="stable")[: KNOWN_PIECES // 2])
        self.ids = self.ids[_spans(self.first[kept], self.size[kept])]
        self.hashes, self.size, self.met = self.hashes[kept], self.size[kept], self.met[kept] // 2
        self.first = np.cumsum(self.size) - self.size

    def encode(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a slice, and how many each of its texts has."""
        data, parts = LOWER[found.data], []
        at, n = 0, len(found.start)
        while at < n:  # a long text is cut into pieces part by part
            to = max(at + 1, int(np.searchsorted(found.end, found.start[at] + ENCODED_BYTES, side="right")))
            lo, hi = int(found.start[at]), int(found.end[to - 1])
            parts.append((found.text[at:to], *self._encode(data[lo:hi], found.start[at:to] - lo, found.end[at:to] - lo)))
            at = to
        counts = np.zeros(found.last_text - found.first_text, dtype=np.int64)
        for text, _, per_word in parts:
            counts += np.bincount(text - found.first_text, per_word, len(counts)).astype(np.int64)
        return np.concatenate([np.zeros(0, dtype=np.uint32), *(ids for _, ids, _ in parts)]), counts

    def _encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words, and how many each word has."""
        hashes, begin, stop, plain = word_pieces(data, start, end)
        distinct, one, where = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_PIECES:
            self.forget()
        place = np.minimum(np.searchsorted(self.hashes, distinct), max(len(self.hashes) - 1, 0))
        new = self.hashes[place] != distinct if len(self.hashes) else np.ones(len(distinct), dtype=bool)
        if new.any():
            text, at = data.tobytes(), one[new]
            self.learn(distinct[new], [text[a:b] for a, b in zip(begin[at].tolist(), stop[at].tolist())], plain[at])
            place = np.searchsorted(self.hashes, distinct)
        self.met[place] += 1
        number = place[where]
        size = self.size[number]
        return self.ids[_spans(self.first[number], size)], np.add.reduceat(size, np.searchsorted(begin, start))


@functools.lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    """The tokenizer of this process, so that later tasks profit from the pieces of earlier ones."""
    return WordTokens(vocabulary)


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, end: int = END_OF_DOCUMENT) -> None:
    """Encode whole texts and write them as token files in ascending order of ``doc_id``.

    Takes ``doc_id`` and ``text``; a null text is empty.  ``end`` follows each
    document.  Rows without an id come first; rows with equal ids are ordered
    by their text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, held, size = word_tokens(vocabulary), [], 0

        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([segment(*(np.concatenate(x) for x in zip(*held)))], pa.binary())], ["segment"])

        for batch in batches:
            names = batch.column(0).fill_null(_MISSING).to_numpy()
            for found in words(batch.column(1), PLAIN_LOWER, ENCODED_BYTES):
                ids, per_text = tokens.encode(found)
                held.append((names[found.first_text : found.last_text], per_text + 1, np.insert(ids, np.cumsum(per_text), end)))
                size += len(ids)
                if size >= SEGMENT_TOKENS:
                    yield full()
                    held, size = [], 0
        if held:
            yield full()

    ordered = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    packed = ordered.mapInArrow(encode, "segment binary").select(F.col("segment").cast("string"))
    packed.write.option("lineSep", "\n").option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files, in their order: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids_crc32``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                file, at, before = memoryview(content.as_buffer()), 0, 0
                while at < len(file):
                    part = Segment(file, at)
                    ids, ends = part.ids().astype("<u4"), np.cumsum(part.lengths, dtype=np.int64)
                    starts = ends - part.lengths
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(sums)), pa.array(part.doc_ids, mask=part.doc_ids == _MISSING), pa.array(starts + before), pa.array(part.lengths.astype(np.int64)), pa.array(sums, pa.int64())],
                        ["file", "doc_id", "start", "n_tokens", "ids_crc32"])
                    at, before = part.end, before + part.tokens

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    docs = stored(spark, files.mapInArrow(decode, "file string, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-index")
    number = lambda pattern: F.regexp_extract("file", pattern, 1).cast("long")
    before = Window.orderBy(number(r"part-(\d+)"), number(r"-c(\d+)[^/]*$")).rowsBetween(Window.unboundedPreceding, -1)
    files = docs.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return docs.join(files, "file").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and return the index read back from them."""
    folder = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return read_token_files(spark, folder)
