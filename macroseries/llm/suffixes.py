"""Remove every passage of 200 bytes that also occurs anywhere else.

1. Each window of 200 bytes is filed under its anchor, the 32-byte string in
   it with the smallest hash.  Equal windows have equal anchors at the same
   place, so an anchor that occurs once in the corpus rules out its windows.
2. Equal pieces of text around the other anchors are brought together first:
   one that occurs twice is a repeat as a whole.  Each distinct piece goes once
   to the task of its anchor, however often it occurs.  There the collection is sorted column by column, from the right: every round
   inserts one symbol in front of each text, which turns the order of the
   previous round (the collection's Burrows-Wheeler order) and its common
   prefixes into those of the longer suffixes.  The texts are lined up at
   their anchors, so a round only has to merge suffixes of one column.
   Columns lie in a temporary file that is read once, in sequence; memory
   holds the order and the common prefixes only.
3. A suffix whose common prefix with a neighbour reaches 200 bytes is a
   repeat; its bytes are removed from its document.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm.exchange import SENT_BYTES, occurs_again, shared_hashes, unpack
from macroseries.llm.words import BYTE_CODES, rolling, slices, text_bytes

REPEAT_BYTES = 200
ANCHOR_BYTES = 32
#: Pieces that a task remembers to send the text of equal ones only once.
PIECES_REMEMBERED = 1_000_000
_PLACE = np.uint64((1 << 24) - 1)


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: anchor hash, anchor place, first and last window start, text."""
    spread = length - ANCHOR_BYTES + 1
    parts = []
    for at in range(0, max(1, len(data) - length + 1), SENT_BYTES):
        part = data[at : at + SENT_BYTES + length - 1]
        n = len(part) - length + 1
        if n <= 0:
            continue
        ranked = rolling(BYTE_CODES[part], ANCHOR_BYTES)
        ranked = (ranked & ~_PLACE) | np.arange(len(ranked), dtype=np.uint64)
        padded = np.full(-(-len(ranked) // spread) * spread, ~np.uint64(0))
        padded[: len(ranked)] = ranked
        blocks = padded.reshape(-1, spread)
        from_left = np.minimum.accumulate(blocks, axis=1).ravel()
        to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        lowest = np.minimum(to_right[:n], from_left[spread - 1 : spread - 1 + n])
        start = np.arange(at, at + n)
        text = np.searchsorted(offsets, start, side="right") - 1
        inside = start + length <= offsets[text + 1]
        start, text, lowest = start[inside], text[inside], lowest[inside]
        if len(start):
            new = np.flatnonzero(np.append(True, (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1])))
            last = np.append(new[1:], len(start)) - 1
            parts.append((lowest[new] & ~_PLACE, at + (lowest[new] & _PLACE).astype(np.int64), start[new], start[last], text[new]))
    if not parts:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4
    return tuple(np.concatenate(x) for x in zip(*parts))


def piece_codes(pieces: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each piece of text."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), dtype=np.uint64, count=len(pieces)).view(np.int64)


class Columns:
    """Texts lined up at their anchors, kept column by column in a temporary file."""

    def __init__(self, width: int):
        self.width, self.file, self.blocks = width, tempfile.TemporaryFile(), []

    def add(self, texts: list[bytes], shift: np.ndarray) -> None:
        """Append texts, each moved right by its shift."""
        lengths = np.array([len(x) for x in texts])
        rows = np.repeat(np.arange(len(texts)), lengths)
        inner = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        table = np.zeros((self.width, len(texts)), dtype=np.uint8)
        table[inner + shift[rows], rows] = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.blocks.append((self.file.seek(0, 2), len(texts)))
        self.file.write(table.tobytes())

    def column(self, c: int) -> np.ndarray:
        parts = []
        for at, n in self.blocks:
            self.file.seek(at + c * n)
            parts.append(np.frombuffer(self.file.read(n), dtype=np.uint8))
        return np.concatenate(parts)


def repeated_starts(columns: Columns, key: np.ndarray, begin: np.ndarray, end: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of columns at which a repeated string of ``length`` begins: row, first column, column after the last.

    Row r has symbols in the columns begin[r] to end[r] - 1.  Only rows of the
    same key are compared.
    """
    n = len(key)
    order = np.argsort(key, kind="stable")
    group = np.cumsum(np.append(False, key[order][1:] != key[order][:-1])).astype(np.int64)
    common = np.zeros(n, dtype=np.int16)  # with the row before it in the order
    was = np.zeros(n, dtype=bool)
    until = np.zeros(n, dtype=np.int64)
    for c in range(columns.width - 1, -1, -1):
        symbol = columns.column(c).astype(np.int64) + 1
        symbol[c >= end] = 0  # nothing inserted yet: before all others
        symbol[c < begin] = 257  # complete: out of the way
        ranked = group * 258 + symbol[order]
        if (ranked[1:] < ranked[:-1]).any():
            moved = np.argsort(ranked, kind="stable")
        else:
            moved = np.arange(n)
        ranked = ranked[moved]
        live = (ranked % 258 > 0) & (ranked % 258 < 257)
        joined = np.flatnonzero(live & np.append(False, ranked[1:] == ranked[:-1]))
        longer = np.zeros(n, dtype=np.int16)
        if len(joined):
            span = np.stack([moved[joined - 1] + 1, moved[joined] + 1], axis=1).ravel()
            longer[joined] = np.minimum.reduceat(np.append(common, 0), span)[::2] + 1
        order, common = order[moved], longer  # groups stay where they are
        again = common >= length
        again[:-1] |= again[1:]
        now = np.zeros(n, dtype=bool)
        now[order] = again
        until[now & ~was] = c + 1
        if len(ended := np.flatnonzero(was & ~now)):
            yield ended, np.full(len(ended), c + 1), until[ended]
        was = now
    if len(ended := np.flatnonzero(was)):
        yield ended, np.zeros(len(ended), np.int64), until[ended]


def remove_repeated_bytes(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Documents without the bytes of any string of ``length`` bytes that starts somewhere else too.

    Takes ``doc_id`` and ``text``.  Returns for every row ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``
    (the remaining bytes; a cut may fall inside a character).  A null text is
    empty.  Every row counts as a text of its own, also rows without an id or
    with a repeated one.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("row", F.xxhash64("doc_id", "text"))

    def anchors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data, offsets = text_bytes(column)
        for first, last in slices(offsets, SENT_BYTES):
            lo = offsets[first]
            key, _, _, _, text = anchored_runs(data[lo : offsets[last]], offsets[first : last + 1] - lo, length)
            yield key, text + first

    spread = length - ANCHOR_BYTES

    def found_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            rows, told = batch.column(2).to_pylist(), batch.column(3)
            for k in range(len(offsets) - 1):
                own = data[offsets[k] : offsets[k + 1]]
                key, place, first, last, _ = anchored_runs(own, np.array([0, len(own)]), length)
                wanted = np.flatnonzero(np.isin(key, unpack(told[k].as_py())))
                bytes_ = own.tobytes()
                for at in range(0, len(wanted), 4096):
                    w = wanted[at : at + 4096]
                    yield rows[k], key[w].view(np.int64), first[w], spread + first[w] - place[w], [bytes_[a : b + length] for a, b in zip(first[w].tolist(), last[w].tolist())]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, first, _, cut in found_pieces(batches):
            yield pa.RecordBatch.from_arrays([pa.array(piece_codes(cut)), pa.array(np.full(len(cut), row)), pa.array(first)], ["piece", "row", "start"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for _, key, _, shift, cut in found_pieces(batches):
            code = piece_codes(cut)
            fresh, sent = [], []
            for i, c in enumerate(code.tolist()):
                times = seen[c] = seen.get(c, 0) + 1
                if times <= 2:  # the second shows that it repeats
                    fresh.append(i)
                    sent.append(cut[i] if times == 1 else None)
            if len(seen) > PIECES_REMEMBERED:
                seen = {}
            yield pa.RecordBatch.from_arrays([pa.array(key[fresh]), pa.array(code[fresh]), pa.array(shift[fresh].astype(np.int32)), pa.array(sent, pa.binary())], ["anchor", "piece", "shift", "bytes"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, kept = Columns(spread + length), []
        for batch in batches:
            if batch.num_rows:
                texts, shift = batch.column(3).to_pylist(), batch.column(2).to_numpy().astype(np.int64)
                columns.add(texts, shift)
                kept.append((batch.column(0).to_numpy(), batch.column(1).to_numpy(), shift, np.array([len(x) for x in texts]), batch.column(4).to_numpy() == 1))
        if kept:
            key, code, shift, size, single = (np.concatenate(x) for x in zip(*kept))
            whole = np.flatnonzero(~single)
            yield pa.RecordBatch.from_arrays([pa.array(code[whole]), pa.array(np.zeros(len(whole), np.int64)), pa.array(size[whole])], ["of", "first", "after"])
            for at, first, after in repeated_starts(columns, key, shift, shift + size, length):
                one = single[at]
                at, first, after = at[one], first[one], after[one]
                yield pa.RecordBatch.from_arrays([pa.array(code[at]), pa.array(first - shift[at]), pa.array(after - 1 + length - shift[at])], ["of", "first", "after"])
        columns.file.close()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            out = []
            for k, spans in enumerate(batch.column(3).to_pylist()):
                own, left, at, removed, runs = data[offsets[k] : offsets[k + 1]].tobytes(), [], 0, 0, 0
                stop = -1
                for span in sorted((x["start"], x["stop"]) for x in spans or ()):
                    if span[0] > stop:
                        left.append(own[max(at, 0) : span[0]])
                        runs += 1
                        removed -= span[0]
                        removed += span[1]
                    else:
                        removed += max(0, span[1] - stop)
                    at = stop = max(stop, span[1])
                out.append((len(own), removed, runs, b"".join(left) + own[at:]))
            cols = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))] if out else []
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *cols], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    repeated = shared_hashes(documents.select(F.col("row").alias("doc_id"), "text"), anchors, occurs_again)
    candidates = documents.join(repeated, F.col("row") == F.col("owner")).select("doc_id", "text", "row", "hashes")
    pieces = candidates.mapInArrow(texts, "anchor long, piece long, shift int, bytes binary").groupBy("piece").agg(
        F.first("anchor").alias("anchor"), F.first("shift").alias("shift"), F.first("bytes", ignorenulls=True).alias("bytes"), F.count("*").alias("times"))
    distinct = pieces.select("anchor", "piece", "shift", "bytes", "times").repartition("anchor")
    runs = distinct.mapInArrow(sort, "of long, first long, after long")
    found = candidates.mapInArrow(places, "piece long, row long, start long").join(runs, F.col("piece") == F.col("of"))
    spans = found.select("row", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("after")).alias("stop"))
    of_row = spans.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans")).withColumnRenamed("row", "of")
    joined = documents.join(of_row, F.col("row") == F.col("of"), "left").select("doc_id", "text", "row", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many bytes occur elsewhere too and a digest of what is left."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
