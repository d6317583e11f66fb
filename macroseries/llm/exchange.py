"""Find hashes that several texts share, without a row per hash.

Every task sorts the hashes of its texts, cuts them into buckets by value and
sends each bucket as one packed row.  A bucket sees all occurrences of its
hashes, so it can decide which to report; the reports go back to their texts,
again packed.  The number of buckets follows the number of input partitions,
so the memory of a task stays the same as data grow.

What a slice of texts can tell by itself it does not ask: repeats inside the
slice are reported at once, spread by text, and the bucket of a hash gets one
entry per slice.  So a passage that a third of all texts share does not gather
an entry of each of them in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS_PER_PARTITION = 8
#: Text whose hashes are sorted and sent together; more text makes the packed rows fewer and smaller.
SENT_BYTES = 4 << 20


def pack(values: np.ndarray, ascending: bool = True) -> bytes:
    """64-bit values as compressed byte planes, of their differences if they ascend."""
    values = values.view(np.int64)
    steps = np.diff(values, prepend=np.int64(0)) if ascending else values
    return zstandard.compress(np.ascontiguousarray(steps.astype("<i8").view(np.uint8).reshape(-1, 8).T), 1)


def unpack(packed: bytes, dtype=np.uint64, ascending: bool = True) -> np.ndarray:
    """The values that ``pack`` took."""
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(8, -1)
    steps = np.ascontiguousarray(planes.T).view("<i8").ravel()
    return (np.cumsum(steps, dtype=np.int64) if ascending else steps).view(dtype)


def _split(part: np.ndarray, n: int) -> Iterator[tuple[int, slice]]:
    """The runs of equal values of a sorted array of numbers below n."""
    edges = np.searchsorted(part, np.arange(n + 1))
    for k in np.flatnonzero(np.diff(edges)):
        yield int(k), slice(int(edges[k]), int(edges[k + 1]))


def _by_text(values: np.ndarray, owner: np.ndarray, n: int) -> list[tuple[int, bytes, bytes]]:
    """Reported hashes and their text ids, packed into n parts by text id."""
    part = owner % n
    order = np.lexsort((values, owner, part))
    values, owner, part = values[order], owner[order], part[order]
    return [(k, pack(values[s]), pack(owner[s], False)) for k, s in _split(part, n)]


def shared_hashes(
    texts: DataFrame,
    hashes: Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]],
    judge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Per text id the sorted, distinct hashes of it that ``judge`` reports.

    ``texts`` has columns ``doc_id`` (long) and ``text``.  ``hashes`` yields,
    slice by slice, hash values with the number of the text each comes from.
    ``judge`` gets the hashes of a bucket in ascending order with their text
    ids and returns which occurrences to report.  It must come to the same
    result when, of all occurrences in some of the texts, it sees only one in
    the text with the smallest id and has been asked about the others before.
    Rows without an id take no part.  The result has columns ``owner`` and
    ``hashes`` (packed).
    """
    n = max(8, BUCKETS_PER_PARTITION * texts.rdd.getNumPartitions())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for values, text in hashes(batch.column(1)):
                owner = ids[text]
                if not len(values):
                    continue
                order = np.argsort(values)
                values, owner = values[order], owner[order]
                told = judge(values, owner)
                rows = [(*row, True) for row in _by_text(values[told], owner[told], n)]
                first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
                values, owner = values[first], np.minimum.reduceat(owner, first)
                bucket = ((values >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
                rows += [(k, pack(values[s]), pack(owner[s], False), False) for k, s in _split(bucket.astype(np.int64), n)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.bool_()))], ["part", "hashes", "owners", "told"])

    def report(rows: pd.DataFrame) -> pd.DataFrame:
        before, asked = rows[rows["told"]], rows[~rows["told"]]
        values = np.concatenate([np.zeros(0, np.uint64), *map(unpack, asked["hashes"])])
        owner = np.concatenate([np.zeros(0, np.int64), *(unpack(x, np.int64, False) for x in asked["owners"])])
        order = np.argsort(values)
        values, owner = values[order], owner[order]
        told = judge(values, owner)
        now = pd.DataFrame(_by_text(values[told], owner[told], n), columns=["part", "hashes", "owners"])
        return pd.concat([before[now.columns], now])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.concatenate([unpack(x) for x in rows["hashes"]])
        owner = np.concatenate([unpack(x, np.int64, False) for x in rows["owners"]])
        order = np.lexsort((values, owner))
        values, owner = values[order], owner[order]
        new = np.ones(len(values), dtype=bool)
        new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        values, owner = values[new], owner[new]
        starts = np.flatnonzero(np.diff(owner, prepend=owner[0] - 1)) if len(owner) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(owner))
        return pd.DataFrame({"owner": owner[starts], "hashes": [pack(values[a:b]) for a, b in zip(starts, ends)]})

    sent = texts.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(send, "part int, hashes binary, owners binary, told boolean")
    told = sent.groupBy("part").applyInPandas(report, "part int, hashes binary, owners binary")
    return told.groupBy("part").applyInPandas(gather, "owner long, hashes binary")


def occurs_again(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Reports every hash with more than one occurrence."""
    same = values[1:] == values[:-1]
    out = np.zeros(len(values), dtype=bool)
    out[1:] |= same
    out[:-1] |= same
    return out


def seen_in_smaller_id(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Reports the occurrences of a hash in all but the text with the smallest id."""
    if not len(values):
        return np.zeros(0, dtype=bool)
    first = np.append(True, values[1:] != values[:-1])
    smallest = np.minimum.reduceat(owner, np.flatnonzero(first))
    return owner > smallest[np.cumsum(first) - 1]
