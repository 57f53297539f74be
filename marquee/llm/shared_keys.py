"""Finding out which hashes occur in more than one place of a corpus, without a row per place.

Documents lie in chunks. Each chunk sends its distinct hashes, sorted and packed into one binary
value per bucket of the hash range; each bucket settles which of them are repeated, and answers
every chunk with a bit per hash in the same order. A hash that occurs everywhere so costs one entry
per chunk, and the answers need no keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

COLUMNS = "bucket int, chunk long, n int, hashes binary, marks binary"
SCHEMA = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("n", pa.int32()), ("hashes", pa.binary()), ("marks", pa.binary())])


def bucket_bits(docs: DataFrame) -> int:
    """Bits of a hash that choose its bucket: two to four buckets for each shuffle partition."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly, for they are cut into buckets by their highest bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def requests(chunk: int, hashes: np.ndarray, anchor: np.ndarray, bits: int, width: int = 8) -> list[dict]:
    """Rows that ask about the hashes of all places of a chunk.

    ``anchor`` tells which places can prove a repetition. With ``width`` 4 only 32 bits after the bucket's
    are sent, which is enough for a first filter.
    """
    if width == 4:
        hashes = hashes >> np.uint64(32 - bits)
    distinct, at, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    marks = (counts > 1).astype(np.uint8)
    marks[at[anchor]] |= 2
    high = (distinct >> np.uint64(8 * width if width == 4 else 64 - bits)).astype(np.int64)
    cuts = np.searchsorted(high, np.arange((1 << bits) + 1))
    sent = distinct.astype(f"<u{width}")
    return [
        {"bucket": b, "chunk": chunk, "n": int(z - a), "hashes": sent[a:z].tobytes(), "marks": marks[a:z].tobytes()}
        for b, (a, z) in enumerate(zip(cuts, cuts[1:], strict=False))
        if z > a
    ]


def note(chunk: int, content: np.ndarray, bits: int) -> dict:
    """Bits that the chunk gets back together with the answers; their buckets are negative."""
    return {"bucket": -1 - chunk % (1 << bits), "chunk": chunk, "n": len(content), "hashes": None, "marks": np.packbits(content).tobytes()}


def settled(crowd: int | None = None):
    """A function that answers the requests of one bucket, as ``answered`` tells."""

    def settle(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() < 0:
            return table
        sizes = table.column("n").to_numpy()
        parts = table.column("hashes").to_pylist()
        hashes = np.frombuffer(b"".join(parts), f"<u{len(parts[0]) // sizes[0]}")
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8)
        distinct, at, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        several, anchored = counts > 1, np.zeros(len(distinct), bool)
        several[at[marks & 1 > 0]] = True
        anchored[at[marks & 2 > 0]] = True
        hit = (several & anchored)[at]
        if crowd is not None:
            hit, sizes = np.column_stack([hit, (counts > crowd)[at]]).ravel(), 2 * sizes
        bits = [np.packbits(h).tobytes() for h in np.split(hit, np.cumsum(sizes)[:-1])]
        nothing = pa.nulls(len(bits), pa.binary())
        return pa.table([table.column("bucket"), table.column("chunk"), pa.array(sizes, pa.int32()), nothing, pa.array(bits, pa.binary())], schema=SCHEMA)

    return settle


def answered(asked: DataFrame, crowd: int | None = None) -> DataFrame:
    """Answer the rows of ``requests``: a bit per hash, set if an anchor has it and another place too.

    With ``crowd``, a second bit follows each: whether more than so many chunks have the hash.
    """
    return asked.groupBy("bucket").applyInArrow(settled(crowd), COLUMNS)


def read_answers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's answers in the order of its distinct hashes, and its note."""
    rows = sorted(table.select(["bucket", "n", "marks"]).to_pylist(), key=lambda r: r["bucket"])
    bits = {kind: [np.unpackbits(np.frombuffer(r["marks"], np.uint8), count=r["n"]) for r in rows if (r["bucket"] < 0) == kind] for kind in (False, True)}
    return tuple(np.concatenate([np.zeros(0, np.uint8), *bits[kind]]).astype(bool) for kind in (False, True))


def places_hit(hashes: np.ndarray, answers: np.ndarray, bits: int, width: int = 8) -> np.ndarray:
    """Per place of ``hashes``, as given to ``requests``, whether its hash was answered with yes."""
    if width == 4:
        hashes = hashes >> np.uint64(32 - bits)
    return answers[np.unique(hashes, return_inverse=True)[1]] if len(hashes) else np.zeros(0, bool)


class RangeHashes:
    """Hashes of any byte ranges of a text in constant time each, from sums of weighted powers."""

    BASE = 0x5851F42D4C957F2D
    _powers = np.ones(1, np.uint64), np.ones(1, np.uint64)
    _letters = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)

    def __init__(self, text: np.ndarray):
        if len(self._powers[0]) <= len(text):
            factors = np.ones((2, len(text) * 5 // 4 + 2), np.uint64)
            factors[0, 1:], factors[1, 1:] = self.BASE, pow(self.BASE, -1, 1 << 64)
            type(self)._powers = tuple(np.cumprod(factors, axis=1))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self._letters[text] * self._powers[0][: len(text)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self._powers[1][: len(self.sums)][starts])
