"""Near-duplicate documents: min-hash signatures, a Hamming join over several indexes, exact confirmation.

A signature holds the low bits of ``SYMBOLS`` min-hashes and is cut into ``CHUNKS`` equal chunks. Two
signatures that differ in fewer than twice as many symbols as there are chunks have a chunk with one
error at most. For each chunk the join enumerates every place of that error and matches the other symbols, so it
finds all such pairs. Shingle sets of equal content are one node from the start, and no bucket is
expanded into its pairs: nodes are linked to the first node of their buckets, then groups to groups by one node of
each. Nodes that then still have near ones in other groups are compared in blocks, which return links only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shared_keys import RangeHashes, mixed
from marquee.llm.texts import documents, keyed_bytes, slices
from marquee.session import fresh_folder

CHUNKS, CHUNK_SYMBOLS = 9, 6
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Columns with one bit of every symbol each, and how many symbols may differ in these bits. At a
#: similarity of 0.8, one pair in 100,000 differs in more.
PLANES = ["bits_0", "bits_1", "bits_2", "bits_3"]
MOST_ERRORS = 24
#: Sets that a task compares with as many others at a time.
BLOCK_SETS = 512
_factors = np.random.default_rng(11).integers(1, 1 << 31, (2, SYMBOLS), np.uint32) * np.uint32(2) + np.uint32(1)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps do not repeat the work."""
    folder = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ascending within a text, and how many each text has.

    A text with fewer words than a shingle is one shingle as a whole; one without words has none.
    """
    split = [t.lower().split() for t in texts]
    counts = np.array([len(s) for s in split], np.int64)
    letters = np.frombuffer(b"".join(b" ".join(s) + b" " for s in split if s), np.uint8)
    starts = np.append(0, np.flatnonzero(letters == 32) + 1)
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    size = np.minimum(words, counts[text])
    firsts = np.flatnonzero(place + size <= counts[text])
    hashes = RangeHashes(letters)(starts[firsts], starts[firsts + size[firsts]])
    order = np.lexsort((hashes, text[firsts]))
    hashes, text = hashes[order], text[firsts][order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)]
    return hashes[new], np.bincount(text[new], minlength=len(texts))


def _signatures(rows: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, n_shingles, node (a hash of the whole set; null without shingles), symbols and PLANES."""

    places = np.int64(1) << np.arange(SYMBOLS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, counts = shingle_sets(batch.column("text").to_pylist(), words)
            some = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[some]
            node, symbols = np.zeros(len(counts), np.int64), np.zeros((len(counts), SYMBOLS), np.uint16)
            if len(some):
                node[some] = mixed(np.add.reduceat(mixed(hashes + np.uint64(1)), starts) + counts[some].astype(np.uint64)).view(np.int64)
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for k, (factor, step) in enumerate(_factors.T):
                    value = short * factor + step
                    value ^= value >> np.uint32(15)
                    least = np.minimum.reduceat(value * factor, starts)
                    symbols[some, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(node, mask=counts == 0),
                    pa.array([s.tobytes() for s in symbols], pa.binary()),
                    *(pa.array((symbols >> np.uint16(bit) & np.uint16(1)).astype(np.int64) @ places) for bit in range(len(PLANES))),
                ],
                ["doc_id", "n_shingles", "node", "symbols", *PLANES],
            )

    key = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {key}, n_shingles long, node long, symbols binary, {', '.join(f'{p} long' for p in PLANES)}")


def _bucket_keys(nodes: DataFrame) -> DataFrame:
    """For each node and chunk, a key for every place in which the chunk may differ."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                node = batch.column("node").to_numpy()
                symbols = np.frombuffer(b"".join(batch.column("symbols").to_pylist()), np.uint16).reshape(-1, SYMBOLS).astype(np.uint64)
                for left_out in range(SYMBOLS):
                    first = left_out // CHUNK_SYMBOLS * CHUNK_SYMBOLS
                    key = np.full(len(node), left_out + 1, np.uint64)
                    for k in range(first, first + CHUNK_SYMBOLS):
                        if k != left_out:
                            key = mixed(key * np.uint64(65_599) + symbols[:, k])
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(node)], ["key", "node"])

    return nodes.mapInArrow(run, "key long, node long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` of their union."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = (np.frombuffer(s.as_buffer(), np.uint32) for s in (left, right))
                if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
    both = first.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
    return both.select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """Group of every node in ``links`` (a, b): node and group, the smallest node it is connected with.

    Each pass moves every link to the smallest neighbour of its nodes, first from the larger
    neighbours and then from the smaller ones, until all nodes point to the smallest of their group.
    """

    def least_neighbour(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        return edges.join(least, "a")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges, before = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while (now := state(edges)) != before:
        before = now
        both_ways = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = least_neighbour(both_ways).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        near = least_neighbour(larger)
        smaller = near.select("a", F.col("least").alias("b")).unionAll(near.select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = stored(smaller.where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("group"))


def linked_parts(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the connected parts that rows and columns belong to (-1: without any link)."""
    rows, columns = np.full(links.shape[0], -1), np.full(links.shape[1], -1)
    for part in np.flatnonzero(links.any(axis=1)):
        front = np.array([part]) if rows[part] < 0 else np.zeros(0, np.int64)
        while len(front):
            rows[front] = part
            reached = np.flatnonzero(links[front].any(axis=0) & (columns < 0))
            columns[reached] = part
            front = np.flatnonzero(links[:, reached].any(axis=1) & (rows < 0)) if len(reached) else reached
    return rows, columns


def _open_buckets(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Nodes, with their groups, of the buckets that hold several groups: key, node, group, first_group."""
    labelled = buckets.select("key", "node").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    several = labelled.groupBy("key").agg(F.min("group").alias("first_group"), F.max("group").alias("last_group"))
    return stored(labelled.join(several.where("first_group <> last_group").drop("last_group"), "key"), "open-buckets")


def _with_main_group(rows: DataFrame, place: str) -> DataFrame:
    """Add the largest group of each place, which need not be compared with itself."""
    sizes = rows.groupBy(place, "group").count()
    return rows.join(sizes.groupBy(place).agg(F.max_by("group", F.struct("count", "group")).alias("main")), place)


def _with_near_ones(opened: DataFrame, percent: int) -> DataFrame:
    """The rows (key, node, group) that meet a node of another group with a near signature and a set of similar size."""
    left, right = opened.alias("l"), opened.alias("r")
    errors = [F.col(f"l.{p}").bitwiseXOR(F.col(f"r.{p}")) for p in PLANES]
    near = F.bit_count(errors[0].bitwiseOR(errors[1]).bitwiseOR(errors[2]).bitwiseOR(errors[3])) <= MOST_ERRORS
    # Sets can only share so much of their union if their sizes are as near.
    sizes = F.col("l.n_shingles"), F.col("r.n_shingles")
    near &= 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    near &= (F.col("l.key") == F.col("r.key")) & (F.col("l.group") != F.col("r.group"))
    others = left.where("l.group <> l.main").join(right, near, "left_semi")
    main = left.where("l.group = l.main").join(right.where("r.group <> r.main"), near, "left_semi")
    return others.unionAll(main).select("key", "node", "group")


def _linked_in_blocks(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the groups of each place, from comparing its nodes outside the main group with all others."""
    outside = F.col("group") != F.col("main")
    blocks = placed.groupBy("place").agg(F.ceil(F.count_if(outside) / BLOCK_SETS).alias("lefts"), F.ceil(F.count("*") / BLOCK_SETS).alias("rights"))
    rows = placed.join(blocks.where("lefts > 0"), "place").join(sets, "node")

    def dealt(side: str, own: str, other: str) -> DataFrame:
        number = F.pmod(F.xxhash64("node", F.lit(side)), own + "s").alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other + "s") - 1)).alias(other)
        return rows.where(outside if own == "left" else F.lit(True)).select("place", "node", "group", "shingles", F.lit(own == "left").alias("outside"), number, every)

    def compare(table: pa.Table) -> pa.Table:
        outside = table["outside"].to_numpy()
        node, group = table["node"].to_numpy(), table["group"].to_numpy()
        found = [np.frombuffer(s.as_buffer(), np.uint32) for s in table["shingles"]]
        size = np.array([len(s) for s in found])
        left, right = np.flatnonzero(outside), np.flatnonzero(~outside)
        links = np.zeros((len(left), len(right)), bool)
        if len(left) and len(right):
            known, codes = np.unique(np.concatenate([found[i] for i in right]), return_inverse=True)
            starts = np.cumsum(size[right]) - size[right]
            for row, i in enumerate(left):
                at = np.searchsorted(known, found[i]).clip(max=len(known) - 1)
                marked = np.zeros(len(known), np.int32)
                marked[at[known[at] == found[i]]] = 1
                shared = np.add.reduceat(marked[codes], starts)
                links[row] = (100 * shared >= percent * (size[i] + size[right] - shared)) & (group[right] != group[i])
        rows, columns = linked_parts(links)
        ends = [np.concatenate([node[left][rows >= 0], node[right][columns >= 0]]), node[left][np.concatenate([rows[rows >= 0], columns[columns >= 0]])]]
        return pa.table([pa.array(e, pa.int64()) for e in ends], ["a", "b"])

    both = dealt("left", "left", "right").unionByName(dealt("right", "right", "left"))
    return both.groupBy("place", "left", "right").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets of lower-cased word shingles share ``percent`` of their union;
    ``component_id`` is the smallest key that links lead to, and ``kept`` is true for the row with
    that key. Null texts and texts without words are linked with nothing. A row with a null key is
    kept only if it is alone, and has itself as component (null).
    """
    rows = keyed_bytes(docs, id_column, text_column)
    signed = stored(_signatures(rows, shingle_words), "signatures")
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(F.first("symbols").alias("symbols"))
    keys = _bucket_keys(nodes)
    in_bucket = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    buckets = stored(keys.join(in_bucket.where("first <> last").drop("last"), "key"), "buckets")

    found = buckets.select("node").distinct()
    one_each = signed.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(found, "node", "left_semi")
    chosen = rows.join(one_each.select(F.col("doc_id").alias("one")), F.col("doc_id").eqNullSafe(F.col("one")), "left_semi")
    sets = stored(_sets(chosen, shingle_words).dropDuplicates(["node"]), "shingles")

    # First a single link per node, to the smallest first node of its buckets: it settles most groups.
    pairs = buckets.groupBy("node").agg(F.min("first").alias("b")).select(F.col("node").alias("a"), "b").where("a <> b")
    links = stored(_confirmed(pairs, sets, percent), "confirmed")

    # Then the first and the last node of each group in a bucket with those of the bucket's first group.
    opened = _open_buckets(buckets, connected(links))
    ends = opened.groupBy("key", "group", "first_group").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    leading = ends.where("group = first_group").select("key", F.col("low").alias("first_low"), F.col("high").alias("first_high"))
    facing = ends.where("group <> first_group").join(leading, "key")
    pairs = facing.select("low", "first_low").unionAll(facing.select("high", "first_high")).toDF("a", "b").distinct()
    links = stored(links.unionAll(_confirmed(pairs, sets, percent)), "confirmed")

    # At last all pairs of a bucket in different groups. Only nodes with a near one in another group stay; they
    # are compared in blocks, so that texts which are all almost alike cost a row each, not a row per pair.
    opened = _open_buckets(buckets, connected(links)).drop("first_group")
    signs = signed.where("node IS NOT NULL").select("node", "n_shingles", *PLANES).dropDuplicates(["node"])
    near = stored(_with_near_ones(_with_main_group(opened, "key").join(signs, "node"), percent), "near")
    first = near.groupBy("key").agg(F.min("node").alias("b"))
    places = connected(near.join(first, "key").select(F.col("node").alias("a"), "b"))
    placed = near.select("node", "group").distinct().join(places.withColumnRenamed("group", "place"), "node", "left").withColumn("place", F.coalesce("place", "node"))
    groups = connected(links.unionAll(_linked_in_blocks(_with_main_group(placed, "place"), sets, percent)))

    members = signed.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    first = members.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    result = members.join(first, "group", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _sets(rows: DataFrame, words: int) -> DataFrame:
    """Per row its node and its sorted shingle hashes, cut to 32 bits."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, counts = shingle_sets(batch.column("text").to_pylist(), words)
            cuts = np.cumsum(counts)
            sets = [(h >> np.uint64(32)).astype(np.uint32).tobytes() for h in np.split(hashes, cuts[:-1])]
            some = np.flatnonzero(counts)
            node = mixed(np.add.reduceat(mixed(hashes + np.uint64(1)), (cuts - counts)[some]) + counts[some].astype(np.uint64)).view(np.int64) if len(some) else []
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array([sets[i] for i in some], pa.binary())], ["node", "shingles"])

    return rows.mapInArrow(run, "node long, shingles binary")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles; one of each is kept."""
    return near_duplicate_groups(documents(spark, folder), shingle_words=2)
