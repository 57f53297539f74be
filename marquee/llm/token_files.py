"""Token ids in flat binary files that training jobs map into memory.

A data set is a folder with, per part, ``<name>.ids`` (all token ids of its documents, one
after another, little-endian unsigned integers) and ``<name>.offsets`` (signed 64-bit integers:
where each document starts within the part, then the part's length), and a Parquet table
``parts`` that says in which order the parts come and how many ids precede each.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.texts import Remembered, StretchModel, documents, keyed_bytes, slices, vocabulary_file
from marquee.session import fresh_folder

PARTS = "part int, name string, width int, first_id long, n_docs long, n_ids long"


#: How the vocabulary's pre-tokenizer cuts lower-cased text; white space is dropped.
STRETCH = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: The same for text that is all ASCII, where the standard library's faster expressions can say it.
ASCII_STRETCH = r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\x20\x09-\x0Da-z0-9]+"


class StretchEncoder:
    """Ids of texts under a lower-casing vocabulary; remembers the ids of stretches seen before."""

    def __init__(self, vocabulary: bytes, width: int):
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = np.dtype(f"<u{width}")
        self.split, self.split_ascii = regex.compile(STRETCH).findall, re.compile(ASCII_STRETCH).findall
        model = StretchModel(self.tokenizer)
        self.stretches = Remembered(lambda some: [np.array(model.ids(s), self.kind).tobytes() for s in some])

    def _plain(self, text: str) -> bool:
        """Whether lower-casing is all that the tokenizer does to the text before splitting it.

        A capital sigma's lower case depends on its place for Python, but not for the tokenizer.
        """
        return text.isascii() or ("\u03a3" not in text and is_normalized("NFC", text))

    def __call__(self, texts: list[str]) -> list[bytes]:
        plain = [self._plain(t) and not any(s in t for s in self.special) for t in texts]
        cut = [(self.split_ascii if t.isascii() else self.split)(t.lower()) if p else [] for t, p in zip(texts, plain, strict=True)]
        self.stretches.cover(cut)
        return [
            b"".join(map(self.stretches.__getitem__, c))
            if p
            else np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, self.kind).tobytes()
            for t, p, c in zip(texts, plain, cut, strict=True)
        ]


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes, width: int) -> StretchEncoder:
    return StretchEncoder(vocabulary, width)


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_token_files(
    docs: DataFrame,
    vocabulary: bytes,
    folder: str,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every text, append ``end_id`` to each and write the ids in ascending order of the key.

    ``folder`` must be reachable by all executors. Rows with equal keys follow each other in the
    order of their texts' hashes, null keys come first, null texts are empty. A task that runs
    again writes files of a new name; only the names in ``parts`` belong to the data set.
    """
    spark = docs.sparkSession
    highest = max(end_id, Tokenizer.from_str(vocabulary.decode()).get_vocab_size() - 1)
    width = 2 if highest < 1 << 16 else 4
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(shared.value, width), np.array([end_id], f"<u{width}").tobytes()
        store, root = _opened(folder)
        name, lengths, keys, part = uuid.uuid4().hex, [], [], None
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in slices(batches):
                part = batch.column("part")[0].as_py()
                keys.append(batch.column("doc_id"))
                for ids in encode([t.decode("utf-8", "replace") for t in batch.column("text").to_pylist()]):
                    out.write(ids + end)
                    lengths.append(len(ids) // width + 1)
        if not lengths:
            store.delete_file(f"{root}/{name}.ids")
            return
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
        with store.open_output_stream(f"{root}/{name}.offsets") as out:
            out.write(offsets.tobytes())
        with store.open_output_stream(f"{root}/{name}.keys") as out:
            table = pa.table({"doc_id": pa.chunked_array(keys)})
            with pa.ipc.new_file(out, table.schema) as writer:
                writer.write_table(table)
        row = {"part": part, "name": name, "width": width, "n_docs": len(lengths), "n_ids": int(offsets[-1])}
        yield pa.RecordBatch.from_pylist(
            [row], pa.schema([("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])
        )

    store, root = _opened(folder)
    store.create_dir(root, recursive=True)
    rows = keyed_bytes(docs, id_column, text_column).withColumn("tie", F.xxhash64("text"))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        rows.repartitionByRange(count, "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )
    # One row per part: as many as there are partitions, whatever the number of documents.
    parts = sorted(ordered.mapInArrow(run, "part int, name string, width int, n_docs long, n_ids long").collect())
    firsts = accumulate((p.n_ids for p in parts), initial=0)
    listed = [(p.part, p.name, p.width, first, p.n_docs, p.n_ids) for p, first in zip(parts, firsts, strict=False)]
    spark.createDataFrame(listed, PARTS).coalesce(1).write.parquet(f"{folder}/parts")


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """The file as an array: mapped into memory where it is a local file, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str, key: str = "long") -> DataFrame:
    """Every document of a data set: doc_id, start (ids of all documents before it), ids (binary, 32-bit)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _opened(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            path = f"{root}/{part['name']}"
            ids, offsets = _mapped(store, f"{path}.ids", f"<u{part['width']}"), _mapped(store, f"{path}.offsets", "<i8")
            with store.open_input_file(f"{path}.keys") as file:
                keys = pa.ipc.open_file(file).read_all().column("doc_id").combine_chunks()
            for at in range(0, part["n_docs"], 1000):
                cuts = offsets[at : at + 1001]
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.slice(at, len(cuts) - 1),
                        pa.array(cuts[:-1] + part["first_id"], pa.int64()),
                        pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    parts = spark.read.parquet(f"{folder}/parts")
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartitionByRange(count, "part").mapInArrow(run, f"doc_id {key}, start long, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in the shared folder and summarise what the files hold."""
    target, docs = fresh_folder(spark, "token-files"), documents(spark, folder)
    write_token_files(docs, vocabulary_file("word_bpe_49k.json"), target)
    read = read_token_files(spark, target, docs.schema["doc_id"].dataType.simpleString())
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
