"""From raw documents to token ids: quality rules, duplicates, repeated text, benchmark leaks, encoding.

Each stage takes the documents that the one before it kept and returns those that it keeps, with the
same columns. Rows are told apart by their content, so null and repeated keys do no harm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.byte_bpe import encode_texts
from marquee.llm.decontamination import find_benchmark_items
from marquee.llm.near_duplicates import near_duplicate_groups, stored
from marquee.llm.quality import fit_quality, quality_verdicts
from marquee.llm.repeated_substrings import remove_repeated_substrings
from marquee.llm.texts import documents, vocabulary_file

ROW = "__row"
#: Keys up to this number are sent to all tasks, at 8 bytes each; more are joined by a shuffle.
MOST_BROADCAST = 2_000_000
#: Repeated text of this many words goes, as does any of the operator's length in bytes.
REPEATED_WORDS = 51
#: Benchmark items of fewer words can stand in any text by chance; a document that holds one is kept.
LEAKED_WORDS = 8


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ROW is not in ``rejected``, without that column."""
    rejected = stored(rejected.select(ROW).distinct(), "rejected")
    small = rejected.count() <= MOST_BROADCAST
    return docs.join(F.broadcast(rejected) if small else rejected, ROW, "left_anti").drop(ROW)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed limits and are not anomalous."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    whole = docs.withColumn(ROW, F.struct(*docs.columns))
    return quality_verdicts(whole, model, ROW).where("kept").select("doc_id.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    numbered = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicate_groups(numbered, id_column=ROW)
    return _without(numbered, groups.where("NOT kept").select(F.col("doc_id").alias(ROW)))


def remove_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the passages of over 50 words that occur again elsewhere; those with nothing left go.

    A character that loses a part of its bytes at a cut is removed with it.
    """
    others = [name for name in docs.columns if name != "text"]
    left = remove_repeated_substrings(docs.withColumn(ROW, F.struct(*others)), id_column=ROW, words=REPEATED_WORDS)
    whole = F.col("kept").cast("string")
    cut = F.replace(F.make_valid_utf8(whole), F.lit("�"), F.lit(""))
    left = left.where("n_removed = 0 OR n_removed < n_bytes").withColumn("text", F.when(F.col("n_removed") > 0, cut).otherwise(whole))
    columns = {name: F.col(f"doc_id.{name}") for name in others} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.select(*(columns[name].alias(name) for name in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item of ``LEAKED_WORDS`` words or more; null and empty texts stay."""
    keyed = docs.withColumn(ROW, F.xxhash64("doc_id", "text"))
    found = find_benchmark_items(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), id_column=ROW)
    return _without(keyed, found.where(F.col("item_words") >= LEAKED_WORDS).select(F.col("doc_id").alias(ROW)))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    both = encode_texts(docs, vocabulary_file("byte_bpe_multi_50k.tiktoken"), decode=True)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_substrings", remove_repeated_text),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each one's result is kept in the shared folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
