"""The corpus operators applied to the tables ``documents``, ``benchmark`` and ``labels`` of a folder."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.additive_quality import fit_additive, labelled_sample, score_quality, text_features
from meterlake.llm.collocations import find_collocations
from meterlake.llm.decontamination import find_contamination
from meterlake.llm.importance import rate_documents
from meterlake.llm.languages import identify_languages, learn_profiles
from meterlake.llm.line_templates import drop_recurring_lines
from meterlake.llm.mixing import mix_sources
from meterlake.llm.near_duplicates import find_near_duplicates
from meterlake.llm.packing import pack_documents
from meterlake.llm.repeated_passages import remove_repeats
from meterlake.llm.resampling import resample
from meterlake.llm.shards import shard_records
from meterlake.llm.tables import read, stored
from meterlake.llm.toxicity import TOXIC, learn_toxicity, toxicity


def fold(parts: int) -> Column:
    """Part of the documents that a row belongs to, from its id; null ids are in part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def word_count() -> Column:
    """Words of the text; they end at white space."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def sized_records(docs: DataFrame) -> DataFrame:
    """Add what sharding needs: ``size`` in bytes with 16 for the record itself, ``text_crc32`` and ``key``, equal for equal texts."""
    added = {"size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16, "text_crc32": F.crc32(F.coalesce("text", F.lit(""))), "key": F.xxhash64("text")}
    return docs.withColumns(added)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    return find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Keep documents that read more like those labelled good than like the whole corpus."""
    return rate_documents(read(spark, folder, "documents"), read(spark, folder, "labels").where("quality = 1"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from four fifths of the documents; the rest is held out."""
    docs = read(spark, folder, "documents")
    found = identify_languages(docs, learn_profiles(docs.where(fold(5) != 0)))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learnt from labels of four fifths of the documents."""
    features = stored(text_features(read(spark, folder, "documents")), "text-features")
    labels = read(spark, folder, "labels").where(fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(features, fit_additive(*labelled_sample(features, labels, limit=20_000)))
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from three quarters of the toxic labels and unlabelled text."""
    docs = read(spark, folder, "documents")
    model = learn_toxicity(docs.where(fold(4) != 2), read(spark, folder, "labels").where(fold(4) != 2))
    scores = docs.select("doc_id", toxicity(model, F.col("text")).alias("score"))
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their three-word shingles."""
    return find_near_duplicates(read(spark, folder, "documents"), length=3, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the text without them."""
    found = remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that recur across the corpus."""
    return drop_recurring_lines(read(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of near-equal bytes; equal texts lie together where they fit."""
    records = stored(sized_records(read(spark, folder, "documents").select("doc_id", "text")).drop("text"), "records")
    return shard_records(records).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = read(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    mixed = mix_sources(stored(docs, "sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words are distributed like those of the benchmark items."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def ids_crc32(ids: str) -> Column:
    """CRC-32 of token ids as little-endian 32-bit numbers."""

    @F.arrow_udf("long")
    def digest(ids: pa.Array) -> pa.Array:
        values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_pylist()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return digest(ids)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens, and a digest of its ids.

    ``tokenizers`` is a folder of vocabulary files, by default that of TOKENIZER_DIR.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(read(spark, folder, "documents"), vocabulary, end=1)
    return pieces.select("doc_id", "start", F.size("ids").cast("long").alias("length"), ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return find_collocations(read(spark, folder, "documents"))
