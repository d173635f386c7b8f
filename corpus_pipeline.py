"""From raw documents to the shards of a training corpus.

Every stage takes (spark, docs, folder), where ``docs`` is what the stage before
left and ``folder`` holds the tables ``benchmark`` and ``labels``. All stages but
the last return the columns of ``docs``. Null and empty texts pass every filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.decontamination import find_contamination
from meterlake.llm.mixing import mix_sources
from meterlake.llm.near_duplicates import find_near_duplicates
from meterlake.llm.queries import sized_records, word_count
from meterlake.llm.shards import shard_records
from meterlake.llm.tables import read, stored
from meterlake.llm.toxicity import TOXIC, learn_toxicity, toxicity


def _whole() -> Column:
    """All columns as one, apart from those that a stage adds."""
    return F.struct("*").alias("document")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that count as toxic; those without text stay, whatever the score of no words."""
    model = learn_toxicity(docs, read(spark, folder, "labels"))
    return docs.where((F.coalesce("text", F.lit("")) == "") | (toxicity(model, F.col("text")) < TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one of smallest id.

    Of repeated rows (equal id and text) one stays. A document of null id stays
    unless another of null id has its text.
    """
    copies = find_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_contamination(docs.select("text", _whole()), read(spark, folder, "benchmark"), keep="document")
    return found.where("not contaminated").select("document.*")


def repeat_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of words; a copy is a row."""
    mixed = mix_sources(docs.select("doc_id", "source", word_count().alias("size"), _whole()))
    return mixed.select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document and its place there; columns of these names are replaced."""
    docs = docs.drop("shard", "slot")
    records = sized_records(docs.select("doc_id", "text", _whole())).drop("text", "text_crc32")
    return shard_records(records).select("document.*", "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", repeat_to_targets),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
