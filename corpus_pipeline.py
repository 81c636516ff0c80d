"""From raw documents to tokens: five stages, each written as Parquet before the next.

Toxic documents go, passages that earlier documents have are cut out, one
document of each group of near-duplicates stays, documents that contain
benchmark passages go, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.benchmark_overlap import benchmark_overlap
from shoplens.llm.byte_pairs import encode, read_ranks
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.repeated_lines import remove_repeated_lines
from shoplens.llm.store import documents, stored
from shoplens.llm.toxicity import held_out, score_toxicity
from shoplens.sources.tables import read_table

TOXIC_FROM = 0.5


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is among the ``rejected``."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return _without(docs, score_toxicity(docs, labels).where(F.col("score") >= TOXIC_FROM))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_repeated_lines(docs).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids; ``intact`` says that decoding gives the text back."""
    coded = encode(docs, read_ranks(), decoded=True)
    return coded.select(*docs.columns, "token_ids",
                        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
