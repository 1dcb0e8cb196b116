"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it kept.  All but the last return the columns of
the documents table; the last returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwatch.llm.decontamination import find_benchmark_passages
from roomwatch.llm.near_duplicates import grouped_texts
from roomwatch.llm.packing import packed_pieces
from roomwatch.llm.personal_data import mask_personal_data
from roomwatch.llm.toxicity import drop_toxic
from roomwatch.operators.broadcast import checked_broadcast
from roomwatch.session import run_dir
from roomwatch.sources.tables import read_table

# Words that a document must share with benchmark items to be dropped for it.
LEAST_SHARED_WORDS = 10


def _matched(docs: DataFrame, texts: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of the documents with ``texts(doc_id, text_id)``.

    Ids can be null or name several texts, so the text's hash has to match as well.
    """
    texts = texts.select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"))
    return docs.join(texts, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_text")), how)


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, with the least id; texts without words all stay."""
    texts = (grouped_texts(docs).where("n_shingles > 0").groupBy("doc_id", "text_id", "kept").agg(F.count("*").alias("rows"))
             .where("not kept or rows > 1").checkpoint())
    repeated, _ = checked_broadcast(texts.where("kept").select("doc_id", "text_id"))
    once = _matched(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return _matched(docs, texts, "left_anti").unionByName(once)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item.

    Items of a few words, such as a plain "yes", are no passage that tells.
    """
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return _matched(docs, found.where(F.col("n_hit") >= LEAST_SHARED_WORDS), "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; every document stays."""
    masked = mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of the remaining texts."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", keep_civil),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
