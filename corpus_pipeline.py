"""Prepare a document table for training: filter, deduplicate, decontaminate, pack.

``run(spark, tables_dir)`` takes ``documents.parquet`` through all stages. Each
stage writes Parquet to the shared checkpoint folder and the next one reads it,
so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.llm.contamination import without_contaminated
from adweave.llm.near_duplicates import first_of_each_class
from adweave.llm.packing import packed_pieces
from adweave.llm.queries import END_OF_DOCUMENT, tokenizer_path
from adweave.llm.repeats import without_repeats
from adweave.llm.textblock import use_small_batches
from adweave.llm.toxicity import fit_toxicity, labelled_examples, without_toxic
from adweave.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the nearest labelled examples do not call toxic."""
    use_small_batches(spark)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return without_toxic(docs, fit_toxicity(labelled_examples(docs, labels)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each class of near copies."""
    use_small_batches(spark)
    return first_of_each_class(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; ``n_chars`` follows the text."""
    use_small_batches(spark)
    rest = without_repeats(docs)
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    use_small_batches(spark)
    return without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each document's tokens in the training sequences."""
    use_small_batches(spark)
    return packed_pieces(docs, tokenizer_path(), END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
