"""The corpus operators applied to a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet``
and its companions, and returns the operator's result for the whole table.
Tokenizer files are looked up in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.llm import centroids, contamination, licences, near_duplicates, outliers, packing, repeats, shards, toxicity
from adweave.llm.textblock import use_small_batches
from adweave.session import new_work_dir

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
END_OF_TEXT = 49_407


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The vocabulary whose ids the packing queries write."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of each document among near copies of at least 0.8 similarity."""
    return near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document and whether the quality rules keep it."""
    return outliers.quality_verdicts(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to earlier ones that hold the same 50 bytes."""
    return repeats.removed_repeats(_table(spark, tables_dir, "documents"))


def token_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of 4,096 token ids with segment bounds and positions."""
    return packing.packed_matrices(_table(spark, tables_dir, "documents"), tokenizer_path(), END_OF_TEXT)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test items found in documents, with alignment scores."""
    return contamination.contaminated_documents(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each piece of each document in as few sequences as possible."""
    return packing.packed_pieces(_table(spark, tables_dir, "documents"), tokenizer_path(), END_OF_DOCUMENT)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from labels outside the held-out third."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(toxicity.labelled_examples(docs, _table(spark, tables_dir, "labels")))
    held_out = toxicity.held_out(F.col("doc_id"))
    return toxicity.toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and texts found in documents."""
    return licences.licence_scan(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding, how far it lies from the centroid, and the centroid's digest."""
    found = centroids.cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    rows = [(i, found.inertia[i], sum(found.inertia), digest) for i, digest in enumerate(digests)]
    summary = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.members.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of each document after a random shuffle into 16 shards of equal row count."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    folder = new_work_dir(spark, "shards")
    shards.write_shuffled(docs, folder)
    text = F.coalesce("text", F.lit(""))
    return shards.read_shards(docs, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
