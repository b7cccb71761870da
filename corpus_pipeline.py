"""From raw documents to token ids, in four stages.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and returns those it keeps, with the columns of documents;
the last adds their token ids.  ``run`` writes every stage's result as
Parquet under the folder named by ``spark.checkpoint.dir`` and reads it again,
so a failure costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.byte_pairs import RANKS, decoded, encoded
from pulsewatch.llm.decontamination import find_leaks
from pulsewatch.llm.near_duplicates import near_duplicate_groups
from pulsewatch.llm.quality import ACCEPTED, fit_quality, training_labels
from pulsewatch.session import job_folder


BATCH_BYTES = 4 << 20


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; null texts are judged as empty ones."""
    labels = training_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(fit_quality(docs, labels).score("text") >= ACCEPTED)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near copies.

    Of rows with the same doc_id one stays.  Rows without doc_id all stay.
    """
    groups = near_duplicate_groups(docs).where("doc_id is not null").select("doc_id", "component_id")
    fate = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("first")).checkpoint()
    repeated = fate.where("rows > 1 and first = doc_id").select("doc_id")
    # Both lists are short beside the documents, so the texts seldom need a shuffle.
    single = docs.join(fate.where("rows > 1 or first < doc_id").select("doc_id"), "doc_id", "left_anti")
    return single.union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark; rows without doc_id stay."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids; ``text`` is what these decode to.

    Null texts become empty ones; columns named ``token_ids`` and ``n_tokens``
    are replaced.
    """
    # A task holds the texts, ids and decoded texts of a batch at once, so batches are bounded by size, too.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    ids = docs.withColumn("token_ids", encoded("text", ranks))
    return ids.withColumns({"text": decoded("token_ids", ranks).cast("string"), "n_tokens": F.size("token_ids")})


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    folder = job_folder(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
