"""From raw documents to token ids for training, in five stages.

Each stage takes what the one before it has kept, written as Parquet, and all
but the last return the columns of the documents they get. Null texts count as
empty, and further columns pass through unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.credentials import find_credentials, redact
from aerolith.llm.mixture import mix_documents
from aerolith.llm.queries import SOURCE_WEIGHTS
from aerolith.llm.sentencepiece_codec import encode_pieces
from aerolith.llm.simhash import near_duplicate_groups
from aerolith.llm.toxicity import fit_toxicity, toxicity_score
from aerolith.sources.tables import read_table
from aerolith.workspace import job_dir


def _whole(docs: DataFrame) -> Column:
    """All columns of a document as one, so that they cannot clash with those that a stage adds."""
    return F.struct(*(docs[c] for c in docs.columns)).alias("document")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, learned from the labelled ones, does not call toxic.

    All documents stay unless there are labels of both kinds to learn from.
    """
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    least, most = labels.join(docs.select("doc_id"), "doc_id", "left_semi").agg(F.min("toxic"), F.max("toxic")).first()
    if least == most:
        return docs
    return docs.where(toxicity_score(F.col("text"), fit_toxicity(docs, labels)) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Ids may repeat or be missing: every row has a key of its own, which is
    stored with it, and a row without an id stays only if its whole group has none.
    """
    path = job_dir(spark, "keyed-documents", fresh=True)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("row"))
    docs.select(_whole(docs), "text", key.alias("key")).write.parquet(path)
    keyed = spark.read.parquet(path)
    groups = near_duplicate_groups(keyed.select("key", "text"), "key")
    chosen = groups.where("key.row = component_id.row").select(F.col("key.row").alias("chosen"))
    return keyed.join(chosen, F.col("key.row") == F.col("chosen"), "left_semi").select("document.*")


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by their kind."""
    found = docs.select(_whole(docs), find_credentials(F.col("text")).alias("found"))
    clean = found.select("document", redact(F.col("document.text"), F.col("found")).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast(docs.schema["n_chars"].dataType)}
    return clean.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them, up to twice.

    Rows that share an id are taken equally often.
    """
    copies = (mix_documents(docs, SOURCE_WEIGHTS, share=1.5, max_copies=2)
              .groupBy(F.col("doc_id").alias("taken")).agg(F.max("copies").alias("copies")).where("copies > 0"))
    rows = docs.select(_whole(docs))
    taken = rows.join(copies, F.col("document.doc_id").eqNullSafe(F.col("taken")))
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, by the model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", "lang", "source", encode_pieces(spark, F.col("text"), model).alias("pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("credentials", redact_credentials),
    ("mixture", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns what the last one makes."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_dir(spark, "corpus", fresh=True)
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
