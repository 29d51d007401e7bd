"""The operators of this package applied to the stored tables of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.credentials import STRONG_KINDS, find_credentials
from aerolith.llm.language_model import score_texts
from aerolith.llm.line_frequency import judge_documents
from aerolith.llm.manifest import build_manifest, check_rows, row_digest
from aerolith.llm.mixture import mix_documents
from aerolith.llm.nearest_vectors import nearest_vectors
from aerolith.llm.sentencepiece_codec import encode_and_verify
from aerolith.llm.shards import interleave
from aerolith.llm.simhash import near_duplicate_groups
from aerolith.llm.toxicity import fit_toxicity, toxicity_score
from aerolith.llm.url_classifier import judge_urls
from aerolith.llm.vector_codes import encode_vectors, fit_codebooks
from aerolith.operators.broadcast import bounded_broadcast
from aerolith.sources.tables import read_table
from aerolith.workspace import job_dir

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _fold(doc_id: Column) -> Column:
    """One of five folds, by the id's text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    weights = fit_toxicity(docs, labels.where(_fold(F.col("doc_id")) != 0))
    scored = docs.select("doc_id", (_fold(F.col("doc_id")) == 0).alias("held_out"),
                         toxicity_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts, all spans, and a digest of the certain ones."""
    found = read_table(spark, data_dir, "documents").select("doc_id", find_credentials(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    certain = of_kinds(*STRONG_KINDS)
    counts = [F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in STRONG_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of the ids is held out of training."""
    scored = score_texts(read_table(spark, data_dir, "documents"), _fold(F.col("doc_id")) != 1)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from every document for a mixture half as large again as the corpus."""
    mixed = mix_documents(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, share=1.5, max_copies=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether it is worth keeping."""
    return judge_documents(read_table(spark, data_dir, "documents"), with_text=False)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text again.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = read_table(spark, data_dir, "documents").select("doc_id", encode_and_verify(spark, F.col("text"), model).alias("encoded"))
    return encoded.select("doc_id", F.size("encoded.pieces").alias("n_pieces"), "encoded.pieces", "encoded.round_trip")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, for 24 shards that each hold the mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = interleave(docs, shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """An 8-byte code for every embedding, with its error and the error of all embeddings of its label."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    books = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    path = job_dir(spark, "vector-codes", fresh=True)
    encode_vectors(vectors, books).drop("embedding").write.parquet(path)
    codes = spark.read.parquet(path)
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(bounded_broadcast(labels), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document in a Merkle tree, checked against texts of which half have lost their line ends."""
    def digest(text: Column) -> Column:
        return row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)

    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", digest(F.col("text")).alias("leaf"), digest(changed).alias("found"))
    path = job_dir(spark, "row-digests", fresh=True)
    docs.write.parquet(path)
    checked = check_rows(build_manifest(spark.read.parquet(path)), "found")
    proof = F.sha2(F.lower(F.hex("proof")), 256)
    return checked.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root", "verified")
