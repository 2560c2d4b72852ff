"""The operators applied to whole tables: every function takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orefleet.llm import (
    caps,
    filter_audit,
    minhash,
    mixing,
    ngrams,
    phrases,
    pieces,
    pseudonyms,
    secrets,
    token_files,
    toxicity,
)
from orefleet.llm.tables import read
from orefleet.session import fresh_folder

#: Vocabulary files in the folder that the environment variable TOKENIZER_DIR names.
PIECE_MODEL, WORD_TOKENIZER = "piece_bpe_32k.model", "word_bpe_49k.json"


def piece_model(folder: str | None = None) -> pieces.Pieces:
    return pieces.Pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def held_out() -> F.Column:
    """The fifth of all documents whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.Model:
    labels = read(spark, sf_dir, "labels").where(~held_out())
    return toxicity.train(
        read(spark, sf_dir, "documents"), labels.select("doc_id", F.col("toxic").alias("label"))
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted without the held-out fifth."""
    scores = toxicity.scored(read(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir))
    return scores.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, their spans, and a digest of the base kinds."""
    found = secrets.scanned(read(spark, sf_dir, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    of = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(spans, lambda s: s["kind"].isin(*secrets.BASE))
    return found.select(
        "doc_id",
        *[of(kind).alias(f"n_{kind}") for kind in secrets.BASE],
        F.sha2(secrets.digest(base).cast("binary"), 256).alias("base_sha256"),
        secrets.digest(spans).alias("spans"),
    )


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return caps.near_duplicates(read(spark, sf_dir, "embeddings"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    model = piece_model()
    docs = read(spark, sf_dir, "documents").select(
        "doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("before")
    )
    return pieces.decoded(pieces.encoded(docs, model), model, keep=True).select(
        "doc_id",
        F.size("pieces").alias("n_pieces"),
        "pieces",
        (F.xxhash64("text") == F.col("before")).alias("exact"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Block and slot of every document in a mix by the square root of the sources' sizes."""
    mix = mixing.mixed(read(spark, sf_dir, "documents").select("doc_id", "source", "text"))
    return mix.select("doc_id", "source", "block", "slot")


def private_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms.

    The key is taken from the Spark setting ``spark.orefleet.pseudonyms.key``.
    """
    key = spark.conf.get("spark.orefleet.pseudonyms.key", "unset")
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymized(docs, key)


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stupid-backoff score of every document against the rest of the corpus."""
    return ngrams.scored(read(spark, sf_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose word shingles are 75 % alike or more."""
    return minhash.near_duplicates(read(spark, sf_dir, "documents"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five quality filters remove from every language, in each of their orders."""
    failed = filter_audit.failures(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return filter_audit.interactions(failed)


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files, and find every document in them."""
    folder = fresh_folder(spark, "token-files")
    docs = read(spark, sf_dir, "documents")
    token_files.write(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return token_files.lookup(spark, folder, docs.select("doc_id")).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def frequent_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 best phrases of every language."""
    return phrases.collocations(read(spark, sf_dir, "documents"))
