"""The corpus jobs: each takes a session and the folder of the corpus tables and returns one table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.alignment import align_tokens, link_format, score_links
from tradelake.llm.chat import render_conversations
from tradelake.llm.hamming_search import nearest_codes, sign_code
from tradelake.llm.line_dedup import drop_repeated_lines
from tradelake.llm.line_rules import clean_lines, keeps_enough, too_short_or_repeated
from tradelake.llm.packing import pack_documents
from tradelake.llm.pieces import decode_pieces, encode_pieces, token_count
from tradelake.llm.quality import quality_score, train_quality_model
from tradelake.llm.runs import collapse_runs
from tradelake.llm.simhash import near_duplicates
from tradelake.llm.token_files import read_token_files, write_token_files
from tradelake.llm.vector_search import nearest_vectors
from tradelake.runtime import checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 ids: one row per piece, with a checksum of its ids."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), capacity=1024)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its lines are found in ten documents or more, and a digest of the text without them."""
    kept = drop_repeated_lines(table(spark, folder, "documents"), min_docs=10, min_chars=1, keep_first=False)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from the binary token files: its position, length and a checksum of its ids."""
    files = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(table(spark, folder, "documents"), files, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram pieces of every document."""
    documents = table(spark, folder, "documents")
    return documents.select("doc_id", token_count(spark, "text", tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram piece ids of every document, and whether decoding them gives the text back."""
    model = tokenizer_file("piece_bpe_32k.model")
    text = F.coalesce("text", F.lit(""))
    encoded = table(spark, folder, "documents").select("doc_id", text.alias("text"), encode_pieces(spark, "text", model).alias("ids"))
    return encoded.select("doc_id", "ids", (decode_pieces(spark, "ids", model) == F.col("text")).alias("decodes_to_text"))


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one begins with, as training text."""
    return render_conversations(table(spark, folder, "conversations"))


def nearest_binary_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows with the nearest binary codes, exactly, for every hundredth vector."""
    codes = table(spark, folder, "embeddings").select("vec_id", sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.where("vec_id % 100 = 0"), k=10)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(table(spark, folder, "documents"), shingle_words=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    embeddings = table(spark, folder, "embeddings")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 100 = 0"), k=10)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document. A third of the labels, chosen by a checksum of the id, is held out to measure it."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out")
    documents = table(spark, folder, "documents")
    model = train_quality_model(documents, table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out, quality_score(documents, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in every document, and whether it is kept once lines that break a rule are gone."""
    cleaned = table(spark, folder, "documents").select("doc_id", clean_lines("text").alias("c"))
    return cleaned.select(
        "doc_id",
        *[f"c.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        too_short_or_repeated(F.col("c")).alias("base_failed"),
        (~too_short_or_repeated(F.col("c")) & keeps_enough(F.col("c"))).alias("kept"),
        *[f"c.{name}" for name in ("n_lines", "n_punctuation", "n_navigation", "n_boilerplate")],
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how common their links are in all documents."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = align_tokens(table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    scored = score_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), link_format(*files))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def run_digest(documents: DataFrame) -> DataFrame:
    """Per document: its number of periodic runs, the longest one, and digests of all runs and of the collapsed text."""
    found = documents.select("doc_id", collapse_runs("text").alias("r"))
    # The smallest of these is the longest run; of equally long ones the first.
    ordered = F.transform("r.runs", lambda run: F.struct((-run["length"]).alias("minus"), run["start"].alias("start"), run["period"].alias("period")))
    lines = F.transform("r.runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    digests = found.select(
        "doc_id",
        F.size("r.runs").cast("long").alias("n_runs"),
        F.array_min(ordered).alias("top"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("r.text", 256).alias("collapsed_sha256"),
    )
    length = -F.col("top.minus")
    return digests.select(
        "doc_id",
        "n_runs",
        "top.start",
        length.alias("length"),
        "top.period",
        F.floor(1000 * length / F.col("top.period")).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
