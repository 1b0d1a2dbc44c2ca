"""Queries that run each operator with its production settings on a folder of corpus tables.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from cellarbook.llm.decontamination import find_contamination, flag_contaminated
from cellarbook.llm.embedding_dedup import find_duplicate_vectors
from cellarbook.llm.encoding import Encoder, resolve_tokenizer_path
from cellarbook.llm.language_id import identify_languages, train_language_profiles
from cellarbook.llm.line_dedup import LineDedupConfig, remove_repeated_lines
from cellarbook.llm.near_dedup import NearDedupConfig, find_near_duplicates
from cellarbook.llm.packing import pack_documents
from cellarbook.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from cellarbook.llm.quality import classify_quality
from cellarbook.llm.token_counts import count_tokens, read_word_pieces
from cellarbook.llm.token_store import TokenStore, write_token_store
from cellarbook.sources.scratch import new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_packing_encoder(spark: SparkSession) -> Encoder:
    """Load the tokenizer for training sequences, with its end-of-document id."""
    return Encoder.from_file(
        spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2
    )


def perplexity_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and keep flag, training on high-quality, non-toxic text."""
    trusted_ids = read_table(spark, folder, "labels").filter(
        "quality = 1 and toxic = 0"
    )
    return classify_quality(read_table(spark, folder, "documents"), trusted_ids)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"), load_packing_encoder(spark)
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines found in ten or more documents and return line counts and a text checksum."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = remove_repeated_lines(
        docs, LineDedupConfig(min_documents=10, keep_first=False)
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and keep flag, using two-word shingles."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicates(docs, NearDedupConfig(shingle_words=2))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, read them back through its index and checksum each."""
    docs = read_table(spark, folder, "documents")
    store_path = new_scratch_path(spark)
    encoder = Encoder.from_file(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    write_token_store(docs, store_path, encoder)
    stored = TokenStore.open(store_path).read(docs)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that cover at least half of a benchmark item."""
    docs = read_table(spark, folder, "documents")
    return flag_contaminated(
        docs, find_contamination(docs, read_table(spark, folder, "benchmark"))
    )


def pseudo_likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by masked pseudo-likelihood under a model trained on the full corpus."""
    docs = read_table(spark, folder, "documents")
    return score_pseudo_likelihood(docs, train_masked_model(docs))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches, cluster and keep flag at 0.98 cosine similarity per label."""
    return find_duplicate_vectors(read_table(spark, folder, "embeddings"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the ids from training."""
    docs = read_table(spark, folder, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens by greedy word-piece matching on a 32,000-entry vocabulary."""
    vocabulary = read_word_pieces(resolve_tokenizer_path("piece_bpe_32k.model"))
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)
