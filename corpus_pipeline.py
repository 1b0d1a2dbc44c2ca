"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last return only ``DOCUMENT_COLUMNS``. Empty input produces empty output, long texts are
not truncated, and nulls in columns other than ``doc_id``, ``text`` and ``lang`` pass through.

    spark-submit corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, length

from cellarbook.llm.decontamination import find_contamination
from cellarbook.llm.language_id import identify_languages, train_language_profiles
from cellarbook.llm.line_dedup import LineDedupConfig, remove_repeated_lines
from cellarbook.llm.near_dedup import drop_near_duplicates
from cellarbook.llm.packing import pack_documents
from cellarbook.llm.queries import load_packing_encoder, read_table
from cellarbook.operators.joins import broadcast_if_small
from cellarbook.session import create_session
from cellarbook.sources.scratch import new_scratch_path, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# A text scores below this threshold if no language matches at least 10% of its profile.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or match none of the languages labelled in ``docs``.

    A null ``lang`` is filled with the prediction. If no row is labelled, there are no profiles to
    match and every text with a letter is kept. Rows are scored independently, regardless of id.
    """
    profiles = train_language_profiles(docs)
    if not profiles.languages:
        return docs.select(DOCUMENT_COLUMNS).filter(col("text").rlike(r"\p{L}"))
    scored = identify_languages(docs, profiles, carry=DOCUMENT_COLUMNS)
    matched = scored.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return matched.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each line that appears in ten or more documents.

    One copy of a heavily duplicated text is therefore retained. Documents that end up null or blank
    are dropped, and ``n_chars`` is recomputed. Rows with a null id keep all their lines.
    """
    cleaned = remove_repeated_lines(
        docs.select(DOCUMENT_COLUMNS), LineDedupConfig(min_documents=10)
    )
    with_lengths = cleaned.withColumn("n_chars", length("text").cast("bigint"))
    return with_lengths.filter(col("text").rlike(r"\S")).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (80% five-word shingle overlap).

    Identical rows are deduplicated. Rows with a null id and texts without words are not clustered.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of any document that covers at least half of a benchmark item.

    Null texts are kept. Rows with a null id are dropped because matches cannot be joined to them.
    """
    matches = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    contaminated_ids = broadcast_if_small(matches.select("doc_id").distinct())
    docs_with_id = docs.select(DOCUMENT_COLUMNS).filter(isnotnull("doc_id"))
    return docs_with_id.join(contaminated_ids, "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into cost-balanced 4,096-token sequences and return the pieces with their ids."""
    return pack_documents(docs, load_packing_encoder(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_scratch_path(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean and pack a corpus for training."
    )
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(create_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
