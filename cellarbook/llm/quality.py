"""Filter documents by per-language perplexity quantile under a model trained on trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, log, struct, xxhash64

from cellarbook.llm.batches import id_column, select_texts_with_id
from cellarbook.llm.kneser_ney import score_documents, train_model
from cellarbook.operators.joins import lookup_join
from cellarbook.sources.scratch import materialize

# Quantiles come from exact counts over perplexity bins 0.1% wide. A language has a few thousand
# bins regardless of its document count, so the largest language does not skew the window task.
_STEPS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityConfig:
    """Keep the ``keep_quantile`` fraction of each language with the lowest perplexity.

    The model is fitted on at most ``max_trusted`` trusted documents, sampled by id hash. Scale
    ``shards`` with it, at about one shard per 5,000 documents. The model memorizes its training
    documents, so they and their duplicates get far lower perplexities than any other document.
    """

    keep_quantile: float = 0.9
    max_trusted: int = 8000
    order: int = 3
    shards: int = 16


def classify_quality(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return one ``(doc_id, lang, n_words, perplexity, quantile, keep)`` row per document id.

    Every document is scored in full and counts towards the quantiles. ``quantile`` is the fraction
    of same-language documents with a lower perplexity, so ties are kept or dropped together. A null
    ``lang`` is treated as its own language. A null or blank text has a null perplexity and is not
    kept. Rows with the same id are aggregated, rows with a null id are dropped, and empty input
    returns no rows. Without any trusted text, all documents tie and are kept.
    """
    distinct_ids = trusted_ids.select(id_column()).dropna().distinct()
    sampled_ids = distinct_ids.orderBy(xxhash64("doc_id")).limit(config.max_trusted)
    trusted_texts = materialize(
        select_texts_with_id(docs).join(broadcast(sampled_ids), "doc_id", "left_semi")
    )
    scores = score_documents(
        docs, train_model(trusted_texts, config.order, config.shards)
    )

    language_rows = docs.filter(isnotnull("doc_id")).select(
        id_column(), col("lang").cast("string")
    )
    languages = language_rows.groupBy("doc_id").agg(F.min("lang").alias("lang"))
    ranked = _with_quantile(materialize(languages.join(scores, "doc_id", "left")))
    return ranked.withColumn(
        "keep", (col("quantile") < config.keep_quantile).eqNullSafe(True)
    )


def _with_quantile(scored: DataFrame) -> DataFrame:
    perplexity_bin = (
        F.round(log("perplexity") * _STEPS_PER_NAT).cast("int").alias("step")
    )
    binned = scored.withColumn("level", struct("lang", perplexity_bin))
    histogram = binned.filter(isnotnull("perplexity")).groupBy("level").count()
    lang_window = Window.partitionBy("level.lang")
    count_below = F.sum("count").over(lang_window.orderBy("level.step")) - col("count")
    quantiles = histogram.select(
        "level", (count_below / F.sum("count").over(lang_window)).alias("quantile")
    )
    return lookup_join(binned, quantiles, "level", "left").drop("level")
