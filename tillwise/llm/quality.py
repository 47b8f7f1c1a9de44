"""Quality filtering that rejects documents with high perplexity under a model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from tillwise.llm import corpus
from tillwise.llm.kneser_ney import KneserNeyModel, perplexity
from tillwise.operators.cuts import group_percentiles
from tillwise.operators.joins import lookup_null_safe
from tillwise.sources.scratch import materialize, replace_materialized

MAX_TRUSTED_DOCUMENTS = 2_000
# A text is memorised if this percentage of its highest-order n-grams was seen in training, which deflates its perplexity.
MEMORISED_PERCENT = 80


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRUSTED_DOCUMENTS
) -> DataFrame:
    """Sample up to ``max_documents`` training documents, by id hash, from those labelled ``quality`` 1."""
    trusted_ids = (
        labels.filter("quality = 1")
        .select("doc_id")
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_ids = trusted_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    return corpus.only(docs, materialize(sampled_ids, "trusted-ids"))


def _compute_thresholds(scores: DataFrame, percentile: int, margin: float) -> DataFrame:
    """Materialize each language's ``threshold``. Duplicates have equal perplexity, so grouping by it deduplicates them."""
    dedup_key = expr(
        f"if(100 * n_seen >= {MEMORISED_PERCENT} * n_tokens, NULL, perplexity) AS level"
    )
    distinct_scores = scores.groupBy("lang", dedup_key).agg(
        expr("max(perplexity) AS perplexity"), expr("min(doc_id) AS doc_id")
    )
    distinct_scores = materialize(distinct_scores.drop("level"), "perplexity-levels")
    percentiles = group_percentiles(
        distinct_scores, ("perplexity", "doc_id"), {"usual": percentile}, by=["lang"]
    )
    return replace_materialized(
        distinct_scores,
        percentiles.select("lang", (margin * col("usual")).alias("threshold")),
        "thresholds",
    )


def classify(
    docs: DataFrame, model: KneserNeyModel, percentile: int = 75, margin: float = 3.0
) -> DataFrame:
    """Return each document's ``perplexity``, the ``threshold`` for its ``lang``, and a ``kept`` flag.

    The threshold is ``margin`` times an exact, interpolated percentile of the perplexities in the language.
    A margin of 1 rejects a fixed fraction, however clean the corpus is; the default rejects only outliers.

    The percentile covers all documents, but equal perplexities count once, and all memorised texts together
    count once. Otherwise a heavily duplicated text would determine the threshold for its whole language.

    Documents exactly at the threshold are kept. A null language forms its own group, and a null text is treated as empty.
    Rows with a null id are dropped, and duplicate ids count once.
    """
    languages = corpus.select_texts(docs, "lang").select("doc_id", "lang")
    scores = materialize(
        languages.join(perplexity(docs, model), "doc_id"), "perplexities"
    )
    with_thresholds = lookup_null_safe(
        scores, _compute_thresholds(scores, percentile, margin), ["lang"]
    )
    return with_thresholds.withColumn("kept", expr("perplexity <= threshold"))
