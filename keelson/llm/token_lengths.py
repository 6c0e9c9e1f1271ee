"""How many tokens a corpus has, in all and under any context limit.

Documents are encoded once and counted by length. That histogram is exact and has one row per
different length, so its running sums answer totals, quantiles and truncated totals for every
limit without another look at the texts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from keelson.llm.tokens import encode, load_encoding, tokenizer_json


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``n_tokens, documents`` of ``docs`` (``text``); a null or empty text has no token."""
    content = tokenizer_json(tokenizer)

    @F.pandas_udf(LongType())
    def count(texts: pd.Series) -> pd.Series:
        encoding = load_encoding(content)
        return pd.Series([len(encode(encoding, t)) for t in texts], dtype="int64")

    return docs.select(count("text").alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("documents"))


def length_report(histogram: DataFrame) -> DataFrame:
    """Totals for each length that occurs, taken as a context limit.

    ``documents_over`` and ``tokens_over`` count documents longer than ``n_tokens`` and all their
    tokens; ``truncated_tokens`` is what remains if every document is cut at ``n_tokens``;
    ``share_up_to`` is the share of documents that fit, so the smallest length with a share of at
    least q is the q-quantile. Limits between two lengths follow from the row below:
    ``truncated_tokens + (limit - n_tokens) * documents_over``.
    """
    longer = Window.orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("n_tokens") * F.col("documents")
    summed = histogram.withColumn("documents_over", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
    summed = summed.withColumn("tokens_over", F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
    everything = Window.partitionBy()
    total, all_tokens = F.sum("documents").over(everything), F.sum(tokens).over(everything)
    return summed.select(
        "n_tokens", "documents", "documents_over", "tokens_over",
        (all_tokens - F.col("tokens_over") + F.col("n_tokens") * F.col("documents_over")).alias("truncated_tokens"),
        ((total - F.col("documents_over")) / total).alias("share_up_to"),
    )
