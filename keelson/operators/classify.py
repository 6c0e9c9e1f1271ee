"""Text classification with Spark ML: hashed word and bigram features per text column, IDF
weights and logistic regression.

Tokenizing, hashing and fitting all run as Spark jobs over the partitioned training rows, so
the training set never passes through one machine. Each text column gets its own feature
block, so a word can weigh differently in a title than in an abstract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame


def _column_stages(col: str, features: int, bigrams: bool) -> tuple[list, list[str]]:
    filled = SQLTransformer(statement=f"SELECT *, coalesce({col}, '') AS _{col}_text FROM __THIS__")
    words = RegexTokenizer(inputCol=f"_{col}_text", outputCol=f"_{col}_w", pattern="\\W+", minTokenLength=1)
    stages = [filled, words, HashingTF(inputCol=f"_{col}_w", outputCol=f"_{col}_tf", numFeatures=features, binary=True)]
    stages.append(IDF(inputCol=f"_{col}_tf", outputCol=f"_{col}_idf"))
    outputs = [f"_{col}_idf"]
    if bigrams:
        stages += [
            NGram(n=2, inputCol=f"_{col}_w", outputCol=f"_{col}_b"),
            HashingTF(inputCol=f"_{col}_b", outputCol=f"_{col}_btf", numFeatures=features, binary=True),
        ]
        outputs.append(f"_{col}_btf")
    return stages, outputs


def fit_text_classifier(
    train: DataFrame,
    text_cols: Sequence[str],
    label: str = "label",
    features: int = 1 << 14,
    reg: float = 0.01,
    max_iter: int = 30,
    bigram_cols: Sequence[str] = ("title",),
) -> PipelineModel:
    """Fit a binary classifier of ``label`` (0 or 1) from the text of ``text_cols``."""
    stages: list = []
    blocks: list[str] = []
    for col in text_cols:
        s, outs = _column_stages(col, features, col in bigram_cols)
        stages += s
        blocks += outs
    stages.append(VectorAssembler(inputCols=blocks, outputCol="_features"))
    stages.append(LogisticRegression(featuresCol="_features", labelCol=label, regParam=reg, maxIter=max_iter))
    return Pipeline(stages=stages).fit(train)


def score_text(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, to ``df``'s columns."""
    scored = model.transform(df)
    return scored.select(*df.columns, vector_to_array("probability")[1].alias("score"))
