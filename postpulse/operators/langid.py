"""Post language identification with Spark ML.

Features are character bigrams and trigrams of the lower-cased text, with
links, mentions and hashtags removed (they are shared across languages), hashed
into fixed-size vectors; a multinomial Naive Bayes model is trained in one
distributed pass. The fitted pipeline is saved, so a streaming job can load it
and score new posts with ``transform``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame

CLEAN_SQL = """
SELECT *, split(concat(' ', trim(regexp_replace(regexp_replace(lower(text),
    '(https?://\\\\S+)|([@#]\\\\S*)', ' '), '[\\\\s\\\\p{Punct}\\\\p{N}]+', ' ')), ' '), '') AS chars
FROM __THIS__
"""


CONCAT_SQL = "SELECT *, concat(bi, tri) AS grams FROM __THIS__"


def fit(train: DataFrame, path: str | None = None, num_features: int = 1 << 16,
        smoothing: float = 0.5) -> PipelineModel:
    """Fit on ``text, lang`` rows; save the model to ``path`` (a new folder)
    when given.

    The saved pipeline needs only a ``text`` column and adds ``lang_pred``.
    """
    indexer = StringIndexer(inputCol="lang", outputCol="label").fit(train)
    stages = [
        SQLTransformer(statement=CLEAN_SQL),
        NGram(n=2, inputCol="chars", outputCol="bi"),
        NGram(n=3, inputCol="chars", outputCol="tri"),
        SQLTransformer(statement=CONCAT_SQL),
        HashingTF(inputCol="grams", outputCol="features", numFeatures=num_features),
        NaiveBayes(modelType="multinomial", smoothing=smoothing, featuresCol="features", labelCol="label"),
        IndexToString(inputCol="prediction", outputCol="lang_pred", labels=indexer.labels),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(train))
    if path:
        model.write().save(path)
    return model


def predict(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Add ``lang_pred`` to rows with a ``text`` column."""
    return model.transform(posts)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
