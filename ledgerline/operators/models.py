"""Spark ML baselines: sentence classifiers and an evidence scorer.

Fine-tuned language models are single-GPU trainers; here each task keeps its
inputs, outputs and metrics but trains a Spark ML pipeline, so fitting and
scoring are distributed like every other job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.retrieval import rank_scores, recall_at

TEXT_FEATURES = 1 << 14


def text_features(num_features: int = TEXT_FEATURES) -> Pipeline:
    """Lower-cased word tokens, hashed term counts, IDF weights."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"\W+", minTokenLength=1),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="features"),
    ])


def classifier(reg: float, max_iter: int, label: str = "label") -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features", labelCol=label, family="multinomial", regParam=reg, elasticNetParam=0.0,
        maxIter=max_iter, standardization=False, tol=1e-4,
    )


def fit_text_classifier(train: DataFrame, reg: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """TF-IDF features plus multinomial logistic regression, fitted on ``train`` (text, label)."""
    return Pipeline(stages=[*text_features().getStages(), classifier(reg, max_iter)]).fit(train)


def predictions(scored: DataFrame) -> DataFrame:
    """Label (first class of highest probability) and softmax confidence from a scored frame."""
    probs = vector_to_array(F.col("probability"))
    best = F.array_max(probs)
    return scored.withColumn("_probs", probs).withColumn(
        "pred", (F.array_position(F.col("_probs"), best) - 1).cast("int")
    ).withColumn("confidence", best)


class RecallEvaluator(Evaluator):
    """Recall of gold evidence among each report's first ``k`` candidates, ranked by a model's probability.

    ``gold``: the id and cand_key of all gold evidence of the reports that are scored.
    """

    def __init__(self, gold: DataFrame, k: int = 3) -> None:
        super().__init__()
        self.gold, self.k = gold, k

    def _evaluate(self, dataset: DataFrame) -> float:
        return recall_at(rank_scores(relevance(dataset)), self.gold, (self.k,)).first()[f"recall_at_{self.k}"] or 0.0


def relevance(scored: DataFrame) -> DataFrame:
    """report_id, cand_key and score, the probability of being evidence."""
    return scored.select(F.col("id").alias("report_id"), "cand_key", F.get(vector_to_array("probability"), 1).alias("score"))


def select_pair_scorer(pairs: DataFrame, held_out: DataFrame, feature_cols: Sequence[str], evaluator: Evaluator,
                       settings: Sequence[tuple[float, float]]) -> tuple[PipelineModel, list[float]]:
    """The relevance scorer that the evaluator rates best on ``held_out``, and the ratings of all settings.

    A setting is the strength of regularisation and its L1 share.  Of equals the first one is taken.
    """
    features = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    learner = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)
    train, held_out = features.transform(pairs).cache(), features.transform(held_out).cache()
    models, ratings = {}, [0.0] * len(settings)
    for k, model in learner.fitMultiple(train, [{learner.regParam: reg, learner.elasticNetParam: share} for reg, share in settings]):
        models[k], ratings[k] = model, evaluator.evaluate(model.transform(held_out))
    train.unpersist()
    held_out.unpersist()
    return PipelineModel([features, models[ratings.index(max(ratings))]]), ratings
