"""A click model on tag groups, and group likelihoods scored with its predictions.

Features are the non-NULL group labels of an impression, hashed into a sparse vector; the model
is MLlib's logistic regression, trained where the data lives.  The holdout is the latest UTC day
of impression times; everything else (NULL times included) trains the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.likelihood import register_likelihood_functions
from logsift.operators.tags import score_groups, tag_impressions
from logsift.session import run_folder
from logsift.sources.datasets import CLICK_FEATURES_DDL, read_table
from logsift.sources.hours import utc_date_of_epoch_seconds

NUM_FEATURES = 1 << 18


def tagged_with_day(spark: SparkSession, root: str) -> DataFrame:
    clicks = read_table(spark, root, "imp_clicks", CLICK_FEATURES_DDL)
    tagged = tag_impressions(clicks, extra=[F.col("implog.timestamp").alias("imp_ts")])
    return tagged.withColumns({
        "imp_day": utc_date_of_epoch_seconds(F.col("imp_ts")),
        "labels": F.filter("groups", lambda g: g.isNotNull()),
        "label": F.col("is_vldclk").cast("double"),
    })


def split_holdout(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, holdout): holdout rows fall on the latest impression day."""
    last_day = tagged.select(F.max("imp_day")).scalar()
    is_holdout = F.coalesce(F.col("imp_day") == last_day, F.lit(False))
    return tagged.where(~is_holdout), tagged.where(is_holdout)


def click_pipeline(reg: float = 0.03, max_iter: int = 20, width: int = NUM_FEATURES) -> Pipeline:
    """Logistic regression on every non-NULL label, hashed into ``width`` features."""
    return Pipeline(stages=[
        HashingTF(inputCol="labels", outputCol="features", numFeatures=width, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter,
                           elasticNetParam=0.0, standardization=False),
    ])


REG_GRID = (0.01, 0.03, 0.1, 0.3)


def fit_click_model(train: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit the pipeline, choosing the regularisation on a held-out fifth of the training rows
    by log loss, then refitting on all of them."""
    pipe = click_pipeline()
    lr = pipe.getStages()[-1]
    grid = ParamGridBuilder().addGrid(lr.regParam, list(REG_GRID)).build()
    evaluator = MulticlassClassificationEvaluator(metricName="logLoss", labelCol="label",
                                                  probabilityCol="probability")
    tvs = TrainValidationSplit(estimator=pipe, estimatorParamMaps=grid, evaluator=evaluator,
                               trainRatio=0.8, seed=seed, parallelism=len(REG_GRID))
    best = tvs.fit(train)
    metrics = list(best.validationMetrics)
    reg = REG_GRID[metrics.index(min(metrics))]
    return click_pipeline(reg=reg).fit(train)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("pred", vector_to_array("probability")[1]).drop("features", "rawPrediction",
                                                                               "probability", "prediction")


def train_and_predict(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train on earlier days, save the model, write holdout predictions as Parquet; return them."""
    out = out or run_folder(spark, "click_model")
    train, holdout = split_holdout(tagged_with_day(spark, root))
    # The iterative fits read a compact feature table from the shared folder rather than
    # re-deriving tags from the raw log, so a lost executor only re-reads Parquet.
    train.select("labels", "label").write.parquet(f"{out}/train")
    model = fit_click_model(spark.read.parquet(f"{out}/train"))
    model.write().overwrite().save(f"{out}/model")
    preds = predict(model, holdout).select("record_id", "log_hour", F.col("is_vldclk").alias("label"), "pred",
                                           "groups", "cost")
    preds.write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def click_model_train(spark: SparkSession, root: str) -> DataFrame:
    """Holdout-day impressions with their click label and predicted click probability."""
    return train_and_predict(spark, root).select("record_id", "log_hour", "label", "pred")


def scored_group_totals(preds: DataFrame) -> DataFrame:
    """Group totals per hour with real predictions, scored by binomial likelihood."""
    register_likelihood_functions(preds.sparkSession)
    p = F.col("pred")
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log1p(-p))
    rows = preds.select("log_hour", F.explode("groups").alias("group"), "label", "cost", p.alias("pred"),
                        loss.alias("loss"))
    totals = rows.groupBy("log_hour", "group").agg(
        F.count(F.lit(1)).alias("Nimp"), F.sum("pred").alias("sumPred"),
        F.sum("label").cast("bigint").alias("sumLabel"), F.sum("loss").alias("sumlogloss"),
        F.sum("cost").alias("sumCost"))
    return score_groups(totals).select("log_hour", "group", "Nimp", "sumPred", "sumLabel", "sumlogloss",
                                       "sumCost", "loglikelihood", "loglikelihoodratio")


def group_likelihood_scored(spark: SparkSession, root: str) -> DataFrame:
    """Tag groups of the holdout day scored with the model's predictions."""
    return scored_group_totals(train_and_predict(spark, root))
