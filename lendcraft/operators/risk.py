"""Credit-risk model: row preparation, fitting, scoring and evaluation.

The model predicts rejection: ``label`` is 1 when ``Loan_Status`` is exactly
``Rejected`` (other spellings count as 0), so ``Default_Probability`` is the
probability of rejection. The model is the unpenalized maximum-likelihood
logistic regression, fitted with Spark ML's generalized linear regression
(binomial family, logit link) by iteratively reweighted least squares: each
iteration is one pass that aggregates the small normal equations, and the
method converges quadratically, so the exact fit takes about ten passes over
the data where a quasi-Newton optimizer with line searches takes several times
more. Coefficients are on the raw feature scale; only they ever reach the
driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcraft import schemas
from lendcraft.functions import scoring, split
from lendcraft.operators import logistic

REJECTED = "Rejected"


def select_risk_features(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The model features and the status, with any key columns first."""
    return df.select(*(keys or []), *schemas.FEATURES, "Loan_Status")


def drop_incomplete(df: DataFrame, features: list[str] | None = None, status: bool = True) -> DataFrame:
    """Drop rows where a feature (or the status) is NULL or NaN."""
    cond = scoring.all_features_present(features)
    if status:
        cond = cond & F.col("Loan_Status").isNotNull()
    return df.where(cond)


def label_rejections(df: DataFrame, positive: str = REJECTED) -> DataFrame:
    """``label`` = 1 when the status equals ``positive`` exactly, else 0."""
    return df.withColumn(
        "label", F.when(F.col("Loan_Status") == positive, 1).otherwise(0)
    ).drop("Loan_Status")


def model_rows(loans: DataFrame, seed: int = split.DEFAULT_SEED) -> DataFrame:
    """Complete, labelled applications with their train/test side."""
    rows = label_rejections(drop_incomplete(loans.select("Application_Key", *schemas.FEATURES, "Loan_Status")))
    return rows.withColumn("split", split.split_label(F.col("Application_Key"), seed))


def split_train_test(
    rows: DataFrame, method: str = "hash", seed: int = split.DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """80/20 split: by key hash (reproducible) or by ``randomSplit``."""
    if method == "random":
        train, test = rows.randomSplit([0.8, 0.2], seed=seed)
        return train, test
    side = split.split_label(F.col("Application_Key"), seed)
    return rows.where(side == "train"), rows.where(side == "test")


def logistic_regression(
    features_col: str = "features",
    label_col: str = "label",
    max_iter: int = 100,
    tol: float = 1e-12,
) -> GeneralizedLinearRegression:
    """Unpenalized logistic regression with intercept, fitted by IRLS.

    ``regParam`` is 0, so the fit is maximum likelihood. The tolerance is far
    tighter than Spark's default; IRLS reaches it in a few more passes, so
    probabilities match an exact Newton solution closely.
    """
    return GeneralizedLinearRegression(
        featuresCol=features_col,
        labelCol=label_col,
        family="binomial",
        link="logit",
        solver="irls",
        maxIter=max_iter,
        tol=tol,
        regParam=0.0,
        fitIntercept=True,
    )


def risk_pipeline(features: list[str] | None = None, **lr_params) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features or schemas.FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, logistic_regression(**lr_params)])


def fit_risk_model(train: DataFrame, features: list[str] | None = None, **lr_params) -> PipelineModel:
    return risk_pipeline(features, **lr_params).fit(train)


def score_risk(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``Default_Probability`` (probability of label 1) and ``Risk_Flag``.

    The model's prediction is the fitted mean, the probability itself; the
    flag is 1 above one half, the usual classification threshold.
    """
    scored = model.transform(rows)
    return scored.withColumn("Default_Probability", F.col("prediction")).withColumn(
        "Risk_Flag", F.when(F.col("Default_Probability") > 0.5, 1.0).otherwise(0.0)
    ).drop("features", "prediction")


def coefficients(model: PipelineModel, features: list[str] | None = None) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    names = list(features or schemas.FEATURES)
    return [(scoring.INTERCEPT, float(lr.intercept))] + [
        (name, float(w)) for name, w in zip(names, lr.coefficients.toArray())
    ]


def coefficient_table(
    spark: SparkSession, model: PipelineModel, model_id: str, features: list[str] | None = None
) -> DataFrame:
    """The fitted model in the stored-model table format."""
    return stored_models(spark, {model_id: dict(coefficients(model, features))})


def stored_models(spark: SparkSession, models: dict[str, dict[str, float]]) -> DataFrame:
    """Models by id in the stored-model table format."""
    rows = [(model_id, feature, c) for model_id, coefs in models.items() for feature, c in coefs.items()]
    return spark.createDataFrame(rows, schemas.RISK_COEFFICIENTS)


def score_with_stored_model(
    df: DataFrame, coefs: dict[str, float], features: list[str] | None = None
) -> DataFrame:
    """``Default_Probability`` and ``Risk_Flag`` from stored coefficients."""
    p = scoring.probability(coefs, features)
    return df.withColumn("Default_Probability", p).withColumn(
        "Risk_Flag", F.when(F.col("Default_Probability") > 0.5, 1.0).otherwise(0.0)
    )


def test_auc(scored: DataFrame, label_col: str = "label") -> float | None:
    """Area under the ROC curve of ``Default_Probability``; None with one class.

    Spark's evaluator sorts the scores across the cluster; equal scores form one
    point of the curve, so a tie between a positive and a negative counts half.
    """
    counts = scored.agg(
        F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) == 0).alias("neg")
    ).first()
    if not counts["pos"] or not counts["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="Default_Probability", labelCol=label_col, metricName="areaUnderROC"
    )
    return float(evaluator.evaluate(scored.withColumn(label_col, F.col(label_col).cast("double"))))


def cross_validate(rows: DataFrame, penalties: list[float], folds: int) -> list[tuple[float, float | None]]:
    """Mean held-out area under the ROC curve of each penalty, over the folds that hold both labels.

    ``rows`` has a column ``fold`` and should be cached. All models are fitted
    together, and one more pass measures them all.
    """
    groups = frozenset(range(folds))
    tasks = [(i, fold) for i in range(len(penalties)) for fold in range(folds)]
    fitted = logistic.fit_many(rows, schemas.FEATURES, [logistic.Task(groups - {fold}, penalties[i]) for i, fold in tasks], group="fold")
    models = dict(zip(tasks, fitted, strict=True))
    scores = F.array(*(logistic.score_by_group({f: models[i, f] for f in range(folds)}, schemas.FEATURES, "fold") for i in range(len(penalties))))
    scored = rows.select("fold", "label", F.posexplode(scores).alias("penalty", "score"))
    means = {r["penalty"]: r["auc"] for r in logistic.areas(scored, ["penalty", "fold"]).groupBy("penalty").agg(F.avg("auc").alias("auc")).collect()}
    return [(penalty, means.get(i)) for i, penalty in enumerate(penalties)]


def fit_calibration(rows: DataFrame) -> IsotonicRegressionModel:
    """The non-decreasing function of ``score`` closest to ``label``; it adds ``Calibrated_Probability``.

    Equal scores are averaged first, so the fit sees each score once.
    """
    per_score = rows.groupBy("score").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    return IsotonicRegression(
        featuresCol="score", labelCol="label", weightCol="weight", predictionCol="Calibrated_Probability").fit(per_score)
