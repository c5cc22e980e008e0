"""A default-prediction model trained on older closed loans and checked on newer ones.

Features are only what is known when a loan is issued.  Text attributes are
indexed and one-hot encoded (unseen or missing values get their own slot);
numeric attributes are median-imputed and paired with a missing-value flag, so
no loan is dropped for a null.  A logistic regression is fitted with Spark ML,
which trains by distributed gradient aggregation, so the book never gathers
in one task.  Fitted models are saved as committed versions in the shared
folder and loaded for scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.bands import UNKNOWN
from loanbook.plans.analytics import auc
from loanbook.sources import store

C = F.col

CATEGORICAL = ["grade", "sub_grade", "purpose", "emp_length", "home_ownership", "verification_status", "addr_state"]
NUMERIC = ["loan_amnt", "term_months", "int_rate", "annual_inc", "dti", "fico_mid"]
TRAIN_LAST_YEAR = 2015
SCORE_DECIMALS = 6  # probabilities are binned to 1e-6 for the area under the curve


def features(df: DataFrame) -> DataFrame:
    """Model inputs: labelled text attributes, numeric attributes as doubles, missing flags."""
    cols = {c: F.coalesce(C(c), F.lit(UNKNOWN)) for c in CATEGORICAL}
    cols.update({c: C(c).cast("double") for c in NUMERIC})
    cols.update({f"{c}_missing": C(c).isNull().cast("double") for c in NUMERIC})
    return df.withColumns(cols)


def pipeline(reg_param: float = 0.001) -> Pipeline:
    idx = [f"{c}_idx" for c in CATEGORICAL]
    ohe = [f"{c}_vec" for c in CATEGORICAL]
    imp = [f"{c}_imp" for c in NUMERIC]
    flags = [f"{c}_missing" for c in NUMERIC]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=idx, outputCols=ohe, handleInvalid="keep"),
            Imputer(inputCols=NUMERIC, outputCols=imp, strategy="median"),
            VectorAssembler(inputCols=ohe + imp + flags, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=False, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="_label", regParam=reg_param, maxIter=100),
        ]
    )


def labelled(closed: DataFrame) -> DataFrame:
    """Model inputs of closed loans with the outcome to learn."""
    return features(closed).withColumn("_label", C("is_default").cast("double"))


def split(scored_closed: DataFrame, last_train_year: int = TRAIN_LAST_YEAR) -> tuple[DataFrame, DataFrame]:
    rows = labelled(scored_closed)
    return rows.where(C("issue_year") <= last_train_year), rows.where(C("issue_year") > last_train_year)


def default_probability(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """``loans`` with ``p_default``, the model's probability of default."""
    scored = model.transform(features(loans))
    return scored.withColumn("p_default", vector_to_array("probability")[1])


def train(scored_closed: DataFrame, model_dir: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit on older closed loans; return the model and a one-row comparison on newer ones.

    Columns: n_train, n_test, score_auc (risk points), model_auc.  When
    ``model_dir`` is given the fitted model is saved there as a new version.
    """
    train_rows, test_rows = split(scored_closed)
    model = pipeline().fit(train_rows)
    if model_dir is not None:
        path = store.new_version_path(model_dir)
        model.write().save(path)
        store.commit_version(scored_closed.sparkSession, path)
    predicted = default_probability(model, test_rows)
    score_auc = auc(test_rows, C("risk_points"), C("is_default")).select(C("auc").alias("score_auc"))
    model_auc = auc(predicted, F.round("p_default", SCORE_DECIMALS), C("is_default")).select(C("auc").alias("model_auc"))
    parts = [
        train_rows.agg(F.lit("n_train").alias("k"), F.count(F.lit(1)).cast("double").alias("v")),
        test_rows.agg(F.lit("n_test").alias("k"), F.count(F.lit(1)).cast("double").alias("v")),
        score_auc.select(F.lit("score_auc").alias("k"), C("score_auc").alias("v")),
        model_auc.select(F.lit("model_auc").alias("k"), C("model_auc").alias("v")),
    ]
    long = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    wide = long.groupBy().pivot("k", ["n_train", "n_test", "score_auc", "model_auc"]).agg(F.first("v"))
    summary = wide.select(
        C("n_train").cast("long").alias("n_train"),
        C("n_test").cast("long").alias("n_test"),
        "score_auc",
        "model_auc",
    )
    return model, summary


def load_latest(spark, model_dir: str) -> PipelineModel | None:
    path = store.current_version(spark, model_dir)
    return PipelineModel.load(path) if path else None
