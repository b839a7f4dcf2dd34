"""Default model: train on the training set without leaky columns, evaluate, score.

A Spark ML pipeline: categorical borrower and loan attributes are indexed (all in one pass) and
one-hot encoded,
numeric ones (amount, balance, rate, share of the amount still outstanding, cohort month) are
assembled with missing-value flags, and a logistic regression is fitted with distributed
L-BFGS over training rows checkpointed once, so its iterations do not rebuild the mart. The
label-defining arrears columns never enter the features.

Evaluation is the area under the ROC curve computed exactly (no score binning), with tied
scores counted half, by Spark's distributed binary-classification metrics.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.operators import datasets, lineage
from loanstar.plans.warehouse import report_mart
from loanstar.session import checkpoint_dir, store_rows

LABEL = "target_default"
CATEGORICAL = ("loan_product", "gender", "marital_status", "employment_status", "income_bracket", "region", "branch_type")
NUMERIC = ("disbursed_amt", "outstanding_bal", "interest_rate", "balance_share", "disbursement_month", "disbursement_year")


def with_features(rows: DataFrame) -> DataFrame:
    """Feature columns (``f_*``) beside the rows' own: numbers as doubles with NULL flags, the
    share of the amount outstanding, and categories with NULL as its own level."""
    share = F.col("outstanding_bal").cast("double") / F.nullif(F.col("disbursed_amt").cast("double"), F.lit(0.0))
    out = rows.withColumn("balance_share", share)
    for c in NUMERIC:
        out = out.withColumn(f"f_{c}_missing", F.col(c).isNull().cast("double")).withColumn(
            f"f_{c}", F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        )
    for c in CATEGORICAL:
        out = out.withColumn(f"f_{c}", F.coalesce(F.col(c), F.lit("(missing)")))
    return out.drop("balance_share")


def pipeline(reg_param: float = 0.01) -> Pipeline:
    """Indexing, encoding, assembling and a regularised logistic regression, unfitted."""
    indexer = StringIndexer(
        inputCols=[f"f_{c}" for c in CATEGORICAL], outputCols=[f"f_{c}_idx" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(inputCols=[f"f_{c}_idx" for c in CATEGORICAL], outputCols=[f"f_{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(
        inputCols=[f"f_{c}_vec" for c in CATEGORICAL] + [f"f_{c}" for c in NUMERIC] + [f"f_{c}_missing" for c in NUMERIC],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=reg_param, maxIter=50)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def train(training_rows: DataFrame) -> PipelineModel:
    """Fit the pipeline on labelled rows that carry no label-defining columns."""
    leaked = set(datasets.LEAKY_COLUMNS) & set(training_rows.columns)
    if leaked:
        raise ValueError(f"training rows carry label-defining columns: {sorted(leaked)}")
    checkpoint_dir(training_rows.sparkSession)
    rows = with_features(training_rows).withColumn(LABEL, F.col(LABEL).cast("double")).checkpoint()
    return pipeline().fit(rows)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``default_probability``, the model's probability of default."""
    scored = model.transform(with_features(rows))
    return scored.withColumn("default_probability", vector_to_array("probability")[1])


def evaluate(model: PipelineModel, testing_rows: DataFrame) -> DataFrame:
    """One row: rows scored, positives, and the exact ROC AUC (NULL when a class is absent)."""
    rows = testing_rows.drop(*[c for c in datasets.LEAKY_COLUMNS if c in testing_rows.columns])
    checkpoint_dir(testing_rows.sparkSession)
    scored = score(model, rows).select("default_probability", F.col(LABEL).cast("double")).checkpoint()
    counts = scored.agg(F.count(F.lit(1)).alias("rows"), F.sum(LABEL).alias("positives")).first()
    total, positives = int(counts["rows"]), int(counts["positives"] or 0)
    auc = None
    if 0 < positives < total:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="default_probability", labelCol=LABEL, metricName="areaUnderROC", numBins=0
        )
        auc = float(evaluator.evaluate(scored))
    spark = testing_rows.sparkSession
    return spark.createDataFrame([(total, positives, auc)], "rows bigint, positives bigint, auc double")


def save(model: PipelineModel, models_dir: str) -> str:
    """Store a fitted model in a new folder under ``models_dir`` and return its path."""
    path = f"{models_dir.rstrip('/')}/default-model-{lineage.new_load_id()}"
    model.write().save(path)
    return path


def load(path: str) -> PipelineModel:
    """A model stored by :func:`save`, ready to score."""
    return PipelineModel.load(path)


def coefficients(model: PipelineModel) -> DataFrame:
    """The fitted model as a table: one row per feature, plus the intercept."""
    lr = model.stages[-1]
    assembler = model.stages[-2]
    spark = SparkSession.getActiveSession()
    names = []
    for col in assembler.getInputCols():
        if col.endswith("_vec"):
            base = col[: -len("_vec")]
            label_base = base[len("f_"):]
            indexer = model.stages[0]
            labels = indexer.labelsArray[indexer.getOutputCols().index(f"{base}_idx")]
            names.extend(f"{label_base}={label}" for label in labels)
        else:
            names.append(col[len("f_"):])
    values = lr.coefficients.toArray().tolist()
    rows = [(n, float(v)) for n, v in zip(names, values)] + [("(intercept)", float(lr.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def labelled_rows(spark: SparkSession, staging_dir: str, as_of=None) -> DataFrame:
    """The mart rows of the training and testing windows, joined once and stored."""
    labelled = datasets.split_label(as_of).isin("training", "testing")
    return store_rows(report_mart(spark, staging_dir).where(labelled), "labelled-loans")


def train_default_model(spark: SparkSession, staging_dir: str, as_of=None) -> DataFrame:
    """Fit the default model on the leak-free training set; returns its coefficients."""
    mart = report_mart(spark, staging_dir)
    return coefficients(train(datasets.training_set(mart, as_of, drop_leaky=True)))


def evaluate_default_model(spark: SparkSession, staging_dir: str, as_of=None) -> DataFrame:
    """Fit on the leak-free training set, report ranking quality on the testing set."""
    labelled = labelled_rows(spark, staging_dir, as_of)
    model = train(datasets.training_set(labelled, as_of, drop_leaky=True))
    return evaluate(model, datasets.testing_set(labelled, as_of))


def score_inference_set(spark: SparkSession, staging_dir: str, as_of=None) -> DataFrame:
    """Every inference-set loan with the trained model's probability of default."""
    mart = report_mart(spark, staging_dir)
    model = train(datasets.training_set(mart, as_of, drop_leaky=True))
    scored = score(model, datasets.inference_set(mart))
    return scored.select(*datasets.INFERENCE_COLUMNS, "default_probability")
