"""Transfer failure prediction from features available at send time."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log10,
    log2,
    timestamp_seconds,
    when,
)

from ledgermart.constants import DEFAULT_AS_OF, NANO
from ledgermart.functions.amounts import coalesce_zero
from ledgermart.functions.times import timestamp_lit, resolve_as_of
from ledgermart.operators.transfers import (
    get_transfer_attempts,
    wallet_tokens,
    with_token,
)
from ledgermart.relational.frames import literal_rows, union_all
from ledgermart.sinks.scratch import materialize
from ledgermart.sinks.table import TableSpec
from ledgermart.sinks.warehouse import Output, Warehouse
from ledgermart.sources.inputs import Inputs, Source

FAILURE_MODEL = "transfer_failure_model"
FAILURE_QUALITY = TableSpec(
    "transfer_failure_quality",
    """trained_until timestamp, transfers bigint, failures bigint, brier_score double,
    area_under_roc double""",
    key=("trained_until",),
)

FEATURES = (
    "log_value",
    "value_band",
    "amount_band",
    "operation",
    "jetton_master",
    "source_owner",
    "destination_owner",
)

# L2 regularisation strength, which limits the influence of owners with few examples.
PRIOR_STRENGTH = 2.0


def transfer_failure_model(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: datetime = DEFAULT_AS_OF,
    holdout_days: int = 7,
) -> DataFrame:
    """Train on older transfers and predict failure probabilities for the holdout period.

    The model is persisted and reloaded for scoring. Evaluation metrics are written alongside it.
    """
    inputs = Inputs.of(spark, source)
    warehouse = Warehouse.of(spark, output)
    cutoff = timestamp_lit(resolve_as_of(as_of) - timedelta(days=holdout_days))
    examples = materialize(
        build_transfer_examples(
            inputs["jetton_operations"],
            inputs["jetton_wallets"],
            inputs["chain_messages"],
        )
    )
    with warehouse.new_edition(FAILURE_MODEL) as model_path:
        fit_failure_model(examples.filter(col("sent_at") < cutoff)).save(model_path)

    model = PipelineModel.load(warehouse.current_edition(FAILURE_MODEL))
    scored = materialize(
        score_transfers(examples.filter(col("sent_at") >= cutoff), model)
    )
    warehouse[FAILURE_QUALITY].replace(
        _evaluate_predictions(scored).withColumn("trained_until", cutoff)
    )
    return scored


def build_transfer_examples(
    operations: DataFrame, wallets: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return msg_id, sent_at, failed and `FEATURES` for each transfer with a known outcome.

    Most failures occur when the attached value does not cover processing fees. This is a threshold
    effect, so the message value is encoded both as a number and as a fine-grained bucket.
    """
    labelled = operations.filter(col("successful").isNotNull())
    input_cols = ["wallet", "source_owner", "destination_owner", "amount", "sub_op"]
    attempts = get_transfer_attempts(labelled, "utime", "successful", *input_cols)
    return (
        with_token(attempts, wallet_tokens(wallets), "left")
        .join(messages.select("msg_id", "value"), "msg_id", "left")
        .withColumns(
            {
                "sent_at": timestamp_seconds("utime"),
                "failed": ~col("successful"),
                "log_value": coalesce_zero(log10(col("value") / (NANO / 10))),
                "value_band": coalesce_zero(floor(2 * log2("value"))).cast("string"),
                "amount_band": coalesce_zero(floor(log10("amount") / 3)).cast("string"),
                "operation": coalesce(col("sub_op").cast("string"), lit("none")),
            }
        )
        .select("msg_id", "sent_at", "failed", *FEATURES)
    )


def fit_failure_model(examples: DataFrame, num_features: int = 2**16) -> PipelineModel:
    """Fit a logistic regression on hashed features, so model size is independent of owner count.

    One featureless example per class is added so the fit is defined when a class is missing.
    """
    dummy_rows = literal_rows(
        examples.sparkSession, "failed boolean", [(False,), (True,)]
    )
    training = union_all([examples, dummy_rows]).withColumn(
        "label", col("failed").cast("int")
    )
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=num_features
        ),
        LogisticRegression(
            regParam=PRIOR_STRENGTH / training.count(),
            standardization=False,
            maxIter=40,
        ),
    ]
    return Pipeline(stages=stages).fit(training)


def score_transfers(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Score each transfer, returning msg_id, failed and failure_probability."""
    probability = vector_to_array(col("probability"))[1].alias("failure_probability")
    return model.transform(examples).select("msg_id", "failed", probability)


def _evaluate_predictions(scored: DataFrame) -> DataFrame:
    labelled = scored.withColumn("label", col("failed").cast("double"))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="failure_probability"
    ).evaluate(labelled)
    return labelled.agg(
        count("*").alias("transfers"),
        count_if("failed").alias("failures"),
        avg((col("failure_probability") - col("label")) ** 2).alias("brier_score"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )
