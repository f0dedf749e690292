"""Jobs that train models and persist their parameters or evaluation metrics."""

import json
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from recurra.business import DEFAULT_AS_OF_DATE
from recurra.dataset import Dataset
from recurra.functions.dates import first_of_month
from recurra.models.churn import predict_churn
from recurra.models.segments import segment_accounts
from recurra.operators.risk_history import churn_training_set
from recurra.session import resolve_output_dir
from recurra.sources.files import HadoopDirectory
from recurra.sources.tables import write_table

CHURN_MODEL_REPORT_FILE = "churn_model.json"


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Predict each account's 60-day churn probability at the last three month ends with known outcomes.

    Those months are held out from training. The model weights and holdout metrics, alongside those of the four-flag
    baseline rule, are written to `churn_model.json`. The labelled examples are written to `churn_training_set/`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "models")
    examples_df = churn_training_set(Dataset(spark, data_dir).tables, as_of)
    examples_df = write_table(examples_df, f"{output_dir}/churn_training_set")
    forecast = predict_churn(
        examples_df, test_from=first_of_month(as_of, -3) - timedelta(1)
    )

    report = {
        "intercept": forecast.model.intercept,
        "weights": forecast.model.weights,
        "held_out_quality": [
            row.asDict() for row in sorted(forecast.quality.collect())
        ],
    }
    HadoopDirectory(spark, output_dir).write_text(
        CHURN_MODEL_REPORT_FILE, json.dumps(report, indent=2)
    )
    return forecast.predictions


def usage_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster accounts by feature usage, write the centroids to `segment_centres/`, and return the assignments."""
    dataset = Dataset(spark, data_dir)
    segmentation = segment_accounts(
        dataset.usage_events, dataset.customer_ids, segments
    )
    write_table(
        segmentation.centres,
        f"{resolve_output_dir(spark, output_dir, 'models')}/segment_centres",
    )
    return segmentation.members
