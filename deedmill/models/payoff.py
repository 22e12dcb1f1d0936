"""Early payoff prediction for mortgages."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.functions.dates import epoch_day
from deedmill.functions.text import empty_to_null, name_key
from deedmill.jobs import job
from deedmill.models.features import category, log_size, with_features
from deedmill.operators.versions import aggregate_current_rows
from deedmill.plans.lending.mortgages import with_satisfaction
from deedmill.sources.records import GRANTEE, GRANTOR, Records
from deedmill.sources.schemas import DOCUMENT_ID
from deedmill.sources.scratch import materialize_with_metrics, scratch_path
from deedmill.sources.tables import read_records

EARLY_PAYOFF_DAYS = 1825

# With this penalty, a lender's own history outweighs the overall rate after a few dozen mortgages.
_L2_PENALTY = 5.0


def build_mortgage_outcomes(records: Records) -> DataFrame:
    """Return mortgages with a positive amount, adding ``lender``, ``is_joint`` and ``paid_early``."""
    mortgages = with_satisfaction(records).filter("doc_amount > 0")
    role = F.col("party_type")
    parties = aggregate_current_rows(
        records.parties,
        F.min(F.when(role == GRANTEE, empty_to_null("name"))).alias("lender"),
        F.min(F.when(role == GRANTOR, empty_to_null("name"))).alias("first_borrower"),
        F.max(F.when(role == GRANTOR, empty_to_null("name"))).alias("last_borrower"),
    )
    days_to_payoff = epoch_day("satisfied_on") - epoch_day("recorded_filed")
    return mortgages.join(parties, DOCUMENT_ID, "left").select(
        *(DOCUMENT_ID, "recorded_filed", "borough", "doc_amount", "lender"),
        (F.col("first_borrower") != F.col("last_borrower")).alias("is_joint"),
        F.coalesce(days_to_payoff <= EARLY_PAYOFF_DAYS, F.lit(False)).alias(
            "paid_early"
        ),
    )


def predict_payoff(outcomes: DataFrame, from_year: int, to_year: int) -> DataFrame:
    """Predict the early payoff ``probability`` of mortgages from ``from_year`` to ``to_year``.

    Trains a logistic regression on earlier mortgages, using only features known at recording time:
    amount, borough, lender, and whether the loan is joint.
    """
    year = F.year("recorded_filed")
    label = F.col("paid_early").cast("double")
    outcomes, metrics = materialize_with_metrics(
        outcomes.filter(year <= to_year),
        rate=F.avg(F.when(year < from_year, label)),
        examples=F.count_if(year < from_year),
    )
    if metrics["rate"] in (None, 0, 1):
        base_rate = F.lit(0.5 if metrics["rate"] is None else metrics["rate"]).alias(
            "probability"
        )
        return outcomes.filter(year >= from_year).select(
            DOCUMENT_ID, "paid_early", base_rate
        )

    tokens = F.array(category("borough"), category("lender", name_key("lender")))
    features_df = with_features(
        outcomes, [log_size("doc_amount"), F.col("is_joint")], tokens, 4096
    )
    estimator = LogisticRegression(
        regParam=_L2_PENALTY / metrics["examples"], standardization=False, tol=1e-5
    )
    # A fitted model references the session through its training summary, so it cannot be
    # serialised to executors. Saving and reloading the model drops the summary.
    path = scratch_path(outcomes.sparkSession)
    estimator.fit(features_df.filter(year < from_year).withColumn("label", label)).save(
        path
    )
    model = LogisticRegressionModel.load(path)
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(features_df.filter(year >= from_year)).select(
        DOCUMENT_ID, "paid_early", probability
    )


@job
def mortgage_payoff_model(
    spark: SparkSession, data_dir: str, from_year: int = 2007, to_year: int = 2008
) -> DataFrame:
    """Predict whether a new mortgage will be satisfied within five years."""
    return predict_payoff(
        build_mortgage_outcomes(read_records(spark, data_dir)), from_year, to_year
    )
