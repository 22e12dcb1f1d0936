"""Lot classification and clustering based on tax-roll attributes."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.jobs import job
from deedmill.models.features import log_size, with_features
from deedmill.operators.frames import first_per_group
from deedmill.session import run_concurrently
from deedmill.sources.schemas import DOCUMENT_ID, LOT_KEYS, TAX_LOT_KEYS
from deedmill.sources.scratch import materialize, materialize_with_metrics
from deedmill.sources.tables import (
    select_code_list,
    read_code_lists,
    read_records,
    read_table,
)

HELD_OUT_BLOCK_DIVISOR = 5
SEGMENT_MEASURES = ("lotarea", "bldgarea", "unitsres", "assesstot")

_TYPE_NUMERIC_FEATURES = (
    *(
        "lotarea",
        "bldgarea",
        "comarea",
        "resarea",
        "officearea",
        "retailarea",
        "garagearea",
    ),
    *("factryarea", "numfloors", "unitsres", "unitstotal", "assesstot"),
)
_KMEANS_RUNS = 4


def label_lots(legals: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Set each lot's ``label`` to the most frequent valid property type across its documents."""
    valid_types = select_code_list(code_lists, "property_types", code="property_type")
    type_counts = (
        legals.join(valid_types, "property_type", "left_semi")
        .groupBy(*LOT_KEYS, "property_type")
        .agg(F.count_distinct(DOCUMENT_ID).alias("documents"))
    )
    top_types = first_per_group(
        type_counts, LOT_KEYS, [F.desc("documents"), "property_type"]
    )
    return top_types.drop("documents").toDF(*TAX_LOT_KEYS, "label")


def predict_property_types(tax_lots: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict every tax lot's property type with a decision tree.

    Whole blocks are held out of training to avoid leakage between similar neighbouring lots.
    """
    is_held_out = F.col("block") % HELD_OUT_BLOCK_DIVISOR == 0
    attributes = tax_lots.select(
        *TAX_LOT_KEYS, *_TYPE_NUMERIC_FEATURES, "landuse", "bldgclass"
    )
    lots, metrics = materialize_with_metrics(
        attributes.distinct().join(labels, TAX_LOT_KEYS, "left"),
        labels=F.collect_set(F.when(~is_held_out, F.col("label"))),
    )
    types = sorted(metrics["labels"])
    known_types = F.lit(types).cast("array<string>")
    if len(types) > 1:
        numeric_features = [
            *map(log_size, _TYPE_NUMERIC_FEATURES),
            F.col("landuse"),
            F.ascii("bldgclass"),
        ]
        features_df = with_features(lots, numeric_features)
        train_df = features_df.filter(
            ~is_held_out & F.col("label").isNotNull()
        ).withColumn("type_index", F.array_position(known_types, F.col("label")) - 1)
        tree = DecisionTreeClassifier(
            labelCol="type_index", maxDepth=10, minInstancesPerNode=3, seed=0
        )
        lots = tree.fit(train_df).transform(features_df)
    else:
        lots = lots.withColumn("prediction", F.lit(0))
    predicted_type = F.get(known_types, F.col("prediction").cast("int"))
    return lots.select(
        *TAX_LOT_KEYS,
        "label",
        is_held_out.alias("held_out"),
        predicted_type.alias("predicted_type"),
    )


def segment_lots(tax_lots: DataFrame, segments: int) -> DataFrame:
    """Cluster lots by the standardised logs of their areas, residential units and assessed value.

    Runs k-means with several seeds and keeps the model with the lowest training cost. ``distance``
    is the Euclidean distance to the centroid of the lot's final segment.
    """
    valid_lots = tax_lots.filter(
        " AND ".join(f"{name} >= 0" for name in SEGMENT_MEASURES)
    )
    log_features = valid_lots.select(
        *TAX_LOT_KEYS, *(F.log1p(name).alias(name) for name in SEGMENT_MEASURES)
    )
    log_features, metrics = materialize_with_metrics(
        log_features.distinct(),
        **{f"mean_{name}": F.avg(name) for name in SEGMENT_MEASURES},
        **{f"spread_{name}": F.stddev_pop(name) for name in SEGMENT_MEASURES},
    )
    feature_columns = [name for name in SEGMENT_MEASURES if metrics[f"spread_{name}"]]
    if not feature_columns:
        return log_features.select(
            *TAX_LOT_KEYS, F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )

    scaled = log_features.withColumns(
        {
            name: (F.col(name) - metrics[f"mean_{name}"]) / metrics[f"spread_{name}"]
            for name in feature_columns
        }
    )
    features_df = with_features(scaled, [F.col(name) for name in feature_columns])
    models = run_concurrently(
        tax_lots.sparkSession,
        lambda seed: KMeans(
            k=segments, seed=seed, tol=1e-2, predictionCol="segment"
        ).fit(features_df),
        range(_KMEANS_RUNS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered = best_model.transform(features_df)
    centroids = materialize(
        clustered.groupBy("segment").agg(
            *(F.avg(name).alias(f"mean_{name}") for name in feature_columns)
        )
    )
    squared_distance = sum(
        (F.col(name) - F.col(f"mean_{name}")) ** 2 for name in feature_columns
    )
    return clustered.join(centroids, "segment").select(
        *TAX_LOT_KEYS, "segment", F.sqrt(squared_distance).alias("distance")
    )


@job
def property_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict property types from the tax roll to impute missing values and check suspect ones."""
    legals = read_records(spark, data_dir).current().legals
    labels = label_lots(legals, read_code_lists(spark, data_dir))
    return predict_property_types(read_table(spark, data_dir, "tax_lots"), labels)


@job
def lot_segments(spark: SparkSession, data_dir: str, segments: int = 8) -> DataFrame:
    """Cluster tax lots into market segments by size, residential units and assessed value."""
    return segment_lots(read_table(spark, data_dir, "tax_lots"), segments)
