"""Machine learning jobs. The supervised jobs log evaluation metrics on held-out data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from secweave.learning import classes, linkage, outliers
from secweave.learning.classifier import compute_held_out_accuracy
from secweave.plans.staging import clean_asset_classes
from secweave.queries.context import TODAY, open_conversion
from secweave.sources.scratch import materialize

logger = logging.getLogger(__name__)


def _log_accuracy(scored_df: DataFrame, prediction_col: str) -> DataFrame:
    scored_df = materialize(scored_df)
    logger.info(
        "%s on held-out labels: %s",
        prediction_col,
        compute_held_out_accuracy(scored_df, prediction_col).first().asDict(),
    )
    return scored_df


def predict_target_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every security's target class from its description and terms."""
    layers = open_conversion(spark, data_dir)
    scored_df = classes.predict_target_class(
        layers["stage_securities"], layers["legacy_securities"]
    )
    return _log_accuracy(scored_df, "predicted_class")


def suggest_crosswalk_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a target for every source class, to help fill missing crosswalk entries and review existing ones."""
    layers = open_conversion(spark, data_dir)
    cleaned_df = clean_asset_classes(layers["asset_classes"])
    scored_df = classes.suggest_crosswalk_entries(
        layers["map_asset_classes"], cleaned_df
    )
    return _log_accuracy(scored_df, "suggested_class")


def link_legacy_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link legacy records to securities using only their names and terms."""
    layers = open_conversion(spark, data_dir)
    links_df = materialize(
        linkage.link_by_description(
            layers["legacy_securities"], layers["stage_securities"]
        )
    )
    logger.info(
        "proposed_id on held-out links: %s",
        linkage.evaluate_links(links_df).first().asDict(),
    )
    return links_df


def flag_unusual_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each converted security's terms relative to its target class."""
    return outliers.score_outliers(
        open_conversion(spark, data_dir).mart_columns(*outliers.MART_COLUMNS), TODAY
    )
