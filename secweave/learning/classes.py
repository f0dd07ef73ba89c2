"""Predicting target classes for securities from their attributes, and for source classes from their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.functions.text import fill_null
from secweave.functions.tokens import extract_unigrams_and_bigrams, tagged
from secweave.learning.classifier import classify_held_out
from secweave.operators.ranking import first_per_key
from secweave.plans.target import DIRECT


def predict_target_class(securities: DataFrame, legacy: DataFrame) -> DataFrame:
    """Predict the class of each staged id from its description and attributes, excluding its class codes.

    Labels are the classes assigned manually on the legacy platform, for ids with exactly one distinct class.
    """
    code = F.col("asset_class_code")
    labels = legacy.groupBy("security_id").agg(
        F.when(F.min(code) == F.max(code), F.min(code)).alias("label")
    )

    # Issuers span many asset classes, so remove the issuer name to keep it from dominating the other features.
    text = F.replace(
        F.concat_ws(" | ", "security_name", "security_description"),
        fill_null("issuer", ""),
    )
    attribute_tokens = F.array(
        *(
            tagged(name, name)
            for name in ("security_type_code", "currency_iso", "country_iso")
        ),
        tagged("coupon", F.floor("coupon_rate")),
        tagged("size", F.floor(F.log10("market_cap") * 2)),
    )
    features = securities.dropna(subset="security_id").select(
        "security_id",
        "updated_at",
        text.alias("wording"),
        attribute_tokens.alias("terms"),
    )
    latest = first_per_key(
        features, ["security_id"], [F.desc_nulls_last("updated_at"), "wording", "terms"]
    )
    examples = latest.join(
        labels.hint("merge"), "security_id", "left"
    ).withColumnRenamed("security_id", "sec_id")
    return classify_held_out(
        examples,
        "sec_id",
        F.concat(extract_unigrams_and_bigrams("wording"), "terms"),
        "predicted_class",
    )


def suggest_crosswalk_entries(class_map: DataFrame, classes: DataFrame) -> DataFrame:
    """Suggest a target for each class in the class map from its name, description and root.

    Labels are the targets of classes with a direct crosswalk entry. A suggestion for an unlabelled
    class is a candidate new entry; one that contradicts the label flags the existing entry for review.
    """
    key = "src_asset_class_code"
    descriptions = classes.groupBy(F.col("asset_class_code").alias(key)).agg(
        F.min("asset_class_description").alias("description")
    )
    label = F.when(F.col("mapping_method") == DIRECT, F.col("tgt_asset_class_code"))
    examples = (
        class_map.dropna(subset=key)
        .join(descriptions.hint("merge"), key, "left")
        .withColumn("label", label)
    )
    text = F.concat_ws(" | ", "src_asset_class_name", "description")
    tokens = F.concat(
        extract_unigrams_and_bigrams(text),
        F.array(tagged("root", "src_top_level_name")),
    )
    return classify_held_out(examples, key, tokens, "suggested_class")
