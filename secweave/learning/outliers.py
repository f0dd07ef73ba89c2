"""Outlier detection within target asset classes, to catch incorrect mappings that pass every rule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.tokens import bucketize, tagged
from secweave.operators.lookups import lookup
from secweave.sources.scratch import materialize

MART_COLUMNS = """
    SECURITY_ID ASSET_CLASS_CODE _SRC_ASSET_CLASS_CODE _L1_MAPPING_METHOD SECURITY_TYPE BASE_CURRENCY
    COUPON_RATE MATURITY_DATE PRICE MARKET_CAP
""".split()

# In bits: 10 means the feature values are about 1,000 times less likely than those of a typical class member.
OUTLIER_THRESHOLD = 10.0


def _build_features(today: date) -> dict[str, Column]:
    return {
        "type": F.col("SECURITY_TYPE"),
        "currency": F.col("BASE_CURRENCY"),
        "coupon": bucketize("COUPON_RATE", 0, 2, 4, 6, 8, 12, 25),
        "years_to_maturity": bucketize(
            F.datediff("MATURITY_DATE", F.lit(today)) / 365.25, 0, 5, 15, 35
        ),
        "price": bucketize("PRICE", 0.01, 2, 20, 80, 120, 1000),
        "market_cap": bucketize("MARKET_CAP", 1e8, 2e9, 1e10, 2e11),
    }


def score_outliers(
    mart: DataFrame, today: date, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Score each mart row by the rarity of its feature values within its class (null if it has no class).

    `score` is the row's surprisal in bits minus the class average, so heterogeneous classes are not
    flagged more often than homogeneous ones. `rarest_term` is the feature value that contributes most,
    and `term_share` is its relative frequency in the class. The profile scales with the number of classes
    and feature values rather than securities, and rows are scored against it without being shuffled.
    """
    features = _build_features(today)
    features_df = materialize(
        mart.select(
            F.col("SECURITY_ID").alias("security_id"),
            F.col("ASSET_CLASS_CODE").alias("asset_class_code"),
            F.col("_SRC_ASSET_CLASS_CODE").alias("src_asset_class_code"),
            F.col("_L1_MAPPING_METHOD").alias("l1_method"),
            *(tagged(name, value).alias(name) for name, value in features.items()),
        )
    )
    profile = materialize(_build_class_profile(features_df, list(features)))
    enriched = features_df
    for name in features:
        feature_profile = profile.toDF("asset_class_code", name, f"{name}_rarity")
        enriched = lookup(
            enriched, feature_profile, ["asset_class_code", name], stored=True
        )
    rarities = [F.col(f"{name}_rarity") for name in features]
    score = F.round(sum(rarity["surprise"] for rarity in rarities), 6)
    return enriched.select(
        *features_df.drop(*features).columns,
        score.alias("score"),
        (score >= threshold).eqNullSafe(True).alias("is_unusual"),
        F.least(*rarities)["term"].alias("rarest_term"),
        F.least(*rarities)["share"].alias("term_share"),
    )


def _build_class_profile(features_df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Compute each feature value's relative frequency per class and its surprisal minus the class average."""
    counts = features_df.select(
        "asset_class_code", F.explode(F.array(*feature_cols)).alias("term")
    )
    counts = counts.groupBy(counts.columns).count()
    count = F.col("count")
    class_stats = counts.groupBy("asset_class_code").agg(
        (F.sum(count) / len(feature_cols)).alias("size"),
        (F.sum(count * F.log2(count)) / F.sum(count)).alias("typical"),
    )
    excess_surprisal = F.col("typical") - F.log2(count)
    rarity = F.struct(
        (count / F.col("size")).alias("share"),
        "term",
        excess_surprisal.alias("surprise"),
    )
    return lookup(counts, class_stats, "asset_class_code").select(
        "asset_class_code", "term", rarity.alias("rarity")
    )
