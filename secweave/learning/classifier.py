"""A cross-fitted naive Bayes classifier over bags of tokens."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.text import fill_null
from secweave.operators.lookups import lookup
from secweave.operators.skew import mark_subset_of
from secweave.sources.scratch import materialize
from secweave.sources.sizes import measure_size, row_bytes_sql

NUM_FOLDS = 4
SMOOTHING = 0.05

# Each word also appears in two bigrams, and attributes correlate with the words, so naive Bayes overcounts
# evidence by about this factor. Dividing by it roughly calibrates the confidence to the observed accuracy.
TOKEN_REDUNDANCY_FACTOR = 3.5

# Number of unseen tokens per label assumed for smoothing. This is not a vocabulary limit; it keeps a label
# with very few rows from scoring highly on every text.
UNSEEN_TOKENS = 2**14

# Added to every row, so its counts equal the row counts per label.
PRIOR_TOKEN = ""

# Key columns of the model table.
MODEL_KEY = ["fold", "token"]

# Aggregating and ranking this many sums, one per row and candidate, uses under 100 MB per task.
SUMS_PER_TASK = 250_000


def classify_held_out(
    df: DataFrame, key: str, tokens: Column, prediction_col: str
) -> DataFrame:
    """Return each `key` with its `label` (if any), an out-of-fold prediction, and a `confidence` from 0 to 1.

    Labelled rows are split into folds, and unlabelled rows form one extra fold. Each fold is scored by a
    model trained on the other folds. With no training data, prediction and confidence are null. The
    model is a table joined to the input, so it scales to any number of labels and tokens. A row's
    candidates are the labels that share a token with it, plus the most frequent label.
    """
    distinct_tokens = F.array_distinct(
        F.array_append(F.coalesce(tokens, F.array()), PRIOR_TOKEN)
    )
    examples = materialize(df.select(key, "label", distinct_tokens.alias("tokens")))
    fold = F.when(F.col("label").isNull(), NUM_FOLDS).otherwise(
        _assign_folds(examples.dropna(subset="label"), key)
    )
    features = examples.select(
        key,
        "label",
        fold.alias("fold"),
        (F.size("tokens") - 1).alias("length"),
        "tokens",
    )
    num_sums = measure_size(examples).rows * examples.select("label").distinct().count()
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, num_sums // SUMS_PER_TASK + 1
    )
    model, label_stats = _fit(_uses(features).dropna(subset="label"), num_partitions)

    weight_sums = _sum_weights(features, key, model, num_partitions)
    log_likelihood = (
        F.col("log_prior") + F.col("length") * F.col("log_unseen") + F.col("weight")
    )
    scored_candidate = F.when(
        F.col("candidate").isNotNull(),
        F.struct((-F.round(log_likelihood, 9)).alias("cost"), "candidate"),
    )
    ranked = (
        lookup(weight_sums, label_stats, ["fold", "candidate"])
        .groupBy(key, "label")
        .agg(F.sort_array(F.collect_list(scored_candidate)).alias("rivals"))
    )
    best = F.get("rivals", 0)
    normalizer = F.aggregate(
        "rivals",
        F.lit(0.0),
        lambda acc, x: acc
        + F.exp((best["cost"] - x["cost"]) / TOKEN_REDUNDANCY_FACTOR),
    )
    confidence = F.try_divide(F.lit(1.0), normalizer)
    return ranked.select(
        key,
        "label",
        best["candidate"].alias(prediction_col),
        confidence.alias("confidence"),
    )


def compute_held_out_accuracy(predictions: DataFrame, prediction_col: str) -> DataFrame:
    """Return one row with the labelled row count, the accuracy, and the majority-class baseline."""
    per_label = (
        predictions.dropna(subset="label")
        .groupBy("label")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col(prediction_col) == F.col("label")).alias("right"),
        )
    )
    return per_label.agg(
        fill_null(F.sum("rows"), 0).alias("labelled"),
        (F.sum("right") / F.sum("rows")).alias("accuracy"),
        (F.max("rows") / F.sum("rows")).alias("commonest_label_share"),
    )


def _assign_folds(labelled: DataFrame, key: str) -> Column:
    """Assign each row to a fold by hashing its key.

    A small labelled set could hash entirely to one fold, leaving that fold with no training data, so the
    hash is reseeded until the minimum and maximum keys fall in different folds.
    """
    key_bounds = labelled.agg(F.min(key).alias("least"), F.max(key).alias("greatest"))

    def hash_to_fold(column: str, seed: int) -> Column:
        return F.pmod(F.xxhash64(column, F.lit(seed)), NUM_FOLDS)

    def separates_keys(seed: int) -> bool:
        collision = (F.col("least") != F.col("greatest")) & (
            hash_to_fold("least", seed) == hash_to_fold("greatest", seed)
        )
        return not key_bounds.select(collision).first()[0]

    return hash_to_fold(key, next(filter(separates_keys, count())))


def _uses(features: DataFrame) -> DataFrame:
    return features.withColumn("token", F.explode_outer("tokens")).drop("tokens")


def _fit(token_rows: DataFrame, num_partitions: int) -> tuple[DataFrame, DataFrame]:
    """Fit one model per fold from the token counts of the other folds.

    Returns two tables. The first has each token's `frequency` and `weights`: a `weight` per `candidate`,
    relative to an unseen token. The second has each candidate's `log_prior` and `log_unseen`.
    """
    fold_counts = token_rows.groupBy(
        F.col("fold").alias("own_fold"), "token", F.col("label").alias("candidate")
    ).count()
    all_folds = F.lit(list(range(NUM_FOLDS + 1))).cast("array<bigint>")
    replicated_counts = fold_counts.repartition(num_partitions, "token").withColumn(
        "fold", F.explode(all_folds)
    )
    training_counts = replicated_counts.filter(F.col("fold") != F.col("own_fold"))
    entries = materialize(
        training_counts.groupBy(*MODEL_KEY, "candidate")
        .agg(F.sum("count").alias("count"))
        .groupBy(*MODEL_KEY)
        .agg(
            F.sum("count").alias("frequency"),
            F.collect_list(F.struct("candidate", "count")).alias("counts"),
        )
    )

    is_feature = F.col("token") != PRIOR_TOKEN
    count_col = F.col("count")
    total_tokens = F.sum(F.when(is_feature, count_col).otherwise(0))
    counts = entries.select(*MODEL_KEY, F.inline("counts"))
    label_stats = counts.groupBy("fold", "candidate").agg(
        F.log(F.max(count_col)).alias("log_prior"),
        F.log(SMOOTHING / (total_tokens + SMOOTHING * UNSEEN_TOKENS)).alias(
            "log_unseen"
        ),
    )

    def to_weight_struct(candidate_count: Column, weight: Column) -> Column:
        return F.struct(
            candidate_count["candidate"].alias("candidate"), weight.alias("weight")
        )

    most_frequent = F.array_min(
        F.transform("counts", lambda x: F.struct(-x["count"], x["candidate"]))
    )
    token_weights = F.transform(
        "counts", lambda x: to_weight_struct(x, F.log1p(x["count"] / SMOOTHING))
    )
    weights = F.when(is_feature, token_weights).otherwise(
        F.array(to_weight_struct(most_frequent, F.lit(0.0)))
    )
    return (
        mark_subset_of(
            entries, entries.select(*MODEL_KEY, "frequency", weights.alias("weights"))
        ),
        label_stats,
    )


def _sum_weights(
    features: DataFrame, key: str, model: DataFrame, num_partitions: int
) -> DataFrame:
    """Sum the `weight` of each row's tokens per `candidate`.

    There are too many (row, token, candidate) combinations to shuffle, so weights are exploded only in the task that
    aggregates them. Frequent tokens are broadcast; rare tokens are joined beforehand, one row per occurrence.
    """
    row_cols = [key, "label", "fold", "length"]
    frequent_entries = _select_broadcast_entries(model)
    rare_tokens = _uses(features).join(
        F.broadcast(frequent_entries.select(MODEL_KEY)), MODEL_KEY, "left_anti"
    )
    rare_weights = lookup(rare_tokens, model, MODEL_KEY, "inner", stored=True).select(
        *row_cols, F.col("weights").alias("fetched")
    )
    combined = features.unionByName(rare_weights, allowMissingColumns=True).repartition(
        num_partitions, key
    )
    return (
        _uses(combined)
        .join(F.broadcast(frequent_entries), MODEL_KEY, "left")
        .select(*row_cols, F.inline_outer(F.coalesce("fetched", "weights")))
        .groupBy(*row_cols, "candidate")
        .agg(F.sum("weight").alias("weight"))
    )


def _select_broadcast_entries(model: DataFrame) -> DataFrame:
    """Return as many of the most frequent model entries as are guaranteed to fit within the broadcast threshold."""
    (max_row_bytes,) = model.selectExpr(f"max({row_bytes_sql(model.schema)})").first()
    max_rows = (
        max(0, model.sparkSession._jconf.autoBroadcastJoinThreshold()) // max_row_bytes
        if max_row_bytes
        else 0
    )
    return materialize(
        model.orderBy(F.desc("frequency"), *MODEL_KEY).limit(max_rows).drop("frequency")
    )
