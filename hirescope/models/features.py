"""Feature engineering shared by the vacancy models."""

from collections.abc import Callable
from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import (
    folded,
    prefix_with_label,
    non_null_array,
    tokenize_words,
)
from hirescope.functions.times import business_day
from hirescope.state.attributes import EMPLOYMENT_TERMS
from hirescope.state.versions import get_first_seen

TRAIN, TEST, SCORE = "train", "test", "score"

# Hash buckets (model coefficients) per distinct feature. Past the cap, collisions increase.
_HASH_BUCKETS_PER_FEATURE = 16
MAX_HASH_BUCKETS = 1 << 22


def prefixed_words(prefix: str, text: Column) -> Column:
    """Return the distinct words of a text, each prefixed to identify its source."""
    return F.transform(
        F.array_distinct(tokenize_words(text)),
        lambda word: prefix_with_label(f"{prefix}:", word),
    )


def job_features(*extra_features: Column, profession_weight: int = 1) -> Column:
    """Build feature tokens for a normalised version's region, profession, terms and title words.

    Repeating a feature n times reduces its effective ridge penalty by a factor of n squared.
    """
    feature_cols = (
        "region_norm",
        *["specialisation"] * profession_weight,
        *EMPLOYMENT_TERMS.fields,
    )
    tokens = non_null_array(
        *(prefix_with_label(f"{name}:", folded(F.col(name))) for name in feature_cols),
        *extra_features,
    )
    return F.concat(tokens, prefixed_words("title", F.col("job_name")))


def build_feature_hasher(
    train_df: DataFrame, tokens_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that hashes each row's tokens into `features`, with no frequency cutoff.

    Each token is hashed twice, so it stays distinguishable after a collision in either bucket.
    """
    vocab_size = train_df.select(F.explode(tokens_col)).distinct().count()
    num_buckets = min(_HASH_BUCKETS_PER_FEATURE * (vocab_size + 1), MAX_HASH_BUCKETS)
    hashing_tf = HashingTF(
        inputCol="places", outputCol="features", numFeatures=num_buckets
    )
    hash_inputs = F.concat(
        tokens_col,
        F.transform(tokens_col, lambda token: prefix_with_label("twin:", token)),
    )
    return lambda df: hashing_tf.transform(df.withColumn("places", hash_inputs))


def with_time_split(
    df: DataFrame, journal_df: DataFrame, label_col: str, test_from: date
) -> DataFrame:
    """Add `data_split`: score for unlabelled rows, otherwise train or test by first-seen date."""
    is_train_period = business_day(F.col("first_seen_at")) < test_from
    split = (
        F.when(F.col(label_col).isNull(), SCORE)
        .when(is_train_period, TRAIN)
        .otherwise(TEST)
    )
    return df.join(get_first_seen(journal_df), "vacancy_id").withColumn(
        "data_split", split
    )


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col("data_split") == TRAIN)
