"""Cluster texts into themes using spherical k-means over TF-IDF vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sort_array,
    struct,
)

from moodwire.operators.grouping import top_k
from moodwire.operators.reports import label_count_aggregates

THEME_WORDS = 10

# Feature hashing keeps the centroid size fixed regardless of vocabulary size.
_N_FEATURES = 1 << 16
_MAX_PASSES = 12
_WORKING_COLUMNS = "_present", "_weighted", "_cluster"


def assign_themes(items: DataFrame, n_themes: int, seed: int = 0) -> DataFrame:
    """Add a `theme_no` (1 to `n_themes`) to materialized rows with non-empty, distinct `words`."""
    if n_themes < 1:
        raise ValueError("there must be at least one theme")
    if n_themes == 1 or items.isEmpty():
        return items.withColumn("theme_no", lit(1))
    tf_column, tfidf_column, cluster_column = _WORKING_COLUMNS
    hashing_tf = HashingTF(
        numFeatures=_N_FEATURES, inputCol="words", outputCol=tf_column
    )
    hashed = hashing_tf.transform(items)
    # Add 1 to the IDF to avoid a zero vector when all of a text's words appear in every document.
    weights = DenseVector(IDF(inputCol=tf_column).fit(hashed).idf.toArray() + 1)
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol=tf_column, outputCol=tfidf_column
    )
    vectors = scaler.transform(hashed)
    kmeans = KMeans(
        featuresCol=tfidf_column,
        predictionCol=cluster_column,
        k=n_themes,
        distanceMeasure="cosine",
        maxIter=_MAX_PASSES,
        seed=seed,
    )
    clustered = kmeans.fit(vectors).transform(vectors)
    return clustered.withColumn("theme_no", col(cluster_column) + 1).drop(
        *_WORKING_COLUMNS
    )


def describe_themes(items: DataFrame, n_words: int = THEME_WORDS) -> DataFrame:
    """Return each theme's label counts and top `theme_words` by frequency and exclusivity."""
    word_counts = (
        items.withColumn("word", explode("words")).groupBy("theme_no", "word").count()
    )
    exclusivity = col("count") / F.sum("count").over(Window.partitionBy("word"))
    weighted = word_counts.withColumn(
        "weight", col("count") * exclusivity * exclusivity
    )
    top_words = top_k(weighted, n_words, [desc("weight"), "word"], ["theme_no"])
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    theme_words = top_words.groupBy("theme_no").agg(sorted_words.alias("theme_words"))
    theme_counts = items.groupBy("theme_no").agg(
        count("*").alias("n_items"), *label_count_aggregates()
    )
    return theme_words.join(theme_counts, "theme_no")
