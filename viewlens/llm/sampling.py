"""Bounded samples of labelled texts for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from viewlens.llm.batches import sanitize_text
from viewlens.operators.ranking import first_per_group, with_running_totals
from viewlens.storage.workspace import materialize

MAX_CLASSES = 256


def stratified_sample(
    df: DataFrame, text_column: str, label_column: str, sample_size: int
) -> DataFrame:
    """Sample at most ``sample_size`` distinct (label, text) rows, with an equal quota per label.

    Rows with a null label or empty text are excluded. The texts with the smallest hashes are
    selected, so the sample is independent of row order and of all other columns.
    """
    labelled = df.select(
        col(label_column).alias("label"), sanitize_text(text_column).alias("text")
    )
    labelled = labelled.filter("label IS NOT NULL AND text != ''")
    labelled = labelled.withColumn("lot", xxhash64("text"))
    hashes = materialize(labelled.select("label", "lot").distinct())
    n_classes = hashes.select("label").distinct().count()
    if n_classes > min(MAX_CLASSES, sample_size):
        raise ValueError(f"{label_column} has {n_classes} values, too many to learn")
    ranked = with_running_totals(hashes, ["label"], ["lot"], rank=lit(1))
    sampled_hashes = ranked.filter(col("rank") <= sample_size // max(n_classes, 1))
    hash_cutoffs = sampled_hashes.groupBy("label").agg(F.max("lot").alias("last_lot"))
    sampled = labelled.join(broadcast(hash_cutoffs), "label").filter("lot <= last_lot")
    return first_per_group(sampled, ["label", "lot"], ["text"]).select("label", "text")
