"""A naive Bayes genre classifier trained on the words in labelled keywords."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    transform,
)

from viewlens.functions.text import plain_form, words
from viewlens.operators.ranking import leader


def is_held_out() -> Column:
    """Return a predicate selecting the roughly 20% of labels held out for evaluation."""
    return length("keyword") % 5 == 0


def _with_terms(keywords: DataFrame) -> DataFrame:
    """Add ``terms``: the keyword's original and unaccented words, plus a constant term."""
    plain_words = transform("plain_words", lambda word: concat(lit("~"), word))
    terms = concat(lit(["*"]), words(col("keyword")), plain_words)
    tokenized_df = keywords.withColumn("plain_words", words(plain_form(col("keyword"))))
    return tokenized_df.withColumn("terms", terms)


def train(labels: DataFrame) -> PipelineModel:
    """Fit a model on at least one (keyword, genre) row, keeping every term in the vocabulary."""
    examples = _with_terms(labels)
    vocab_size = examples.select(explode("terms")).distinct().count()
    stages = [
        StringIndexer(
            inputCol="genre", outputCol="label", stringOrderType="alphabetAsc"
        ),
        CountVectorizer(
            inputCol="terms", outputCol="features", vocabSize=vocab_size, binary=True
        ),
        NaiveBayes(smoothing=0.5),
    ]
    return Pipeline(stages=stages).fit(examples)


def predict(model: PipelineModel, keywords: DataFrame) -> DataFrame:
    """Add ``predicted_genre`` and its ``confidence`` to rows with a normalized keyword."""
    indexer, vectorizer, classifier = model.stages
    genre = get(lit(list(indexer.labels)), col("prediction").cast("int"))
    confidence = F.round(array_max(vector_to_array("probability")), 6)
    return classifier.transform(vectorizer.transform(_with_terms(keywords))).select(
        *keywords.columns,
        genre.alias("predicted_genre"),
        confidence.alias("confidence")
    )


def quality(
    model: PipelineModel, training_df: DataFrame, holdout_df: DataFrame
) -> dict:
    """Return the holdout accuracy of the model and of a majority-class baseline."""
    majority_genre = (
        training_df.groupBy("genre")
        .count()
        .agg(leader("count", "genre")["genre"])
        .scalar()
    )
    predictions = predict(model, holdout_df).withColumn("commonest", majority_genre)

    def accuracy(prediction_column: str) -> Column:
        return avg((col(prediction_column) == col("genre")).cast("int"))

    metrics = predictions.agg(
        count("*").alias("labels"),
        accuracy("predicted_genre").alias("accuracy"),
        accuracy("commonest").alias("commonest_genre_accuracy"),
    )
    return metrics.collect()[0].asDict()
