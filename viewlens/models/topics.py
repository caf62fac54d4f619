"""Discover topics among unmapped keywords to suggest genres missing from the keyword map.

Keywords are too short to show word co-occurrence, so each user's searches are treated as one
document. A mixture of word distributions is fitted to those documents, and each keyword is assigned
a topic from its words. Labelled titles are scored with the same model. A topic in which they
account for a far smaller share of submits than elsewhere is a candidate for a new genre.

The model is a table with one row per word and is fitted with joins, so it scales to any vocabulary.
The most frequent words are broadcast and joined to data partitioned by user, so an iteration
shuffles only one score vector per user, plus one per occurrence of a rare word.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    least,
    lit,
    log,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from viewlens.functions.text import words
from viewlens.operators import search
from viewlens.operators.joins import (
    join_salted,
    with_grand_totals,
    with_group_aggregates,
)
from viewlens.operators.ranking import leader, top_per_group
from viewlens.storage.workspace import (
    materialize,
    drop_scratch_tables,
    replace_scratch_table,
)

TOPICS = 16
THEME_WORDS = 5
# A topic suggests a new genre if its map coverage is at most this fraction of overall coverage.
LOW_COVERAGE_THRESHOLD = 0.4
# EM has converged once an iteration improves the mean log-likelihood per word by less than this.
_SETTLED = 0.003
# Cap on the effective number of terms per user. This keeps topic assignments soft for users with
# mixed interests, so EM does not get stuck in the first local optimum it finds.
_MAX_INFORMATIVE_TERMS = 12
_BROADCAST_TERMS = 100_000


@dataclass(frozen=True)
class TopicModel:
    """Each ``term``'s user count (``users``) and its users' summed topic weights (``in_topic<n>``).

    Each topic is smoothed with one pseudo-count per term, distributed by term frequency.
    """

    counts: DataFrame
    uses: list[float]
    terms: int

    @classmethod
    def of(cls, counts: DataFrame) -> "TopicModel":
        topic_cols = counts.drop("term", "users").columns
        vocab_size, *topic_totals = counts.agg(
            count("*"), *map(F.sum, topic_cols)
        ).first()
        return cls(counts, [n or 0 for n in topic_totals], max(vocab_size, 1))

    def log_chances(self) -> list[Column]:
        """Return a term's log probability under each topic."""
        prior = col("users") * (self.terms / max(sum(self.uses), 1))
        return [
            log((col(f"in_topic{topic}") + prior) / (topic_total + self.terms))
            for topic, topic_total in enumerate(self.uses)
        ]

    def scores(self, df: DataFrame, group_col: str) -> DataFrame:
        """Return each group's count of known ``terms`` and their log-likelihood per topic."""
        return self._summed(
            join_salted(df, self.counts, ["term"], "users", [group_col]), group_col
        )

    def user_scores(self, user_terms: DataFrame, rare_cutoff: int) -> DataFrame:
        """Compute ``scores`` per user, shuffling only terms with at most ``rare_cutoff`` users."""
        is_rare = col("users") <= rare_cutoff
        frequent_counts = broadcast(self.counts.filter(~is_rare))
        joined = user_terms.filter(~is_rare).drop("users").join(frequent_counts, "term")
        if rare_cutoff:
            rare_inputs = user_terms.filter(is_rare).drop("users"), self.counts.filter(
                is_rare
            )
            joined = joined.unionByName(
                join_salted(*rare_inputs, ["term"], "users", ["user_id"])
            )
        return self._summed(joined, "user_id")

    def _summed(self, joined: DataFrame, group_col: str) -> DataFrame:
        log_likelihoods = array(*map(F.sum, self.log_chances())).alias("scores")
        return joined.groupBy(group_col).agg(count("*").alias("terms"), log_likelihoods)

    def fit_per_use(self) -> float:
        """Return the mean log-likelihood per term occurrence, given its user's topic weights."""
        weighted = [
            col(f"in_topic{n}") * log_prob
            for n, log_prob in enumerate(self.log_chances())
        ]
        return self.counts.agg(F.sum(sum(weighted)) / F.sum("users")).first()[0] or 0.0


def normalized_searches(events: DataFrame) -> DataFrame:
    """Count ``submits`` by user and non-empty normalized keyword. A pair may span several rows."""
    counts = search.keyword_counts(search.search_submits(events), "user_id")
    return materialize(search.normalize_keywords(counts)).filter("keyword <> ''")


def unlabelled_user_terms(searches: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct (user_id, term) pairs from unlabelled ``normalized_searches``."""
    unmapped = search.filter_signed_in(searches).join(labels, "keyword", "left_anti")
    return unmapped.select("user_id", _explode_terms()).distinct()


def train(user_terms: DataFrame, topics: int = TOPICS, seed: int = 0) -> TopicModel:
    """Fit the model with tempered EM on the terms that more than one user searched for.

    Users start in random topics and are reassigned based on their terms until convergence. The
    first iteration uses hard assignments to break the symmetry between near-identical topics.
    """
    with_user_counts = with_group_aggregates(
        user_terms, "term", "user_id", users=(F.sum, lit(1))
    )
    by_user = with_user_counts.filter("users > 1").hint("rebalance", "user_id")
    training_df = materialize(by_user.sortWithinPartitions("user_id"))
    occurrences = training_df.drop("users")

    def aggregate_term_counts(assigned: DataFrame) -> DataFrame:
        topic_sums = [
            F.sum(col("shares")[n]).alias(f"in_topic{n}") for n in range(topics)
        ]
        return assigned.groupBy("term").agg(count("*").alias("users"), *topic_sums)

    def run_em_step(model: TopicModel, sharpness: Column) -> TopicModel:
        user_topics = _with_topic_shares(
            model.user_scores(training_df, rare_cutoff), sharpness
        )
        assigned = join_salted(occurrences, user_topics, ["user_id"], "terms", ["term"])
        return TopicModel.of(
            replace_scratch_table(model.counts, aggregate_term_counts(assigned))
        )

    initial_topic = pmod(xxhash64(lit(seed), "user_id"), lit(topics))
    one_hot = array(
        *[(initial_topic == topic).cast("double") for topic in range(topics)]
    )
    model = TopicModel.of(
        materialize(aggregate_term_counts(occurrences.withColumn("shares", one_hot)))
    )
    rare_cutoff = _rare_term_cutoff(model)
    model, previous_log_likelihood = run_em_step(model, sharpness=lit(100.0)), -math.inf
    while True:
        model = run_em_step(
            model, sharpness=least(lit(1.0), _MAX_INFORMATIVE_TERMS / col("terms"))
        )
        if (log_likelihood := model.fit_per_use()) < previous_log_likelihood + _SETTLED:
            break
        previous_log_likelihood = log_likelihood
    drop_scratch_tables(training_df)
    return model


def _rare_term_cutoff(model: TopicModel) -> int:
    """Return the user count of the most frequent term past the broadcast limit, or 0 if all fit."""
    if model.terms <= _BROADCAST_TERMS:
        return 0
    top_counts = (
        model.counts.select("users").orderBy(desc("users")).limit(_BROADCAST_TERMS + 1)
    )
    return top_counts.agg(F.min("users")).first()[0]


def _explode_terms() -> Column:
    return explode(array_distinct(words(col("keyword")))).alias("term")


def _with_topic_shares(scored: DataFrame, sharpness: Column) -> DataFrame:
    """Convert topic ``scores`` to ``shares`` by softmax, with inverse temperature ``sharpness``."""
    exp_scores = transform(
        "scores", lambda score: exp((score - array_max("scores")) * sharpness)
    )
    total = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    unnormalized = scored.withColumn("odds", exp_scores).withColumn("total", total)
    shares = transform("odds", lambda x: x / col("total"))
    return unnormalized.withColumn("shares", shares).drop("scores", "odds", "total")


def _with_topic(model: TopicModel, keywords: DataFrame) -> DataFrame:
    """Add each keyword's most likely ``topic`` and its probability; null if no word is known."""
    log_priors = lit([math.log(topic_total + 1e-9) for topic_total in model.uses])
    scored = model.scores(keywords.select("keyword", _explode_terms()), "keyword")
    scored = scored.withColumn(
        "scores", zip_with("scores", log_priors, lambda a, b: a + b)
    )
    weight = array_max("shares")
    topic = (array_position("shares", weight) - 1).cast("int").alias("topic")
    assigned = _with_topic_shares(scored, lit(1.0)).select(
        "keyword", topic, weight.alias("topic_weight")
    )
    return keywords.join(assigned, "keyword", "left")


def _name_topics(keyword_topics: DataFrame) -> DataFrame:
    """Build each topic's ``theme`` from words that are frequent in it and rare in other topics."""
    topic_share = col("count") / F.sum("count").over(Window.partitionBy("word"))
    word_scores = (
        keyword_topics.select(
            "topic", explode(array_distinct(words(col("keyword")))).alias("word")
        )
        .groupBy("topic", "word")
        .count()
        .withColumn("typical", col("count") * topic_share)
    )
    top_words = top_per_group(
        word_scores, ["topic"], [desc("typical"), "word"], THEME_WORDS
    )
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("topic").agg(array_join(sorted_words, " ").alias("theme"))


def _topic_map_coverage(keyword_topics: DataFrame) -> DataFrame:
    """Return each topic's most common known genre and the fraction of its submits with a label."""
    is_labelled = col("genre").isNotNull()
    topic_stats = (
        keyword_topics.groupBy("topic", "genre")
        # A labelled keyword with no submits still counts once.
        .agg(
            count("*").alias("titles"),
            F.sum(coalesce("submits", lit(1))).alias("demand"),
        )
        .groupBy("topic")
        .agg(
            leader("titles", "genre", among=is_labelled)["genre"].alias(
                "closest_genre"
            ),
            F.sum(when(is_labelled, col("demand")).otherwise(0)).alias("covered"),
            F.sum("demand").alias("demand"),
        )
    )
    coverage = col("covered") / col("demand")
    return with_grand_totals(
        topic_stats, usual=F.sum("covered") / F.sum("demand")
    ).select(
        "topic",
        "closest_genre",
        coverage.alias("map_coverage"),
        (coverage <= LOW_COVERAGE_THRESHOLD * col("usual")).alias("suggests_new_genre"),
    )


def assign_themes(
    model: TopicModel, keywords: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the unlabelled normalized (keyword, submits) rows with their topic and its summary."""
    keyword_topics = materialize(
        _with_topic(model, keywords.join(labels, "keyword", "full"))
    )
    # Both summaries have one row per topic, so they are safe to broadcast.
    return (
        keyword_topics.filter(col("genre").isNull())
        .join(broadcast(_name_topics(keyword_topics)), "topic", "left")
        .join(broadcast(_topic_map_coverage(keyword_topics)), "topic", "left")
        .select(
            *keywords.columns,
            "topic",
            "topic_weight",
            "theme",
            "closest_genre",
            "map_coverage",
            "suggests_new_genre",
        )
    )
