"""Aspect extraction: split reviews into clauses and assign each a subject, topic and stance.

Clauses are unlabelled, so they inherit weak labels from their review: a review's topic usually
matches its first clause, and the clauses of a five-star review are mostly praise. Term counts under
these weak labels estimate each term's association with each label, and every clause is then
classified from its own terms.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    exp,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    nullif,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)

from starsift.functions.text import has_word, strip_space, words
from starsift.operators.joins import TieredLookup
from starsift.operators.lineage import materialize, save_with_metrics
from starsift.vocabulary import MAX_SCORE, NEUTRAL_SCORE, TOPICS

# Indonesian words for "and" and "but", including common abbreviations, that start a new clause.
CONJUNCTIONS = ("dan", "dn", "tapi", "tp", "tetapi", "namun")

STANCES = ("praise", "complaint")

# Total pseudo-count for smoothing a term's label counts, distributed by the class priors.
PRIOR_LABELS = 3.0

# Minimum probability to assign a topic or stance to a clause, or to use a word as its subject.
MIN_CONFIDENCE = 0.6

# A word that predicts a stance with at least this probability is an opinion word, never a subject.
VERDICT_CONFIDENCE = 0.9

_CLAUSE_DELIMITER = rf"(?iU)[!?;\n]|[.,](?!\d)|\b(?:{'|'.join(CONJUNCTIONS)})\b"


def split_clauses(reviews: DataFrame) -> DataFrame:
    """Split texts on sentence punctuation, commas and conjunctions into one row per clause."""
    clauses = F.filter(split("content_original", _CLAUSE_DELIMITER), has_word)
    return reviews.select(
        "*", posexplode(clauses).alias("point_no", "point_text")
    ).withColumns(
        {"point_no": col("point_no") + 1, "point_text": strip_space(col("point_text"))}
    )


def extract_aspects(reviews: DataFrame) -> DataFrame:
    """Return one row per review clause that contains a word, numbered from 1 in `point_no`.

    `topic` and `stance` are null when confidence is too low. `subject` is the first stance-neutral
    word that predicts the topic, plus the next word if it also qualifies. A clause without such a
    word, like "please fix it", has a null subject.
    """
    score = col("score")
    is_first_clause = col("point_no") == 1
    weak_labels = [is_first_clause & (col("topic") == topic) for topic in TOPICS]
    weak_labels += [score == MAX_SCORE, score.between(1, NEUTRAL_SCORE - 1)]
    label_counts = array(*map(count_if, weak_labels))
    clause_key = ["storage_id", "point_no"]
    output_columns = ["storage_id", "app_id", "review_id", "point_no", "point_text"]
    clauses = split_clauses(reviews).select(
        *output_columns, "score", "topic", words(col("point_text")).alias("words")
    )
    clauses, metrics = save_with_metrics(
        partial(materialize, compression="zstd"), clauses, sizes=label_counts
    )

    tokens, position = col("words"), col("place")
    # Include bigrams to distinguish "tidak bagus" (not good) from "bagus" (good).
    bigram = concat(get(tokens, position - 1), lit(" "), "word")
    clause_words = clauses.select("*", posexplode(tokens).alias("place", "word"))
    terms = clause_words.withColumn("term", explode(array("word", bigram))).filter(
        isnotnull("term")
    )
    term_counts = terms.groupBy("term").agg(
        label_counts.alias("labels"), F.count("*").alias("uses")
    )
    vocabulary = TieredLookup(term_counts, "uses")

    topics = _LabelGroup(TOPICS, 0, metrics["sizes"])
    stances = _LabelGroup(STANCES, len(TOPICS), metrics["sizes"])
    lift_sums = [
        F.sum(lift).alias(name)
        for name, lift in (topics.lifts() | stances.lifts()).items()
    ]
    clause_scores = (
        vocabulary.join(terms, ["term"]).groupBy(*clause_key).agg(*lift_sums)
    )

    # Aggregate cues separately: collecting a list alongside the sums would sort all terms.
    is_neutral = stances.verdict(stances.lifts(), VERDICT_CONFIDENCE).isNull()
    cue_words = (
        vocabulary.table.filter(~col("term").contains(" ") & is_neutral)
        .select(
            col("term").alias("word"),
            topics.verdict(topics.lifts()).alias("topic"),
            "uses",
        )
        .dropna(subset="topic")
    )
    cues = (
        TieredLookup(cue_words, "uses")
        .join(clause_words.select(*clause_key, position, "word"), ["word"])
        .groupBy(*clause_key)
        .agg(sort_array(collect_list(struct(position, "word", "topic"))).alias("cues"))
    )
    first_cue = get("on_topic", 0)
    second_cue = get("on_topic", 1)
    adjacent_word = when(
        second_cue["place"] == first_cue["place"] + 1, second_cue["word"]
    )
    return (
        clauses.select(*output_columns)
        .join(clause_scores, clause_key)
        .join(cues, clause_key, "left")
        .withColumn("topic", topics.verdict({name: col(name) for name in TOPICS}))
        .withColumn(
            "on_topic", F.filter("cues", lambda cue: cue["topic"] == col("topic"))
        )
        .select(
            *output_columns,
            nullif(concat_ws(" ", first_cue["word"], adjacent_word), lit("")).alias(
                "subject"
            ),
            "topic",
            stances.verdict({name: col(name) for name in STANCES}).alias("stance"),
        )
    )


class _LabelGroup:
    """Mutually exclusive labels whose counts start at index `first` of a term's `labels` array."""

    def __init__(self, names: tuple[str, ...], first: int, label_counts: list[int]):
        self.names, self.first = names, first
        smoothed_counts = [
            count + 1 for count in label_counts[first : first + len(names)]
        ]
        self.shares = [count / sum(smoothed_counts) for count in smoothed_counts]

    def lifts(self) -> dict[str, Column]:
        """Return a term's log lift for each label, up to a shared additive constant."""
        return {
            name: log(col("labels")[index] / prior + PRIOR_LABELS)
            for index, (name, prior) in enumerate(
                zip(self.names, self.shares), self.first
            )
        }

    def verdict(
        self, lifts: dict[str, Column], min_confidence: float = MIN_CONFIDENCE
    ) -> Column:
        """Return the most likely label, or null if its probability is below `min_confidence`."""
        max_lift = greatest(*lifts.values())
        top_label = coalesce(
            *[when(lift == max_lift, name) for name, lift in lifts.items()]
        )
        return when(
            min_confidence * sum(exp(lift - max_lift) for lift in lifts.values()) <= 1,
            top_label,
        )
