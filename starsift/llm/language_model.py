"""Log-likelihood scoring of whole documents with a GRU language model.

Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended. Spark counts
all training words, and each word is encoded as a single symbol (token ID) for the network:

- The most frequent words each get a dedicated symbol, regardless of length.
- All other words are hashed into shared symbols. Within a shared symbol, each word is weighted by
  its count plus one, and a weight of one is reserved for unseen words.

The output layer is a class-factored softmax, with symbols grouped into classes by frequency.

Training runs for one epoch. Documents are hash-partitioned into shards, each shard runs truncated
backpropagation, and the shards' weights are averaged several times during the epoch.
"""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.llm.adam import Adam
from starsift.llm.gru import END_TOKEN, Network
from starsift.llm.tables import (
    broadcast_model,
    select_id_and_text,
    materialize_with_metrics,
)
from starsift.llm.texts import (
    WHITE_SPACE_TABLE,
    Words,
    to_list_array,
    pack_binary,
    to_struct_array,
    segment_sums,
    make_text_udf,
    unpack_binary,
)
from starsift.llm.word_counts import count_words
from starsift.operators.joins import skew_join
from starsift.operators.lineage import materialize

# Longer words are replaced by their SHA-256 digest, to bound the size of each vocabulary entry.
_MAX_WORD_LENGTH = 32
# Batch sizes in bytes: text per vocabulary lookup, and symbols per network call.
_LOOKUP_BYTES, _STREAM_BYTES = 4 << 20, 16 << 20
# Weights are averaged as integer multiples of this unit, so sums are independent of order.
_WEIGHT_UNIT = 2.0**-10


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary broadcast to tasks. Counts of rarer words stay in a distributed table."""

    words: pa.Array  # sorted by descending frequency
    counts: np.ndarray
    own_symbols: np.ndarray  # dedicated symbols of the most frequent words
    hashed_symbols: (
        np.ndarray
    )  # shared symbols of all other words, indexed by hash bucket
    masses: np.ndarray  # total smoothed count per symbol; descending after `END_TOKEN`

    def class_bounds(self) -> np.ndarray:
        """Return the softmax class boundaries. Classes grow larger as symbols get rarer."""
        starts = 2 * np.arange(math.ceil(math.sqrt(len(self.masses) / 2))) ** 2
        return np.append(starts, len(self.masses))

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Encode each text as `symbols`, `log_shares` and `rare_words`.

        `log_shares` sums the log10 smoothed counts of the tokens in this vocabulary, and
        `rare_words` lists the remaining words.
        """
        words = _split_words(texts)
        tokens = words.spellings()
        ranks = pc.index_in(tokens, self.words).fill_null(len(self.words)).to_numpy()
        symbols = self.hashed_symbols[words.hashes() % len(self.hashed_symbols)]
        dedicated_indices = np.flatnonzero(ranks < len(self.own_symbols))
        symbols[dedicated_indices] = self.own_symbols[ranks[dedicated_indices]]
        symbols_with_end = np.insert(symbols, words.bounds[1:], END_TOKEN)
        log_counts = np.log10(np.append(self.counts, 0) + 1)[ranks]
        is_rare = ranks == len(self.words)
        return to_struct_array(
            symbols=pack_binary(
                symbols_with_end, words.bounds + np.arange(len(texts) + 1)
            ),
            log_shares=segment_sums(log_counts, words.bounds)
            + np.log10(self.masses[END_TOKEN]),
            rare_words=to_list_array(
                tokens.filter(is_rare), words.owners()[is_rare], len(texts)
            ),
        )


@dataclass(frozen=True)
class ModelledCorpus:
    """The vocabulary and network fitted on a corpus, and the scores of its documents."""

    vocabulary: Vocabulary
    network: Network
    scores: DataFrame


def score_documents(
    docs: DataFrame, training: Column, **hyperparams: float
) -> DataFrame:
    """Run `model_corpus` and return only its `scores`."""
    return model_corpus(docs, training, **hyperparams).scores


def model_corpus(
    docs: DataFrame,
    training: Column,
    hidden: int = 16,
    own_symbols: int = 1023,
    hashed_symbols: int = 2048,
    window: int = 16,
    n_rounds: int = 4,
    shard_tokens: int = 1 << 20,
    learning_rate: float = 0.04,
    max_shared_words: int = 1 << 22,
) -> ModelledCorpus:
    """Train on the documents where `training` is true, then score every document in full.

    The scores contain `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    and two log10 probabilities: `base_score` under an add-one smoothed unigram model, and `score`
    under the network. A null or empty text has only the end token, a null `training` is treated as
    false, and duplicate rows are each counted and scored. Without training data, the network stays
    untrained.

    Words with a relative frequency above `1 / max_shared_words` are broadcast, which bounds the
    broadcast size, and the counts of the other words are joined in. Neither this limit nor the
    input partitioning affects the model.
    """
    if hashed_symbols < 1 or own_symbols + hashed_symbols >= (1 << 16) - 1:
        raise ValueError(
            "Some symbols must be hashed, and all together must fit 16 bits."
        )
    docs = select_id_and_text(docs, coalesce(training, lit(False)).alias("training"))
    count = col("count")
    counts, metrics = materialize_with_metrics(
        count_words(docs.filter("training"), _tokenize),
        tokens=zeroifnull(F.sum(count)),
        distinct=F.count("*"),
        ends=zeroifnull(F.sum(when(length("word") == 0, count))),
    )
    counts = counts.filter(length("word") > 0)
    is_common = count > metrics["tokens"] // max_shared_words
    vocabulary = _build_vocabulary(
        counts, is_common, metrics["ends"], own_symbols, hashed_symbols
    )
    encoded = materialize(_encode(docs, vocabulary))

    network = Network.untrained(vocabulary.masses, vocabulary.class_bounds(), hidden)
    n_shards = math.ceil(metrics["tokens"] / (n_rounds * shard_tokens))
    for i in range(n_rounds if n_shards else 0):
        round_docs = encoded.filter(
            col("training") & (pmod("draw", lit(n_rounds)) == i)
        )
        network = _train(
            round_docs, n_shards, network, learning_rate * (1 - i / n_rounds), window
        )

    rare_word_stats = (
        encoded.select("row", explode("rare_words").alias("word"))
        .transform(skew_join, counts.filter(~is_common), ["word"])
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(log10(count + 1)).alias("rare_shares"),
        )
    )
    n_tokens = col("n_tokens")
    log_counts = col("log_shares") + zeroifnull("rare_shares")
    n_unknown = col("n_rare") - zeroifnull("rare_known") + int(metrics["ends"] == 0)
    total_mass = metrics["tokens"] + metrics["distinct"] + 1
    scores = (
        encoded.withColumn(
            "symbols", _make_log10_scorer(docs, network, vocabulary)("symbols")
        )
        .withColumnRenamed("symbols", "per_share")
        .join(rare_word_stats, "row", "left")
        .select(
            "doc_id",
            n_tokens,
            (n_tokens - n_unknown).alias("n_known"),
            lit(metrics["tokens"]).cast("long").alias("train_tokens"),
            (log_counts - n_tokens * float(np.log10(total_mass))).alias("base_score"),
            (log_counts + col("per_share")).alias("score"),
        )
    )
    return ModelledCorpus(vocabulary, network, scores)


def _split_words(texts: pa.Array) -> Words:
    """Split texts into words, replacing long ones with digests too long to match any other word."""
    words = Words.of(texts, WHITE_SPACE_TABLE)
    is_long = np.diff(words.offsets) > _MAX_WORD_LENGTH + 1
    if not is_long.any():
        return words
    packed = pack_binary(words.data, words.offsets)
    digests = [
        f"{hashlib.sha256(word).hexdigest()} "
        for word in packed.filter(is_long).tolist()
    ]
    replaced = pc.replace_with_mask(packed, is_long, pa.array(digests, pa.binary()))
    return Words(*unpack_binary(replaced), words.bounds)


def _tokenize(texts: pa.Array) -> pa.Array:
    """Return all tokens, representing each text's end token as an empty word."""
    return pa.concat_arrays(
        [_split_words(texts).spellings(), pa.repeat(b"", len(texts))]
    )


def _build_vocabulary(
    counts: DataFrame,
    is_common: Column,
    n_end_tokens: int,
    n_dedicated: int,
    n_hashed: int,
) -> Vocabulary:
    top_words = counts.filter(is_common).toArrow()
    if len(top_words) < n_dedicated:
        top_words = counts.orderBy(desc("count"), "word").limit(n_dedicated).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    words = top_words["word"].combine_chunks()
    frequencies = top_words["count"].to_numpy()
    dedicated_masses = frequencies[:n_dedicated] + 1
    hashed_masses = np.ones(n_hashed, np.int64)

    def hash_to_buckets(tokens: pa.Array) -> pa.Array:
        return pa.array(
            Words.of(tokens, WHITE_SPACE_TABLE).hashes() % n_hashed, pa.int64()
        )

    bucketed = counts.withColumn(
        "hash", make_text_udf(lambda: hash_to_buckets, "long")("word")
    )
    for bucket, mass in bucketed.groupBy("hash").agg(F.sum(col("count") + 1)).collect():
        hashed_masses[bucket] += mass
    np.subtract.at(
        hashed_masses, hash_to_buckets(words[:n_dedicated]).to_numpy(), dedicated_masses
    )

    masses = np.concatenate([dedicated_masses, hashed_masses])
    sort_order = np.argsort(-masses, kind="stable")
    symbols = np.split(
        (np.argsort(sort_order) + 1).astype("<u2"), [len(dedicated_masses)]
    )
    return Vocabulary(
        words, frequencies, *symbols, np.append(n_end_tokens + 1, masses[sort_order])
    )


def _encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    vocabulary_bc = broadcast_model(docs, vocabulary)
    schema = "symbols binary, log_shares double, rare_words array<binary>"
    encode_udf = make_text_udf(
        lambda: vocabulary_bc.value.encode, schema, _LOOKUP_BYTES
    )
    return docs.select("doc_id", "training", encode_udf("text").alias("as")).select(
        monotonically_increasing_id().alias("row"),
        xxhash64("doc_id", "as.symbols").alias("draw"),
        "doc_id",
        "training",
        "as.*",
        (length("as.symbols") / 2).cast("long").alias("n_tokens"),
        size("as.rare_words").alias("n_rare"),
    )


def _train(
    docs: DataFrame, n_shards: int, network: Network, lr: float, window: int
) -> Network:
    """Train a network replica on each shard, then average the replicas weighted by token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        stream, _ = unpack_binary(
            shard.sort_by("place")["symbols"].combine_chunks(), "<u2"
        )
        replica = network.with_weights(network.weights.copy())
        replica.train(stream, Adam(replica.weights), lr, window)
        quantized = np.rint(
            replica.weights.astype(float) * len(stream) / _WEIGHT_UNIT
        ).astype(np.int64)
        return pa.table({"sums": [np.append(quantized, len(stream))]})

    # Salt duplicate rows with a sequence number to spread them across shards.
    row_counts = docs.groupBy("draw", "symbols").count()
    salted = row_counts.withColumn("copy", explode(sequence(lit(1), "count")))
    totals = (
        salted.select(xxhash64("draw", "copy").alias("place"), "symbols")
        .withColumn("shard", pmod("place", lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(train_shard, "sums array<long>")
        .select(posexplode("sums").alias("position", "sum"))
        .groupBy("position")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
    )
    if not len(totals):
        return network
    sums = totals.sort_by("position")["sum"].to_numpy()
    return network.with_weights(
        (sums[:-1] * _WEIGHT_UNIT / sums[-1]).astype(np.float32)
    )


def _make_log10_scorer(
    docs: DataFrame, network: Network, vocabulary: Vocabulary
) -> Callable:
    """Build a UDF that sums log10(probability / mass) over a document's `symbols`."""
    network_bc = broadcast_model(docs, network)
    log_masses = np.log(vocabulary.masses)

    def score_batch(symbols: pa.Array) -> pa.Array:
        stream, bounds = unpack_binary(symbols, "<u2")
        log_probs = segment_sums(network_bc.value.log_probabilities(stream), bounds)
        return pa.array(
            (log_probs - segment_sums(log_masses[stream], bounds)) / np.log(10)
        )

    return make_text_udf(lambda: score_batch, "double", _STREAM_BYTES)
