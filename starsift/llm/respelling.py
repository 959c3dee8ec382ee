"""Normalize texts so that each group of spelling variants uses one canonical spelling.

The variant table grows with the corpus, so its size is checked first. If it can be broadcast, texts
are rewritten without a shuffle. Otherwise it is joined to each text's distinct words, so that each
text receives only the replacements it needs.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_agg, arrow_udf, col, explode, struct, xxhash64

from starsift.llm.tables import broadcast_model
from starsift.llm.texts import to_list_array, slices, make_text_udf
from starsift.llm.variants import latin_words
from starsift.operators.joins import Lookup, fits_broadcast, skew_join

# Matches one UTF-8 encoded word as defined by `latin_words`, in upper or lower case.
_WORD_PATTERN = re.compile(rb"((?:[A-Za-z]++|\xC3[\x80-\xBF])++)")


def normalize_spelling(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace each `word` from `group_variants` with its `root` in the documents' `text`.

    All-caps and initial capitals are preserved, for A-Z only. All other bytes, columns and rows are
    unchanged, including null texts and duplicate rows. A word with several roots uses the smallest.
    """
    word = col("word")
    root = col("root")
    text = col("row.text").cast("string").cast("binary")
    replacements = (
        variants.groupBy(word).agg(F.min(root).alias("root")).filter(word != root)
    )
    replacements = Lookup(replacements.select(word.cast("binary"), root.cast("binary")))
    df = docs.select(struct("*").alias("row"))
    if fits_broadcast(docs.sparkSession, replacements.size):
        rewritten = _make_rewrite_udf(replacements.table)(text)
    else:
        df = _with_replacements(df, text, replacements.table)
        rewritten = arrow_udf(_rewrite_batches, "binary")(
            text, "edits.word", "edits.root"
        )
    normalized_row = col("row").withField("text", rewritten.cast("string"))
    return df.select(normalized_row.alias("row")).select("row.*")


def _make_rewrite_udf(replacements: DataFrame) -> Callable[[Column], Column]:
    broadcast_replacements = broadcast_model(replacements, replacements.toArrow())

    def build_rewriter() -> Callable[[pa.Array], pa.Array]:
        lookup = dict(zip(*broadcast_replacements.value.to_pydict().values()))
        return lambda texts: pa.array(
            [_rewrite_text(t, lookup) for t in texts.to_pylist()], pa.binary()
        )

    return make_text_udf(build_rewriter, "binary")


def _with_replacements(
    df: DataFrame, text: Column, replacements: DataFrame
) -> DataFrame:
    """Add an `edits` column with the (word, root) replacements that apply to each row's text."""
    df = df.withColumn("digest", xxhash64(text))
    words = make_text_udf(lambda: _distinct_words, "array<binary>")(text).alias("words")
    doc_words = df.select("digest", words).select(
        "digest", explode("words").alias("word")
    )
    matched = skew_join(doc_words, replacements, ["word"]).distinct()
    edits = matched.groupBy("digest").agg(
        array_agg(struct("word", "root")).alias("edits")
    )
    return skew_join(df, edits, ["digest"], "left")


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = latin_words(texts)
    spellings = words.spellings().dictionary_encode()
    pairs = np.unique(words.owners() << 32 | spellings.indices.to_numpy())
    return to_list_array(
        spellings.dictionary.take(pairs.astype(np.uint32)), pairs >> 32, len(texts)
    )


def _rewrite_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for columns in batches:
        for chunk in slices(columns[0]):
            rows = zip(*(column[chunk].to_pylist() for column in columns))
            inputs = (
                (text, dict(zip(words or [], roots or [])))
                for text, words, roots in rows
            )
            yield pa.array([_rewrite_text(*args) for args in inputs], pa.binary())


def _rewrite_text(text: bytes | None, replacements: dict[bytes, bytes]) -> bytes | None:
    if not (text and replacements):
        return text
    parts = _WORD_PATTERN.split(text)
    for i in range(1, len(parts), 2):
        if root := replacements.get(parts[i].lower()):
            parts[i] = _match_case(parts[i], root)
    return b"".join(parts)


def _match_case(word: bytes, root: bytes) -> bytes:
    if word.isupper():
        return root.upper()
    return root.capitalize() if word[:1].isupper() else root
