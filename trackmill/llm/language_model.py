"""Score texts with a hidden Markov model (HMM) trained on the corpus itself, and with a unigram baseline.

A text is tokenized into its ASCII-lowercased words plus one end-of-text token. The baseline uses add-one smoothing: a
token seen ``c`` times has probability ``(c + 1) / (N + V + 1)``, for ``N`` training tokens of ``V`` distinct types. The
HMM states emit the end-of-text token, a frequent word, or a class of rare words with the same prefix and suffix. Words
in a class share its probability in proportion to ``c + 1``. The number of classes depends on the vocabulary.
Out-of-vocabulary words map to a single unknown token, which every state emits with the baseline probability.

The full word counts stay in a DataFrame. Tasks receive a size-limited vocabulary of the most frequent words. Counts for
the remaining (unlisted) words, none of which can be a hot key in the training data, are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.llm.arrays import Ragged
from trackmill.llm.hmm import SYMBOL_TYPE, log10_likelihood, train_hmm
from trackmill.llm.texts import (
    map_text_slices,
    iter_text_slices,
    split_words,
    struct_array,
    sanitized_text,
)
from trackmill.operators.joins import join_skewed
from trackmill.workspace import keeps_only_result, materialize, materialize_with_metrics

MAX_LISTED_WORDS = 1 << 19
MAX_LISTED_WORD_BYTES = 48

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END = ""
_END_SYMBOL = 0
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class _Vocabulary:
    """The end-of-text token, then the top words by descending count. The first ``n_own`` have their own HMM symbol."""

    words: pa.Array
    counts: np.ndarray
    n_own: int


@dataclass(frozen=True)
class _SymbolMasses:
    """Sums of smoothed counts ``c + 1`` per symbol: frequent words, rare-word ``classes``, then the unknown token."""

    classes: pa.Array
    masses: np.ndarray

    @property
    def unknown(self) -> int:
        return len(self.masses) - 1


@keeps_only_result
def score_with_language_model(
    docs: DataFrame,
    is_training: Column,
    *,
    n_states: int = 8,
    n_symbols: int = 1 << 14,
    n_iterations: int = 4
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full ``text`` of every row.

    Returns ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and the
    log10 probabilities ``base_score`` and ``score`` for each row. A null or empty text has only the end-of-text token.
    Duplicate rows are each counted and returned, and ids may be null. With no training rows, every token is unknown.
    ``n_symbols`` includes the end-of-text token, the unknown token and the frequent words, but not rare-word classes.
    """
    if n_symbols < 2:
        raise ValueError("the number of symbols must be at least 2")
    rows = docs.select(
        "doc_id", F.coalesce(is_training, F.lit(False)).alias("is_training"), "text"
    )
    counts, corpus_stats = materialize_with_metrics(
        count_tokens(rows.filter("is_training")),
        n_tokens="coalesce(sum(count), 0)",
        n_kinds="count(*)",
    )
    total_mass = corpus_stats["n_tokens"] + corpus_stats["n_kinds"] + 1
    vocab = _build_vocabulary(counts, total_mass, n_symbols)
    symbols = _classify_rare_words(counts, vocab)
    encoded = materialize(
        rows.select(
            F.monotonically_increasing_id().alias("row_no"),
            "doc_id",
            "is_training",
            _encode(vocab, symbols),
        )
        .select("*", "encoded.*")
        .drop("encoded")
    )
    model = train_hmm(
        encoded.filter("is_training"),
        symbols.masses[: symbols.unknown],
        n_states,
        n_iterations,
    )
    unknown_probs = np.full(n_states, 1 / symbols.masses.sum())
    model = replace(
        model,
        emissions=np.vstack([model.emissions * (1 - unknown_probs), unknown_probs]),
    )

    unlisted_stats = (
        join_skewed(
            encoded.select("row_no", F.inline("unlisted")), counts, ["word"], "left"
        )
        .groupBy("row_no")
        .agg(
            F.count("count").alias("n_joined"),
            F.sum(F.log10(F.col("count") + 1)).alias("joined_log_mass"),
            F.collect_list(F.when(F.isnull("count"), F.col("place"))).alias(
                "unknown_places"
            ),
        )
    )
    scored = (
        encoded.join(unlisted_stats, "row_no", "left")
        .withColumn("marked", _mark_unknown(symbols))
        .withColumn("symbols_score", log10_likelihood("marked.symbols", model))
    )
    log_mass = F.expr("listed_log_mass + coalesce(joined_log_mass, 0)")
    return scored.select(
        "doc_id",
        "is_training",
        "n_tokens",
        F.expr("n_listed + coalesce(n_joined, 0) AS n_known"),
        F.lit(corpus_stats["n_tokens"]).cast("bigint").alias("train_tokens"),
        (log_mass - F.col("n_tokens") * float(np.log10(total_mass))).alias(
            "base_score"
        ),
        (F.col("symbols_score") + log_mass - F.col("marked.log_mass")).alias("score"),
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its ``count``. The empty string represents the end-of-text token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_slices(
            (batch["text"] for batch in batches), _SLICE_BYTES
        ):
            distinct, words = split_words(pc.ascii_lower(texts))
            yield pa.record_batch(
                {
                    "word": distinct,
                    "count": np.bincount(words.values, minlength=len(distinct)),
                }
            )
            yield pa.record_batch({"word": [_END], "count": [len(texts)]})

    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_vocabulary(
    counts: DataFrame, total_mass: int, n_symbols: int
) -> _Vocabulary:
    """Collect the most frequent words, using the lowest count threshold that fits :data:`MAX_LISTED_WORDS`."""
    short_words = counts.filter(F.octet_length("word") <= MAX_LISTED_WORD_BYTES)
    histogram = short_words.groupBy("count").agg(F.count("*").alias("n_words"))
    histogram = histogram.orderBy(F.desc("count")).limit(MAX_LISTED_WORDS).toArrow()
    thresholds = histogram["count"].to_numpy()[
        histogram["n_words"].to_numpy().cumsum() <= MAX_LISTED_WORDS
    ]
    is_listed = (F.col("count") >= int(thresholds.min(initial=total_mass))) | (
        F.col("word") == _END
    )
    table = (
        short_words.filter(is_listed)
        .withColumn("is_word", F.col("word") != _END)
        .toArrow()
    )
    table = table.sort_by(
        [("is_word", "ascending"), ("count", "descending"), ("word", "ascending")]
    )
    if not table.num_rows:
        return _Vocabulary(pa.array([_END]), np.zeros(1, np.int64), 1)

    vocab_counts = table["count"].to_numpy()
    # A word seen only once carries no information about the hidden states, so it gets no symbol of its own.
    n_word_symbols = min(1 + np.count_nonzero(vocab_counts[1:] > 1), n_symbols - 1)
    return _Vocabulary(
        table["word"].combine_chunks(), vocab_counts, int(n_word_symbols)
    )


def _classify_rare_words(counts: DataFrame, vocab: _Vocabulary) -> _SymbolMasses:
    """Group rare words by prefix and suffix, or by first character if that class would be the rarest symbol."""
    frequent_words = counts.sparkSession.createDataFrame(
        pa.table({"word": vocab.words[: vocab.n_own]})
    )
    frequent_counts = vocab.counts[: vocab.n_own]
    class_name = F.when(
        F.col("count") >= int(frequent_counts[-1]), F.col("edges")
    ).otherwise(F.substring("edges", 1, 1))
    classes = (
        counts.join(F.broadcast(frequent_words), "word", "anti")
        .select(F.arrow_udf(_extract_affixes, "string")("word").alias("edges"), "count")
        .groupBy("edges")
        .agg(F.sum("count").alias("count"), F.count("*").alias("n_words"))
        .groupBy(class_name.alias("name"))
        .agg(F.expr("sum(count + n_words) AS mass"))
        .toArrow()
        .sort_by("name")
    )
    masses = np.concatenate([frequent_counts + 1, classes["mass"].to_numpy(), [1]])
    return _SymbolMasses(classes["name"].combine_chunks(), masses)


def _extract_affixes(words: pa.Array) -> pa.Array:
    """Concatenate each word's first two and last two characters, a proxy for its language and part of speech."""
    prefix = pc.utf8_slice_codeunits(words, 0, 2)
    suffix = pc.utf8_slice_codeunits(words, -2)
    return pc.binary_join_element_wise(prefix, suffix, pa.scalar("", words.type))


def _encode(vocab: _Vocabulary, symbols: _SymbolMasses) -> Column:
    """Encode each text as HMM symbols, treating every word as seen in training.

    The struct also holds the words missing from ``vocab`` and the sum of log10(c + 1) over the tokens found in it.
    """

    def encode(texts: pa.Array) -> pa.Array:
        distinct, words = split_words(pc.ascii_lower(texts))
        word_to_id = (
            pc.index_in(distinct, vocab.words).fill_null(len(vocab.words)).to_numpy()
        )
        affixes = _extract_affixes(distinct), pc.utf8_slice_codeunits(distinct, 0, 1)
        class_ids = pc.coalesce(
            *(pc.index_in(affix, symbols.classes) for affix in affixes)
        ).fill_null(len(symbols.classes))
        word_to_symbol = np.where(
            word_to_id < vocab.n_own, word_to_id, vocab.n_own + class_ids.to_numpy()
        )
        token_ids = word_to_id[words.values]
        is_unlisted = token_ids == len(vocab.words)
        unlisted = words.filtered(is_unlisted)
        positions = (
            np.flatnonzero(is_unlisted) - words.offsets[unlisted.owners()]
        ).astype(np.int32)

        offsets = words.offsets + np.arange(len(words.offsets))
        tokens = Ragged(np.insert(token_ids, words.offsets[1:], _END_SYMBOL), offsets)
        symbol_ids = np.insert(
            word_to_symbol.astype(SYMBOL_TYPE)[words.values],
            words.offsets[1:],
            _END_SYMBOL,
        )
        counts = np.append(vocab.counts, 0)
        unlisted_entries = struct_array(
            word=distinct.take(unlisted.values), place=positions
        )
        return struct_array(
            symbols=Ragged(symbol_ids, offsets).to_binary(),
            unlisted=pa.ListArray.from_arrays(
                pa.array(unlisted.offsets, pa.int32()), unlisted_entries
            ),
            n_tokens=tokens.lengths,
            n_listed=tokens.sums((counts > 0)[tokens.values]),
            listed_log_mass=tokens.sums(np.log10(counts + 1)[tokens.values]),
        )

    schema = (
        "symbols binary, unlisted array<struct<word: string, place: int>>, n_tokens bigint, n_listed bigint, "
        "listed_log_mass double"
    )
    return map_text_slices(
        lambda slices: map(encode, slices), schema, _SLICE_BYTES
    ).alias("encoded")


def _mark_unknown(symbols: _SymbolMasses) -> Column:
    """Replace the ``symbols`` at ``unknown_places`` with the unknown token, and sum each sequence's log10 masses."""

    def replace_unknown(sequences: pa.Array, unknown_positions: pa.Array) -> pa.Array:
        tokens = Ragged.from_binary(sequences, SYMBOL_TYPE)
        positions = Ragged.from_lists(unknown_positions)
        marked = Ragged(tokens.values.copy(), tokens.offsets)
        marked.values[marked.offsets[positions.owners()] + positions.values] = (
            symbols.unknown
        )
        return struct_array(
            symbols=marked.to_binary(),
            log_mass=marked.sums(np.log10(symbols.masses)[marked.values]),
        )

    return F.arrow_udf(replace_unknown, "symbols binary, log_mass double")(
        "symbols", "unknown_places"
    )
