"""Rule-based quality filters using compression ratio and counts of words, symbols and repetitions.

Prose of a given length compresses to a fairly narrow band of ratios. Text below the band is repetitive, and text above
it is noise or encoded data. Applying the same test to fixed-size chunks catches texts that mix both but have a normal
overall ratio. The band depends on the corpus, so :func:`fit_rules` estimates it, within base limits valid for any prose.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.llm.arrays import Ragged, lengths_to_offsets
from trackmill.llm.shingles import compute_shingle_sets
from trackmill.llm.texts import map_text_slices, split_words, struct_array

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
COMPRESSION_LEVEL = 3
CLASSES_PER_DOUBLING = 2
MIN_CLASS_TEXTS = 30
# Standard outlier threshold (Iglewicz and Hoaglin, 1993). Names and numbers give prose ratios a long upper tail.
LOWER_BOUND_SIGMAS = 3.5
UPPER_BOUND_SIGMAS = 2 * LOWER_BOUND_SIGMAS

_RATIO_STEPS = 2048
_TEXT_WEIGHT = 1 << 20
_MAD_TO_SIGMA = 1.4826
_MIN_RELATIVE_SIGMA = 0.01
# ASCII whitespace and UTF-8 continuation bytes.
_WHITE_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "ratio double, min_ratio double, max_ratio double, n_chunks bigint, n_odd_chunks bigint, "
    "longest_odd_run bigint, base_failed boolean, kept boolean, reject_reason string"
)


class CompressionBand(NamedTuple):
    """The allowed range of compression ratios (compressed size / original size) for prose of length ``n_bytes``."""

    n_bytes: int
    min_ratio: float
    max_ratio: float


# Short texts barely compress, and the zstd frame overhead can push their ratio above 1.
PROSE_BANDS = (
    CompressionBand(16, 0.60, 2.00),
    CompressionBand(64, 0.50, 1.30),
    CompressionBand(256, 0.40, 1.06),
    CompressionBand(1 << 10, 0.30, 0.82),
    CompressionBand(4 << 10, 0.22, 0.70),
    CompressionBand(64 << 10, 0.15, 0.62),
    CompressionBand(1 << 20, 0.10, 0.60),
)


@dataclass(frozen=True)
class QualityRules:
    """Filter thresholds. Ratio limits are interpolated between ``bands`` by log length, and are constant beyond them.

    If ``chunk_limits`` is not set, chunks use the limits for a text of the same length.
    """

    bands: Sequence[CompressionBand] = PROSE_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_percent: int = 25
    min_words: int = 10
    max_repeat_percent: int = 20
    chunk_limits: tuple[float, float] | None = None
    max_odd_run: int = 2

    def ratio_limits(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        lengths, min_ratios, max_ratios = zip(*sorted(self.bands))
        log_length = np.log1p(n_bytes)
        knots = np.log1p(lengths)
        return np.interp(log_length, knots, min_ratios), np.interp(
            log_length, knots, max_ratios
        )


def fit_rules(
    docs: DataFrame, base_rules: QualityRules = QualityRules()
) -> QualityRules:
    """Narrow the limits of ``base_rules`` to the typical ``text`` compression ratios of the documents that pass them.

    Each length bucket, plus a separate bucket for chunks, gets limits a fixed number of robust standard deviations from
    its median. Buckets with fewer than :data:`MIN_CLASS_TEXTS` texts keep the base limits. Assumes that most texts in
    each bucket are of good quality.
    """
    histograms = _build_ratio_histograms(docs, base_rules)
    is_chunk = histograms["length_class"].isna()
    bucket_stats = {
        int(bucket): _estimate_ratio_stats(group)
        for bucket, group in histograms[~is_chunk].groupby("length_class")
    }
    bucket_stats = {bucket: stats for bucket, stats in bucket_stats.items() if stats}

    bands = []
    for bucket in sorted(
        {bucket + offset for bucket in bucket_stats for offset in (-1, 0, 1)}
    ):
        n_bytes = round(2 ** ((bucket + 0.5) / CLASSES_PER_DOUBLING))
        bands.append(
            CompressionBand(
                n_bytes,
                *_narrow_limits(
                    base_rules.ratio_limits(n_bytes), bucket_stats.get(bucket)
                ),
            )
        )
    bands += [
        band
        for band in base_rules.bands
        if int(CLASSES_PER_DOUBLING * np.log2(max(band.n_bytes, 1))) not in bucket_stats
    ]
    chunk_limits = base_rules.chunk_limits or base_rules.ratio_limits(
        base_rules.chunk_bytes
    )
    return replace(
        base_rules,
        bands=sorted(bands),
        chunk_limits=_narrow_limits(
            chunk_limits, _estimate_ratio_stats(histograms[is_chunk])
        ),
    )


def verdict(rules: QualityRules = QualityRules()) -> Column:
    """Return a struct with the quality metrics and the filter result for the full ``text``.

    - ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``; ``n_dup_lines``, the non-blank lines
      that duplicate an earlier line; ``n_repeat_words``, the words in any 5-gram that occurs more than once.
    - ``ratio`` of compressed to original size, with its limits ``min_ratio`` and ``max_ratio``; ``n_chunks``, 0 for a
      text shorter than one chunk; ``n_odd_chunks``, the outliers beyond the chunk limits; ``longest_odd_run``, the
      longest run of consecutive outliers, which detects an embedded blob regardless of how much prose surrounds it.
    - ``base_failed``: too few words or too many repeated words; ``reject_reason``, null if the text is ``kept``.

    Rows are evaluated independently, without a shuffle. A null or empty text has zero counts and fails as too short.
    The default ``rules`` are only the base limits; pass the result of :func:`fit_rules` to evaluate a corpus.
    """

    def evaluate(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.binary()).to_pylist()
        metrics = _compute_text_metrics(texts, contents) | _compute_compression_metrics(
            contents, _chunk_ratios(contents, rules.chunk_bytes), rules
        )
        return struct_array(**metrics, **_evaluate_rules(metrics, rules))

    return map_text_slices(lambda slices: map(evaluate, slices), _VERDICT_SCHEMA)


def _build_ratio_histograms(docs: DataFrame, base_rules: QualityRules) -> pd.DataFrame:
    """Return the total ``weight`` per ratio bin (``step``) and ``length_class``, which is null for chunks.

    Texts are deduplicated by minimum shingle hash, and a text's weight is split across its chunks, so that neither
    heavily duplicated nor very long texts skew the limits. The result size is independent of the number of documents.
    """

    def profile_texts(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.binary()).to_pylist()
        chunk_ratios = _chunk_ratios(contents, base_rules.chunk_bytes)
        metrics = _compute_text_metrics(texts, contents) | _compute_compression_metrics(
            contents, chunk_ratios, base_rules
        )
        shingles = compute_shingle_sets(texts, REPEAT_WINDOW)
        return struct_array(
            kept=_evaluate_rules(metrics, base_rules)["kept"],
            least_shingle=np.append(shingles.values.view(np.int64), 0)[
                shingles.offsets[:-1]
            ],
            n_bytes=[len(content) for content in contents],
            ratio=metrics["ratio"],
            chunk_ratios=chunk_ratios.to_lists(),
        )

    schema = "kept boolean, least_shingle bigint, n_bytes bigint, ratio double, chunk_ratios array<double>"
    # Wrap the UDF in a generator (inline) so that filter pushdown does not make Spark evaluate it twice.
    profiles = docs.select(
        F.inline(
            F.array(map_text_slices(lambda slices: map(profile_texts, slices), schema))
        )
    )
    deduplicated = (
        profiles.where("kept AND n_bytes > 0")
        .groupBy(
            "least_shingle",
            F.floor(CLASSES_PER_DOUBLING * F.log2("n_bytes")).alias("length_class"),
        )
        .agg(
            F.expr(
                "min(struct(xxhash64(n_bytes, ratio), ratio, chunk_ratios)) AS any_text"
            )
        )
        .select("length_class", "any_text.ratio", "any_text.chunk_ratios")
    )
    weighted_ratios = deduplicated.selectExpr(f"""inline(array_append(
            transform(chunk_ratios, own ->
                struct(bigint(NULL) AS length_class, own AS ratio, ceil({_TEXT_WEIGHT} / size(chunk_ratios)) AS weight)),
            struct(length_class, ratio, {_TEXT_WEIGHT}L AS weight)))""")
    bins = weighted_ratios.groupBy(
        "length_class", F.round(F.col("ratio") * _RATIO_STEPS).alias("step")
    )
    return bins.agg(F.sum("weight").alias("weight")).toArrow().to_pandas()


def _estimate_ratio_stats(histogram: pd.DataFrame) -> tuple[float, float] | None:
    """Return the median and a sigma estimated from the median absolute deviation (MAD), or None for too few texts."""
    ratios = histogram["step"].to_numpy() / _RATIO_STEPS
    weights = histogram["weight"].to_numpy()
    if weights.sum() < MIN_CLASS_TEXTS * _TEXT_WEIGHT:
        return None
    median = np.quantile(ratios, 0.5, weights=weights, method="inverted_cdf")
    mad = np.quantile(abs(ratios - median), 0.5, weights=weights, method="inverted_cdf")
    return median, max(_MAD_TO_SIGMA * mad, _MIN_RELATIVE_SIGMA * median)


def _narrow_limits(
    limits: tuple, stats: tuple[float, float] | None
) -> tuple[float, float]:
    if stats:
        median, sigma = stats
        limits = np.clip(
            [median - LOWER_BOUND_SIGMAS * sigma, median + UPPER_BOUND_SIGMAS * sigma],
            *limits,
        )
    return float(limits[0]), float(limits[1])


def _compute_text_metrics(texts: pa.Array, contents: list[bytes]) -> dict:
    words = split_words(texts).per_text
    return {
        "n_words": words.lengths,
        "word_chars": [
            len(content.translate(None, _WHITE_SPACE_AND_CONTINUATION_BYTES))
            for content in contents
        ],
        "n_symbols": [
            len(content) - len(content.translate(None, SYMBOLS)) for content in contents
        ],
        "n_dup_lines": [_count_duplicate_lines(content) for content in contents],
        "n_repeat_words": words.sums(_in_repeated_window(words)),
    }


def _chunk_ratios(contents: list[bytes], chunk_bytes: int) -> Ragged:
    compress = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL).compress
    chunks = [_split_into_chunks(content, chunk_bytes) for content in contents]
    compressed_sizes = np.array(
        [len(compress(chunk)) for text_chunks in chunks for chunk in text_chunks]
    )
    return Ragged(
        compressed_sizes / chunk_bytes,
        lengths_to_offsets([len(text_chunks) for text_chunks in chunks]),
    )


def _compute_compression_metrics(
    contents: list[bytes], chunk_ratios: Ragged, rules: QualityRules
) -> dict:
    compress = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL).compress
    min_ratio, max_ratio = rules.ratio_limits(
        np.array([len(content) for content in contents])
    )
    min_chunk_ratio, max_chunk_ratio = rules.chunk_limits or rules.ratio_limits(
        rules.chunk_bytes
    )
    is_outlier = (chunk_ratios.values < min_chunk_ratio) | (
        chunk_ratios.values > max_chunk_ratio
    )
    return {
        "ratio": np.array(
            [
                len(compress(content)) / len(content) if content else 1.0
                for content in contents
            ]
        ),
        "min_ratio": min_ratio,
        "max_ratio": max_ratio,
        "n_chunks": chunk_ratios.lengths,
        "n_odd_chunks": chunk_ratios.sums(is_outlier),
        "longest_odd_run": _longest_runs(Ragged(is_outlier, chunk_ratios.offsets)),
    }


def _evaluate_rules(metrics: dict, rules: QualityRules) -> dict:
    too_many_outliers = (
        100 * metrics["n_odd_chunks"]
        > rules.max_odd_chunk_percent * metrics["n_chunks"]
    )
    failures = {
        "too_short": metrics["n_words"] < rules.min_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > rules.max_repeat_percent * metrics["n_words"],
        "repetitive": metrics["ratio"] < metrics["min_ratio"],
        "incompressible": metrics["ratio"] > metrics["max_ratio"],
        "odd_chunks": too_many_outliers
        | (metrics["longest_odd_run"] > rules.max_odd_run),
    }
    reasons = np.select(list(failures.values()), list(failures), "")
    return {
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": reasons == "",
        "reject_reason": pa.array(reasons, pa.string(), mask=reasons == ""),
    }


def _split_into_chunks(content: bytes, size: int) -> list[bytes]:
    """Split into chunks of exactly ``size`` bytes. The last is aligned to the end and may overlap the previous one."""
    last_start = len(content) - size
    return (
        [
            content[start : start + size]
            for start in [*range(0, last_start, size), last_start]
        ]
        if last_start >= 0
        else []
    )


def _longest_runs(flags: Ragged) -> np.ndarray:
    """Return the length of the longest run of true values in each sequence."""
    sequence_idx = flags.owners()
    ends = np.arange(len(flags.values)) + 1
    run_starts = np.maximum.accumulate(
        np.where(flags.values, flags.offsets[sequence_idx], ends)
    )
    longest = np.zeros(flags.n_sequences, np.int64)
    np.maximum.at(longest, sequence_idx, ends - run_starts)
    return longest


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: Ragged) -> np.ndarray:
    """Return a mask of the words that belong to an n-gram repeated within the same text.

    Candidate n-grams are extended one word at a time and pruned as soon as their prefix is unique within the text.
    """
    text_idx = words.owners()
    starts = np.flatnonzero(
        np.arange(len(text_idx)) + REPEAT_WINDOW <= words.offsets[1:][text_idx]
    )
    prefix_ids = text_idx[starts]
    for offset in range(REPEAT_WINDOW):
        prefix_ids, _ = pd.factorize(
            prefix_ids * len(words.values) + words.values[starts + offset]
        )
        is_duplicate = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_duplicate]
        prefix_ids = prefix_ids[is_duplicate]
    mask = np.zeros(len(words.values), bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
