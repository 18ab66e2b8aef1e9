"""Queries that run each operator on a full table and return per-row metrics or digests.

The input tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) and ``embeddings``
(vec_id, embedding). Tokenizer files are loaded from the ``TOKENIZER_DIR`` directory unless a path is given.
"""

import hashlib
import itertools
import os
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.llm.bpe import ByteTokenizer, encode_texts
from trackmill.llm.chat_format import (
    TURNS_PER_ROW,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from trackmill.llm.jaccard import near_duplicate_groups
from trackmill.llm.labelled import in_fold
from trackmill.llm.language_model import score_with_language_model
from trackmill.llm.mixing import assign_round_robin_schedules, plan_mix
from trackmill.llm.quality_classifier import fit_quality_model, quality
from trackmill.llm.quality_rules import fit_rules, verdict
from trackmill.llm.reply_trees import build_reply_chains
from trackmill.llm.token_files import read_token_files, write_token_files
from trackmill.llm.top_k import exact_top_k, quantize
from trackmill.llm.toxicity import SubwordModel, fit_toxicity_model, toxicity
from trackmill.sources.tables import get_table_path
from trackmill.workspace import materialize, temporary_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
# Weights at the start, the middle and the end of training; their means are 5, 2 and 1.
CURRICULUM = ((7, 5, 3), (1, 3, 1), (0.25, 0.75, 2.25))
END_OF_DOCUMENT_ID = 1

_CHAT_DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def byte_tokenizer(path: str | None = None) -> ByteTokenizer:
    """Load the byte-level tokenizer at ``path``, defaulting to the 50,257-token vocabulary."""
    return ByteTokenizer.from_file(path or _tokenizer_path("byte_bpe_50k.json"))


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train a toxicity model on two thirds of the labels in ``data_dir``."""
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~in_fold(1, 3))
        .selectExpr("doc_id", "toxic AS label")
    )
    return fit_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score. The ``held_out`` fold (one fifth) is excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return _predict_labels(
        docs, quality(fit_quality_model(docs, labels)), held_out, QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity score. The ``held_out`` fold (one third) is excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _predict_labels(
        docs,
        toxicity(toxicity_model(spark, data_dir)),
        in_fold(1, 3),
        TOXICITY_THRESHOLD,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(
        docs, byte_tokenizer(tokenizer_path), with_decoded=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents ordered by first use in training, with word counts (``taken``) and ``positions`` from 0 to 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs,
        assign_round_robin_schedules(docs, CURRICULUM),
        budget_share=1.0,
        max_epochs=3,
    )
    exploded = plan.withColumn(
        "repeat_no", F.expr("explode(sequence(1, n_rows))")
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "source",
        "positions",
    )
    return exploded.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and connected component at a 75% Jaccard threshold.

    A component is identified by its first document.
    """
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def compute_chat_digests(
    turns: DataFrame, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Format conversations from one row per ``turn``, then hash the turns and loss text parsed from the output."""
    messages = build_reply_chains(
        turns.withColumn("conv_id", F.col("conv_id").cast("bigint"))
    )
    formatted = format_conversations(messages, turns_per_row=turns_per_row)
    sorted_parts = (
        formatted.filter("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part_no")
    )
    return (
        formatted.filter("n_parts = 1")
        .union(sorted_parts)
        .mapInArrow(_digest_conversations, _CHAT_DIGEST_SCHEMA)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability. The ``held_out`` fold (one seventh) is excluded from training."""
    scored = score_with_language_model(
        read_corpus_table(spark, data_dir, "documents"), ~in_fold(2, 7)
    )
    return scored.selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and compression ratios, and whether it passes the quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", verdict(fit_rules(docs)).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every twentieth embedding, quantized to steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return exact_top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum.

    The files are temporary unless an ``output`` directory is given.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    path = tokenizer_path or _tokenizer_path("word_bpe_49k.json")
    with temporary_folder(spark) as temp_dir:
        write_token_files(docs, output or temp_dir, path, END_OF_DOCUMENT_ID)
        stored = read_token_files(spark, output or temp_dir)
        return materialize(
            stored.selectExpr(
                "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
            )
        )


def _tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of {name}, or name its folder in TOKENIZER_DIR"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _predict_labels(
    docs: DataFrame, score: Column, held_out: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
    digests = itertools.starmap(
        _digest_conversation, itertools.groupby(rows, itemgetter("conv_id"))
    )
    while chunk := list(itertools.islice(digests, 4096)):
        batch = pa.RecordBatch.from_pylist(chunk)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for role, text in parse_turns(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = extract_loss_text(part["formatted"], part["loss_spans"])
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(part["formatted"])
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
