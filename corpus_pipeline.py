"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. Every stage except the last preserves the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.llm.bpe import encode_texts
from trackmill.llm.jaccard import drop_near_duplicates
from trackmill.llm.mixing import assign_round_robin_schedules, mix_sources
from trackmill.llm.quality_rules import fit_rules, verdict
from trackmill.llm.queries import (
    CURRICULUM,
    TOXICITY_THRESHOLD,
    byte_tokenizer,
    read_corpus_table,
    toxicity_model,
)
from trackmill.llm.toxicity import toxicity
from trackmill.workspace import keeps_only_result, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the minimum length, repetition or compression ratio checks; null text is too short."""
    return docs.filter(verdict(fit_rules(docs))["kept"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``; keep all rows if there are no labels."""
    return docs.filter(toxicity(toxicity_model(spark, sf_dir)) < TOXICITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group; documents without words are always kept."""
    return drop_near_duplicates(docs)


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each up to three times; documents without words are excluded."""
    return mix_sources(docs, assign_round_robin_schedules(docs, CURRICULUM))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and flag whether decoding round-trips; null text yields no tokens."""
    encoded = encode_texts(docs, byte_tokenizer(), with_decoded=True)
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select(
        "doc_id", "source", "n_tokens", "token_ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("source_mix", mix_by_curriculum),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    return _run_stages(read_corpus_table(spark, sf_dir, "documents"), sf_dir)


@keeps_only_result
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)
