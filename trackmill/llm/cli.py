"""CLI for the training-data operators. Inputs are Parquet tables, and output paths must not already exist."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trackmill.cli.options import Arguments, CommandGroup, option
from trackmill.llm import queries
from trackmill.llm.chat_format import format_conversations
from trackmill.llm.jaccard import drop_near_duplicates
from trackmill.llm.quality_rules import fit_rules, verdict
from trackmill.llm.reply_trees import build_reply_chains
from trackmill.llm.shingles import Similarity
from trackmill.llm.token_files import write_token_files
from trackmill.session import build_session

commands = CommandGroup()

_DATA_DIR = option("--data-dir", required=True, help="folder of the tables")
_INPUT = option("--input", required=True, help="Parquet table to read")
_OUTPUT = option("--output", required=True, help="new folder to write to")
_REPORTS = {
    report.__name__: report
    for report in (
        queries.quality_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.jaccard_components,
        queries.nearest_vectors,
        queries.curriculum_mix,
        queries.bpe_round_trip,
        queries.token_file_digests,
    )
}


@commands.command(option("name", choices=_REPORTS), _DATA_DIR, _OUTPUT)
def report(spark: SparkSession, args: Arguments) -> None:
    """Run one operator on a directory of tables and write its scores or metrics."""
    _REPORTS[args.name](spark, args.data_dir).write.parquet(args.output)


@commands.command(_INPUT, _OUTPUT)
def apply_rules(spark: SparkSession, args: Arguments) -> None:
    """Keep the documents that pass the quality rules."""
    docs = spark.read.parquet(args.input)
    docs.filter(verdict(fit_rules(docs))["kept"]).write.parquet(args.output)


@commands.command(
    _INPUT,
    _OUTPUT,
    option(
        "--shingle-words",
        type=int,
        default=Similarity.n_words,
        help="default: %(default)s",
    ),
    option(
        "--min-percent",
        type=int,
        default=Similarity.min_percent,
        help="least similarity (default: %(default)s)",
    ),
)
def dedup(spark: SparkSession, args: Arguments) -> None:
    """Remove exact and near duplicates, keeping one document per group."""
    similarity = Similarity(args.shingle_words, args.min_percent)
    drop_near_duplicates(spark.read.parquet(args.input), similarity).write.parquet(
        args.output
    )


@commands.command(
    _INPUT,
    _OUTPUT,
    option("--branches", type=int, default=1, help="per tree (default: %(default)s)"),
)
def format_chats(spark: SparkSession, args: Arguments) -> None:
    """Format reply trees (rows with a parent_id) or conversations (rows with a turn) as training text."""
    input_df = spark.read.parquet(args.input)
    messages = (
        input_df if "parent_id" in input_df.columns else build_reply_chains(input_df)
    )
    format_conversations(messages, n_branches=args.branches).write.parquet(args.output)


@commands.command(
    _INPUT,
    _OUTPUT,
    option("--tokenizer", required=True, help="JSON file of the tokenizers library"),
    option("--end-id", type=int, required=True, help="token that ends each document"),
    option(
        "--whole-texts",
        action="store_true",
        help="needed if a token can span words or their punctuation",
    ),
)
def write_tokens(spark: SparkSession, args: Arguments) -> None:
    """Tokenize documents into binary shard files."""
    docs = spark.read.parquet(args.input)
    write_token_files(
        docs,
        args.output,
        args.tokenizer,
        args.end_id,
        splits_words=not args.whole_texts,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="trackmill.llm", description="Prepare text for training language models."
    )
    commands.add_to(parser.add_subparsers(required=True, metavar="COMMAND"))
    args = parser.parse_args(argv)
    args.run(build_session(), args)
