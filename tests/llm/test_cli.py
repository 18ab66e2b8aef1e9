"""Test CLI commands that read and write stored tables. The chat messages are synthetic."""

import os

import pytest

from tests.llm.corpus import TEXT_SCHEMA, generate_prose
from tests.support import frame
from trackmill.llm import cli
from trackmill.llm.token_files import read_token_files


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(command.format(tmp_path).split())


def test_documents_are_filtered_deduplicated_and_tokenized(spark, run, tmp_path):
    docs = [
        (1, generate_prose(1, 80)),
        (2, generate_prose(1, 80)),
        (3, "too short"),
        (4, generate_prose(2, 80)),
        (5, None),
    ]
    frame(spark, docs, TEXT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    run("report quality_verdicts --data-dir {0} --output {0}/verdicts")
    assert spark.read.parquet(str(tmp_path / "verdicts")).filter("kept").count() == 3

    run("apply-rules --input {0}/documents.parquet --output {0}/good")
    run("dedup --input {0}/good --output {0}/distinct")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    run(
        "write-tokens --input {0}/distinct --output {0}/tokens --end-id 1 --tokenizer "
        + tokenizer_path
    )
    assert [
        row.doc_id
        for row in read_token_files(spark, str(tmp_path / "tokens")).collect()
    ] == [1, 4]


def test_format_chats_selects_highest_scoring_reply(spark, run, tmp_path):
    messages = [
        (1, 1, None, "user", "Hi", 0),
        (1, 2, 1, "assistant", "No", 0),
        (1, 3, 1, "assistant", "Hello", 1),
    ]
    schema = "conv_id int, message_id int, parent_id int, role string, text string, score int"
    frame(spark, messages, schema).write.parquet(str(tmp_path / "messages"))
    run("format-chats --input {0}/messages --output {0}/chats")
    assert (
        spark.read.parquet(str(tmp_path / "chats")).first().formatted
        == "<s>[INST]Hi[/INST][ANS]Hello</s>"
    )
