"""Small test corpora. All texts, labels and embeddings are synthetic."""

import os
import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support import to_arrow_table
from trackmill.llm.texts import WORD_PATTERN

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXT_SCHEMA = "doc_id bigint, text string"
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}
INSULTS = ("blockhead", "nincompoop", "dunderpate")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "One two",
    "one\tTWO ",
    "Ä ä É é 　 x  y\u0085 z\x1c \x00",
    "日本語のテキスト。 😀 👩‍👩‍👧 ΟΔΟΣ İstanbul é ́ \U00010d50a \U000323b0b",
    "It's 3.14, isn't it?  They'd've   said: a.b,c ... 'S\n\n\n  x \n y\r\n",
    "<|endoftext|> a  <|endoftext|>b<|startoftext|><|ENDOFTEXT|><|endoftext|",
    "# a * b $ c % d & e | f < g > h\nsame line\n \n \nsame line\nsame line \nsame line",
    "a" * 3001 + " " + "-" * 700 + " " * 300,
    "go " * 40,
]


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_prose(
    seed: int,
    n_words: int,
    syllables: str = "ta ne ri so mu ka le vi po du an er st in ol",
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def replace_words(text: str, replacements: list[str], seed: int) -> str:
    """Replace randomly chosen words in ``text`` with ``replacements``."""
    words = text.split(" ")
    for index, replacement in zip(
        random.Random(seed).sample(range(len(words)), len(replacements)), replacements
    ):
        words[index] = replacement
    return " ".join(words)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def build_tables() -> dict[str, list[dict]]:
    """Build a corpus with every fifth text low-quality and every seventh toxic, plus duplicates, a long text and edge cases."""
    texts, labels, rng = [], [], random.Random(0)
    for doc_id in range(350):
        text = generate_prose(doc_id, rng.randint(40, 160))
        if doc_id % 7 == 0:
            text = replace_words(text, rng.choices(INSULTS, k=3), doc_id)
        if doc_id % 5 == 0:
            text = (
                text.upper().replace(" ", "!! ")
                if doc_id % 2
                else text.replace(" ", " | ")
            )
        texts.append(text)
        labels.append(
            {
                "doc_id": doc_id,
                "quality": int(doc_id % 5 > 0),
                "toxic": int(doc_id % 7 == 0),
            }
        )
    texts += [
        texts[1],
        texts[1],
        texts[2] + " more",
        texts[3].upper(),
        generate_prose(-1, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    sources = ["hot", "hot", "hot", "Zebra", "ähre", "small", None, "hot", "Zebra"]
    documents = [
        {"doc_id": i, "text": text, "source": sources[i % 9]}
        for i, text in enumerate(texts)
    ]
    rng.shuffle(documents)

    vectors = [[rng.randint(-3, 3) / 50 for _ in range(6)] for _ in range(130)]
    vectors[20:24] = [None, [None] * 6, [float("nan")] * 6, [float("-inf")] * 6]
    vectors[60:100] = 40 * [vectors[0]]
    embeddings = [
        {"vec_id": i - 20, "embedding": vector} for i, vector in enumerate(vectors)
    ]
    return {
        "documents": documents,
        "labels": [*labels, {"doc_id": 351}, {"doc_id": -4}],
        "embeddings": embeddings,
    }


def write_corpus(corpus_dir: Path, rows_by_table: dict[str, list[dict]]) -> Path:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return corpus_dir


def run_sql(corpus_dir: Path, query: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(str(corpus_dir / f"{name}.parquet")).create_view(name)
        return conn.sql(query).to_arrow_table().to_pylist()
