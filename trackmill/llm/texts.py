"""Whole texts inside tasks: handed over in slices of bounded size, and split into words."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.llm.arrays import Ragged, iter_bounded_batches, lengths_to_offsets
from trackmill.workspace import generate_unique_name

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """The words of some texts: for each text, their positions in ``distinct``."""

    distinct: pa.Array
    per_text: Ragged


def sanitized_text() -> Column:
    """The column ``text``, with null as the empty text and U+FFFD for bytes that are not UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The matches of :data:`WORD` in each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    words = lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return TokenizedTexts(words.dictionary, Ragged(words.indices.to_numpy(), offsets))


def iter_text_slices(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """The texts in order, at most ``max_bytes`` at a time; a longer text comes whole and alone."""
    for texts in batches:
        for run in iter_bounded_batches(
            lengths_to_offsets(pc.binary_length(texts).to_numpy()), max_bytes
        ):
            yield texts[run]


def map_text_slices(
    compute: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column computed from ``text``. In each task ``compute`` gets all slices and gives an array for each."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from compute(iter_text_slices(batches, slice_bytes))

    return F.arrow_udf(run, result_type)(sanitized_text())


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any columns with their names."""
    name = f"_{generate_unique_name()}"
    rows = rows.withColumn(name, struct)
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def struct_array(**fields: object) -> pa.StructArray:
    """Arrays of equal length as the fields of one."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
