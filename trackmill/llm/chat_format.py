"""Format conversations as training text with a loss mask over assistant messages, and parse them back.

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][ANS]Hello.</s>[ROLE]tool[TEXT]42[/ROLE]

Texts and roles are escaped by doubling backslashes and inserting a backslash after the first character of each control
string. Escaped values contain no control strings, so a message cannot end its own turn or inject another.
"""

import re
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmill.llm.reply_trees import select_top_branches

# Control strings: the conversation start token, the delimiters of each standard role, and those of any other role.
BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for markers in ROLE_MARKERS.values() for marker in markers),
    *FALLBACK_ROLE_MARKERS,
)
TURNS_PER_ROW = 4096

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))


def format_conversations(
    messages: DataFrame, *, n_branches: int = 1, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Format the top branches of each reply tree (see :func:`select_top_branches`), one conversation per branch.

    Returns ``conv_id``, ``branch_no``, ``branch_score``, ``part_no``, ``formatted`` and ``loss_spans``: the ``start``
    and ``stop`` of each assistant message as 0-based code point offsets. A conversation longer than ``turns_per_row``
    turns is split into ``n_parts`` rows so that no task has to hold all of it; concatenate them in ``part_no`` order.
    """
    return select_top_branches(
        messages, n_branches, finish=lambda turns: _format_turns(turns, turns_per_row)
    )


def _format_turns(turns: DataFrame, turns_per_row: int) -> DataFrame:
    role, (before_role, after_role, after_text) = F.col("role"), FALLBACK_ROLE_MARKERS
    prefix = F.concat(F.lit(before_role), escape(role), F.lit(after_role))
    suffix = F.lit(after_text)
    for role_name, (start_marker, end_marker) in ROLE_MARKERS.items():
        prefix = F.when(role == role_name, start_marker).otherwise(prefix)
        suffix = F.when(role == role_name, end_marker).otherwise(suffix)

    group_keys = ["conv_id", "branch_no", "branch_score", "part_no", "n_parts"]
    running_window = Window.partitionBy(*group_keys).orderBy("turn")
    turns = (
        turns.withColumn("part_no", F.expr(f"turn div {turns_per_row}"))
        .withColumn("n_parts", F.expr(f"(n_turns - 1) div {turns_per_row} + 1"))
        .withColumn("text", escape(F.col("text")))
        .withColumn(
            "marked",
            F.concat(
                F.when(F.col("turn") == 0, BOS_TOKEN).otherwise(""),
                prefix,
                "text",
                suffix,
            ),
        )
        .withColumn(
            "stop", F.sum(F.length("marked")).over(running_window) - F.length(suffix)
        )
    )
    span = F.struct((F.col("stop") - F.length("text")).alias("start"), "stop")
    return turns.groupBy(*group_keys).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("turn", "marked")))["marked"], ""
        ).alias("formatted"),
        F.sort_array(F.collect_list(F.when(role == "assistant", span))).alias(
            "loss_spans"
        ),
    )


def escape(text: Column) -> Column:
    """Escape control strings and backslashes; :func:`unescape` is the inverse."""
    return F.regexp_replace(text, rf"(?={_CONTROL_PATTERN}).|\\", r"$0\\")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in one row of formatted text."""
    role_by_marker = {
        start_marker: role for role, (start_marker, _) in ROLE_MARKERS.items()
    }
    parts = re.split(f"({_CONTROL_PATTERN})", formatted)
    for before, marker, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if marker in role_by_marker:
            yield role_by_marker[marker], unescape(after)
        elif marker == FALLBACK_ROLE_MARKERS[1]:
            yield unescape(before), unescape(after)


def extract_loss_text(formatted: str, loss_spans: Iterable[Mapping[str, int]]) -> str:
    """Unescape and concatenate the text covered by a row's loss spans."""
    return "".join(
        unescape(formatted[span["start"] : span["stop"]]) for span in loss_spans
    )
