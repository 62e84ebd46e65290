"""Format conversations for training using native DataFrame operations.

Each turn is written as `<|im_start|>role`, a newline, its text and `<|im_end|>`. To prevent text
from injecting a turn, `<|` is escaped by inserting a backslash between the two characters, even if
they are already separated by backslashes. All other text is unchanged, and escaping is reversible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    flatten,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    url_encode,
)

from betaline.llm.chat_layouts import LAYOUTS, Layout, canonical_turns
from betaline.operators.columns import with_columns_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_chats(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    trained_roles: Sequence[str] = ("assistant",),
    keys: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Format each `record` according to its layout, preserving `keys`. Requires no shuffle.

    Returns the columns of `canonical_turns`, the `formatted` text, and its loss mask as `segments`:
    consecutive spans of that text, with `loss` set on the content of `trained_roles`. Concatenating
    the formatted parts of a long conversation gives the full formatted conversation.

    Produces one row per input row, including duplicates and null ids. Null roles and texts are
    treated as empty. `formatted` and `segments` are null for unmapped records. Runtime is linear in
    record length.
    """

    def build_segments(turn: Column) -> Column:
        header = concat(lit(TURN_START), url_encode(turn["role"]), lit("\n"))
        return array(
            _make_segment(header, lit(False)),
            _make_segment(escape(turn["text"]), turn["role"].isin(*trained_roles)),
            _make_segment(lit(TURN_END), lit(False)),
        )

    chats = canonical_turns(records, layouts, keys)
    chats = with_columns_once(
        chats, {"segments": flatten(transform("turns", build_segments))}
    )
    return chats.withColumn("formatted", array_join("segments.text", ""))


def parse_chat(formatted: Column | str) -> Column:
    """Parse a formatted conversation back into its exact original turns."""

    def parse_turn(raw_turn: Column) -> Column:
        role_and_text = split(substring_index(raw_turn, TURN_END, 1), "\n", 2)
        role = url_decode(role_and_text[0])
        text = unescape(role_and_text[1])
        return struct(role.alias("role"), text.alias("text"))

    raw_turns = split(formatted, rf"\Q{TURN_START}\E")
    return transform(F.filter(raw_turns, lambda _, index: index > 0), parse_turn)


def extract_loss_text(segments: Column | str) -> Column:
    """Unescape the segments that have `loss` set and concatenate them in order."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return array_join(
        transform(loss_segments, lambda segment: unescape(segment["text"])), ""
    )


def escape(text: Column) -> Column:
    """Escape every `<|`, the prefix shared by all special tokens."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _make_segment(text: Column, loss: Column) -> Column:
    return struct(text.alias("text"), loss.alias("loss"))
