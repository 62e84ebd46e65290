"""Normalise chat records of different layouts to canonical turns using native DataFrame operations.

A record's fingerprint is a hash of its nested field paths. Each `Layout` declares the paths it
reads, which determine its fingerprints, and records are matched to layouts by fingerprint lookup.
Paths that no layout declares are ignored, so extra metadata never prevents a match. A record that
mixes fields from two layouts stays unmapped, and its paths show what a new layout must declare.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    octet_length,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, VariantType

from betaline.llm.text import null_to_empty
from betaline.operators.columns import with_columns_once
from betaline.operators.ranking import with_running_sum
from betaline.session import materialize

# Per-turn overhead on top of role and text, so that empty turns also count towards a part's size.
TURN_BYTES = 32


@dataclass(frozen=True)
class Turn:
    """A turn with a fixed role, whose text is the non-empty `fields` joined by a blank line.

    An empty turn is kept only if it is `required`.
    """

    role: str
    fields: tuple[str, ...]
    required: bool = True

    @property
    def paths(self) -> tuple[str, ...]:
        return self.fields

    def read(self, record: Column) -> Column:
        turns = array(_make_turn(lit(self.role), record, self.fields))
        return (
            turns if self.required else F.filter(turns, lambda turn: turn["text"] != "")
        )


@dataclass(frozen=True)
class TurnList:
    """An array field with one turn per item. `roles` maps source role names to canonical ones."""

    field: str
    role_field: str
    text_fields: tuple[str, ...]
    roles: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(
            f"{self.field}[].{name}" for name in (self.role_field, *self.text_fields)
        )

    def read(self, record: Column) -> Column:
        def parse_turn(item: Column) -> Column:
            role = raw_role = null_to_empty(_extract_text(item, self.role_field))
            for source_role, canonical_role in self.roles:
                role = when(raw_role == source_role, canonical_role).otherwise(role)
            return _make_turn(role, item, self.text_fields)

        return transform(
            try_variant_get(record, f"$.{self.field}", "array<variant>"), parse_turn
        )


@dataclass(frozen=True)
class Layout:
    """A mapping from record fields to turns. Paths in `parts` are required unless in `optional`."""

    name: str
    parts: tuple[Turn | TurnList, ...]
    optional: tuple[str, ...] = ()

    def shapes(self) -> Iterator[tuple[str, ...]]:
        """Yield every set of paths that matches this layout, as a sorted tuple."""
        required = {path for part in self.parts for path in part.paths} - set(
            self.optional
        )
        for count in range(len(self.optional) + 1):
            for optional_paths in combinations(self.optional, count):
                yield tuple(sorted(required.union(optional_paths)))


_SYSTEM = Turn("system", ("system",), required=False)
_MESSAGES = TurnList("messages", "role", ("content",))
_MESSAGE_PARTS = TurnList("messages", "role", ("content", "content[].text"))
_SPEAKERS = TurnList(
    "conversations", "from", ("value",), (("human", "user"), ("gpt", "assistant"))
)

LAYOUTS = (
    Layout(
        "prompt",
        (_SYSTEM, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
        optional=("system",),
    ),
    Layout(
        "question",
        (
            _SYSTEM,
            Turn("user", ("context", "question")),
            Turn("assistant", ("answer",)),
        ),
        optional=("system", "context"),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
        optional=("system", "input"),
    ),
    Layout("messages", (_SYSTEM, _MESSAGES), optional=("system",)),
    Layout(
        "message_parts",
        (_SYSTEM, _MESSAGE_PARTS),
        optional=("system", "messages[].content"),
    ),
    Layout("speakers", (_SYSTEM, _SPEAKERS), optional=("system",)),
)


def canonical_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    keys: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Map each `record` (JSON text, a struct or a variant) to `turns` of role and text.

    Also returns its `keys`, field `paths`, `fingerprint` and `layout`, without a shuffle. Produces
    one row per input row, including duplicates and null ids; other columns are ignored. Null roles
    and texts become empty strings. `layout` and `turns` are null if the record is null, malformed
    or matches no layout.
    """
    shapes = [(shape, layout.name) for layout in layouts for shape in layout.shapes()]
    if len(dict(shapes)) < len(shapes):
        raise ValueError("Two layouts claim the same set of field paths.")
    known_paths = sorted({path for shape, _ in shapes for path in shape})
    layout_by_fingerprint = map_from_arrays(
        array(*(_fingerprint(lit(list(shape))) for shape, _ in shapes)),
        lit([name for _, name in shapes]),
    )
    record = col("record")
    turn_exprs = (
        when(
            col("layout") == layout.name,
            concat(*(p.read(record) for p in layout.parts)),
        )
        for layout in layouts
    )
    depth = 1 + max(path.count(".") for path in known_paths)
    parsed_df = with_columns_once(
        records.select(*keys, "record"), {"record": _record_as_variant(records)}
    )
    return (
        with_columns_once(parsed_df, {"paths": field_paths(record, depth)})
        .withColumn(
            "fingerprint", _fingerprint(array_intersect("paths", lit(known_paths)))
        )
        .withColumn("layout", try_element_at(layout_by_fingerprint, col("fingerprint")))
        .select(
            *keys,
            "paths",
            "fingerprint",
            "layout",
            coalesce(*turn_exprs).alias("turns"),
        )
    )


def collect_turns(df: DataFrame, part_bytes: int = 4 << 20) -> DataFrame:
    """Aggregate turn rows (`conv_id`, `turn`, `role`, `text`) into `turns` per conversation.

    Turns are ordered by number (nulls last), then role, then text. Duplicate rows are preserved,
    null roles and texts become empty strings, and null ids are grouped like any other id.

    A conversation of up to `part_bytes` produces one row, with `whole` set and `part` 0. Longer
    ones are never collected in a single task. They are split at turn boundaries into rows of
    `part_bytes` plus at most one turn, which form the full conversation when ordered by `part`.
    """
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    sortable_turn = struct(
        isnull("turn").alias("last"), "turn", struct(role, text).alias("said")
    )
    # Wrap the id in a struct to get a null-safe join key.
    turns = df.select(
        struct("conv_id").alias("key"),
        sortable_turn.alias("placed"),
        (TURN_BYTES + octet_length(role) + octet_length(text)).alias("size"),
    )
    return (
        _with_parts(turns, part_bytes)
        .groupBy("key.conv_id", "part", "whole")
        .agg(sort_array(collect_list("placed"))["said"].alias("turns"))
    )


def field_paths(record: Column, depth: int) -> Column:
    """Return a variant's sorted leaf paths, such as `messages[].role`, up to `depth` levels."""

    def expand_node(node: Column) -> Column:
        def make_children(entries: Column, separator: str) -> Column:
            def make_child(entry: Column) -> Column:
                return _make_node(
                    concat_ws(separator, node["path"], entry["key"]), entry["value"]
                )

            return transform(entries, make_child)

        fields = map_entries(
            try_variant_get(node["value"], "$", "map<string, variant>")
        )
        items = try_variant_get(node["value"], "$", "array<map<string, variant>>")
        item_fields = flatten(transform(array_compact(items), lambda i: map_entries(i)))
        item_children = when(size(item_fields) > 0, make_children(item_fields, "[]."))
        return coalesce(make_children(fields, "."), item_children, array(node))

    nodes = array(_make_node(lit(None).cast("string"), record))
    for _ in range(depth):
        nodes = flatten(transform(nodes, expand_node))
    return sort_array(array_compact(array_distinct(nodes["path"])))


def _with_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add the `part` and `whole` columns, splitting conversations larger than `part_bytes`.

    Sizes are partially aggregated before the shuffle, and only oversized conversations are sorted.
    """
    sizes = turns.groupBy("key").agg(F.sum("size").alias("size"))
    oversized_keys = materialize(sizes.filter(col("size") > part_bytes).select("key"))
    unsplit_df = turns.withColumns({"part": lit(0).cast("bigint"), "whole": lit(True)})
    if oversized_keys.isEmpty():
        return unsplit_df
    # Break ties by source partition id, so that duplicate turns can also be spread across tasks.
    oversized_df = turns.withColumn("origin", spark_partition_id()).join(
        oversized_keys, "key", "left_semi"
    )
    offsets_df = with_running_sum(
        oversized_df, ["key"], ["placed", "origin"], col("size"), "end"
    )
    part = floor((col("end") - col("size")) / part_bytes)
    split_df = offsets_df.withColumns({"part": part, "whole": lit(False)}).select(
        *unsplit_df.columns
    )
    return unsplit_df.join(oversized_keys, "key", "left_anti").unionByName(split_df)


def _make_node(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _fingerprint(paths: Column) -> Column:
    return xxhash64(array_join(sort_array(paths), "\n"))


def _record_as_variant(records: DataFrame) -> Column:
    data_type = records.schema["record"].dataType
    if isinstance(data_type, StringType):
        return try_parse_json("record")
    return (
        col("record")
        if isinstance(data_type, VariantType)
        else to_variant_object("record")
    )


def _make_turn(role: Column, variant: Column, fields: Sequence[str]) -> Column:
    texts = F.filter(
        array(*(_extract_text(variant, field) for field in fields)), lambda t: t != ""
    )
    return struct(role.alias("role"), array_join(texts, "\n\n").alias("text"))


def _extract_text(variant: Column, path: str) -> Column:
    """Extract the scalar at `path` as a string, concatenating values across array items."""
    field, array_marker, subpath = path.partition("[].")
    items = try_variant_get(variant, f"$.{field}", "array<variant>")
    if array_marker:
        return array_join(
            transform(items, lambda item: _extract_text(item, subpath)), ""
        )
    return when(items.isNull(), try_variant_get(variant, f"$.{field}", "string"))
