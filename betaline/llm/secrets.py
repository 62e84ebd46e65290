"""Detect credentials and link their components using native DataFrame operations.

Strong (high-confidence) matches are always reported. Others, such as a username, host or short
password, are ordinary text in isolation but grant access when combined. These weak candidates are
reported only when a complementary component appears nearby in the same scope: an identifier or
endpoint for a secret, and a secret for an identifier or endpoint.

The scan emits offsets rather than matched text, so secret values are never shuffled or stored.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from betaline.llm.text import null_to_empty
from betaline.operators.columns import with_columns_once
from betaline.operators.series import cumulative_window
from betaline.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """A regex rule for one kind of credential component.

    The reported span is the pattern's only capture group, which must end the match. Matches are
    leftmost and non-overlapping; spans shorter than `min_length` are dropped. `cues` is a substring
    prefilter: every match must contain at least one cue, so texts with none can be skipped.
    """

    kind: str
    role: str
    pattern: str
    cues: tuple[str, ...] = ()
    min_length: int = 1
    strong: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        _ASSIGNMENT_OPERATORS,
        min_length=6,
        strong=True,
    ),
    Detector(
        "access", IDENTIFIER, r"(AKIA[A-Z0-9]+)", ("AKIA",), min_length=20, strong=True
    ),
    Detector("hex", SECRET, r"([0-9a-f]{24,})", strong=True),
    Detector(
        "password",
        SECRET,
        rf"""(?i)(?:pass(?:word|wd|phrase)|pwd|secret(?:_access)?_?key){_ASSIGNMENT_PATTERN}([^\s"',;]+)""",
        _ASSIGNMENT_OPERATORS,
        min_length=3,
    ),
    Detector(
        "bare_key", SECRET, r"(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=])"
    ),
    Detector("url_password", SECRET, r"://[^\s:/@]*+:([^\s/@]++)(?=@)", ("://",)),
    Detector(
        "user",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name|_?id)?|login|(?:client|account|key)_?s?id){_ASSIGNMENT_PATTERN}([\w.@+-]+)",
        _ASSIGNMENT_OPERATORS,
    ),
    Detector("url_user", IDENTIFIER, r"://([^\s:/@]++)(?=:[^\s/@]++@)", ("://",)),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint|url){_ASSIGNMENT_PATTERN}(?:https?://)?([\w.-]++(?::\d+)?)(?!:)",
        _ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "service",
        ENDPOINT,
        r"(?i)(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|ftps?|ssh|ldaps?|smtps?)"
        r"://(?:[^\s/@]++@)?([\w.-]+(?::\d+)?)",
        ("://",),
    ),
)

# A scope ends before a blank line or the next section header in a config file.
_SCOPE_END = Detector("", "", r"(\n)(?=[\x20\t\r]*+\n|\[[^\]\n]*+\]\r?\n)")


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, max_gap: int = 256
) -> DataFrame:
    """Return one row per finding, with `start` and exclusive `end` offsets in code points.

    Each row also has `doc_id`, `kind`, `role`, `strong`, the `detector` index, the `scope` number
    and `partners`: the kinds of the non-overlapping complementary components within `max_gap` code
    points. Weak candidates with the same span as a strong match are dropped. `match_start` is the
    offset of the full match, including any prefix such as `token=`.

    Null or empty texts produce no rows. Duplicate rows are treated as one document, and null is
    treated as a regular ID; different texts with the same ID are distinguished by `version`.
    Runtime is linear in text length, regardless of the number of matches.
    """
    candidates = materialize(_parts(docs, detectors))
    start, end = col("start"), col("end")

    def explode_cells(margin: int) -> DataFrame:
        cells = sequence(
            floor((start - margin) / max_gap), floor((end + margin) / max_gap)
        )
        return candidates.withColumn("cell", explode(cells))

    other = struct("kind", "role", "start", "end").alias("other")
    keys = ["document", "scope", "cell"]
    left = explode_cells(max_gap).alias("own")
    right = explode_cells(0).select(*keys, other).alias("others")
    gap = greatest(col("other.start") - end, start - col("other.end"))
    is_complementary = (col("role") == SECRET) != (col("other.role") == SECRET)
    same_cell = [col(f"own.{key}") == col(f"others.{key}") for key in keys]
    return (
        left.join(
            right, [*same_cell, is_complementary, gap.between(0, max_gap)], "left"
        )
        .groupBy(*(f"own.{name}" for name in candidates.columns))
        .agg(array_sort(collect_set("other.kind")).alias("partners"))
        .filter(col("strong") | (size("partners") > 0))
        .select("document.*", *candidates.drop("document").columns, "partners")
    )


def document_key() -> Column:
    """Return a struct of `doc_id` and `version` (the text hash), as reported by `find_secrets`."""
    return struct("doc_id", xxhash64(null_to_empty("text")).alias("version"))


def _parts(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return all candidates with offsets and scopes. Each window covers at most one document."""
    all_matches = concat(
        *(_matches(detector, index) for index, detector in enumerate(detectors))
    )
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    matches = (
        with_columns_once(texts, {"found": all_matches})
        .filter(size("found") > 0)
        .withColumn("document", document_key())
        .select("document", inline(concat("found", _matches(_SCOPE_END, -1))))
        .repartition("document")
        .distinct()
    )
    is_scope_end = col("detector") < 0
    by_detector = cumulative_window(
        Window.partitionBy("document", "detector").orderBy("ordinal")
    )
    by_offset = cumulative_window(
        Window.partitionBy("document").orderBy("start", "detector")
    )
    by_span = Window.partitionBy("document", "start", "end")
    offsets = ("start", "end", (col("end") - col("match_length")).alias("match_start"))
    return (
        matches.withColumn("end", F.sum("advance").over(by_detector))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(is_scope_end).over(by_offset))
        .filter(~is_scope_end & col("long_enough"))
        .withColumn("has_strong", F.max("strong").over(by_span))
        .filter(col("strong") == col("has_strong"))
        .select("document", "kind", "role", "strong", "detector", "scope", *offsets)
    )


def _matches(detector: Detector, detector_index: int) -> Column:
    """Return an array of the detector's matches in the `text` column.

    Spark has no function that returns the offsets of all matches. Each match is therefore extracted
    again together with the text since the previous match; the cumulative length of these chunks
    gives its end offset.
    """
    text = col("text")
    spans = regexp_extract_all(text, lit(detector.pattern), 1)
    full_matches = regexp_extract_all(text, lit(detector.pattern), 0)
    chunks = regexp_extract_all(text, lit(rf"\G(?s:.*?)(?:{detector.pattern})"), 0)

    def build_match_struct(match: Column, ordinal: Column) -> Column:
        return struct(
            lit(detector.kind).alias("kind"),
            lit(detector.role).alias("role"),
            lit(detector.strong).alias("strong"),
            lit(detector_index).alias("detector"),
            ordinal.alias("ordinal"),
            length(match["stretch"]).alias("advance"),
            length(match["whole"]).alias("match_length"),
            length(match["span"]).alias("length"),
            (length(match["span"]) >= detector.min_length).alias("long_enough"),
        )

    has_cue = exists(lit(list(detector.cues or [""])), lambda cue: text.contains(cue))
    zipped = arrays_zip(
        spans.alias("span"), full_matches.alias("whole"), chunks.alias("stretch")
    )
    matches = transform(zipped, build_match_struct)
    return when(has_cue & text.rlike(detector.pattern), matches).otherwise(array())
