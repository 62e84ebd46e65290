"""Detect license text in documents, even when it has been re-wrapped, filled in or edited.

All templates are indexed in a single word-level suffix automaton that is serialized with the tasks.
Streaming a document through it yields the maximal matches between the document and each template.
Matches that appear in the same order in both are chained, and a chain that covers most of its
template is reported as a span.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from betaline.llm.batches import lookup_indices, split_words, text_slices
from betaline.llm.license_texts import PHRASES, TEMPLATES, Template
from betaline.llm.suffix_automaton import Match, SuffixAutomaton

# Short templates must match on every word: "version 2" is not "version 3".
MAX_EXACT_MATCH_WORDS = 12

_FINDINGS_SCHEMA = (
    "n_words bigint, mentions array<struct<label: string, word: bigint>>, "
    "spans array<struct<label: string, start: bigint, end: bigint, coverage: double>>, "
    "score double"
)


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[Template] = PHRASES,
    templates: Sequence[Template] = TEMPLATES,
    min_match: int = 3,
    max_gap: int = 20,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Scan each document for license text, without a shuffle.

    Returns `doc_id`, `n_words` and:

    - `mentions`: every exact occurrence of one of the `phrases`.
    - `spans`: the ranges that cover at least `min_coverage` of a phrase or template, built from
      matches of at least `min_match` words that are at most `max_gap` words apart. When spans
      overlap, the one that covers the most words is kept.
    - `score`: the highest coverage of any chain, whether or not it qualifies as a span.

    Positions are zero-based word offsets, and ends are exclusive. Each input row produces one
    output row, including duplicates and null ids. Null or empty text has no words and scores 0.
    Runtime is linear in the text length.
    """
    scanner = _LicenseScanner(phrases, templates, min_match, max_gap, min_coverage)
    findings_type = to_arrow_type(StructType.fromDDL(_FINDINGS_SCHEMA))

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            yield pa.array(scanner.scan(texts), findings_type)

    return docs.select("doc_id", scan_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


class MatchChain(NamedTuple):
    """Matches that occur in the same order in a text and a template, with their word coverage."""

    template: int
    start: int
    end: int
    covered: int


def chain_matches(matches: Sequence[Match], max_gap: int) -> list[MatchChain]:
    """Return the best chain ending at each match, given one template's matches in text order."""
    chains: list[MatchChain] = []
    for idx, match in enumerate(matches):
        start = match.text_end - match.length
        best = MatchChain(match.template, start, match.text_end, match.length)
        for prev_idx in reversed(range(idx)):
            prev_match = matches[prev_idx]
            chain = chains[prev_idx]
            if prev_match.text_end < start - max_gap:
                break
            advance = min(
                match.text_end - chain.end, match.template_end - prev_match.template_end
            )
            covered = chain.covered + min(advance, match.length)
            if advance > 0 and covered > best.covered:
                best = best._replace(start=chain.start, covered=covered)
        chains.append(best)
    return chains


class _LicenseScanner:
    def __init__(
        self,
        phrases: Sequence[Template],
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        patterns = [*phrases, *templates]
        words, bounds = split_words(
            pa.array([pattern.text for pattern in patterns], pa.string())
        )
        self.sizes = np.diff(bounds).tolist()
        if not 0 < min_match <= min(self.sizes, default=0):
            raise ValueError(
                f"Wordings are needed, each of at least {min_match} words."
            )
        self.vocabulary = words.unique()
        tokens = lookup_indices(words, self.vocabulary).tolist()
        self.automaton = SuffixAutomaton(
            [tokens[a:b] for a, b in pairwise(bounds)], min_match
        )
        self.labels = [pattern.label for pattern in patterns]
        self.needed = [
            max(min(size, MAX_EXACT_MATCH_WORDS), math.ceil(min_coverage * size))
            for size in self.sizes
        ]
        self.phrase_count = len(phrases)
        self.max_gap = max_gap

    def scan(self, texts: pa.Array) -> list[tuple]:
        words, bounds = split_words(texts)
        matches = self._matches(lookup_indices(words, self.vocabulary), bounds)
        return [
            (
                (size, *self._findings(matches[row], size))
                if row in matches
                else (size, [], [], 0.0)
            )
            for row, size in enumerate(np.diff(bounds).tolist())
        ]

    def _matches(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> dict[int, list[Match]]:
        """Return the maximal matches, grouped by row.

        An out-of-vocabulary word resets the automaton, so only runs of known words that reach the
        minimum match length are scanned.
        """
        tokens = np.insert(tokens, bounds, -1)
        row_starts = bounds + np.arange(1, len(bounds) + 1)
        separators = np.flatnonzero(tokens < 0)
        is_long_enough = np.diff(separators) > self.automaton.min_length
        starts = separators[:-1][is_long_enough] + 1
        ends = separators[1:][is_long_enough]
        rows = np.searchsorted(row_starts, starts, side="right") - 1
        matches_by_row = defaultdict(list)
        for row, start, end in zip(
            rows.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            for match in self.automaton.maximal_matches(tokens[start:end].tolist()):
                text_end = match.text_end + start - int(row_starts[row])
                matches_by_row[row].append(match._replace(text_end=text_end))
        return matches_by_row

    def _findings(self, matches: list[Match], size: int) -> tuple[list, list, float]:
        mentions, by_template = [], defaultdict(list)
        for match in matches:
            by_template[match.template].append(match)
            if (
                match.template < self.phrase_count
                and match.length == self.sizes[match.template]
            ):
                mentions.append(
                    (self.labels[match.template], match.text_end - match.length)
                )
        chains = [
            c
            for group in by_template.values()
            for c in chain_matches(group, self.max_gap)
        ]
        spans = [
            (self.labels[chain.template], chain.start, chain.end, self._coverage(chain))
            for chain in sorted(
                self._best_apart(chains, size), key=lambda chain: chain.start
            )
        ]
        return (
            sorted(mentions, key=lambda m: m[::-1]),
            spans,
            max(map(self._coverage, chains)),
        )

    def _best_apart(self, chains: list[MatchChain], size: int) -> Iterator[MatchChain]:
        eligible = [
            chain for chain in chains if chain.covered >= self.needed[chain.template]
        ]
        occupied = np.zeros(size, bool)
        for chain in sorted(
            eligible, key=lambda c: (-c.covered, -self._coverage(c), c)
        ):
            if not occupied[chain.start : chain.end].any():
                occupied[chain.start : chain.end] = True
                yield chain

    def _coverage(self, chain: MatchChain) -> float:
        return chain.covered / self.sizes[chain.template]
