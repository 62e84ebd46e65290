"""Detect toxic passages and use them to score documents.

Averaging over a long, mostly clean document dilutes a short abusive passage. Instead, each word is
scored by its toxic-versus-clean log-odds, and a linear scan finds every maximal scoring segment. In
clean text of n words, about K * n * exp(-lambda * s) segments reach score s (Karlin and Altschul,
1990), so the maximum score follows a Gumbel distribution. This converts each passage's score into a
p-value adjusted for document length, and the p-values are combined into the document's evidence.

See `toxicity_training` for model fitting.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    exp,
    explode,
    expm1,
    lit,
    log,
    log1p,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from betaline.llm.batches import lookup_indices, split_words, text_slices
from betaline.llm.segments import maximal_segments

STEM_LETTERS = 5

# Per-word score penalty. Controls how far apart two toxic words can be and still form one passage.
WORD_PENALTY = 0.25

_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_SCAN_SCHEMA = "n_words bigint, segments array<struct<start: bigint, end: bigint, log_odds: double>>"


@dataclass(frozen=True)
class GumbelDistribution:
    """Null distribution of segment scores in clean text.

    `rate` is the number of segments per word and `decay` its exponential decay per unit of score.
    """

    rate: float
    decay: float

    def surprise(self, segment: Column, n_words: Column) -> Column:
        """Return -log of the probability that clean text of `n_words` words reaches this score."""
        log_expected = log(self.rate * n_words) - self.decay * segment["log_odds"]
        # When the p-value is small enough to underflow, it equals the expected segment count.
        return -coalesce(log(-expm1(-exp(log_expected))), log_expected)

    def evidence(self, scan: Column) -> Column:
        """Sum the negative log p-values of a text's segments (Fisher's method)."""
        return aggregate(
            scan["segments"],
            lit(0.0),
            lambda acc, segment: acc + self.surprise(segment, scan["n_words"]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Token log-odds, the clean-text null distribution and logistic calibration parameters."""

    tokens: pa.Array
    log_odds: np.ndarray
    law: GumbelDistribution
    intercept: float
    slope: float

    def scan(self, text: Column | str) -> Column:
        """Return a struct of the text's `n_words` and maximal scoring `segments`."""
        return scan_segments(text, self.tokens, self.log_odds)

    def probability(self, scan: Column) -> Column:
        """Return the probability that a scanned text is labelled toxic."""
        return 1 / (
            1 + exp(-self.intercept - self.slope * log1p(self.law.evidence(scan)))
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_p_value: float = 0.05
) -> DataFrame:
    """Score every document for toxicity without a shuffle.

    Returns `doc_id`, `n_words`, a `score` from 0 to 1 and all significant `passages`, each with its
    word offsets (zero-based, end exclusive), log-odds and p-value. There is one row per input row,
    including duplicates and null IDs. Null or empty texts have no passages and get the minimum
    score, which is below 0.5.
    """
    scan = col("scan")

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", exp(-model.law.surprise(segment, scan["n_words"]))
        )

    passages = transform(scan["segments"], with_p_value)
    return docs.select("doc_id", model.scan("text").alias("scan")).select(
        "doc_id",
        scan["n_words"].alias("n_words"),
        model.probability(scan).alias("score"),
        F.filter(passages, lambda passage: passage["p_value"] <= max_p_value).alias(
            "passages"
        ),
    )


def filter_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose toxicity score is below `threshold`, preserving all columns."""
    scanned = docs.select(struct("*").alias("row"), model.scan("text").alias("scan"))
    return scanned.where(model.probability(col("scan")) < threshold).select("row.*")


def tokenize(texts: pa.Array) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
    """Return tokens for the distinct words, each word's dictionary index and per-text offsets.

    Each word has two tokens: its lowercase form and its stem. The stem matches word forms that do
    not appear in the training data.
    """
    words, offsets = split_words(
        pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION_PATTERN, " ")
    )
    words = words.dictionary_encode()
    lowercase = pc.utf8_lower(words.dictionary)
    stems = pc.binary_replace_slice(
        pc.utf8_slice_codeunits(lowercase, 0, STEM_LETTERS), 0, 0, "^"
    )
    return [lowercase, stems], words.indices.to_numpy(), offsets


def scan_segments(text: Column | str, tokens: pa.Array, log_odds: np.ndarray) -> Column:
    """Return `n_words` and maximal `segments`, scoring each word by its highest token log-odds."""
    weights = np.append(log_odds, 0.0)
    result_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))

    @arrow_udf(_SCAN_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            forms, word_ids, offsets = tokenize(texts)
            max_log_odds = np.maximum(
                *(weights[lookup_indices(form, tokens)] for form in forms)
            )
            scores = (max_log_odds - WORD_PENALTY)[word_ids]
            rows = [
                (b - a, maximal_segments(scores[a:b]))
                for a, b in pairwise(offsets.tolist())
            ]
            yield pa.array(rows, result_type)

    # Wrapping the UDF in a generator stops Spark from inlining it into every referencing expression.
    return explode(array(scan(text)))
