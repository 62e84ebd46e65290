"""Train the toxicity model on labelled documents."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    log,
    pmod,
    size,
    try_divide,
    xxhash64,
    zeroifnull,
)

from betaline.llm.batches import text_slices
from betaline.llm.shingles import shingle_hashes
from betaline.llm.toxicity import (
    GumbelDistribution,
    ToxicityModel,
    scan_segments,
    tokenize,
)
from betaline.operators.ranking import first_per_key
from betaline.session import materialize

FAMILY_SHINGLE_WORDS = 5

# Pseudo-observations (evidence, toxic, count) that regularize calibration on small training sets.
_CURVE_PRIOR = ((0.0, 0.0, 1.0), (20.0, 1.0, 1.0))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_tokens: int = 50_000,
    prior_strength: float = 2.0,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Up to `max_examples` labels are sampled by ID hash and broadcast, so only the sampled texts are
    shuffled. The vocabulary is limited to the `max_tokens` most discriminative tokens. The
    Dirichlet prior adds `prior_strength` pseudo-counts per token, split between the classes in
    proportion to their size.

    Null labels and IDs are ignored, and a document with conflicting labels is treated as toxic. The
    model detects nothing unless both classes have examples.
    """
    examples = materialize(_sample_training_examples(docs, labels, max_examples))
    lexicon = _Lexicon.count(examples, max_tokens, prior_strength)

    # Score each example with leave-one-out counts to reflect how unseen texts will score.
    def scan_class(label: int) -> DataFrame:
        log_odds = lexicon.log_odds(less_toxic=label, less_clean=1 - label)
        scan = scan_segments("text", lexicon.tokens, log_odds)
        return examples.filter(col("toxic") == label).select(
            "toxic", scan.alias("scan")
        )

    scans = materialize(scan_class(0).unionByName(scan_class(1)))
    null_distribution = _fit_gumbel_distribution(scans.filter(col("toxic") == 0))
    evidence = F.round(null_distribution.evidence(col("scan")), 1).alias("evidence")
    calibration = _fit_platt_scaling(scans.groupBy(evidence, "toxic").count().collect())
    return ToxicityModel(
        lexicon.tokens, lexicon.log_odds(), null_distribution, *calibration
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and drop near-duplicates, which would inflate rare-word counts."""

    @arrow_udf("bigint")
    def minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            yield pa.array(
                map(_min_shingle_hash, texts.cast(pa.binary()).to_pylist()), pa.int64()
            )

    valid_labels = labels.filter(col("toxic").isin(0, 1))
    # Downsample to about `max_examples` rows first, because the limit runs in a single task.
    hash_bucket = pmod(xxhash64("doc_id"), lit(valid_labels.count() or 1))
    sample = (
        valid_labels.filter(hash_bucket < max_examples)
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(hash_bucket, "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    hashed = texts.withColumn("family", minhash("text"))
    return first_per_key(hashed, ["family", "toxic"], ["doc_id", "text"]).select(
        "text", "toxic"
    )


def _min_shingle_hash(text: bytes) -> int | None:
    hash_batches = shingle_hashes(text, FAMILY_SHINGLE_WORDS)
    return min(
        (int(hashes.view(np.int64).min()) for hashes in hash_batches), default=None
    )


@dataclass(frozen=True)
class _Lexicon:
    """Tokens with their document frequencies in the toxic and clean examples.

    `share` is the toxic base rate across all token counts. A token contributes only if the
    log-likelihood ratio of its own toxic rate against the base rate exceeds the threshold `bar`,
    the log of the number of candidate tokens.
    """

    tokens: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    share: float
    bar: float
    prior_strength: float

    @classmethod
    def count(
        cls, examples: DataFrame, max_tokens: int, prior_strength: float
    ) -> "_Lexicon":
        sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
        doc_freqs = examples.mapInArrow(
            _count_token_occurrences, "token string, toxic bigint, clean bigint"
        )
        doc_freqs = materialize(doc_freqs.groupBy("token").agg(*sums))
        n_tokens, n_toxic, n_clean = (
            doc_freqs.agg(F.count("*"), *sums).fillna(0).first()
        )
        base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
        threshold = math.log(n_tokens + 1)

        # Also include tokens that pass the threshold only when one clean example is left out.
        toxic = col("toxic")
        clean = greatest(col("clean") - 1, lit(0))
        rate = try_divide(toxic, toxic + clean)
        llr = toxic * log(rate / base_rate) + zeroifnull(
            clean * log((1 - rate) / (1 - base_rate))
        )
        ranked = doc_freqs.filter((rate > base_rate) & (llr > threshold)).orderBy(
            llr.desc(), "token"
        )
        table = ranked.limit(max_tokens).toArrow()
        counts = table["toxic"].to_numpy(), table["clean"].to_numpy()
        return cls(
            table["token"].combine_chunks(),
            *counts,
            base_rate,
            threshold,
            prior_strength,
        )

    def log_odds(self, less_toxic: int = 0, less_clean: int = 0) -> np.ndarray:
        toxic = self.toxic - less_toxic
        clean = np.maximum(self.clean - less_clean, 0)
        totals = np.maximum(toxic + clean, 1)
        classes = (toxic, self.share), (clean, 1 - self.share)
        llr = sum(
            n * np.log(np.maximum(n, 1) / (totals * base_rate))
            for n, base_rate in classes
        )
        toxic_weight, clean_weight = (
            n / base_rate + self.prior_strength for n, base_rate in classes
        )
        return np.where(llr > self.bar, np.log(toxic_weight / clean_weight), 0.0)


def _count_token_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            for texts in text_slices(
                [batch["text"].filter(batch["toxic"].to_numpy() == label)]
            ):
                forms, word_ids, offsets = tokenize(texts)
                row_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
                for form in forms:
                    tokens = form.cast(pa.string()).dictionary_encode()
                    pairs = np.sort(row_ids << 32 | tokens.indices.to_numpy()[word_ids])
                    doc_freqs = np.bincount(
                        pairs[np.diff(pairs, prepend=-1) > 0] & 0xFFFFFFFF
                    )
                    columns = [
                        tokens.dictionary,
                        doc_freqs * label,
                        doc_freqs * (1 - label),
                    ]
                    yield pa.record_batch(columns, ["token", "toxic", "clean"])


def _fit_gumbel_distribution(clean_scans: DataFrame) -> GumbelDistribution:
    """Fit the null distribution by maximum likelihood, smoothed with one pseudo-segment.

    The pseudo-segment has score 1, because true log-odds would have a decay rate of 1.
    """
    scores = col("scan.segments.log_odds")
    stats = (
        size(scores),
        aggregate(scores, lit(0.0), lambda acc, x: acc + x),
        "scan.n_words",
    )
    n_segments, total_score, n_words = (
        n or 0 for n in clean_scans.agg(*map(F.sum, stats)).first()
    )
    return GumbelDistribution(
        (n_segments + 1) / (n_words + 1), (n_segments + 1) / (total_score + 1)
    )


def _fit_platt_scaling(
    observations: list[tuple[float, int, int]],
) -> tuple[float, float]:
    """Fit Platt scaling on log(1 + evidence) using Newton's method with step halving.

    The intercept is clamped to be negative, so a text with no evidence is never flagged as toxic.
    """
    evidence, toxic, count = np.array([*sorted(observations), *_CURVE_PRIOR]).T
    target = np.where(toxic, 1 - 1 / (count @ toxic + 2), 1 / (count @ (1 - toxic) + 2))
    design = np.column_stack([np.ones_like(evidence), np.log1p(evidence)])

    def loss(coef: np.ndarray) -> float:
        return count @ (np.logaddexp(0, design @ coef) - target * (design @ coef))

    coef, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        prob = np.exp(-np.logaddexp(0, -design @ coef))
        hessian = design.T * (count * prob * (1 - prob)) @ design
        step = np.linalg.solve(hessian, design.T @ (count * (target - prob)))
        while loss(coef + step) >= loss(coef) and np.abs(step).max() > 1e-9:
            step /= 2
        coef += step
    return min(float(coef[0]), -0.1), max(float(coef[1]), 0.0)
