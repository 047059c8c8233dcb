"""Score toxicity with a learned lexicon, using fuzzy matching and quotation detection.

Spark counts words in the labelled texts and selects the words and stems associated with toxicity. Levenshtein
automata then find exact and fuzzy matches of these terms in every text. A hit is downweighted when it is quoted or
reported speech and upweighted when it addresses the reader. Logistic regression turns the weighted hits into a score.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vigia.functions.expressions import ColumnOrName, or_zero
from vigia.llm.batches import Words, to_struct_array, sliced_udf
from vigia.llm.corpus import extract_words
from vigia.llm.fuzzy_trie import SUFFIX_WILDCARD, MAX_TERM_LENGTH, FuzzyTrie
from vigia.session import checkpoint, materialize

THRESHOLD = 0.7

# Common English insults, assumed toxic unless the labels indicate otherwise.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
    "scumbag",
    "stupid",
)
# Cue words for reported speech or mentions of a term, and for addressing the reader.
REPORTING_CUES = (
    "quote",
    "quoted",
    "quoting",
    "said",
    "says",
    "shouted",
    "slur",
    "term",
    "word",
    "words",
    "wrote",
)
ADDRESSING_CUES = ("you", "your", "yourself", "yourselves")

# Limits on training set and model size, which bound everything that is collected or broadcast.
MAX_LABELS = 1_000_000
MAX_TERMS = 20_000
MAX_BENIGN_WORDS = 200_000

_CUE_WINDOW_WORDS = 4
_BURST_WINDOW_WORDS = 50
_PER_EDIT = 0.6
_QUOTED = 0.3
_REPORTED = 0.5
_ADDRESSED = 1.5
_QUOTATION = re.compile(
    '"[^"\n]{1,300}"|“[^\n]{1,300}?”|«[^\n]{1,300}?»|\n>[^\n]*'.encode()
)

# Minimum log-likelihood ratio against the base rate, and minimum toxic fraction of the texts containing a term.
_MIN_EVIDENCE = 6.0
_MIN_WEIGHT = 0.6
_SEED_USES = 9

# A stem also matches words unseen in training, so it requires more evidence, from several word forms.
_STEM_LENGTHS = range(4, 9)
_MIN_STEM_EVIDENCE = 2 * _MIN_EVIDENCE
_MIN_STEM_FORMS = 3

# Prior coefficients, used as is without labels: intercept, log total strength, log peak burst and log word count.
_PRIOR = (-2.5, 4.0, 3.0, -0.5)
_PRIOR_PRECISION = 1.0
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Lexicon:
    """Toxic ``terms`` with weights up to 1, and an allowlist (``ordinary``) of benign words that resemble them.

    A term such as ``idiot*`` is a stem and matches any suffix. If several terms match equally well, the first is used.
    """

    terms: Mapping[str, float]
    ordinary: frozenset[str] = field(default_factory=frozenset)


def _has_nearby_cue(
    words: Words, is_cue: np.ndarray, hits: np.ndarray, after: int
) -> np.ndarray:
    """Return whether a cue occurs shortly before each hit, or up to ``after`` words after it, in the same text."""
    cue_positions = np.flatnonzero(is_cue)
    text_ids = words.text_of(hits)
    start = np.maximum(hits - _CUE_WINDOW_WORDS, words.bounds[text_ids])
    end = np.minimum(hits + after + 1, words.bounds[text_ids + 1])
    return np.searchsorted(cue_positions, end) > np.searchsorted(cue_positions, start)


def _find_hits(texts: pa.Array, lexicon: Lexicon, trie: FuzzyTrie) -> pa.Array:
    words = Words.of(texts)
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    codes = encoded.indices.to_numpy()
    term_ids, edits = trie.closest(vocabulary)
    term_ids[
        [i for i in np.flatnonzero(term_ids >= 0) if vocabulary[i] in lexicon.ordinary]
    ] = -1
    positions = np.flatnonzero(term_ids[codes] >= 0)
    term_ids, edits, text_ids = (
        term_ids[codes[positions]],
        edits[codes[positions]],
        words.text_of(positions),
    )

    def build_cue_mask(cues: Sequence[str]) -> np.ndarray:
        return pc.is_in(encoded.dictionary, pa.array(cues)).to_numpy(
            zero_copy_only=False
        )[codes]

    quote_bounds = [
        offset
        for quotation in _QUOTATION.finditer(words.source)
        for offset in quotation.span()
    ]
    is_quoted = (
        np.searchsorted(quote_bounds, words.offsets[positions], side="right") % 2 == 1
    )
    is_reported = _has_nearby_cue(
        words, build_cue_mask(REPORTING_CUES), positions, after=0
    )
    is_addressed = (
        _has_nearby_cue(
            words, build_cue_mask(ADDRESSING_CUES), positions, after=_CUE_WINDOW_WORDS
        )
        & ~is_quoted
        & ~is_reported
    )
    strength = np.fromiter(lexicon.terms.values(), float)[term_ids] * _PER_EDIT**edits
    strength *= _QUOTED**is_quoted * _REPORTED**is_reported * _ADDRESSED**is_addressed

    # Sum in fixed point (thousandths) so that rounding error cannot make a score depend on the rest of the batch.
    prefix_sums = np.append(0, np.cumsum(np.rint(1000 * strength)))
    burst_start = np.searchsorted(
        positions,
        np.maximum(positions - _BURST_WINDOW_WORDS + 1, words.bounds[text_ids]),
    )
    burst = np.zeros(len(texts))
    np.maximum.at(burst, text_ids, prefix_sums[1:] - prefix_sums[burst_start])
    total = np.diff(prefix_sums[np.searchsorted(positions, words.bounds)])
    hits = to_struct_array(
        position=positions - words.bounds[text_ids],
        word=words.values.take(positions),
        edits=edits,
        quoted=is_quoted,
        strength=strength,
    )
    return to_struct_array(
        n_words=words.counts,
        total=total / 1000,
        burst=burst / 1000,
        hits=words.per_text(positions, hits),
    )


def lexicon_hits(text: ColumnOrName, lexicon: Lexicon) -> Column:
    """Return a text's ``hits``, their ``total`` strength, peak sliding-window strength (``burst``) and ``n_words``."""
    return_type = (
        "struct<n_words: bigint, total: double, burst: double,"
        " hits: array<struct<position: bigint, word: string, edits: bigint, quoted: boolean, strength: double>>>"
    )
    trie = FuzzyTrie(list(lexicon.terms))
    return sliced_udf(return_type, lambda texts: _find_hits(texts, lexicon, trie))(text)


def _count_words(labelled: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts containing each ``word``, and its independent toxic ``uses``.

    Uses are capped at the number of distinct contexts, so duplicates of a toxic text do not inflate its rare words.
    """
    tokenized = labelled.select("toxic", extract_words("text").alias("words"))
    doc_counts = (
        tokenized.select("toxic", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
        )
    )
    prev_words = F.array_prepend("words", "")
    next_words = F.slice("words", 2, F.size("words"))
    trigrams = F.arrays_zip(
        F.col("words").alias("word"),
        prev_words.alias("before"),
        next_words.alias("after"),
    )
    context_counts = (
        tokenized.filter("toxic")
        .select(F.inline(trigrams))
        .groupBy("word")
        .agg(F.count_distinct(F.xxhash64("before", "after")).alias("contexts"))
    )
    uses = F.least("toxic", or_zero("contexts")).alias("uses")
    return doc_counts.join(context_counts, "word", "left").select(
        "word", "toxic", "clean", uses
    )


def _count_stems(counts: DataFrame) -> DataFrame:
    """Aggregate the output of ``_count_words`` by stem, keeping stems with several word forms in toxic texts."""
    lengths = F.explode(F.lit(list(_STEM_LENGTHS)))
    return (
        counts.withColumn("length", lengths)
        .filter(F.col("length") <= F.length("word"))
        .groupBy(
            F.concat(F.left("word", "length"), F.lit(SUFFIX_WILDCARD)).alias("word")
        )
        .agg(
            F.sum("uses").alias("uses"),
            F.sum("clean").alias("clean"),
            F.count_if(F.col("uses") > 0).alias("forms"),
        )
        .filter(F.col("forms") >= _MIN_STEM_FORMS)
    )


def _select_top_terms(
    counts: DataFrame,
    base_rate: float,
    min_evidence: float,
    max_terms: int,
    seeds: Sequence[str] = (),
) -> list[Row]:
    """Select up to ``max_terms`` weighted terms: observed ``seeds``, then the top terms that meet ``min_evidence``."""
    total = F.col("uses") + F.col("clean")
    is_seed = F.col("word").isin(*seeds)
    evidence = sum(
        or_zero(
            F.col(count_col) * F.log(F.try_divide(count_col, total * expected_rate))
        )
        for count_col, expected_rate in (("uses", base_rate), ("clean", 1 - base_rate))
    )
    adjusted_uses = F.col("uses") + F.when(is_seed, _SEED_USES).otherwise(0)
    weight = adjusted_uses / (adjusted_uses + F.col("clean") + 1)
    top_terms = (
        counts.filter(
            is_seed
            | (evidence >= min_evidence) & (weight >= max(_MIN_WEIGHT, base_rate))
        )
        .filter(F.length("word") <= MAX_TERM_LENGTH)
        .orderBy(is_seed.desc(), evidence.desc(), "word")
        .limit(max_terms)
    )
    return top_terms.select("word", "uses", "clean", weight.alias("weight")).collect()


def _drop_redundant_stems(stems: Sequence[Row]) -> list[Row]:
    """Drop stems with the same counts as a one-letter extension, and return the rest longest first."""
    redundant = {
        (stem.word[:-2] + SUFFIX_WILDCARD, stem.uses, stem.clean) for stem in stems
    }
    filtered_stems = [
        stem for stem in stems if (stem.word, stem.uses, stem.clean) not in redundant
    ]
    return sorted(filtered_stems, key=lambda stem: -len(stem.word))


def _find_benign_words(
    counts: DataFrame, terms: Mapping[str, float], seeds: Sequence[str]
) -> frozenset[str]:
    """Find words in multiple clean texts that match a term inexactly, or that match a stem but are mostly clean."""
    trie = FuzzyTrie(list(terms))

    def compute_edit_distances(words: pa.Array) -> pa.Array:
        term_ids, edits = trie.closest(words.to_pylist())
        return pa.array(edits, mask=term_ids < 0)

    is_mostly_clean = (F.col("clean") > F.col("uses")) & ~F.col("word").isin(*seeds)
    min_edits = F.when(is_mostly_clean, 0).otherwise(1)
    benign = counts.filter(F.col("clean") > 1).filter(
        sliced_udf("bigint", compute_edit_distances)("word") >= min_edits
    )
    return frozenset(
        row.word
        for row in benign.orderBy(F.desc("clean"), "word")
        .limit(MAX_BENIGN_WORDS)
        .collect()
    )


def learn_lexicon(
    labelled: DataFrame, seeds: Sequence[str] = SEED_TERMS, max_terms: int = MAX_TERMS
) -> Lexicon:
    """Build a lexicon from ``seeds`` and up to ``max_terms`` of the most predictive terms in ``labelled`` (text, toxic).

    Stems pool the evidence of inflected forms that are too rare to be learned individually.
    """
    counts = materialize(_count_words(labelled))
    toxic_count, clean_count = counts.agg(
        or_zero(F.sum("toxic")), or_zero(F.sum("clean"))
    ).first()
    base_rate = (toxic_count + 1) / (toxic_count + clean_count + 2)
    words = _select_top_terms(counts, base_rate, _MIN_EVIDENCE, max_terms, seeds)
    stems = _select_top_terms(
        _count_stems(counts), base_rate, _MIN_STEM_EVIDENCE, max_terms - len(words)
    )
    learned_terms = {
        term.word: term.weight for term in words + _drop_redundant_stems(stems)
    }
    terms = dict.fromkeys(seeds, _SEED_USES / (_SEED_USES + 1)) | learned_terms
    return Lexicon(terms, _find_benign_words(counts, terms, seeds))


def _build_features(hit_stats: Column) -> list[Column]:
    return [
        F.lit(1.0),
        F.log1p(hit_stats.total),
        F.log1p(hit_stats.burst),
        F.log1p(hit_stats.n_words),
    ]


def _fit_logistic_regression(
    labelled: DataFrame, lexicon: Lexicon
) -> tuple[float, ...]:
    """Fit a logistic regression on all labelled rows, regularized towards ``_PRIOR``.

    Only counts per bin of rounded log features are collected, so driver memory does not scale with the row count.
    """
    with_hits = labelled.select("toxic", lexicon_hits("text", lexicon).alias("found"))
    feature_bin = F.array(
        *(F.round(feature, 1) for feature in _build_features(F.col("found")))
    ).alias("point")
    bins = sorted(
        with_hits.groupBy(feature_bin).agg(F.count_if("toxic"), F.count("*")).collect()
    )
    if not bins:
        return _PRIOR
    features, toxic_counts, row_counts = map(np.array, zip(*bins))
    coefs = np.array(_PRIOR)
    for _ in range(_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        gradient = features.T @ (
            toxic_counts - row_counts * probs
        ) - _PRIOR_PRECISION * (coefs - _PRIOR)
        hessian = (
            features.T * (row_counts * probs * (1 - probs))
        ) @ features + _PRIOR_PRECISION * np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        coefs += step / max(1.0, np.abs(features @ step).max())
    return tuple(coefs.tolist())


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    slopes: tuple[float, ...] = _PRIOR

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        seeds: Sequence[str] = SEED_TERMS,
        max_labels: int = MAX_LABELS,
    ) -> "ToxicityModel":
        """Train on the ``documents`` (doc_id, text) that have a match in ``labels`` (doc_id, toxic: 0 or 1).

        Larger label sets are sampled by hash down to about ``max_labels``. This bounds the broadcast, so no text
        is shuffled. Null labels and null IDs are ignored, and conflicting labels resolve to toxic.
        With no labels, the model falls back to ``seeds`` and the prior coefficients.
        """
        valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        doc_labels = checkpoint(
            valid_labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
        )
        sampled = doc_labels.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(max(doc_labels.count(), 1))) < max_labels
        )
        labelled = materialize(
            documents.select("doc_id", "text")
            .join(F.broadcast(sampled), "doc_id")
            .drop("doc_id")
        )
        lexicon = learn_lexicon(labelled, seeds)
        return cls(lexicon, _fit_logistic_regression(labelled, lexicon))

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full ``text`` is toxic. Null text is treated as empty."""
        features = _build_features(lexicon_hits(text, self.lexicon))
        return 1 / (
            1
            + F.exp(
                -sum(coef * feature for coef, feature in zip(self.slopes, features))
            )
        )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, preserving all columns.

    Each row is scored independently on its full text alone, so duplicates are all kept or all dropped. Null and
    empty texts have no hits, and empty input returns no rows.
    """
    return documents.filter(model.score("text") < threshold)
