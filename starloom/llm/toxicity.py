"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a
document is compressed with both, and the two lengths are looked up in a calibrated log-lift table:
how much more often that pair occurs in toxic documents. The score is derived from the density of
this evidence.

Most words in a toxic document are non-toxic, which motivates two design choices. The toxic
dictionary is trained only on the windows that distinguish toxic documents. And each window is a
single word: in longer windows, the few bytes saved on an insult are lost in the noise from
neighbouring words.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.llm.batches import (
    WordCache,
    Words,
    map_texts,
    segment_sums,
    to_string_list,
)
from starloom.llm.corpus import SampleLimits, collect_stratified_sample

DEFAULT_THRESHOLD = 0.7
TRAINING_SAMPLE_LIMITS = SampleLimits(rows=6_000, size=12 << 20)

_PUNCTUATION = r"[^\pL\pM\pN]+"
_DICTIONARY_BYTES = 16 << 10
_DICTIONARY_WORDS = 20_000
# One bin per compressed length in bytes; longer lengths are clipped to the last bin.
_NUM_LENGTH_BINS = 64
# Minimum lift (toxic vs. non-toxic frequency) for a word stem or a length pair to be used.
_MIN_STEM_LIFT = 10
_MIN_LENGTH_LIFT = 4.5
# Passage length in words. The densest passage has the same weight as the whole text.
_PASSAGE_WORDS = 300
# Smoothing: pseudo-count of non-toxic words per text, to dampen a spurious hit in a short text.
_PRIOR_WORDS = 30


@dataclass(frozen=True)
class Dictionary:
    """A zstandard dictionary, used to measure how closely windows resemble its training text."""

    content: bytes

    @classmethod
    def train(cls, words: list[str]) -> "Dictionary":
        """Train on ``words``, falling back to a raw-content dictionary if there are too few."""
        samples = [
            f" {' '.join(words[i : i + 8])} ".encode() for i in range(0, len(words), 8)
        ]
        try:
            trained = zstandard.train_dictionary(
                _DICTIONARY_BYTES, samples, k=64, d=6, split_point=1
            )
        except zstandard.ZstdError:
            return cls(b"".join(samples).ljust(8))
        return cls(trained.as_bytes())

    def lengths(self, words: list[str]) -> np.ndarray:
        """Return the compressed length of each word's window."""
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2,
            min_match=4,
            search_log=6,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        dictionary = zstandard.ZstdCompressionDict(self.content)
        dictionary.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        # Without padding, zstandard would store such a short input uncompressed.
        padding = bytes(40)
        windows = (b"\0 %b %b" % (word.encode(), padding) for word in words)
        lengths = np.fromiter(map(len, map(compressor.compress, windows)), np.int64)
        return np.minimum(lengths, _NUM_LENGTH_BINS - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier: two dictionaries, a log-lift table and a logistic calibration."""

    toxic: Dictionary
    ordinary: Dictionary
    evidence: np.ndarray
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = TRAINING_SAMPLE_LIMITS,
    ) -> "ToxicityModel":
        """Fit on a sample, capped by ``limits``, of the texts labelled 0 or 1 in ``labels.toxic``.

        Null labels are ignored, and a document with conflicting labels is treated as toxic. If
        either class has no examples, the model scores every text 0.5.
        """
        doc_labels = labels.groupBy("doc_id").agg(expr("max(int(toxic)) > 0 AS label"))
        sample = collect_stratified_sample(
            docs.select("doc_id", "text"), doc_labels, limits
        )
        is_toxic = np.array(sample["label"].to_pylist(), bool)
        return cls.from_examples(sample["text"].combine_chunks(), is_toxic)

    @classmethod
    def from_examples(cls, texts: pa.Array, is_toxic: np.ndarray) -> "ToxicityModel":
        """Train the dictionaries on in-memory texts and calibrate on the same data."""
        words = Words.of(texts).folded(_PUNCTUATION)
        toxic_counts, nontoxic_counts = _count_occurrences(words, is_toxic)
        if not toxic_counts.any() or not nontoxic_counts.any():
            empty_dict = Dictionary.train([])
            return cls(
                empty_dict,
                empty_dict,
                np.zeros((_NUM_LENGTH_BINS, _NUM_LENGTH_BINS)),
                0.0,
                0.0,
            )

        vocabulary = to_string_list(words.distinct)
        filtered_counts = toxic_counts * _has_toxic_stem(
            words.distinct, toxic_counts, nontoxic_counts
        )
        toxic_dict = Dictionary.train(
            _sample_training_words(
                vocabulary, filtered_counts if filtered_counts.any() else toxic_counts
            )
        )
        nontoxic_dict = Dictionary.train(
            _sample_training_words(vocabulary, nontoxic_counts)
        )

        lengths = toxic_dict.lengths(vocabulary), nontoxic_dict.lengths(vocabulary)
        evidence = _build_log_lift_table(lengths, toxic_counts, nontoxic_counts)
        raw_scores = _compute_raw_scores(evidence[lengths][words.codes], words.bounds)
        return cls(
            toxic_dict,
            nontoxic_dict,
            evidence,
            *_fit_logistic_regression(raw_scores, is_toxic),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic, assuming equal class priors.

        A null or empty text gets the same score as any other text with no evidence of toxicity.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            lambda texts: pa.array(broadcast_model.value.score_batch(texts)),
            text,
            "double",
        )

    def score_batch(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of in-memory texts. See :meth:`score`."""
        words = Words.of(texts).folded(_PUNCTUATION)
        evidence = self._evidence_of(words.distinct).to_numpy()
        raw_scores = _compute_raw_scores(evidence[words.codes], words.bounds)
        return _sigmoid(self.slope * raw_scores + self.intercept)

    @cached_property
    def _evidence_of(self) -> WordCache:
        return WordCache(self._measure, pa.float64())

    def _measure(self, words: pa.Array) -> pa.Array:
        windows = to_string_list(words)
        return pa.array(
            self.evidence[self.toxic.lengths(windows), self.ordinary.lengths(windows)]
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, preserving all columns.

    Rows are scored independently, so duplicates are either all kept or all dropped.
    """
    return docs.where(model.score("text") < threshold)


def _count_occurrences(
    words: Words, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the occurrences of each distinct word in toxic and in non-toxic texts.

    Occurrences are deduplicated by trigram (previous word, word, next word), so duplicate
    documents and repeated lines do not inflate the counts.
    """
    toxic_mask = np.repeat(is_toxic, np.diff(words.bounds))
    counts = []
    for codes in (words.codes[toxic_mask], words.codes[~toxic_mask]):
        base = np.int64(len(words.distinct) | 1)
        _, first_indices = np.unique(
            (codes * base + np.roll(codes, 1)) * base + np.roll(codes, -1), True
        )
        counts.append(np.bincount(codes[first_indices], minlength=len(words.distinct)))
    return counts[0], counts[1]


def _has_toxic_stem(
    words: pa.Array, toxic_counts: np.ndarray, nontoxic_counts: np.ndarray
) -> np.ndarray:
    """Flag words with a prefix that has a high, statistically significant lift in toxic texts."""
    base_rate = toxic_counts.sum() / (toxic_counts.sum() + nontoxic_counts.sum())
    terminated_words = pc.binary_join_element_wise(words.cast(pa.string()), " ", "")
    mask = np.zeros(len(words), bool)
    for stem_length in range(3, 11):
        stems = (
            pc.utf8_slice_codeunits(terminated_words, 0, stem_length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        n_toxic = np.bincount(stems, toxic_counts)
        n_nontoxic = np.bincount(stems, nontoxic_counts)
        toxic_rate = (n_toxic + 1e-9) / (n_toxic + n_nontoxic + 2e-9)
        log_likelihood_ratio = n_toxic * np.log(
            toxic_rate / base_rate
        ) + n_nontoxic * np.log((1 - toxic_rate) / (1 - base_rate))
        has_high_lift = n_toxic / base_rate >= _MIN_STEM_LIFT * (n_nontoxic + 1) / (
            1 - base_rate
        )
        mask |= (has_high_lift & (log_likelihood_ratio > np.log(len(words)) + 2))[stems]
    return mask


def _sample_training_words(vocabulary: list[str], counts: np.ndarray) -> list[str]:
    """Sample training words weighted by the square root of their counts, to oversample rare ones."""
    weights = np.sqrt(counts)
    sample_size = min(_DICTIONARY_WORDS, 20 * np.count_nonzero(counts))
    sampled_indices = np.random.default_rng(0).choice(
        len(vocabulary), sample_size, p=weights / weights.sum()
    )
    return [vocabulary[index] for index in sampled_indices]


def _build_log_lift_table(
    lengths: tuple[np.ndarray, np.ndarray],
    toxic_counts: np.ndarray,
    nontoxic_counts: np.ndarray,
) -> np.ndarray:
    """Compute the log lift of each (toxic, non-toxic) pair of compressed lengths.

    An entry is 0 unless the lift reaches ``_MIN_LENGTH_LIFT`` and the toxic length is shorter.
    Values are rounded to multiples of 1/64, so their sums are exact regardless of batching.
    """
    observed, expected = np.ones((2, _NUM_LENGTH_BINS, _NUM_LENGTH_BINS))
    np.add.at(observed, lengths, toxic_counts)
    np.add.at(
        expected,
        lengths,
        nontoxic_counts * (toxic_counts.sum() / nontoxic_counts.sum()),
    )
    lift = observed / expected
    return np.triu(
        np.where(lift >= _MIN_LENGTH_LIFT, np.round(64 * np.log(lift)) / 64, 0), k=1
    )


def _compute_raw_scores(evidence: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's overall evidence density plus that of its densest passage, log-scaled."""
    word_counts = np.diff(bounds)
    hits = np.flatnonzero(evidence)
    text_indices = np.searchsorted(bounds, hits, side="right") - 1
    passage_ends = np.searchsorted(
        hits, np.minimum(hits + _PASSAGE_WORDS, bounds[text_indices + 1])
    )
    prefix_sums = np.concatenate([[0], np.cumsum(evidence[hits])])
    max_passage_sums = np.zeros(len(word_counts))
    np.maximum.at(
        max_passage_sums, text_indices, prefix_sums[passage_ends] - prefix_sums[:-1]
    )

    overall_density = segment_sums(evidence, bounds) / (word_counts + _PRIOR_WORDS)
    peak_density = max_passage_sums / (
        np.minimum(word_counts, _PASSAGE_WORDS) + _PRIOR_WORDS
    )
    return np.log1p(_PRIOR_WORDS * (overall_density + peak_density))


def _fit_logistic_regression(
    raw_scores: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept using Newton's method with balanced class weights."""
    features = np.column_stack([raw_scores, np.ones(len(raw_scores))])
    weights = np.where(is_toxic, 1 / is_toxic.mean(), 1 / (~is_toxic).mean())
    l2_penalty, coefficients = 0.1, np.zeros(2)
    for _ in range(30):
        probs = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probs - is_toxic)) + l2_penalty * coefficients
        )
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        coefficients -= np.linalg.solve(hessian, gradient)
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
