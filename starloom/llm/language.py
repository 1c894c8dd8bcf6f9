"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
Part of the sample is held out to calibrate the probabilities and the rejection threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from starloom.llm.batches import (
    Words,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
    iter_slices,
    to_string_list,
)
from starloom.llm.corpus import SampleLimits, collect_stratified_sample

UNDETERMINED_LANGUAGE = "und"

_NON_LETTER_PATTERN = r"[^\pL\pM]+"
_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 17
# Bucket for subwords that would extend past the end of their word. Its embedding stays zero.
_PADDING_BUCKET = 1 << _BUCKET_BITS
_CALIBRATION_EXAMPLES = 3_000
# Maximum characters per training example, and per chunk when summing a word's embeddings.
_CHUNK_SIZE = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and rejection thresholds.

    A prediction is rejected if its calibrated probability is below ``least_confidence``, or if the
    text's known-subword ratio is below the ``unfamiliar_share`` quantile of the calibration set.
    """

    sample: SampleLimits = SampleLimits(rows=4_000, size=6 << 20)
    dimensions: int = 14
    steps: int = 20_000
    learning_rate: float = 1.0
    least_confidence: float = 0.8
    unfamiliar_share: float = 0.002
    seed: int = 0


@dataclass(frozen=True)
class _Subwords:
    """Tokenised texts, with the hash buckets of the subwords starting at each character."""

    words: Words
    buckets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Subwords":
        words = Words.of(texts).folded(_NON_LETTER_PATTERN)
        delimited_words = [
            f"<{word}>" if word else "" for word in to_string_list(words.distinct)
        ]
        lengths = np.fromiter(map(len, delimited_words), np.int64)
        offsets = sizes_to_offsets(lengths)
        code_points = np.frombuffer("".join(delimited_words).encode("utf-32-le"), "<u4")
        remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(code_points))

        hashes = np.zeros(len(code_points), np.uint32)
        buckets = np.empty((_MAX_SUBWORD_LENGTH, len(code_points)), np.int32)
        for shift in range(_MAX_SUBWORD_LENGTH):
            hashes = (hashes ^ np.roll(code_points, -shift)) * np.uint32(2654435761)
            buckets[shift] = np.where(
                remaining_chars > shift, hashes >> 32 - _BUCKET_BITS, _PADDING_BUCKET
            )
        return cls(words, buckets, offsets)

    def sums(self, table: np.ndarray) -> np.ndarray:
        """For each text, sum the rows of ``table`` indexed by its subword buckets."""
        # Scripts written without spaces produce very long words, so sum each word in chunks.
        chunk_counts = -(-np.diff(self.offsets) // _CHUNK_SIZE)
        starts = np.repeat(
            self.offsets[:-1], chunk_counts
        ) + _CHUNK_SIZE * concat_ranges(0 * chunk_counts, chunk_counts)
        chunk_offsets = np.append(starts, self.offsets[-1])
        chunk_sums = np.empty((len(starts), table.shape[1]))
        for batch in iter_slices(chunk_offsets, 1 << 14):
            offsets = chunk_offsets[batch.start : batch.stop + 1]
            char_sums = table.take(
                self.buckets[:, offsets[0] : offsets[-1]], axis=0
            ).sum(axis=0)
            chunk_sums[batch] = segment_sums(char_sums, offsets - offsets[0])
        word_sums = segment_sums(chunk_sums, sizes_to_offsets(chunk_counts))
        codes = self.words.codes
        bounds = self.words.bounds
        return np.column_stack(
            [segment_sums(column[codes], bounds) for column in word_sums.T.copy()]
        )

    def passages(
        self, text_indices: np.ndarray, rng: np.random.Generator
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each given text's index and the buckets of a random span of 1 to 64 words."""
        lengths = 1 << rng.integers(7, size=len(text_indices))
        text_starts = self.words.bounds[text_indices]
        text_ends = self.words.bounds[text_indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_ends - lengths, text_starts) + 1
        )
        for text_idx, start, end in zip(
            text_indices, starts, np.minimum(starts + lengths, text_ends)
        ):
            codes = self.words.codes[start:end]
            positions = concat_ranges(
                self.offsets[codes], self.offsets[codes + 1] - self.offsets[codes]
            )
            crop_start = (
                rng.integers(len(positions) - _CHUNK_SIZE)
                if len(positions) > _CHUNK_SIZE
                else 0
            )
            buckets = self.buckets[:, positions[crop_start : crop_start + _CHUNK_SIZE]]
            if len(positions):
                yield text_idx, buckets[buckets != _PADDING_BUCKET]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    Each row of ``table`` holds a bucket's embedding, a seen-in-training flag, and a constant 1 for
    counting subwords. Logits are scaled by ``sharpness * num_subwords ** growth``, because a mean
    embedding does not reflect the length of the text.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    weights: np.ndarray
    least_confidence: float
    sharpness: float = 1.0
    growth: float = 0.0
    least_familiarity: float = 0.0

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on a sample of the texts that have a ``lang``, limited by ``config.sample``.

        With no labelled texts, the model classifies every text as undetermined.
        """
        texts = docs.selectExpr("doc_id", "text", "string(lang) AS label")
        sample = collect_stratified_sample(texts, texts.drop("text"), config.sample)
        return cls.from_examples(
            sample["text"].combine_chunks(), sample["label"].to_pylist(), config
        )

    @classmethod
    def from_examples(
        cls,
        texts: pa.Array,
        labels: list[str],
        config: TrainingConfig = TrainingConfig(),
    ) -> "LanguageModel":
        """Train on in-memory texts, holding out every fifth text per language for calibration."""
        rng = np.random.default_rng(config.seed)
        languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
        table = np.zeros((_PADDING_BUCKET + 1, config.dimensions + 2), np.float32)
        table[:_PADDING_BUCKET, -1] = 1
        weights = rng.normal(size=(config.dimensions, len(languages)))
        model = cls(tuple(languages), table, weights, config.least_confidence)
        if not labels:
            return model

        subwords = _Subwords.of(texts)
        holdout_indices = np.concatenate(
            [np.flatnonzero(class_ids == c)[4::5] for c in range(len(languages))]
        )
        train_indices = rng.choice(
            np.setdiff1d(np.arange(len(labels)), holdout_indices), config.steps
        )
        for step, (text_idx, buckets) in enumerate(
            subwords.passages(train_indices, rng)
        ):
            learning_rate = config.learning_rate * (1 - step / config.steps)
            _sgd_step(table, weights, buckets, class_ids[text_idx], learning_rate)
        if not len(holdout_indices):
            return model

        passages = list(
            subwords.passages(rng.choice(holdout_indices, _CALIBRATION_EXAMPLES), rng)
        )
        sums = np.vstack(
            [
                subwords.sums(table)[holdout_indices],
                *(table[b].sum(0) for _, b in passages),
            ]
        )
        targets = class_ids[[*holdout_indices, *(text_idx for text_idx, _ in passages)]]
        return model._calibrated(sums, targets, config.unfamiliar_share)

    def identify(self, text: Column | str) -> Column:
        """Classify the whole text, returning a struct of ``lang``, ``score`` and ``rejected``.

        Null texts and texts without letters are labelled ``und``, score 0 and are rejected. Ties
        are broken by language name.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return_type = "struct<lang: string, score: double, rejected: boolean>"
        return map_texts(
            lambda texts: broadcast_model.value.identify_batch(texts), text, return_type
        )

    def identify_batch(self, texts: pa.Array) -> pa.Array:
        """Classify an in-memory batch of texts. See :meth:`identify`."""
        languages = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        if self.languages and has_letters.true_count:
            sums = _Subwords.of(texts.filter(has_letters)).sums(self.table)
            probabilities = self._chances(sums)
            indices = pc.indices_nonzero(has_letters).to_numpy()
            languages[indices] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[indices] = probabilities.max(axis=1)
            is_out_of_vocab = _known_subword_ratio(sums) < self.least_familiarity
            rejected[indices] = is_out_of_vocab | (
                scores[indices] < self.least_confidence
            )
        columns = [
            pa.array(languages, pa.string()),
            pa.array(scores),
            pa.array(rejected),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "rejected"])

    def _chances(self, sums: np.ndarray) -> np.ndarray:
        num_subwords = np.maximum(sums[:, -1:], 1)
        # Unlike matmul, einsum rounds each row identically regardless of the batch it is in.
        logits = np.einsum("td,dl->tl", sums[:, :-2] / num_subwords, self.weights)
        return _softmax(logits * self.sharpness * num_subwords**self.growth)

    def _calibrated(
        self, sums: np.ndarray, targets: np.ndarray, rejection_quantile: float
    ) -> "LanguageModel":
        def log_loss(model: LanguageModel) -> float:
            return -np.log(
                model._chances(sums)[np.arange(len(targets)), targets] + 1e-4
            ).sum()

        min_known_ratio = float(
            np.quantile(_known_subword_ratio(sums), rejection_quantile)
        )
        candidates = (
            replace(
                self,
                sharpness=sharpness,
                growth=growth,
                least_familiarity=min_known_ratio,
            )
            for sharpness, growth in product(
                np.geomspace(0.02, 5, 25), np.linspace(0, 0.5, 6)
            )
        )
        return min(candidates, key=log_loss)


def _sgd_step(
    table: np.ndarray,
    weights: np.ndarray,
    buckets: np.ndarray,
    target: int,
    learning_rate: float,
) -> None:
    """Apply one in-place SGD update for the cross-entropy loss of a single example."""
    rows, counts = np.unique(buckets, return_counts=True)
    frequencies = counts / len(buckets)
    hidden = frequencies @ table[rows, :-2]
    error = _softmax(hidden @ weights)
    error[target] -= 1
    table[rows, :-2] -= learning_rate * np.outer(frequencies, weights @ error)
    table[rows, -2] = 1
    # The output weights are updated by every example, so they use a lower learning rate.
    weights -= learning_rate / 10 * np.outer(hidden, error)


def _known_subword_ratio(sums: np.ndarray) -> np.ndarray:
    return sums[:, -2] / np.maximum(sums[:, -1], 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
