"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

Follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). The model is fitted by stochastic
gradient descent on a bounded sample, and applied to full texts without a shuffle. A text is rejected when its
calibrated probability is low, or when too few of its subwords were seen in training, as with an unknown script.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from comptoir.llm.boundaries import any_character, word_ends
from comptoir.llm.sampling import sample_labelled_texts
from comptoir.llm.texts import (
    PART_BYTES,
    batch_texts_by_size,
    texts_to_code_points,
    extend_hashes,
    with_text_fields,
)

UNDETERMINED = "und"

_NO_SUBWORD = 0
_MAX_SUBWORD_LENGTH = 4
_MAX_PASSAGE_LENGTH = 128
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings for a `LanguageModel`.

    Attributes:
        max_rows, max_bytes: size limits for the labelled sample, split equally across languages. A fifth of the
            sample is held out for calibration. Allow about half a megabyte per language.
        hash_bits, dimensions: the embedding table has shape (2 ** `hash_bits`, `dimensions`).
        epochs, learning_rate: passes over the sample, and the initial learning rate, which decays linearly to zero.
    """

    max_rows: int = 2_000
    max_bytes: int = 2 << 20
    hash_bits: int = 18
    dimensions: int = 16
    epochs: int = 2
    learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted language identifier.

    Attributes:
        logits: for each language, every subword's embedding times the softmax weights. Both steps are linear, so
            averaging these is equivalent to applying the weights to the averaged embeddings.
        seen: boolean mask of the subword hashes that occurred in training.
        sharpness, growth, doubt: calibration parameters. The mean logits of n subwords are scaled by
            `sharpness` * n ** `growth`, and a fraction `doubt` of the probability mass is spread uniformly to
            account for label noise.
        least_familiarity: the minimum subword coverage (fraction seen in training). Texts below it are treated as
            an unknown language.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    doubt: float = 0.0
    least_familiarity: float = 0.0

    def averages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's mean logits, subword coverage and subword count."""
        tables = np.vstack(
            [self.logits, self.seen, np.ones_like(self.seen)], dtype=np.float32
        )
        tables[:, _NO_SUBWORD] = 0
        totals = np.zeros((len(tables), len(texts)))
        for rows, batch in batch_texts_by_size(
            texts, PART_BYTES, (word_ends, any_character)
        ):
            # Subwords never span whitespace, so each distinct word only needs to be summed once.
            words = pc.ascii_split_whitespace(batch)
            encoded_words = words.flatten().dictionary_encode()
            word_indices = encoded_words.indices.to_numpy().astype(np.intp)
            subwords, offsets = hash_subwords(
                encoded_words.dictionary, len(self.seen).bit_length() - 1
            )
            for total, table in zip(totals, tables):
                word_sums = np.add.reduceat(
                    table.take(subwords).sum(axis=0), offsets[:-1], dtype=np.float64
                )
                total[rows] += np.add.reduceat(
                    word_sums.take(word_indices), words.offsets.to_numpy()[:-1]
                )
        means = totals[:-1] / np.maximum(totals[-1], 1)
        return means[:-1].T, means[-1], totals[-1]

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Return the calibrated probability of each language, given the output of `averages`."""
        scaled_logits = logits * (self.sharpness * subword_counts**self.growth)[:, None]
        return _softmax(scaled_logits) * (1 - self.doubt) + self.doubt / len(
            self.languages
        )


def fit_language_model(
    labelled_df: DataFrame,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on a bounded sample of the rows that have a key, text and label. The key is not used as a feature."""
    texts_df = labelled_df.select(key, text)
    labels_df = labelled_df.select(key, label)
    sample = sample_labelled_texts(
        texts_df, labels_df, config.max_rows, config.max_bytes
    )
    return fit_on_sample(
        sample["text"].to_pylist(), sample["label"].to_pylist(), config
    )


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    min_confidence: float = 0.4,
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `rejected`, replacing any existing columns with those names.

    Texts that are null, empty or contain no letters are labelled `und` with score 0 and rejected. Other texts get
    the most likely language, with ties broken alphabetically, even if rejected for a score below `min_confidence`
    or for low subword coverage. The default threshold accepts an even mix of two known languages. A model fitted
    on no rows labels every text `und` and rejects only those without letters. Each row is classified
    independently, using its full text.
    """

    def predict(texts: pa.Array) -> list[pa.Array]:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        logits, coverage, subword_counts = model.averages(texts)
        probabilities = model.probabilities(logits, subword_counts)
        confidence = probabilities.max(axis=1)
        language = np.where(
            has_letter,
            np.array(model.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        accepted = (
            has_letter
            & (confidence >= min_confidence)
            & (coverage >= model.least_familiarity)
        )
        return [
            pa.array(language, pa.string()),
            pa.array(confidence * (language != UNDETERMINED)),
            pa.array(~accepted),
        ]

    return with_text_fields(
        docs_df, text, predict, "lang_pred string, score double, rejected boolean"
    )


def hash_subwords(texts: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each lowercased, space-padded word.

    Returns a matrix with one row per n-gram length and one column per start position, and each text's column offsets.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    code_points, offsets = texts_to_code_points(
        pc.replace_substring_regex(padded, r"[^\pL\pM ]+", " ")
    )
    is_space = code_points == ord(" ")
    subwords = np.full((_MAX_SUBWORD_LENGTH, len(code_points)), _NO_SUBWORD, np.uint64)
    hashes = extend_hashes(np.uint64(0), code_points)
    within_word = ~is_space
    for length, row in enumerate(subwords, 1):
        row[: len(hashes)] = (hashes >> np.uint64(64 - hash_bits)) * within_word
        hashes = extend_hashes(hashes[:-1], code_points[length:])
        within_word = (
            ~(is_space[:-1] & is_space[1:])
            if length == 1
            else within_word[:-1] & ~is_space[length - 1 : -1]
        )
    return subwords.view(np.int64), offsets


def fit_on_sample(
    texts: list[str], labels: list[str], config: LanguageTrainingConfig
) -> LanguageModel:
    """Fit and calibrate a model on an in-memory sample of texts in random order."""
    rng = np.random.default_rng(config.seed)
    languages = tuple(sorted(set(labels))) or (UNDETERMINED,)
    training_set, calibration_set = [], []
    for language_id, language in enumerate(languages):
        language_texts = (
            text for text, label in zip(texts, labels, strict=True) if label == language
        )
        for i, text in enumerate(language_texts, 1):
            examples = [
                (passage, language_id) for passage in _split_into_passages(text, rng)
            ]
            (training_set if i % _CALIBRATION_FOLDS else calibration_set).extend(
                examples
            )
    model = _train_with_gradient_descent(training_set, languages, config, rng)
    return _calibrate(model, calibration_set) if calibration_set else model


def _split_into_passages(text: str, rng: np.random.Generator) -> list[str]:
    """Split a text into passages of random length, so that the model is also trained on short inputs."""
    words, passages, start = text.split(), [], 0
    while start < len(words):
        end = start + int(_MAX_PASSAGE_LENGTH ** rng.random())
        passages.append(" ".join(words[start:end]))
        start = end
    return [passage for passage in passages if any(map(str.isalpha, passage))]


def _train_with_gradient_descent(
    examples: list[tuple[str, int]],
    languages: tuple[str, ...],
    config: LanguageTrainingConfig,
    rng: np.random.Generator,
) -> LanguageModel:
    hash_bits = config.hash_bits
    bags = list(_bags_of_subwords([text for text, _ in examples], hash_bits))
    seen = np.zeros(1 << hash_bits, bool)

    # Initialise embeddings to zero so that unseen subwords do not favour any language.
    embeddings = np.zeros((1 << hash_bits, config.dimensions), np.float32)
    weights = rng.standard_normal((len(languages), config.dimensions), np.float32)
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(config.epochs)]
    )
    for step, example_idx in enumerate(order):
        subwords, frequencies = bags[example_idx]
        seen[subwords] = True
        vectors = embeddings.take(subwords, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(weights @ mean_embedding)
        error[examples[example_idx][1]] -= 1
        error *= config.learning_rate * (1 - step / len(order))
        embeddings[subwords] = vectors - np.outer(frequencies, error @ weights)
        # Each step updates all the weights but only a few embeddings, so the weights use a lower learning rate.
        weights -= np.outer(error, mean_embedding) / config.dimensions**2
    return LanguageModel(languages, weights @ embeddings.T, seen)


def _bags_of_subwords(
    texts: list[str], hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct subword hashes and their relative frequencies."""
    for _, batch in batch_texts_by_size(pa.array(texts, pa.string()), 1 << 16, cuts=()):
        subwords, offsets = hash_subwords(batch, hash_bits)
        for text_subwords in np.split(subwords.astype(np.int32), offsets[1:-1], axis=1):
            distinct, counts = np.unique(
                text_subwords[text_subwords != _NO_SUBWORD], return_counts=True
            )
            yield distinct, (counts / max(counts.sum(), 1)).astype(np.float32)


def _calibrate(model: LanguageModel, examples: list[tuple[str, int]]) -> LanguageModel:
    """Grid-search the calibration parameters for the lowest held-out log loss, and set the coverage threshold."""
    texts, labels = zip(*examples)
    logits, coverage, subword_counts = model.averages(pa.array(texts))
    label_indices = np.arange(len(labels)), np.array(labels)

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, subword_counts)[label_indices]
        ).sum()

    candidates = (
        replace(model, sharpness=scale, growth=exponent, doubt=smoothing)
        for scale in np.geomspace(0.05, 10, 24)
        for exponent in (0.25, 0.5)
        for smoothing in (0.001, 0.01, 0.03, 0.1, 0.2)
    )
    # An out-of-vocabulary subword only counts as seen on a hash collision, so set the threshold midway between
    # the collision rate and the median held-out coverage.
    return replace(
        min(candidates, key=log_loss),
        least_familiarity=(model.seen.mean() + np.median(coverage)) / 2,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
