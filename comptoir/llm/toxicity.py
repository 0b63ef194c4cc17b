"""Toxicity scoring with a sentence-level support vector machine (SVM) and a subsequence string kernel.

The kernel between two sentences is the sum of the kernels between their words. It is approximated by the Nyström
method from a few hundred landmark words (Williams and Seeger, 2001), so the SVM is linear in the words'
similarities to the landmarks and each distinct word in a batch is scored once. A space or a second inserted letter
weakens the similarity, so split or padded insults are detected separately and scored like their unobfuscated forms.

Labels may apply to sentences or to longer texts. Every sentence in a clean text is clean, while the toxic sentences
in a toxic text are inferred during training by multiple-instance learning (Andrews et al., 2002).
"""

import re
import string
from dataclasses import dataclass, replace
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.boundaries import any_character, sentence_ends, white_space
from comptoir.llm.disguises import ObfuscationDetector, CharNgramModel
from comptoir.llm.sampling import sample_labelled_texts
from comptoir.llm.subsequences import (
    LandmarkIndex,
    SimilarityMatrix,
    encode_with_boundary_markers,
)
from comptoir.llm.texts import (
    PART_BYTES,
    batch_texts_by_size,
    extend_hashes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    with_text_fields,
)

# Matches a space between two single characters, as in "w o r d".
_SPACED_LETTERS_PATTERN = re.compile(r" (?=\w\b)(?<=\b\w )")
_SENTENCE_END_PATTERN = r"[.!?]\s|\n"
_MAX_WORD_LENGTH = 64

_TOXIC_CANDIDATES_PER_TEXT = 3
_STEM_LENGTHS = range(5, 10)
_LOOKALIKE_THRESHOLD = 0.25
_OBFUSCATIONS_PER_WORD = 16
_RELABELLING_ROUNDS = 4


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters for a `ToxicityModel`.

    Attributes:
        max_rows, max_bytes: size limits for the labelled sample, split evenly between toxic and clean texts.
        max_sentences: the maximum number of sampled sentences per class in each SVM fit.
        landmarks: the maximum number of landmark words used to approximate the kernel.
        penalty: the cost of a margin violation (the SVM's C parameter).
    """

    max_rows: int = 6_000
    max_bytes: int = 12 << 20
    max_sentences: int = 4_000
    landmarks: int = 512
    penalty: float = 20.0
    seed: int = 0


@dataclass(frozen=True, eq=False)
class Sentences:
    """A batch of texts tokenized into sentences of lowercase words.

    Non-letters are stripped and single characters are joined, so `i.d.i.o.t` and `i d i o t` become ordinary words.
    A word with internal punctuation also yields each of its parts as a separate word.

    Attributes:
        words: the distinct words.
        word, sentence: for each word occurrence, its index in `words` and its sentence index.
        text: the text index of each sentence. Every text has at least one sentence.
        whole: the occurrence indices of full whitespace-delimited tokens. Each is followed by its parts, if any.
    """

    words: pa.Array
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    whole: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Tokenize texts into sentences and words. Texts must be non-null."""
        normalised = pa.array(
            [_SPACED_LETTERS_PATTERN.sub("", text) for text in texts.to_pylist()],
            pa.string(),
        )
        sentences = pc.split_pattern_regex(normalised, _SENTENCE_END_PATTERN)
        tokens = pc.utf8_split_whitespace(sentences.flatten())
        encoded_tokens = tokens.flatten().dictionary_encode()
        expansions = _expand_tokens(encoded_tokens.dictionary)
        words = expansions.flatten().dictionary_encode()
        occurrences = pa.ListArray.from_arrays(expansions.offsets, words.indices).take(
            encoded_tokens.indices
        )
        sentence_ids = offsets_to_parent_indices(
            occurrences.offsets.to_numpy()[tokens.offsets.to_numpy()]
        )
        text_ids = offsets_to_parent_indices(sentences.offsets.to_numpy())
        token_starts = occurrences.offsets.to_numpy()[:-1]
        return cls(
            words.dictionary,
            occurrences.flatten().to_numpy(),
            sentence_ids,
            text_ids,
            token_starts,
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the word values in each sentence."""
        return np.bincount(self.sentence, word_values[self.word], len(self.text))

    def greatest(self, sentence_values: np.ndarray) -> np.ndarray:
        """Return the maximum sentence value in each text."""
        return np.maximum.reduceat(
            sentence_values, np.flatnonzero(np.diff(self.text, prepend=-1))
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted toxicity scorer.

    Attributes:
        suspects: the landmarks drawn from toxic texts. A word that is similar to none of them is neutral.
        weights: the landmark weights. A sentence's margin is -1 plus its words' weighted landmark similarities.
        slope, midpoint: the parameters of the logistic function that maps a text's evidence to its score.
        disguises, plain: an obfuscation detector for the candidate words that are toxic on their own, and the
            margin contribution of each word's unobfuscated form.
    """

    suspects: LandmarkIndex
    landmarks: LandmarkIndex
    weights: np.ndarray
    slope: float = 10.0
    midpoint: float = 0.5
    disguises: ObfuscationDetector | None = None
    plain: np.ndarray | None = None

    def similarities(self, words: pa.Array) -> SimilarityMatrix:
        """Compute kernel similarities between the non-neutral words and the landmarks."""
        matched_ids = self.suspects.within_reach(words)
        similarities = self.landmarks.similarities(words.take(matched_ids))
        return similarities._replace(word=matched_ids[similarities.word])

    def contributions(
        self, sentences: Sentences, similarities: SimilarityMatrix
    ) -> np.ndarray:
        """Return each distinct word's margin contribution. Adding 2 moves a sentence from clean (-1) to toxic (+1)."""
        return np.bincount(
            similarities.word,
            similarities.value * self.weights[similarities.landmark],
            len(sentences.words),
        )

    def evidence(
        self, sentences: Sentences, similarities: SimilarityMatrix
    ) -> np.ndarray:
        """Return a soft count of insults per text, summed over sentences well above the clean margin."""
        margins = (
            self._unmasked_total(
                sentences, np.minimum(self.contributions(sentences, similarities), 2.0)
            )
            - 1
        )
        return np.bincount(sentences.text, np.maximum(0, margins + 0.5) / 1.5)

    def _unmasked_total(
        self, sentences: Sentences, word_values: np.ndarray
    ) -> np.ndarray:
        """Like `Sentences.total`, but an obfuscated insult contributes at least as much as its unobfuscated form."""
        is_atomic_word = (
            pc.binary_length(sentences.words).to_numpy()[sentences.word] > 0
        )
        is_atomic_word[
            sentences.whole[np.diff(sentences.whole, append=len(sentences.word)) > 1]
        ] = False
        positions = np.flatnonzero(is_atomic_word)
        values = word_values[sentences.word]
        if self.disguises and len(positions):
            token_starts = sentences.whole[
                offsets_to_parent_indices(
                    np.append(sentences.whole, len(sentences.word))
                )
            ]
            matches = self.disguises.find(
                sentences.words,
                sentences.word[positions],
                sentences.sentence[positions],
            )
            for start, end, insult_id in matches:
                first, last = positions[start], positions[end]
                span_total = values[first : last + 1].sum() + values[
                    token_starts[first]
                ] * (token_starts[first] < first)
                values[first] += max(0, self.plain[insult_id] - span_total)
        return np.bincount(sentences.sentence, values, len(sentences.text))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Adding sentences to a text never lowers its score."""
        evidence = np.zeros(len(texts))
        for row_slice, batch in batch_texts_by_size(
            texts, PART_BYTES, (sentence_ends, white_space, any_character)
        ):
            sentences = Sentences.of(batch)
            evidence[row_slice] += self.evidence(
                sentences, self.similarities(sentences.words)
            )
        return _sigmoid(self.slope * (np.log1p(evidence) - self.midpoint))


def fit_toxicity_model(
    examples: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    *,
    labels: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a bounded sample of labelled sentences or texts (0 or false is clean, anything else is toxic).

    The label column is read from `examples`, or from a separate `labels` table joined on `key`. The key is not used
    as a feature. Unless both classes are present, the model classifies every text as clean.
    """
    labels = (examples if labels is None else labels).select(
        key, F.col(label).cast("boolean")
    )
    sample = sample_labelled_texts(
        examples.select(key, text), labels, config.max_rows, config.max_bytes
    )
    return fit_on_sample(
        sample["text"].combine_chunks(), sample["label"].to_numpy() == "true", config
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add or replace `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, otherwise 0).

    Each row is scored independently on its full text, without a shuffle. Null or empty text gets the lowest score.
    """

    def predict(texts: pa.Array) -> list[pa.Array]:
        scores = model.scores(texts)
        return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return with_text_fields(docs, text, predict, "score double, predicted int")


def fit_on_sample(
    texts: pa.Array, is_toxic: np.ndarray, config: ToxicityTrainingConfig
) -> ToxicityModel:
    """Fit and calibrate a model on an in-memory sample."""
    if is_toxic.all() or not is_toxic.any():
        empty_index = LandmarkIndex(pa.array([], pa.string()))
        return ToxicityModel(empty_index, empty_index, np.empty(0))
    sentences = Sentences.of(texts)
    pa.default_memory_pool().release_unused()
    candidate_ids, clean_doc_freq = _find_toxic_candidates(
        sentences, is_toxic, config.landmarks // 2
    )
    model, unambiguous_words = _build_initial_model(
        sentences.words, candidate_ids, clean_doc_freq, config.landmarks
    )
    similarities = model.similarities(sentences.words)
    whitening = model.landmarks.whitening()

    in_toxic_text = is_toxic[sentences.text]
    is_positive = in_toxic_text & (
        sentences.total(np.isin(np.arange(len(sentences.words)), candidate_ids)) > 0
    )
    variants = _generate_obfuscations(unambiguous_words, config.seed)
    variant_features = _nystrom_features(
        variants, variants.text, model.similarities(variants.words), whitening
    )
    hardness = np.zeros(len(is_positive))
    margins = sentences.total(model.contributions(sentences, similarities)) - 1
    for _ in range(_RELABELLING_ROUNDS):
        # Hard negative mining: clean sentences that stay far from the decision boundary are not support vectors.
        hardness = np.where(in_toxic_text, 0, np.maximum(hardness, margins + 1))
        hard_negative_ids = _top_positive_indices(hardness, config.max_sentences)
        train_ids = np.union1d(
            np.flatnonzero(is_positive)[: config.max_sentences], hard_negative_ids
        )
        features = np.vstack(
            [
                _nystrom_features(sentences, train_ids, similarities, whitening),
                variant_features,
            ]
        )
        targets = np.concatenate(
            [np.where(is_positive[train_ids], 1, -1), np.ones(len(variant_features))],
            dtype=np.float32,
        )
        model = replace(
            model, weights=whitening @ _fit_svm(features, targets, config.penalty)
        )
        margins = sentences.total(model.contributions(sentences, similarities)) - 1
        # A toxic text must contain a toxic sentence, so use a lower threshold for its highest-scoring one.
        is_top_sentence = margins == sentences.greatest(margins)[sentences.text]
        is_positive = in_toxic_text & (margins > np.where(is_top_sentence, -0.9, 0))
    contributions = np.minimum(model.contributions(sentences, similarities), 2)
    insult_ids = candidate_ids[contributions[candidate_ids] > 0.5]
    if len(insult_ids):
        clean_word_counts = np.bincount(
            sentences.word[~is_positive[sentences.sentence]],
            minlength=len(sentences.words),
        )
        detector = ObfuscationDetector(
            sentences.words.take(insult_ids),
            CharNgramModel(sentences.words, clean_word_counts),
        )
        model = replace(model, disguises=detector, plain=contributions[insult_ids])
    return _calibrate(model, model.evidence(sentences, similarities), is_toxic)


def _expand_tokens(tokens: pa.Array) -> pa.ListArray:
    """Expand each token into its lowercase, letters-only form, followed by its parts if it has several."""
    parts = pc.utf8_trim_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+", " ")
    )
    word_and_parts = pc.binary_join_element_wise(
        pc.replace_substring(parts, " ", ""), parts, " "
    )
    expanded = pc.if_else(pc.match_substring(parts, " "), word_and_parts, parts)
    if (pc.max(pc.binary_length(expanded)).as_py() or 0) > _MAX_WORD_LENGTH:
        expanded = pc.replace_substring_regex(
            expanded, f"[^ ]{{{_MAX_WORD_LENGTH}}}", r"\0 "
        )
    return pc.split_pattern(expanded, " ")


def _find_toxic_candidates(
    sentences: Sentences, is_toxic: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the words most predictive of toxicity, and each word's document frequency in clean texts.

    A word inherits the score of its stem that is most specific to toxic texts, so rare variants of an insult share
    evidence. Each toxic text contributes only a few candidates, so near-duplicate texts cannot dominate the result.
    """
    vocab_size = len(sentences.words)
    text_ids, word_ids = np.divmod(
        _distinct(
            sentences.text[sentences.sentence].astype(np.int64) * vocab_size
            + sentences.word
        ),
        vocab_size,
    )
    toxic_doc_freq = np.bincount(word_ids[is_toxic[text_ids]], minlength=vocab_size)
    clean_doc_freq = np.bincount(word_ids[~is_toxic[text_ids]], minlength=vocab_size)
    expected_freq = clean_doc_freq * (toxic_doc_freq.sum() / clean_doc_freq.sum())

    code_points, char_word_ids = encode_with_boundary_markers(sentences.words)
    scores = toxic_doc_freq / (expected_freq + 1)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for length in range(1, _STEM_LENGTHS.stop):
        hashes = extend_hashes(hashes[:-1], code_points[length - 1 :])
        if length in _STEM_LENGTHS:
            starts = np.flatnonzero(
                char_word_ids[: len(hashes)] == char_word_ids[length - 1 :]
            )
            stem_word_ids = char_word_ids[starts]
            stem_ids = pa.array(hashes[starts]).dictionary_encode().indices.to_numpy()
            stem_scores = np.bincount(stem_ids, toxic_doc_freq[stem_word_ids]) / (
                np.bincount(stem_ids, expected_freq[stem_word_ids]) + 1
            )
            np.maximum.at(scores, stem_word_ids, stem_scores[stem_ids])
    scores[
        (toxic_doc_freq <= 2 * expected_freq)
        | (pc.binary_length(sentences.words).to_numpy() == 0)
    ] = 0

    text_ids, word_ids = text_ids[is_toxic[text_ids]], word_ids[is_toxic[text_ids]]
    word_ids = word_ids[np.lexsort((-scores[word_ids], text_ids))]
    text_starts = np.searchsorted(text_ids, text_ids)
    candidate_ids = word_ids[
        (np.arange(len(word_ids)) - text_starts < _TOXIC_CANDIDATES_PER_TEXT)
        & (scores[word_ids] > scores[word_ids[text_starts]] / 2)
    ]
    total_scores = np.bincount(candidate_ids, scores[candidate_ids], vocab_size)
    return _top_positive_indices(total_scores, limit), clean_doc_freq


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _top_positive_indices(values: np.ndarray, limit: int) -> np.ndarray:
    """Return the indices of up to `limit` positive values, largest first."""
    positive_indices = np.flatnonzero(values > 0)
    return positive_indices[
        np.argsort(-values[positive_indices], kind="stable")[:limit]
    ]


def _build_initial_model(
    words: pa.Array,
    candidate_ids: np.ndarray,
    clean_doc_freq: np.ndarray,
    max_landmarks: int,
) -> tuple[ToxicityModel, pa.Array]:
    """Return a model with the candidates and their clean lookalikes as landmarks, and the unambiguous candidates."""
    candidate_index = LandmarkIndex(words.take(candidate_ids))
    model = ToxicityModel(
        candidate_index, candidate_index, np.full(len(candidate_index), 0.1)
    )
    similarities = model.similarities(words)
    max_similarity = np.zeros(len(words), np.float32)
    np.maximum.at(max_similarity, similarities.word, similarities.value)
    lookalike_scores = max_similarity**2 * np.sqrt(clean_doc_freq)
    lookalike_scores[candidate_ids] = 0
    lookalike_ids = _top_positive_indices(
        lookalike_scores, max_landmarks - len(candidate_ids)
    )
    landmark_words = words.take(np.concatenate([candidate_ids, lookalike_ids]))
    ambiguous_landmarks = similarities.landmark[
        (clean_doc_freq[similarities.word] > 0)
        & (similarities.value > _LOOKALIKE_THRESHOLD)
    ]
    model = ToxicityModel(
        candidate_index,
        LandmarkIndex(landmark_words),
        np.pad(model.weights, (0, len(lookalike_ids))),
    )
    return model, words.take(np.delete(candidate_ids, ambiguous_landmarks))


def _generate_obfuscations(insults: pa.Array, seed: int) -> Sentences:
    """Generate one-word sentences by inserting a random letter into insults, so the SVM learns to match variants."""
    rng, variants = np.random.default_rng(seed), []
    for word in insults.to_pylist():
        for position in islice(
            cycle(rng.permutation(range(1, len(word)))), _OBFUSCATIONS_PER_WORD
        ):
            variants.append(
                word[:position]
                + rng.choice(list(string.ascii_lowercase))
                + word[position:]
            )
    return Sentences.of(pa.array(variants, pa.string()))


def _nystrom_features(
    sentences: Sentences,
    sentence_ids: np.ndarray,
    similarities: SimilarityMatrix,
    whitening: np.ndarray,
) -> np.ndarray:
    """Sum and whiten the word similarities of each selected sentence. `sentence_ids` must be in ascending order."""
    num_landmarks = len(whitening)
    positions = np.flatnonzero(np.isin(sentences.sentence, sentence_ids))
    offsets = lengths_to_offsets(
        np.bincount(similarities.word, minlength=len(sentences.words))
    )
    entries = pa.LargeListArray.from_arrays(
        offsets, np.arange(len(similarities.word))
    ).take(sentences.word[positions])
    row_ids = np.searchsorted(sentence_ids, sentences.sentence[positions])[
        offsets_to_parent_indices(entries.offsets.to_numpy())
    ]
    entry_ids = entries.flatten().to_numpy()
    sums = np.bincount(
        row_ids * num_landmarks + similarities.landmark[entry_ids],
        similarities.value[entry_ids],
        len(sentence_ids) * num_landmarks,
    )
    return sums.astype(np.float32).reshape(
        len(sentence_ids), num_landmarks
    ) @ whitening.astype(np.float32)


def _fit_svm(features: np.ndarray, targets: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the squared hinge loss by Newton's method (Keerthi and DeCoste, 2005).

    The bias is fixed at -1, so a sentence with no similarity to any landmark lies on the clean margin.
    """

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + penalty * np.sum(
            np.maximum(0, 1 - targets * (features @ weights - 1)) ** 2
        )

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(30):
        is_active = targets * (features @ weights - 1) <= 1
        support_vectors = features[is_active]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / penalty
        step = (
            np.linalg.solve(
                hessian, support_vectors.T @ (targets[is_active] + 1)
            ).astype(np.float32)
            - weights
        )
        previous_loss, weights = objective(weights), min(
            (weights + step / 2**n for n in range(5)), key=objective
        )
        if objective(weights) >= 0.999 * previous_loss:
            break
    return weights


def _calibrate(
    model: ToxicityModel, evidence: np.ndarray, is_toxic: np.ndarray
) -> ToxicityModel:
    """Apply Platt scaling: grid-search the slope and midpoint that minimise log loss against smoothed labels."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    log_evidence = np.log1p(evidence)

    def log_loss(params: tuple[float, float]) -> float:
        logits = params[0] * (log_evidence - params[1])
        return np.sum(np.logaddexp(0, logits) - targets * logits)

    param_grid = (
        (slope, midpoint)
        for slope in np.geomspace(1, 30, 20)
        for midpoint in np.linspace(0.1, 2, 58)
    )
    slope, midpoint = min(param_grid, key=log_loss)
    return replace(model, slope=slope, midpoint=midpoint)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
