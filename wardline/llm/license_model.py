"""Training for the paragraph-level licence family classifier, a sparse logistic regression on word n-grams.

Training examples are augmented licence texts mixed with background paragraphs from the corpus. There are only a few
thousand regardless of corpus size, so the model is fitted locally.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import regex

from wardline.llm import license_wording as wording

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *wording.NAMES)
TERM = r"[\p{L}\p{N}]+"
MIN_SIMILARITY = 0.8

_NUM_AUGMENTATIONS = 24
# N-grams that occur in more than this fraction of background paragraphs are treated as stop words.
_MAX_BACKGROUND_FRACTION = 0.02
_CALIBRATION_FRACTION = 0.25
_TRAINING_STEPS = 200
_LEARNING_RATE = 1.0
_L1_PENALTY = 2e-5
_L2_PENALTY = 2e-5


def ngrams(text: str) -> set[str]:
    """Return the lowercase word unigrams and bigrams of a text."""
    words = regex.findall(TERM, text.lower())
    return {*words, *map(" ".join, pairwise(words))}


TEMPLATES = {
    family: [
        sorted(ngrams(text)) for text in (*names, *wording.NOTICES.get(family, ()))
    ]
    for family, names in wording.NAMES.items()
}


@dataclass(frozen=True)
class LicenseModel:
    """A linear model over ``CLASSES``: logits are ``bias`` plus the ``weights`` of a paragraph's distinct n-grams."""

    bias: list[float]
    weights: dict[str, list[float]]


def _matches_any_template(grams: set[str]) -> bool:
    templates = (template for family in TEMPLATES.values() for template in family)
    return any(
        len(grams.intersection(template)) >= MIN_SIMILARITY * len(template)
        for template in templates
    )


def _generate_examples(rng: random.Random) -> Iterator[tuple[str, str]]:
    """Yield (text, family) examples: templated sentences for each name, and notices with random word dropout."""
    for family, names in {**wording.NAMES, UNKNOWN: wording.OTHER_NAMES}.items():
        for name, _ in product(names, range(_NUM_AUGMENTATIONS)):
            yield rng.choice(wording.SENTENCE_TEMPLATES).format(
                name + rng.choice(wording.VERSIONS)
            ), family
    for family, notices in {**wording.NOTICES, UNKNOWN: wording.HARD_NEGATIVES}.items():
        name_grams = set().union(*map(ngrams, wording.NAMES.get(family, ())))
        for notice, _ in product(notices, range(_NUM_AUGMENTATIONS)):
            dropout = rng.choice((0, 0.1, 0.3)) if len(notice.split()) > 10 else 0
            yield " ".join(
                word
                for word in notice.split()
                if rng.random() >= dropout or word.lower() in name_grams
            ), family


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_elastic_net(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit elastic-net weights with proximal AdaGrad. The first input column is the intercept and isn't penalised."""
    weights = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-8)
    penalty_mask = np.arange(len(weights))[:, None] > 0
    for _ in range(_TRAINING_STEPS):
        gradient = (
            inputs.T @ (_softmax(inputs @ weights) - targets) / len(inputs)
            + _L2_PENALTY * weights * penalty_mask
        )
        squared_grad_sum += gradient**2
        step_sizes = _LEARNING_RATE / np.sqrt(squared_grad_sum)
        updated = weights - step_sizes * gradient
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * _L1_PENALTY * penalty_mask, 0
        )
    return weights


def _calibrate(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and unknown-class shift that minimise log loss on held-out examples.

    Labels are smoothed as in Platt scaling to avoid overconfidence when every example is classified correctly.
    """
    smoothing = 1 / (targets @ targets.sum(axis=0) + 2)[:, None]
    smoothed_targets = targets * (1 - smoothing) + smoothing / targets.shape[1]
    shifts = np.outer(np.linspace(-4, 4, 17), np.array(CLASSES) == UNKNOWN)

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        return -(
            smoothed_targets * np.log(_softmax(params[0] * logits + params[1]))
        ).sum()

    return min(product(np.geomspace(0.25, 4, 17), shifts), key=log_loss)


def train(paragraphs: Sequence[str], seed: int = 42) -> LicenseModel:
    """Fit and calibrate the classifier, using the ``paragraphs`` that match no template as background text."""
    rng = random.Random(seed)
    background = [
        grams for grams in map(ngrams, paragraphs) if not _matches_any_template(grams)
    ] or [set()]
    synthetic = [(ngrams(text), family) for text, family in _generate_examples(rng)]
    doc_freq = Counter(gram for grams in background for gram in grams)
    max_doc_freq = max(_MAX_BACKGROUND_FRACTION * len(background), 2)
    vocabulary = sorted(
        {
            gram
            for grams, _ in synthetic
            for gram in grams
            if doc_freq[gram] <= max_doc_freq
        }
    )

    examples = [
        (grams | rng.choice([set(), rng.choice(background)]), family)
        for grams, family in synthetic
    ]
    examples += [
        (grams, UNKNOWN) for grams in rng.choices(background, k=len(synthetic) // 2)
    ]
    feature_index = {gram: idx for idx, gram in enumerate(vocabulary, 1)}
    inputs = np.zeros((len(examples), 1 + len(vocabulary)), np.float32)
    for row, (grams, _) in zip(inputs, examples):
        row[[0, *(feature_index[gram] for gram in grams & feature_index.keys())]] = 1
    targets = np.eye(len(CLASSES), dtype=np.float32)[
        [CLASSES.index(family) for _, family in examples]
    ]

    held_out = np.array([rng.random() < _CALIBRATION_FRACTION for _ in examples])
    weights = _fit_elastic_net(inputs[~held_out], targets[~held_out]).astype(float)
    scale, shift = _calibrate(inputs[held_out] @ weights, targets[held_out])
    bias, *rows = (scale * weights).round(4)
    nonzero_weights = {
        gram: row.tolist() for gram, row in zip(vocabulary, rows) if row.any()
    }
    return LicenseModel((bias + shift).tolist(), nonzero_weights)
