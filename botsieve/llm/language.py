"""Language identification from averaged subword embeddings (after Joulin et al., 2017), with calibrated rejection.

Each text is represented by the mean embedding of its words' character n-grams, which are hashed into a fixed-size
table. A linear softmax layer predicts the language from that mean. Both layers are trained by stochastic gradient
descent on a bounded sample, part of which is held out to calibrate the probabilities. Prediction uses each text in
full and requires no shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from botsieve.functions.expressions import create_local_df
from botsieve.llm.arrays import LETTERS, TokenizedTexts, bounded_slices
from botsieve.llm.tasks import BLOCK_BYTES, to_utf8_bytes, with_computed_columns
from botsieve.sources.scratch import materialize

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.55
MAX_LANGUAGES = 256

_HAS_LETTER = r"\p{L}"
_BUCKET_BITS = 17
_MAX_NGRAM_LENGTH = 4
_EMBEDDING_DIM = 16
_MIN_STEPS_PER_LANGUAGE = 1500
_LEARNING_RATE = 0.1
_PASSAGE_BYTES = (12, 600)
_HOLDOUT_ONE_IN = 5
_EXTRA_SAMPLE_CANDIDATES = 30
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Both layers are linear, so ``evidence`` stores their product as a language-by-bucket matrix.

    For a text with ``n`` subwords, the mean logits are scaled by ``sharpness * n / (n + damping)`` before the
    softmax, since a mean over few subwords is less reliable than a mean over many.
    """

    languages: tuple[str, ...]
    evidence: np.ndarray
    sharpness: float = 1.0
    damping: float = 1.0

    def mean_evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean logit per language and its subword count. Each distinct word is hashed once."""
        words = TokenizedTexts.of(texts, LETTERS)
        buckets, word_starts = _hash_subwords(words.vocabulary.to_pylist())
        has_words = words.counts > 0

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            totals = np.zeros(len(texts))
            word_totals = np.add.reduceat(values, word_starts).astype(float)
            totals[has_words] = np.add.reduceat(
                word_totals.take(words.codes), words.bounds[:-1][has_words]
            )
            return totals

        counts = sum_per_text((buckets > 0).astype(np.float32))
        totals = np.column_stack(
            [sum_per_text(row.take(buckets)) for row in self.evidence]
        )
        return totals / np.maximum(counts, 1)[:, None], counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Convert the output of :meth:`mean_evidence` to calibrated probabilities."""
        return _softmax(
            logits * (self.sharpness * counts / (counts + self.damping))[:, None]
        )


def fit_language_model(
    labelled_df: DataFrame,
    docs_per_language: int = 1000,
    max_sample_bytes: int = 32 << 20,
    seed: int = 0,
    epochs: int = 1,
) -> LanguageModel:
    """Fit a classifier on deduplicated ``text`` and ``lang`` pairs, ignoring rows with no label or no letters.

    Whole texts are sampled by hash, limited per language to ``docs_per_language`` and an equal share of
    ``max_sample_bytes``. The model does not depend on row order or partitioning.

    A fifth of the texts are held out for calibration. The rest are split into passages of 12 to 600 bytes and
    trained on in full at least ``epochs`` times. Languages with less text are oversampled, so that each gets as many
    steps as the largest, and at least 1,500.
    """
    if epochs < 1:
        raise ValueError(f"Training takes at least one epoch, not {epochs}")
    sample = _draw_sample(labelled_df, docs_per_language, max_sample_bytes)
    languages = tuple(sorted(sample))
    rng = np.random.default_rng(seed)
    holdout_texts = [
        sample[lang][: len(sample[lang]) // _HOLDOUT_ONE_IN] for lang in languages
    ]
    train_texts = [
        sample[lang][len(sample[lang]) // _HOLDOUT_ONE_IN :] for lang in languages
    ]
    model = LanguageModel(languages, _train_sgd(train_texts, epochs, rng))
    return _calibrate(model, holdout_texts, rng) if any(holdout_texts) else model


def identify_language(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add or replace ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    A text is rejected if its score is below ``min_confidence``. Texts that are null or have no letters are also
    rejected, with ``und`` and score 0. A model fitted on no labels predicts ``und`` for every text and rejects only
    those that are null or have no letters. Ties are broken alphabetically. Each row is scored independently.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array, has_letter: pa.Array) -> list:
        fitted_model = broadcast_model.value
        is_valid = has_letter.fill_null(False).to_numpy(zero_copy_only=False)
        if not fitted_model.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), ~is_valid]
        probs = fitted_model.probabilities(*fitted_model.mean_evidence(texts))
        predictions = np.where(
            is_valid,
            np.array(fitted_model.languages, object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = probs.max(axis=1) * is_valid
        return [predictions, scores, ~is_valid | (scores < min_confidence)]

    output_schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(
        docs,
        predict_batch,
        output_schema,
        to_utf8_bytes("text"),
        col("text").rlike(_HAS_LETTER),
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Drop the rows rejected by :func:`identify_language`, leaving the input columns unchanged."""
    scored_df = identify_language(
        docs.select("text", struct("*").alias("row")), model, min_confidence
    )
    return scored_df.filter("NOT rejected").select("row.*")


def _draw_sample(
    labelled_df: DataFrame, docs_per_language: int, max_bytes: int
) -> Mapping[str, list[bytes]]:
    """Sample texts per language, selecting by hash and size first so that only texts within the limits are collected."""
    valid_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_HAS_LETTER)
    ).selectExpr(
        "string(lang) AS lang", "xxhash64(text, lang) AS draw", "binary(text) AS text"
    )
    sizes_df = materialize(
        valid_df.selectExpr("lang", "draw", "octet_length(text) AS size")
    ).distinct()
    hash_rows = zip(_select_sample_hashes(sizes_df, docs_per_language, max_bytes))
    sampled_df = valid_df.join(
        broadcast(create_local_df(labelled_df.sparkSession, hash_rows, "draw long")),
        "draw",
        "left_semi",
    )
    sample = defaultdict(list)
    for row in sorted(sampled_df.distinct().collect(), key=lambda row: row["draw"]):
        sample[row["lang"]].append(bytes(row["text"]))
    return sample


def _select_sample_hashes(
    sizes_df: DataFrame, docs_per_language: int, max_bytes: int
) -> Iterator[int]:
    """Yield the smallest hashes for each language, within its document and byte limits."""
    counts = sizes_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    # Hashes are uniformly distributed, so a language's document count gives a cutoff for its smallest hashes. This
    # avoids ranking all its documents in a single task.
    candidates = (
        sizes_df.join(
            broadcast(
                create_local_df(
                    sizes_df.sparkSession, counts, "lang string, count long"
                )
            ),
            "lang",
        )
        .filter(
            f"(draw / pow(2, 64) + 0.5) * count <= {2 * docs_per_language + _EXTRA_SAMPLE_CANDIDATES}"
        )
        .collect()
    )
    sampled_docs, sampled_bytes = Counter(), Counter()
    for lang, doc_hash, size, _ in sorted(candidates):
        if sampled_docs[lang] < docs_per_language and sampled_bytes[
            lang
        ] + size <= max_bytes // len(counts):
            sampled_docs[lang] += 1
            sampled_bytes[lang] += size
            yield doc_hash


def _hash_subwords(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the words' character n-grams, including word boundaries, and each word's start offset.

    Every character starts one n-gram of each length. N-grams that would cross into the next word map to bucket 0,
    which has zero weight.
    """
    padded_text = (
        b"".join([b" ", b" ".join(words), b" " * _MAX_NGRAM_LENGTH])
        .decode(errors="replace")
        .lower()
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    count = len(code_points) - _MAX_NGRAM_LENGTH
    is_letter = code_points != 0x20
    buckets = np.empty((count, _MAX_NGRAM_LENGTH), np.intp)
    hashes = np.ones(count, np.uint32)
    within_word = is_letter[1 : count + 1] | is_letter[:count]
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes ^ code_points[offset : count + offset]) * _HASH_FACTOR
        if offset > 1:
            within_word &= is_letter[offset - 1 : count + offset - 1]
        buckets[:, offset] = (hashes >> (32 - _BUCKET_BITS)) * (
            within_word if offset else is_letter[:count]
        )
    return buckets.ravel(), np.flatnonzero(~is_letter[:count]) * _MAX_NGRAM_LENGTH


def _sample_passage_length(rng: np.random.Generator) -> int:
    return int(np.exp(rng.uniform(*np.log(_PASSAGE_BYTES))))


def _sample_passage(text: bytes, rng: np.random.Generator) -> bytes:
    """Sample a passage at a random offset, so that the model is calibrated on short texts as well as long ones."""
    length = _sample_passage_length(rng)
    start = rng.integers(max(len(text) - length, 0) + 1)
    return text[start : start + length].decode(errors="ignore").encode()


def _split_passages(text: bytes, rng: np.random.Generator) -> Iterator[bytes]:
    """Split the text into passages of random length, extending each to a UTF-8 character boundary."""
    start = 0
    while start < len(text):
        end = start + _sample_passage_length(rng)
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        yield text[start:end]
        start = end


def _cycle_shuffled(
    passages: Sequence[bytes], rng: np.random.Generator
) -> Iterator[bytes]:
    """Cycle through the passages indefinitely, reshuffling on each pass."""
    while True:
        yield from (passages[index] for index in rng.permutation(len(passages)))


def _train_sgd(
    texts: Sequence[Sequence[bytes]], epochs: int, rng: np.random.Generator
) -> np.ndarray:
    """Train on one passage per step, round-robin across languages, and return the product of both layers.

    Embeddings are initialized to zero, so subwords not seen in training contribute nothing to the logits.
    """
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    output_weights = rng.normal(
        0, _EMBEDDING_DIM**-0.5, (len(texts), _EMBEDDING_DIM)
    ).astype(np.float32)
    passages = [
        [passage for text in lang_texts for passage in _split_passages(text, rng)]
        for lang_texts in texts
    ]
    passage_iters = [_cycle_shuffled(lang_passages, rng) for lang_passages in passages]
    num_steps = max(
        _MIN_STEPS_PER_LANGUAGE, epochs * max(map(len, passages), default=0)
    ) * len(texts)
    for step in range(num_steps):
        label = step % len(texts)
        passage = next(passage_iters[label]).decode(errors="ignore").encode()
        buckets, _ = _hash_subwords(passage.translate(LETTERS).split())
        bucket_ids, counts = np.unique(buckets[buckets > 0], return_counts=True)
        if not len(bucket_ids):
            continue
        frequencies = (counts / counts.sum()).astype(np.float32)
        hidden = frequencies @ embeddings[bucket_ids]
        error = _softmax(output_weights @ hidden)
        error[label] -= 1
        error *= _LEARNING_RATE * (1 - step / num_steps)
        # Scale the update so that the change in the mean embedding is independent of the number of subwords.
        embeddings[bucket_ids] -= np.outer(
            frequencies / (frequencies @ frequencies), error @ output_weights
        )
        output_weights -= np.outer(error, hidden)
    return output_weights @ embeddings.T


def _calibrate(
    model: LanguageModel, texts: Sequence[Sequence[bytes]], rng: np.random.Generator
) -> LanguageModel:
    """Grid search ``sharpness`` and ``damping`` to minimize cross-entropy on held-out texts and passages from them.

    As in Platt scaling, the targets are smoothed to avoid overconfidence when the sample has no misclassifications.
    """
    examples = pa.array(
        [
            example
            for lang_texts in texts
            for text in lang_texts
            for example in (text, _sample_passage(text, rng))
        ]
    )
    labels = np.repeat(
        np.arange(len(texts)), [2 * len(lang_texts) for lang_texts in texts]
    )
    targets = (np.eye(len(texts))[labels] * len(labels) + 1) / (
        len(labels) + len(texts)
    )
    batch_results = [
        model.mean_evidence(examples[batch_slice])
        for batch_slice in bounded_slices(examples, BLOCK_BYTES)
    ]
    logits, counts = map(np.concatenate, zip(*batch_results, strict=True))

    def compute_loss(candidate: LanguageModel) -> float:
        return -(
            targets
            * np.log(candidate.probabilities(logits, counts) + np.finfo(float).tiny)
        ).sum()

    candidates = (
        replace(model, sharpness=float(sharpness), damping=float(damping))
        for sharpness in np.geomspace(0.125, 16, 29)
        for damping in np.geomspace(1, 1024, 11)
    )
    return min(candidates, key=compute_loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
