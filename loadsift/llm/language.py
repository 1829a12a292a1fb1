"""Language identification using error-correcting output codes.

Each language is assigned a codeword, and each bit of the code has a binary naive Bayes classifier over hashed character
n-grams (Dietterich and Bakiri, 1995). The prediction is the codeword with the lowest loss, with each bit weighted by
its classifier's accuracy on that language (loss-weighted decoding: Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsift.functions.sql import exprs
from loadsift.llm.batches import add_columns, as_strings, to_list_array
from loadsift.scratch import Workspace

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_CHARS_AT_ONCE = 2**14
# Weight of the all-language average mixed into each language's n-gram frequencies; limits any one n-gram's influence.
_SMOOTHING_WEIGHT = 0.02
# Margins are averaged over a text's n-grams plus this many neutral ones, to avoid overconfidence on short texts.
_PRIOR_NGRAM_COUNT = 40
_TYPICAL_MARGIN = 4.0


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted language identification model. Uses half a megabyte per code bit, regardless of corpus size."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    """Shape (languages, bits): each entry is +1 or -1."""
    ngram_weights: np.ndarray
    """Shape (n-gram buckets, bits): the log odds that each bit's classifier assigns to +1."""
    bit_weights: np.ndarray
    """Shape (languages, bits): the weight of each bit in the language's loss."""

    def margins(self, texts: list[str]) -> np.ndarray:
        """Return the signed confidence of every binary classifier, with shape (texts, bits)."""
        margins = np.zeros((len(texts), self.codewords.shape[1]))
        for margin, text in zip(margins, texts):
            ngram_count = _PRIOR_NGRAM_COUNT
            for buckets in _hash_ngrams(text):
                margin += np.ones(len(buckets), np.float32) @ self.ngram_weights.take(
                    buckets, axis=0
                )
                ngram_count += len(buckets)
            margin /= ngram_count
        return margins

    def decode(self, margins: np.ndarray) -> tuple[str, float, str | None]:
        """Return the lowest-loss language, its relative loss reduction over the runner-up, and the runner-up."""
        if len(self.languages) < 2:
            return (
                (self.languages[0], 1.0, None)
                if self.languages
                else (UNDETERMINED, 0.0, None)
            )
        losses = (
            self.bit_weights * np.exp(-self.codewords * margins.clip(-50, 50))
        ).sum(axis=1)
        best, runner_up = losses.argsort(kind="stable")[:2]
        return (
            self.languages[best],
            float(1 - losses[best] / losses[runner_up]),
            self.languages[runner_up],
        )


def codewords(num_languages: int) -> np.ndarray:
    """Build one codeword per language. Up to six languages use an exhaustive code, with a bit for every binary split.

    Larger sets use up to 63 columns of a Hadamard matrix, which keep the codewords roughly equidistant, plus a
    one-vs-rest bit per language, which is best at separating closely related languages.
    """
    indices = np.arange(num_languages)[:, None]
    if num_languages <= 6:
        return np.where(
            np.arange(1, 2 ** max(num_languages - 1, 0)) >> indices & 1, 1, -1
        )
    columns = np.random.default_rng(0).permutation(
        np.arange(1, 2 ** (num_languages - 1).bit_length())
    )[:63]
    return np.where(
        np.hstack([np.bitwise_count(indices & columns) & 1, indices == indices.T]),
        1,
        -1,
    )


def fit_language_id_model(
    examples: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    rows_per_language: int = 5000,
) -> LanguageIdModel:
    """Fit a model on about `rows_per_language` full texts per label, sampled by a hash of their ids.

    Rows with a null or `und` label, or with no letters, are ignored. Duplicate rows are each counted.
    """
    labelled = examples.select(
        id_column, text_column, F.col(label_column).cast("string")
    ).toDF("id", "text", "label")
    labelled = labelled.filter(F.col("label") != UNDETERMINED)
    label_counts = labelled.groupBy("label").count().take(MAX_LANGUAGES + 1)
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has over {MAX_LANGUAGES} values, too many for one model"
        )
    fractions = F.create_map(
        *(
            F.lit(item)
            for label, count in label_counts
            for item in (label, rows_per_language / count)
        )
    )
    is_sampled = (
        F.expr("pmod(xxhash64(id), 1000000007) / 1000000007")
        < fractions[F.col("label")]
        if label_counts
        else F.lit(False)
    )
    with Workspace(examples.sparkSession) as workspace:
        sample = workspace.save(
            labelled.filter(is_sampled & F.col("text").rlike(r"\p{L}")).select(
                "label", "text"
            )
        )
        model = _fit_classifiers(sample)
        return (
            _calibrate_bit_weights(model, sample) if len(model.languages) > 1 else model
        )


def identify_languages(
    documents: DataFrame,
    model: LanguageIdModel,
    *,
    text_column: str = "text",
    ambiguous_below: float = 0.2,
) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1), `runner_up` and `ambiguous` to every row, based only on its full text.

    A text is ambiguous if its score is below `ambiguous_below`, meaning the top two codewords have similar losses. Ties
    go to the language that sorts first. Texts that are null or have no letters get `und` and score 0, as do all texts
    if the model has no languages. Duplicate rows get identical results, and existing columns with the output names are
    overwritten.
    """

    def predict_batch(texts: pa.Array) -> Iterable:
        texts = as_strings(texts)
        predictions = [
            (
                model.decode(margins)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0, None)
            )
            for text, margins in zip(texts, model.margins(texts))
        ]
        return *zip(*predictions), [
            score < ambiguous_below for _, score, _ in predictions
        ]

    schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return add_columns(documents, [text_column], schema, predict_batch)


def _fit_classifiers(sample: DataFrame) -> LanguageIdModel:
    """Fit one classifier per bit by comparing the mean n-gram frequencies of its +1 and -1 languages."""
    partial_counts = sample.mapInArrow(
        _count_ngrams, "label string, bucket long, ngrams long"
    )
    counts = (
        partial_counts.groupBy("label", "bucket")
        .agg(*exprs("sum(ngrams) AS ngrams"))
        .toArrow()
    )
    languages = counts["label"].unique().sort()
    count_matrix = np.zeros((len(languages), 2**_BUCKET_BITS))
    count_matrix[
        pc.index_in(counts["label"], languages).to_numpy(), counts["bucket"].to_numpy()
    ] = counts["ngrams"].to_numpy()

    code_matrix = codewords(len(languages))
    frequencies = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    frequencies += _SMOOTHING_WEIGHT * frequencies.sum(axis=0) / max(
        len(count_matrix), 1
    ) + len(count_matrix) / max(count_matrix.sum(), 1)
    positive, negative = (
        frequencies.T @ (mask / mask.sum(axis=0))
        for mask in (code_matrix > 0, code_matrix < 0)
    )
    log_odds = np.log(positive / negative).astype(np.float32)
    return LanguageIdModel(
        tuple(languages.to_pylist()), code_matrix, log_odds, np.ones(code_matrix.shape)
    )


def _calibrate_bit_weights(
    model: LanguageIdModel, sample: DataFrame
) -> LanguageIdModel:
    """Weight each bit by its classifier's per-language accuracy, and rescale the margins to `_TYPICAL_MARGIN`."""
    scored = add_columns(
        sample,
        ["text"],
        "margins array<double>",
        lambda texts: [to_list_array(model.margins(as_strings(texts)))],
    )
    bit_stats = (
        scored.selectExpr("label", "posexplode(margins) AS (bit, margin)")
        .groupBy("label", "bit")
        .agg(
            *exprs(
                "(count_if(margin > 0) + 1) / (count(*) + 2)",
                "sum(ceil(abs(margin) * 1e6)) / count(*) / 1e6",
            )
        )
    )
    positive_rates, mean_abs_margins = np.zeros((2, *model.codewords.shape))
    for label, bit, *metrics in bit_stats.collect():
        index = model.languages.index(label), bit
        positive_rates[index], mean_abs_margins[index] = metrics
    accuracy = np.where(model.codewords > 0, positive_rates, 1 - positive_rates)
    scale = np.float32(_TYPICAL_MARGIN / max(mean_abs_margins.mean(), 1e-3))
    return replace(
        model,
        ngram_weights=model.ngram_weights * scale,
        bit_weights=accuracy / accuracy.sum(axis=1, keepdims=True),
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_label = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
    for batch in batches:
        for label, text in zip(as_strings(batch["label"]), as_strings(batch["text"])):
            for buckets in _hash_ngrams(text):
                np.add.at(counts_by_label[label], buckets, 1)
    for label, counts in counts_by_label.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "label": pa.repeat(label, len(nonzero)),
                "bucket": nonzero,
                "ngrams": counts[nonzero],
            }
        )


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield a text's hashed n-grams in chunks, after lowercasing and collapsing ASCII non-letters to one separator."""
    overlap = _MAX_NGRAM_LENGTH - 1
    text = text.lower() + " "
    code_points = np.zeros(overlap, np.uint32)
    for start in range(0, len(text), _CHARS_AT_ONCE):
        chunk = np.frombuffer(
            text[start : start + _CHARS_AT_ONCE].encode("utf-32-le"), np.uint32
        )
        chunk = np.concatenate(
            [code_points[-1:], chunk * ((chunk >= 128) | (chunk - ord("a") < 26))]
        )
        code_points = np.concatenate(
            [code_points[-overlap:], chunk[1:][(chunk[1:] | chunk[:-1]) != 0]]
        )
        hashes = np.ones((_MAX_NGRAM_LENGTH + 1, len(code_points) - overlap), np.uint32)
        for lag in range(_MAX_NGRAM_LENGTH):
            hashes[lag + 1] = (
                hashes[lag] + code_points[overlap - lag : len(code_points) - lag]
            ) * np.uint32(0x9E3779B1)
        yield hashes[1:].ravel() >> (32 - _BUCKET_BITS)
