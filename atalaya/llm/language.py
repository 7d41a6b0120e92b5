"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from atalaya.llm.arrays import sizes_to_offsets, get_row_indices_at, iter_chunks
from atalaya.runtime import releasing_intermediates, stage

UNDETERMINED = "und"

# Number of characters converted to n-grams per chunk, regardless of text length.
_CHUNK_SIZE = 1 << 17
# Fibonacci hashing multiplier: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase code points and map everything except letters and combining marks to 0."""
    lookup = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lookup):
        character = chr(code_point)
        is_letter_or_mark = unicodedata.category(character)[0] in "LM"
        lookup[code_point] = ord(character.lower()[0]) if is_letter_or_mark else 0
    return lookup.take(code_points)


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps n-grams of 1 to ``longest`` characters to ``2**bits`` buckets.

    N-grams with no letters hash to bucket 0, which the model ignores.
    """

    longest: int = 3
    bits: int = 18

    def matrices(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield sparse matrices that sum to the n-gram counts of ``texts``.

        Each matrix is a CSR-style tuple: the slice of texts it covers, the start offset of each
        text's entries, and the bucket of each entry. An n-gram belongs to a text if it ends within
        that text or its trailing padding.
        """
        padding = " " * self.longest
        padded = padding + "".join(text + padding for text in texts.to_pylist())
        code_points = _normalize_code_points(
            np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        )
        offsets = sizes_to_offsets(
            pc.utf8_length(texts).to_numpy() + len(padding)
        ) + len(padding)
        for start in range(len(padding), len(code_points), _CHUNK_SIZE):
            end = min(start + _CHUNK_SIZE, len(code_points))
            rows = slice(
                get_row_indices_at(offsets, start),
                get_row_indices_at(offsets, end - 1) + 1,
            )
            row_starts = np.maximum(offsets[rows] - start, 0)
            hashes = np.zeros(end - start, np.uint32)
            for lag in range(self.longest):
                hashes = (
                    hashes ^ (hashes >> 15) ^ code_points[start - lag : end - lag]
                ) * _HASH_MULTIPLIER
                # Trailing blanks do not affect the hash, so mix in the n-gram length.
                buckets = (hashes * (2 * lag + 1)) >> (32 - self.bits)
                yield rows, row_starts, buckets.astype(np.intp)


def _count_ngrams(examples: DataFrame, ngrams: HashedNgrams) -> DataFrame:
    """Count n-grams by language and bucket. Bucket 0 stores the document count instead."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(1 << ngrams.bits, np.int64))
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                counts = counts_by_language[language.as_py()]
                doc_count = counts[0] + len(texts)
                for chunk in iter_chunks(texts, _CHUNK_SIZE):
                    for _, _, buckets in ngrams.matrices(chunk):
                        np.add.at(counts, buckets, 1)
                counts[0] = doc_count
        for language, counts in counts_by_language.items():
            used_buckets = np.flatnonzero(counts)
            labels = pa.repeat(language, len(used_buckets))
            yield pa.record_batch(
                {"language": labels, "bucket": used_buckets, "n": counts[used_buckets]}
            )

    partial_counts = examples.mapInArrow(
        count_partition, "language string, bucket long, n long"
    )
    return partial_counts.groupBy("language", "bucket").agg(F.sum("n").alias("n"))


def _compute_posteriors(
    texts: pa.Array,
    ngrams: HashedNgrams,
    log_priors: np.ndarray,
    log_likelihoods: np.ndarray,
) -> np.ndarray:
    """Return posterior probabilities with shape ``(n_languages, n_texts)``."""
    scores = np.zeros((len(log_priors), len(texts)))
    for rows, row_starts, buckets in ngrams.matrices(texts):
        for score, weights in zip(scores, log_likelihoods):
            score[rows] += np.add.reduceat(
                weights.take(buckets), row_starts, dtype=np.float64
            )
    scores += log_priors[:, None]
    unnormalized = np.exp(scores - scores.max(axis=0))
    return unnormalized / unnormalized.sum(axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language classifier.

    Languages are sorted alphabetically. Each has a log prior and a log likelihood per bucket.
    """

    ngrams: HashedNgrams
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        language: str = "lang",
        ngrams: HashedNgrams = HashedNgrams(),
        smoothing: float = 0.1,
        max_languages: int = 256,
    ) -> "LanguageModel":
        """Fit the model on the full text of every labelled document, including duplicate rows.

        Counts are pre-aggregated per partition, so a dominant language does not become a hot key.
        The model uses 4 bytes per language and bucket. To bound its size, a ``ValueError`` is
        raised if there are more than ``max_languages`` languages.
        """
        labelled = docs.select(col(text).cast("string"), col(language).cast("string"))
        with releasing_intermediates(docs.sparkSession):
            ngram_counts = stage(
                _count_ngrams(labelled.toDF("text", "language").dropna(), ngrams)
            )
            if ngram_counts.filter(col("bucket") == 0).count() > max_languages:
                raise ValueError(
                    f"{language} holds more than {max_languages} languages"
                )
            table = ngram_counts.toArrow()
        languages = table["language"].unique().sort()
        counts = np.zeros((len(languages), 1 << ngrams.bits))
        language_indices = pc.index_in(table["language"], languages).to_numpy()
        counts[language_indices, table["bucket"].to_numpy()] = table["n"].to_numpy()
        used_buckets = np.flatnonzero(counts.any(axis=0))[1:]
        smoothed = counts[:, used_buckets] + smoothing
        log_likelihoods = np.zeros(counts.shape, np.float32)
        log_likelihoods[:, used_buckets] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        log_priors = np.log(counts[:, 0] / counts[:, 0].sum())
        return cls(ngrams, languages.to_pylist(), log_priors, log_likelihoods)

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the most likely language of each full text (``lang_pred``) and its posterior ``score``.

        Ties resolve to the first language. Texts that are null or contain no letters get ``und``
        with a score of 0, as do all texts if the model is empty. Duplicate rows get identical
        results.
        """
        if not self.languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        ngrams = self.ngrams
        languages = pa.array(self.languages)
        model = docs.sparkSession.sparkContext.broadcast(
            (self.log_priors, self.log_likelihoods)
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            texts = texts.fill_null("")
            chunks = iter_chunks(texts, _CHUNK_SIZE)
            posteriors = np.hstack(
                [_compute_posteriors(chunk, ngrams, *model.value) for chunk in chunks]
            )
            has_letter = pc.match_substring_regex(texts, r"\pL")
            labels = pc.if_else(
                has_letter, languages.take(posteriors.argmax(axis=0)), UNDETERMINED
            )
            scores = pc.if_else(has_letter, posteriors.max(axis=0), 0.0)
            return pa.StructArray.from_arrays([labels, scores], ["language", "score"])

        prediction = arrow_udf(predict_batch, "language string, score double")(
            col(text).cast("string")
        )
        return docs.withColumns(
            {"lang_pred": prediction["language"], "score": prediction["score"]}
        )
