"""Dense feature extraction and lexicon learning for toxicity classification."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, greatest, lit, log, when

from atalaya.llm.arrays import (
    EncodedWords,
    to_list_array,
    dictionary_encode_words,
    get_row_indices,
    get_row_indices_at,
    iter_chunks,
)

# Common English, Spanish, French and German insults and profanity. More are learned from labels.
SEED_LEXICON = tuple("""
    asshole bastard bitch clown creep cretin disgusting dumb dumbass fool freak fuck fucking garbage
    idiot idiots imbecile jerk liar loser losers moron morons pathetic scum scumbag shit stupid
    trash ugly useless vile worthless
    asqueroso basura cabrón estúpido gilipollas idiota imbécil inútil mierda pendejo
    abruti connard connasse crétin débile imbécile merde ordure salaud salope
    abschaum arschloch blödmann dummkopf mistkerl scheiße trottel versager vollidiot
    """.split())
# Second-person words in the same languages.
SECOND_PERSON = tuple("""
    u ur you you're your yours yourself yourselves
    eres tu tus tú usted ustedes vosotros
    toi ton vos votre vous
    dein deine dich dir du euch
    """.split())
# Leetspeak digits and symbols, mapped to the letters they replace.
_LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_OUTER_PUNCTUATION_CHARS = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»“”„‘’…"
_OBFUSCATION_PATTERN = (
    r"\pL[0-9@$*!#]+\pL|^[0-9@$]\pL{3}|\pL{3}[0-9@$]$|^(\pL[.*_-]){3}"
)

STEM_LENGTHS = (4, 5, 6, 7)
# Lift (frequency in toxic texts relative to clean texts) above which a term counts as toxic.
_MIN_LIFT = 12
# Minimum weight for a learned term to be treated like a seed lexicon term.
_STRONG_WEIGHT_THRESHOLD = 1.5
_BURST_WINDOW_WORDS = 200
_CHUNK_BYTES = 8 << 20

# Each lexicon is scored over the whole text (density) and its highest-scoring window (burst).
# Only log_words scales with text length.
_LEXICONS = ("seed", "word", "stem", "strong")
FEATURES = (
    "log_words",
    *(
        f"{lexicon}_{measure}"
        for lexicon in _LEXICONS
        for measure in ("density", "burst")
    ),
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_run_rate",
    "obfuscation_rate",
    "obfuscated_insult_rate",
)


def _to_numpy_mask(matches: pa.Array) -> np.ndarray:
    return matches.to_numpy(zero_copy_only=False)


def _normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased, punctuation-trimmed, deobfuscated words and an obfuscation mask."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), _OUTER_PUNCTUATION_CHARS)
    is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    deobfuscated = normalized.filter(is_obfuscated)
    for symbol, letter in _LOOKALIKES.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    return pc.replace_with_mask(
        normalized, is_obfuscated, deobfuscated
    ), _to_numpy_mask(is_obfuscated)


def _iter_terms(words: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield (stem length, terms) for whole words (length 0), then for each prefix length."""
    yield 0, words
    for length in STEM_LENGTHS:
        yield length, pc.utf8_slice_codeunits(words, 0, length)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each term and label."""
    for batch in batches:
        for label in batch["label"].unique():
            label_texts = batch["text"].filter(pc.equal(batch["label"], label))
            for texts in iter_chunks(label_texts, _CHUNK_BYTES):
                words = dictionary_encode_words(texts)
                rows = get_row_indices(words.offsets)
                for length, terms in _iter_terms(_normalize_words(words.vocabulary)[0]):
                    encoded = terms.dictionary_encode()
                    num_terms = len(encoded.dictionary)
                    row_term_keys = np.sort(
                        rows * num_terms + encoded.indices.to_numpy()[words.codes]
                    )
                    term_ids = (
                        row_term_keys[np.diff(row_term_keys, prepend=-1) > 0]
                        % num_terms
                    )
                    columns = [
                        pa.repeat(length, num_terms),
                        encoded.dictionary,
                        pa.repeat(label, num_terms),
                    ]
                    counts = np.bincount(term_ids, minlength=num_terms)
                    yield pa.record_batch(
                        [*columns, counts], ["stem", "term", "label", "n"]
                    )


def learn_lexicon(
    examples: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> pa.Table:
    """Learn the words and stems that indicate toxicity, given examples and their class counts.

    A term's ``weight`` is the log ratio of its lift to the minimum lift. To avoid target leakage
    when training trees, each term also has leave-one-out weights, computed by excluding either one
    toxic or one clean example that contains it.
    """
    partial_counts = examples.select("text", "label").mapInArrow(
        _count_terms, "stem long, term string, label int, n long"
    )
    counts = partial_counts.groupBy("stem", "term").agg(
        F.sum(col("n") * col("label")).alias("toxic"),
        F.sum(col("n") * (1 - col("label"))).alias("clean"),
    )

    def compute_weight(toxic_freq: Column, clean_freq: Column) -> Column:
        lift = (toxic_freq / num_toxic) / (
            (greatest(clean_freq, lit(0)) + 1) / num_clean
        )
        return when(
            (toxic_freq > 1) & (lift > _MIN_LIFT), log(lift / _MIN_LIFT)
        ).otherwise(0.0)

    toxic_freq = col("toxic")
    clean_freq = col("clean")
    weighted = counts.select(
        "stem",
        "term",
        compute_weight(toxic_freq, clean_freq).alias("weight"),
        compute_weight(toxic_freq - 1, clean_freq).alias("without_toxic"),
        compute_weight(toxic_freq, clean_freq - 1).alias("without_clean"),
    )
    ranked = weighted.filter("without_clean > 0").orderBy(
        desc("without_clean"), "stem", "term"
    )
    return ranked.limit(max_terms).toArrow()


def _lookup_lexicon_weights(
    words: pa.Array, lexicon: pa.Table, weight_col: str
) -> list[np.ndarray]:
    """Look up lexicon weights for whole words, then for their prefixes of each stem length."""
    weights = []
    for length, terms in _iter_terms(words):
        entries = lexicon.filter(pc.equal(lexicon["stem"], length))
        indices = pc.index_in(terms, entries["term"]).fill_null(len(entries)).to_numpy()
        weights.append(np.append(entries[weight_col].to_numpy(), 0.0)[indices])
    return weights


def _find_occurrences(
    words: EncodedWords, vocab_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat positions and row indices of the words selected by ``vocab_mask``."""
    positions = np.flatnonzero(vocab_mask.take(words.codes))
    return positions, get_row_indices_at(words.offsets, positions)


def _sum_per_text(words: EncodedWords, values: np.ndarray) -> np.ndarray:
    """Sum ``values``, indexed by vocabulary entry, over the words of each text."""
    positions, rows = _find_occurrences(words, values > 0)
    return np.bincount(rows, values[words.codes[positions]], len(words.offsets) - 1)


def _max_window_sums(words: EncodedWords, values: np.ndarray) -> np.ndarray:
    """Return each text's maximum sliding-window sum, to detect toxic passages in long texts."""
    positions, rows = _find_occurrences(words, values > 0)
    ends = np.searchsorted(
        positions, np.minimum(positions + _BURST_WINDOW_WORDS, words.offsets[rows + 1])
    )
    bounds = np.column_stack([np.arange(len(positions)), ends]).ravel()
    window_sums = np.add.reduceat(
        np.append(values[words.codes[positions]], 0.0), bounds
    )[::2]
    max_sums = np.zeros(len(words.offsets) - 1)
    np.maximum.at(max_sums, rows, window_sums)
    return max_sums


def _insult_proximity(
    words: EncodedWords, is_insult: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Return 1 / minimum word distance from an insult to a second-person word; 0 if no pair."""
    positions, rows = _find_occurrences(words, is_insult | is_second_person)
    is_mixed_pair = np.diff(is_second_person[words.codes[positions]]) & (
        np.diff(rows) == 0
    )
    proximity = np.zeros(len(words.offsets) - 1)
    np.maximum.at(
        proximity, rows[1:][is_mixed_pair], 1 / np.diff(positions)[is_mixed_pair]
    )
    return proximity


def _build_feature_matrix(
    texts: pa.Array, lexicon: pa.Table, weight_col: str
) -> np.ndarray:
    words = dictionary_encode_words(texts)
    normalized, is_obfuscated = _normalize_words(words.vocabulary)
    is_seed = _to_numpy_mask(pc.is_in(normalized, pa.array(SEED_LEXICON)))
    is_second_person = _to_numpy_mask(pc.is_in(normalized, pa.array(SECOND_PERSON)))
    word_weights, *prefix_weights = _lookup_lexicon_weights(
        normalized, lexicon, weight_col
    )
    stem_weights = np.max(prefix_weights, axis=0)
    is_strong = is_seed | (
        np.maximum(word_weights, stem_weights) >= _STRONG_WEIGHT_THRESHOLD
    )
    word_counts = np.maximum(np.diff(words.offsets), 1)

    def compute_match_rate(pattern: str) -> np.ndarray:
        return (
            _sum_per_text(
                words,
                _to_numpy_mask(pc.match_substring_regex(words.vocabulary, pattern)),
            )
            / word_counts
        )

    features = {
        "log_words": np.log(word_counts),
        "second_person_rate": _sum_per_text(words, is_second_person) / word_counts,
        "second_person_proximity": _insult_proximity(
            words, is_strong, is_second_person
        ),
        "capitals_rate": compute_match_rate(r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$"),
        "exclamation_rate": compute_match_rate(r"[!?]"),
        "punctuation_run_rate": compute_match_rate(r"[!?.*#]{2}"),
        "obfuscation_rate": _sum_per_text(words, is_obfuscated) / word_counts,
        "obfuscated_insult_rate": _sum_per_text(words, is_obfuscated & is_strong)
        / word_counts,
    }
    for name, values in zip(
        _LEXICONS, (is_seed, word_weights**2, stem_weights**2, is_strong)
    ):
        features[f"{name}_density"] = _sum_per_text(words, values) / word_counts
        features[f"{name}_burst"] = _max_window_sums(words, values)
    return np.column_stack([features[name] for name in FEATURES])


def extract_dense_features(
    text: Column, lexicon: pa.Table, weight_col: str = "weight"
) -> Column:
    """Compute a text's ``FEATURES`` using the lexicon's ``weight_col``; all 0 if it has no words."""

    def featurize(texts: pa.Array) -> pa.Array:
        matrices = [
            _build_feature_matrix(chunk, lexicon, weight_col)
            for chunk in iter_chunks(texts, _CHUNK_BYTES)
        ]
        return to_list_array(
            np.vstack(matrices).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
        )

    return arrow_udf(featurize, "array<double>")(text.cast("string"))
