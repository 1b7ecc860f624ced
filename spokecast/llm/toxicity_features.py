"""Dense text features for toxicity classification."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokecast.llm import arrays
from spokecast.llm.arrays import WHITESPACE_TO_SPACE, Words

# Common English insults and profanity. Other terms and languages are learned from labels.
INSULTS = (
    "asshole bastard bitch bullshit crap cretin dumb dumbass fool freak fuck fucker fucking idiot"
    " idiots imbecile jackass jerk loser moron pathetic scum shit stupid ugly worthless"
).split()
# Forms of "you" in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself youre u ur du dich dir dein deine euch tu toi ton vous votre tú usted"
    " ustedes vosotros"
).split()
# Maps leetspeak characters to the letters they replace.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")

STEM_LENGTHS = (4, 5, 6, 7, 8)
STEM_MARKER = "*"
NEARBY_WORDS = 4
INSULT_WEIGHT = 4.0
# Relative term frequency at which a text counts fully towards a term; rarer use is scaled down.
FULL_USE = 0.01
# Smoothing added to the word count, so one lexicon match cannot inflate a short text's density.
DAMPING_WORDS = 20

FEATURES = (
    "log_words",
    "insult_density",
    "word_density",
    "stem_density",
    "lexicon_density",
    "lexicon_variety",
    "second_person_rate",
    "aimed_density",
    "second_person_proximity",
    "capital_rate",
    "shouted_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

_EDGE_PUNCTUATION_PATTERN = r"^[^\pL\pN@$]+|[^\pL\pN]+$"
_REPEATED_LETTER_PATTERN = "|".join(
    letter * 3 for letter in "abcdefghijklmnopqrstuvwxyz"
)
_OBFUSCATION_PATTERN = (
    rf"\pL[0-9@$!*#]+\pL|^(?:\pL[-._*]){{2,}}\pL$|{_REPEATED_LETTER_PATTERN}"
)


class Lexicon(NamedTuple):
    """Learned terms with their weights. A term is a word, or a stem followed by `STEM_MARKER`."""

    terms: pa.Array
    weights: np.ndarray

    @classmethod
    def of(cls, weights: Mapping[str, float]) -> "Lexicon":
        return cls(
            pa.array(weights.keys(), pa.string()), np.array([*weights.values(), 0.0])
        )

    def weigh(self, terms: pa.Array) -> np.ndarray:
        """Look up each term's weight, returning 0 for out-of-vocabulary terms."""
        return self.weights[pc.index_in(terms, self.terms).fill_null(-1).to_numpy()]


class _Tokens:
    """Whitespace tokens for a block of texts. String operations run once per distinct token."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts, WHITESPACE_TO_SPACE)
        encoded = arrays.binary_array(words.joined, words.starts).dictionary_encode()
        self.counts = words.counts()
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self.spelling = encoded.indices.to_numpy()
        self.written = pc.ascii_rtrim(encoded.dictionary.cast(pa.string()), " ")
        self.trimmed = _without(pc.utf8_lower(self.written), _EDGE_PUNCTUATION_PATTERN)
        data, offsets = arrays.flatten_to_bytes(self.trimmed)
        decoded = np.frombuffer(data.tobytes().translate(LEETSPEAK_TABLE), np.uint8)
        self.plain = _without(
            arrays.binary_array(decoded, offsets).cast(pa.string()), r"[^\pL\pM]"
        )

    def stems(self) -> Iterator[pa.Array]:
        """Yield the stems of the distinct tokens for each stem length; null for shorter tokens."""
        lengths = pc.utf8_length(self.plain)
        for length in STEM_LENGTHS:
            prefix = pc.utf8_slice_codeunits(self.plain, 0, length)
            stem = pc.binary_join_element_wise(prefix, STEM_MARKER, "")
            yield pc.if_else(pc.greater_equal(lengths, length), stem, None)

    def spread(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return np.asarray(vocab_values)[self.spelling]

    def total(self, token_values: np.ndarray) -> np.ndarray:
        nonzero_idx = np.flatnonzero(token_values)
        return np.bincount(
            self.owner[nonzero_idx], token_values[nonzero_idx], len(self.counts)
        )

    def rate(self, token_values: np.ndarray) -> np.ndarray:
        return self.total(token_values) / np.maximum(self.counts, 1)

    def peak(self, token_values: np.ndarray) -> np.ndarray:
        nonzero_idx = np.flatnonzero(token_values)
        maxima = np.zeros(len(self.counts))
        np.maximum.at(maxima, self.owner[nonzero_idx], token_values[nonzero_idx])
        return maxima

    def distances(self, source_mask: np.ndarray, target_mask: np.ndarray) -> np.ndarray:
        """Return each source's token distance to the nearest other target in its text, or inf."""
        source_idx = np.flatnonzero(source_mask)
        target_idx = np.flatnonzero(target_mask)
        distances = np.full(len(source_mask), np.inf)
        for neighbour in (
            np.searchsorted(target_idx, source_idx) - 1,
            np.searchsorted(target_idx, source_idx, "right"),
        ):
            in_bounds = (neighbour >= 0) & (neighbour < len(target_idx))
            src = source_idx[in_bounds]
            dst = target_idx[neighbour[in_bounds]]
            gaps = np.where(
                self.owner[src] == self.owner[dst], np.abs(src - dst), np.inf
            )
            distances[src] = np.minimum(distances[src], gaps)
        return distances


def _without(words: pa.Array, pattern: str) -> pa.Array:
    """Remove matches of `pattern`, which must not match letters: alphabetic words are skipped."""
    has_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    cleaned = pc.replace_substring_regex(words.filter(has_non_alpha), pattern, "")
    return pc.replace_with_mask(words, has_non_alpha, cleaned)


def count_terms(
    texts: pa.Array, group_ids: np.ndarray, n_groups: int
) -> Iterator[tuple]:
    """Yield word and stem arrays, each with a matrix of weighted document frequencies by group."""
    tokens = _Tokens(texts)
    for terms in (tokens.plain, *tokens.stems()):
        encoded = terms.fill_null("").dictionary_encode()
        pairs = (
            tokens.spread(encoded.indices).astype(np.int64) * len(texts) + tokens.owner
        )
        pairs, term_freq = np.unique(pairs, return_counts=True)
        term_idx, doc_idx = np.divmod(pairs, len(texts))
        weights = np.minimum(term_freq / tokens.counts[doc_idx] / FULL_USE, 1)
        n_bins = len(encoded.dictionary) * n_groups
        counts = np.bincount(
            term_idx * n_groups + group_ids[doc_idx], weights, n_bins
        ).reshape(-1, n_groups)
        is_nonempty = np.asarray(pc.not_equal(encoded.dictionary, ""))
        yield encoded.dictionary.filter(is_nonempty), counts[is_nonempty]


def compute_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of `FEATURES` per text; all zeros for a text without words."""
    tokens = _Tokens(texts)
    is_insult = tokens.spread(pc.is_in(tokens.plain, pa.array(INSULTS)))
    is_second_person = tokens.spread(pc.is_in(tokens.plain, pa.array(SECOND_PERSON)))
    word_weight = tokens.spread(lexicon.weigh(tokens.plain))
    stem_weight = tokens.spread(
        np.max([lexicon.weigh(stems) for stems in tokens.stems()], axis=0)
    )
    weight = np.maximum(np.maximum(word_weight, stem_weight), is_insult * INSULT_WEIGHT)
    distances = tokens.distances(weight > 0, is_second_person)

    matches = np.flatnonzero(weight)
    _, unique_idx = np.unique(
        tokens.owner[matches] << 32 | tokens.spelling[matches], return_index=True
    )
    variety = np.bincount(
        tokens.owner[matches[unique_idx]], weight[matches[unique_idx]] ** 2, len(texts)
    )

    def count_chars(pattern: str) -> np.ndarray:
        return tokens.spread(pc.count_substring_regex(tokens.written, pattern))

    n_characters = np.maximum(pc.utf8_length(texts).fill_null(0).to_numpy(), 1)
    is_long = pc.greater(pc.utf8_length(tokens.plain), 2)
    is_all_caps = pc.and_(pc.utf8_is_upper(tokens.written), is_long)
    features = {
        "log_words": np.log1p(tokens.counts),
        "insult_density": tokens.rate(is_insult),
        "word_density": tokens.rate(word_weight),
        "stem_density": tokens.rate(stem_weight),
        "lexicon_density": tokens.total(weight) / (tokens.counts + DAMPING_WORDS),
        "lexicon_variety": variety / np.sqrt(np.maximum(tokens.counts, 1)),
        "second_person_rate": tokens.rate(is_second_person),
        "aimed_density": tokens.rate(distances <= NEARBY_WORDS),
        "second_person_proximity": tokens.peak(1 / distances),
        "capital_rate": tokens.total(count_chars(r"\p{Lu}")) / n_characters,
        "shouted_rate": tokens.rate(tokens.spread(is_all_caps)),
        "punctuation_rate": tokens.total(count_chars("[[:punct:]]")) / n_characters,
        "exclamation_rate": tokens.rate(count_chars("[!?]")),
        "obfuscation_rate": tokens.rate(
            tokens.spread(
                pc.match_substring_regex(tokens.trimmed, _OBFUSCATION_PATTERN)
            )
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])
