"""Dense features for toxicity prediction. Each is computed over the whole text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.arrays import flatten_bytes, split_words
from shelfwise.llm.lexicon import LearnedTerms, Lexicon, normalize_words

# Common insults in English, German, French and Spanish. The tree model learns their importance.
INSULTS = Lexicon.of_words("""
    arsehole* asshole* bastard* bitch* cretin* dumbass* fuck* idiot* imbecile* jerk loser losers
    moron* retard scum scumbag* shithead* slut* stupid whore*
    abschaum arschloch* depp drecksau dummkopf hurensohn schlampe* trottel vollidiot* wichser
    abruti* connard* connasse* crétin* enculé* imbécile* salaud* salope*
    cabrón estúpid* gilipollas imbécil* pendej* puta
    """)

# Second-person words in the same languages.
SECOND_PERSON = Lexicon.of_words("""
    u ur you you'd you'll you're you've your yours yourself yourselves
    dein deine deinem deinen deiner dich dir du euch euer eure
    tes toi ton tu vos votre vous
    contigo eres tú tus usted ustedes vosotros
    """)

FEATURES = (
    "listed_hits",
    "listed_density",
    "core_hits",
    "core_density",
    "associated_hits",
    "associated_density",
    "all_hits",
    "all_density",
    "damped_density",
    "densest_passage",
    "second_person_density",
    "aimed_hits",
    "second_person_closeness",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguised_word_rate",
    "disguised_hits",
)

# In words: the sliding window size, and the maximum distance from a second-person word at which
# a lexicon hit counts as targeting the reader.
_PASSAGE, _AIM = 100, 5


def extract_features(
    texts: pa.Array, blocklist: Lexicon, learned: LearnedTerms
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, with zeros for null or empty texts."""
    offsets, token_ids, vocab = split_words(texts)
    words, is_obfuscated = normalize_words(vocab)
    word_counts = np.maximum(np.diff(offsets), 1)
    byte_offsets, data = flatten_bytes(texts)

    def count_words(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask[token_ids]), offsets))

    def compute_byte_rate(characters: str) -> np.ndarray:
        mask = np.isin(np.arange(256), list(characters.encode()))
        cumulative_counts = np.searchsorted(np.flatnonzero(mask[data]), byte_offsets)
        return np.diff(cumulative_counts) / np.maximum(np.diff(byte_offsets), 1)

    masks = {
        name: lexicon.matches(words) for name, lexicon in learned._asdict().items()
    }
    masks["listed"] = blocklist.matches(words)
    masks["all"] = is_hit = np.any(list(masks.values()), axis=0)
    hits = {name: count_words(mask) for name, mask in masks.items()}
    is_second_person = SECOND_PERSON.matches(words)
    is_all_caps = pc.and_(
        pc.utf8_is_upper(vocab), pc.greater(pc.binary_length(vocab), 2)
    )
    columns = {
        **{f"{name}_hits": counts for name, counts in hits.items()},
        **{f"{name}_density": counts / word_counts for name, counts in hits.items()},
        "damped_density": hits["all"] / (word_counts + 2 * _PASSAGE),
        "second_person_density": count_words(is_second_person) / word_counts,
        "capital_rate": compute_byte_rate(string.ascii_uppercase),
        "shouted_word_rate": count_words(is_all_caps.to_numpy(zero_copy_only=False))
        / word_counts,
        "punctuation_rate": compute_byte_rate(string.punctuation),
        "exclamation_rate": compute_byte_rate("!?"),
        "disguised_word_rate": count_words(is_obfuscated) / word_counts,
        "disguised_hits": count_words(is_hit & is_obfuscated),
        **_compute_proximity_features(
            offsets,
            np.flatnonzero(is_hit[token_ids]),
            np.flatnonzero(is_second_person[token_ids]),
        ),
    }
    return np.column_stack([columns[name] for name in FEATURES])


def _compute_proximity_features(
    offsets: np.ndarray, hits: np.ndarray, second_person_positions: np.ndarray
) -> dict:
    """Compute the proximity of hits to each other and to second-person words, by word position."""
    text_count = len(offsets) - 1
    text_indices = np.searchsorted(offsets, hits, "right") - 1
    starts = offsets[text_indices]
    ends = offsets[text_indices + 1]

    def max_per_text(values: np.ndarray) -> np.ndarray:
        result = np.zeros(text_count)
        np.maximum.at(result, text_indices, values)
        return result

    window_counts = np.searchsorted(
        hits, np.minimum(hits + _PASSAGE, ends)
    ) - np.arange(len(hits))
    padded_positions = np.concatenate(([-1], second_person_positions, offsets[-1:]))
    next_indices = np.searchsorted(padded_positions, hits)
    prev_pos = padded_positions[next_indices - 1]
    next_pos = padded_positions[next_indices]
    distance = np.minimum(
        np.where(prev_pos >= starts, hits - prev_pos, np.inf),
        np.where(next_pos < ends, next_pos - hits, np.inf),
    )
    return {
        "densest_passage": max_per_text(window_counts),
        "aimed_hits": np.bincount(text_indices[distance <= _AIM], minlength=text_count),
        "second_person_closeness": max_per_text(1 / np.maximum(distance, 1)),
    }
