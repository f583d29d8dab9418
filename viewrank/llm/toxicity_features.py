"""Dense feature extraction for toxicity classification. Runs on the executors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewrank.llm.arrays import iter_utf8_bytes

# Learned terms are assigned a tier by how strongly they indicate a toxic document.
LEXICON_TIERS = (1, 2, 3)

# Static list of common English insults and profanity, independent of the learned lexicon.
_INSULTS = """
    ass asshole bastard bitch creep cretin damn dick disgusting dumb dumbass fool freak fuck fucking
    hate idiot idiots imbecile jerk kill loser losers moron morons pathetic pig scum shit slut
    stupid suck sucks trash ugly whore worthless
""".split()
# Second-person pronouns in English, French, German and Spanish.
_SECOND_PERSON = """
    you your youre yours yourself u ur tu toi ton vous votre du dich dir dein deine euch tú usted
    ustedes vosotros
""".split()
_PROXIMITY_WINDOW = 5
_STEM_LENGTH = 5

# Map leetspeak to letters, replace separators with spaces and strip intra-word punctuation.
_SEPARATORS = b'!"#%&()+,./:;<=>?[\\]^`{|}~'
_NORMALIZATION_TABLE = bytes.maketrans(
    b"013457@$" + _SEPARATORS, b"oieastas" + b" " * len(_SEPARATORS)
)
_INTRAWORD_PUNCTUATION = b"'*-_"
_QUOTES = "«»“”„‘’¡¿…"

# Uppercase, punctuation, exclamation/question marks, obfuscated words and spaced-out words.
# Match counts are normalized by text length.
_STYLE_PATTERNS = (
    r"[A-ZÀ-ÖØ-ÞΑ-ΩА-Я]",
    r"[!-/:-@]",
    r"[!?]",
    r"[a-zA-Z][0-9@$*]+[a-zA-Z]",
    r"([a-zA-Z][-._*]){3}",
)


class Tokens:
    """Dictionary-encoded tokens for a batch of texts.

    For each token, `codes` holds its index in the `words` vocabulary and `owners` holds the index
    of its source text.
    """

    def __init__(self, texts: pa.Array):
        normalized = [
            text.translate(_NORMALIZATION_TABLE, _INTRAWORD_PUNCTUATION).strip()
            for text in iter_utf8_bytes(texts)
        ]
        strings = pa.array(normalized, pa.large_binary()).view(pa.large_string())
        token_lists = pc.ascii_split_whitespace(strings)
        encoded = token_lists.flatten().dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.owners = token_lists.value_parent_indices().to_numpy()
        self.words = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _QUOTES)

    def terms(self) -> tuple[pa.Array, pa.Array]:
        """Return the lexicon lookup keys: the vocabulary words and their hyphen-padded stems."""
        stems = pc.utf8_slice_codeunits(self.words, 0, _STEM_LENGTH)
        return self.words, pc.utf8_rpad(stems, _STEM_LENGTH + 1, "-")


@dataclass(frozen=True)
class Lexicon:
    """Learned `terms` and their corresponding `tiers`."""

    terms: list[str]
    tiers: list[int]

    def tiers_of(self, terms: pa.Array) -> np.ndarray:
        """Return the tier of each term, or 0 if it is not in the lexicon."""
        indices = pc.index_in(terms, pa.array(self.terms, terms.type)).fill_null(
            len(self.terms)
        )
        return np.array([*self.tiers, 0], np.int8)[indices.to_numpy()]


def _filter_by_proximity(
    positions: np.ndarray, target_mask: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Keep the positions within `_PROXIMITY_WINDOW` tokens of a target token in the same text."""
    offsets = np.arange(-_PROXIMITY_WINDOW, _PROXIMITY_WINDOW + 1)
    windows = (positions[:, None] + offsets).clip(0, len(target_mask) - 1)
    return positions[
        (
            target_mask[windows]
            & (text_indices[windows] == text_indices[positions, None])
        ).any(axis=1)
    ]


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one feature row per text: token category densities and counts, and style rates."""
    tokens = Tokens(texts)

    def match_tokens(words: list[str]) -> np.ndarray:
        vocab_mask = pc.is_in(tokens.words, pa.array(words, tokens.words.type))
        return vocab_mask.to_numpy(zero_copy_only=False)[tokens.codes]

    term_tiers = np.stack([lexicon.tiers_of(terms) for terms in tokens.terms()])
    word_tiers = term_tiers[0][tokens.codes]
    max_tiers = term_tiers.max(axis=0)[tokens.codes]
    is_insult = match_tokens(_INSULTS)
    is_second_person = match_tokens(_SECOND_PERSON)
    targeted_positions = _filter_by_proximity(
        np.flatnonzero(is_insult | (max_tiers > LEXICON_TIERS[0])),
        is_second_person,
        tokens.owners,
    )
    tier_masks = [
        tiers >= tier
        for tiers in (max_tiers, word_tiers)
        for tier in reversed(LEXICON_TIERS)
    ]
    categories = [*tier_masks, is_insult, is_second_person, targeted_positions]

    n_words = np.bincount(tokens.owners, minlength=len(texts))
    counts = np.stack(
        [
            np.bincount(tokens.owners[category], minlength=len(texts))
            for category in categories
        ]
    )
    texts = texts.fill_null("")
    style_counts = np.stack(
        [
            pc.count_substring_regex(texts, pattern).to_numpy()
            for pattern in _STYLE_PATTERNS
        ]
    )
    n_chars = pc.utf8_length(texts).to_numpy()
    return np.vstack(
        [counts / n_words.clip(1), counts, style_counts / n_chars.clip(1)]
    ).T
