"""Cheap, noisy labelling functions for toxic or civil language, based on lexicons and regular expressions."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rillgauge.llm.words import Words, to_binary_array, get_bytes_and_offsets

STEM_LENGTHS = (3, 4, 5, 6, 7)

_PUNCTUATION_AS_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * 32), np.uint8
)
_OTHER_PUNCTUATION = "¡¿«»‹›„“”‚‘’…–—"


class TermBatch:
    """A batch of texts tokenised into terms: lower-case words without punctuation, and stems such as ``idio*``."""

    def __init__(self, texts: pa.Array):
        self.texts = pc.utf8_lower(texts)
        data, offsets = get_bytes_and_offsets(self.texts)
        self.words = Words.of(
            to_binary_array(_PUNCTUATION_AS_SPACE[data], offsets).view(pa.string())
        )
        vocabulary = pc.utf8_trim(self.words.coded[1], _OTHER_PUNCTUATION)
        word_lengths = pc.utf8_length(vocabulary)
        # Arrays aligned with the vocabulary: whole words, then one per stem length (null if the word is too short).
        self.kinds = [vocabulary]
        for stem_length in STEM_LENGTHS:
            stems = pc.utf8_replace_slice(vocabulary, stem_length, 1 << 30, "*")
            self.kinds.append(
                pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)
            )

    def find(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word's index in the batch and the term's index in ``terms`` for every match."""
        word_ids = self.words.coded[0]
        vocab_matches = np.stack(
            [pc.index_in(kind, terms).fill_null(-1).to_numpy() for kind in self.kinds],
            axis=1,
        )
        word_indices = np.flatnonzero((vocab_matches >= 0).any(axis=1)[word_ids])
        term_ids = vocab_matches[word_ids[word_indices]]
        return word_indices[np.nonzero(term_ids >= 0)[0]], term_ids[term_ids >= 0]


@dataclass(frozen=True)
class Lexicon:
    """A labelling function that fires when at least ``min_hits`` words of a text match any of ``terms``."""

    name: str
    terms: Sequence[str]
    min_hits: int = 1
    polarity: int = 1

    def fires(self, batch: TermBatch) -> np.ndarray:
        """Return a boolean mask of the texts with at least ``min_hits`` matching words."""
        word_indices = np.unique(batch.find(pa.array(self.terms, pa.string()))[0])
        return (
            np.bincount(batch.words.rows[word_indices], minlength=len(batch.texts))
            >= self.min_hits
        )


@dataclass(frozen=True)
class Pattern:
    """A labelling function that fires when the lower-cased text contains an RE2 match. Runs in linear time."""

    name: str
    regex: str
    polarity: int = 1

    def fires(self, batch: TermBatch) -> np.ndarray:
        """Return a boolean mask of the texts that contain a match of ``regex``."""
        return pc.match_substring_regex(batch.texts, self.regex).to_numpy(
            zero_copy_only=False
        )


LabellingFunction = Lexicon | Pattern

# Common abusive language in English, German, French and Spanish, plus common courtesy phrases.
DEFAULT_LABELLING_FUNCTIONS: tuple[LabellingFunction, ...] = (
    Lexicon(
        "insults_to_the_mind",
        "cretin* dimwit dumb halfwit idiot* imbecil* moron* stupid*".split(),
    ),
    Lexicon("insults_to_worth", "clown jerk loser* lowlife pathetic worthless".split()),
    Lexicon("contempt", "disgusting filth scum* trash vermin vile".split()),
    Lexicon("profanity", "asshole* bastard* bitch* bullshit fuck* shit*".split()),
    Lexicon(
        "german_abuse", "abschaum arschloch dummkopf scheiße trottel vollidiot".split()
    ),
    Lexicon("french_abuse", "abruti* connard* crétin* imbécil* merde salaud*".split()),
    Lexicon(
        "spanish_abuse", "cabrón escoria estúpid* gilipollas mierda pendej*".split()
    ),
    Pattern(
        "name_calling",
        r"\byou(?:'re| are)?(?: such| so)?(?: an?)? (?:fool|idiot|joke|liar|loser|moron|stupid)\b",
    ),
    Pattern(
        "threat",
        r"\b(?:(?:i|we)(?:'ll| will) (?:kill|hurt|destroy) you|kill yourself|hope you die)\b",
    ),
    Pattern(
        "dismissal", r"\b(?:shut up|go to hell|screw you|nobody likes you|i hate you)\b"
    ),
    Pattern(
        "masked_abuse",
        r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|[i1]d[i1]0t|1d[i1]ot|m0r[o0]n)",
    ),
    Pattern(
        "courtesy",
        r"\b(?:thank you|kind regards|best wishes|vielen dank|merci beaucoup|muchas gracias)\b",
        -1,
    ),
)
