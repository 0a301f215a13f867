"""Labeling functions (LFs): cheap, noisy rules that either label a text as toxic or abstain."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitmill.llm.toxicity.lexicon import Lexicon, WordCounts

# Common abusive terms in English, German, French and Spanish, by category.
_SEED_TERMS = {
    "insults": """
        idiot* moron* imbecil* stupid dumb loser losers jerk fool clown dummkopf trottel depp
        imbécile crétin abruti débile imbécil estúpido estúpida tarado""",
    "contempt": """
        pathetic worthless disgusting vile filth scum trash garbage vermin
        abschaum widerlich erbärmlich ordure minable racaille escoria asqueroso patético""",
    "profanity": """
        fuck* shit shitty bullshit asshole bitch bastard scheiße arschloch wichser
        merde connard salope putain mierda cabrón gilipollas puta""",
}
SEED_LEXICONS = {
    name: Lexicon(tuple(terms.split())) for name, terms in _SEED_TERMS.items()
}

# Phrase-level regular expressions, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |just )?(?:an? )?(?:little |complete )?(?:idiot|moron|loser|fool)",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b|\bgo (?:die|to hell)\b|\bshut up\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#1!]t|b[*#1!]tch|a[*$]{2}hole)",
    "shouting": r"(?:[A-Z]{3,}[ ,!]+){3}[A-Z]{3,}!!",
}
DENSITY_THRESHOLDS = (0.002, 0.006)


@dataclass(frozen=True)
class LabelingFunctions:
    """Two LFs per lexicon (any word, several words), one per pattern, and one per threshold on overall term density."""

    lexicons: Mapping[str, Lexicon]

    @classmethod
    def with_mined(cls, mined: Lexicon) -> LabelingFunctions:
        """Build LFs from the seed lexicons plus a mined lexicon, split into whole words and stems."""
        words = Lexicon(tuple(term for term in mined.terms if not term.endswith("*")))
        stems = Lexicon(tuple(term for term in mined.terms if term.endswith("*")))
        return cls({**SEED_LEXICONS, "mined_words": words, "mined_stems": stems})

    @property
    def names(self) -> list[str]:
        """The LF names, ordered by their position in the vote bitmask."""
        lexicon_lf_names = (
            f"{quantifier}_{name}"
            for name in self.lexicons
            for quantifier in ("any", "several")
        )
        return [
            *lexicon_lf_names,
            *PATTERNS,
            *(f"density_over_{threshold}" for threshold in DENSITY_THRESHOLDS),
        ]

    @property
    def all_terms(self) -> Lexicon:
        """The terms of all lexicons, combined into one."""
        return Lexicon(
            tuple(
                chain.from_iterable(lexicon.terms for lexicon in self.lexicons.values())
            )
        )

    def trusted(self, accuracies: np.ndarray) -> LabelingFunctions:
        """Return a copy with only the lexicons whose ``several_*`` LF has an estimated accuracy above 0.5."""
        accuracy_by_lf = dict(zip(self.names, accuracies))
        return LabelingFunctions(
            {
                name: lexicon
                for name, lexicon in self.lexicons.items()
                if accuracy_by_lf[f"several_{name}"] > 0.5
            }
        )

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return a vote bitmask for each text, with a bit set for each LF that labels it toxic."""
        counts, votes = WordCounts(texts), []
        for lexicon in self.lexicons.values():
            n_distinct = lexicon.hits(counts).distinct
            votes += [n_distinct >= 1, n_distinct >= 2]
        density = self.all_terms.hits(counts).density
        votes += [
            *match_patterns(texts),
            *(density > threshold for threshold in DENSITY_THRESHOLDS),
        ]
        return np.column_stack(votes) @ (1 << np.arange(len(votes)))


def match_patterns(texts: pa.Array) -> list[np.ndarray]:
    """Return a boolean mask of the matching texts for each regex in ``PATTERNS``."""
    matches = (
        pc.match_substring_regex(texts, pattern).fill_null(False)
        for pattern in PATTERNS.values()
    )
    return [mask.to_numpy(zero_copy_only=False) for mask in matches]
