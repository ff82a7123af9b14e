"""Cheap, noisy labeling functions (LFs) for toxicity. Each fires or abstains; the label model weights their votes."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow.compute as pc

from newsloom.llm.terms import TrainingExamples, LogTermFrequencies

# Common abusive English words by category. Other languages need manual labels or caller-supplied lexicons.
LEXICONS = {
    "insults": "clown cretin dimwit dumb fool idiot idiots imbecile jerk loser losers moron morons stupid".split(),
    "contempt": "despicable disgusting filth garbage parasite pathetic scum trash vermin vile worthless".split(),
    "profanity": "asshole bastard bitch bullshit crap fuck fuck* piss shit".split(),
}

# RE2 patterns for hostile phrasing and typography, followed by indicators of polite or formal text.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such|nothing but|just|a bunch of|an? (?:complete|total|utter))\b",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself|them all)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|get lost|nobody (?:likes|wants) you)\b",
    "masked_word": r"[a-z]\*{1,3}[a-z]",
    "shouting": r"(?:[A-Z]{3,}[!,.]* ){4}",
    "exclaiming": r"[!?]{3}",
    "courtesy": r"(?i)\b(?:thank you|kind regards|you're welcome|much appreciated)\b",
    "legal_notice": r"(?i)\b(?:all rights reserved|licensed under)\b",
}

# A lexicon's score is the sum of its log term frequencies. It casts one vote per threshold reached, plus a density
# vote if the score exceeds one per DENSE_ONE_IN words.
VOTE_THRESHOLDS = (1, 2, 3)
DENSE_ONE_IN = 100

# Minimum gain for adding a term to a learned lexicon: newly covered toxic matches minus a penalty for non-toxic ones.
MIN_GAIN = 2.5


class LabelingFunctions:
    """Lexicon and regex labeling functions, with the lexicon votes ordered before the pattern votes."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self.terms = sorted({term for lexicon in lexicons.values() for term in lexicon})
        self.names = [
            *(
                f"{name}_{suffix}"
                for name in lexicons
                for suffix in (*VOTE_THRESHOLDS, "dense")
            ),
            *patterns,
        ]
        self._memberships = [
            np.isin(self.terms, list(lexicon)) for lexicon in lexicons.values()
        ]
        self._patterns = list(patterns.values())

    def vote(self, term_freqs: LogTermFrequencies) -> np.ndarray:
        """Return the vote matrix: one row per text, with 1 for each labeling function that fires."""
        matrix, votes = term_freqs.matrix(self.terms), []
        for score in map(matrix.per_text, self._memberships):
            votes += [
                *(score >= threshold for threshold in VOTE_THRESHOLDS),
                score * DENSE_ONE_IN > term_freqs.n_words,
            ]
        votes += [
            np.array(pc.match_substring_regex(term_freqs.texts, pattern))
            for pattern in self._patterns
        ]
        return np.column_stack(votes).astype(np.uint8)

    def first_guess(self, votes: np.ndarray) -> np.ndarray:
        """Estimate the initial posterior. Each lexicon vote multiplies the probability of being non-toxic by 0.1."""
        return 1 - 0.1 ** votes[:, : len(self.names) - len(self._patterns)].sum(axis=1)


def learn_lexicon(examples: TrainingExamples) -> list[str]:
    """Greedily select terms to cover each toxic example up to the highest vote threshold.

    Words that merely co-occur with abusive terms have no marginal gain once those terms are selected.
    """
    matrix = examples.matrix
    labels = examples.labels[examples.matrix.texts]
    uncovered = np.full(matrix.shape[0], float(max(VOTE_THRESHOLDS)))
    selected = []
    costs = np.bincount(
        matrix.terms,
        np.minimum(matrix.values, max(VOTE_THRESHOLDS)) * (1 - labels),
        matrix.shape[1],
    )
    while len(selected) < len(examples.terms):
        coverage = np.minimum(matrix.values, uncovered[matrix.texts])
        gains = np.bincount(
            matrix.terms, coverage * labels, matrix.shape[1]
        ) - costs / max(VOTE_THRESHOLDS)
        gains[selected] = 0
        if gains.max() < MIN_GAIN:
            break
        selected.append(gains.argmax())
        term_mask = matrix.terms == selected[-1]
        uncovered[matrix.texts[term_mask]] -= coverage[term_mask]
    return [examples.terms[term_idx] for term_idx in selected]
