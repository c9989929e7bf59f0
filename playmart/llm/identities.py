"""Generate counterfactual sentences by substituting identity terms."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator, Sequence

# Neutral English identity terms, grouped into adjectives, plural nouns and singular nouns.
# Terms within a group are grammatically interchangeable.
IDENTITY_TERMS = (
    """african american arab asian atheist bisexual black blind buddhist catholic chinese christian
    deaf disabled elderly european female gay heterosexual hindu hispanic homosexual indian jewish
    latino lesbian male mexican muslim nonbinary protestant queer sikh straight transgender white
    young""".split(),
    """africans americans arabs asians atheists boys buddhists catholics christians europeans
    foreigners girls hindus immigrants indians jews latinos lesbians men mexicans muslims people
    refugees sikhs women""".split(),
    "boy foreigner girl immigrant jew man person refugee woman".split(),
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"\w+")


def generate_counterfactual_pairs(
    texts: Iterable[str], identity_terms: Sequence[Sequence[str]], swaps: int
) -> Iterator[tuple[str, str]]:
    """Yield ``swaps`` lowercase (original, counterfactual) pairs per sentence with identity terms.

    The random generator is seeded with the sentence, so task retries produce the same pairs.
    """
    term_groups = {
        term: terms for terms in identity_terms for term in terms if len(terms) > 1
    }
    for sentence in (
        match for text in texts for match in _SENTENCE_PATTERN.findall(text.lower())
    ):
        if matched_terms := sorted(
            term_groups.keys() & _WORD_PATTERN.findall(sentence)
        ):
            choose = random.Random(sentence).choice
            for _ in range(swaps):
                replacements = {
                    term: choose([t for t in term_groups[term] if t != term])
                    for term in matched_terms
                }
                yield sentence, _replace_terms(sentence, replacements)


def _replace_terms(sentence: str, replacements: dict[str, str]) -> str:
    return _WORD_PATTERN.sub(
        lambda match: replacements.get(match[0], match[0]), sentence
    )
