"""Generate counterfactual sentences by substituting identity terms."""

import re
from collections.abc import Iterator, Sequence
from zlib import crc32

# Neutral identity terms. Terms on the same line are interchangeable.
IDENTITY_TERMS = (
    "woman man girl boy mother father wife husband",
    "women men girls boys mothers fathers wives husbands",
    "female male transgender trans nonbinary",
    "gay lesbian bisexual queer homosexual heterosexual straight",
    "gays lesbians bisexuals homosexuals heterosexuals",
    "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "black white asian african european hispanic latino arab indigenous",
    "blacks whites asians africans europeans hispanics latinos arabs",
    "american mexican canadian chinese indian japanese german french nigerian",
    "americans mexicans canadians indians germans nigerians immigrants refugees",
    "young old elderly teenage",
    "deaf blind disabled autistic",
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


def build_term_substitutions(term_groups: Sequence[str]) -> dict[str, list[str]]:
    """Map each term to the other terms in its whitespace-separated group."""
    groups = [group.lower().split() for group in term_groups]
    return {
        term: [other for other in group if other != term]
        for group in groups
        if len(group) > 1
        for term in group
    }


def generate_counterfactuals(
    text: str, substitutions: dict[str, list[str]]
) -> Iterator[tuple[list[str], list[str]]]:
    """Yield the original and substituted word lists for each sentence that contains an identity term.

    Substitutes are selected by sentence hash, so the output is deterministic and a corpus covers all of them.
    """
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        words = _WORD_PATTERN.findall(sentence)
        if not substitutions.keys().isdisjoint(words):
            sentence_hash = crc32(sentence.encode())
            options_per_word = (substitutions.get(word, [word]) for word in words)
            yield words, [
                options[sentence_hash % len(options)] for options in options_per_word
            ]
