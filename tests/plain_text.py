"""Pure Python, token-by-token reference implementation of text analysis, used to verify the jobs.

The stemmers intentionally use a different approach from the library's: they apply regexes to the reversed
word, so a suffix becomes a prefix and a condition on the rest of the word becomes a lookahead.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache

import regex

from reelsync.functions import stemmers as endings
from reelsync.functions.tokens import ENGLISH_STOP_WORDS, RUSSIAN_STOP_WORDS


def tokenize(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}_]+(?:['’][\p{L}\p{N}_]+)*", (text or "").lower())


def analyze(text: str | None) -> list[tuple[int, str]]:
    """Return ``(position, term)`` pairs after tokenization, stop word removal and stemming."""
    english_stemmed = [
        (position, strip_possessive(porter(token)))
        for position, token in enumerate(tokenize(text))
        if token not in ENGLISH_STOP_WORDS
    ]
    return [
        (position, russian(token))
        for position, token in english_stemmed
        if token not in RUSSIAN_STOP_WORDS
    ]


def extract_terms(text: str | None) -> list[str]:
    return [term for _, term in analyze(text)]


def positions_by_term(pairs) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for position, term in pairs:
        positions[term].append(position)
    return dict(positions)


def film_postings(films):
    return {
        (film["id"], field, term): positions
        for film in films
        for field in ("title", "description")
        for term, positions in positions_by_term(analyze(film[field])).items()
    }


def dictionary_of(films):
    frequencies = defaultdict(list)
    for (_, field, term), positions in film_postings(films).items():
        frequencies[field, term].append(len(positions))
    return [(*key, len(counts), sum(counts)) for key, counts in frequencies.items()]


def stem(token: str) -> str:
    return russian(strip_possessive(porter(token)))


def strip_possessive(token: str) -> str:
    return token[:-2] if token.endswith(("'s", "’s")) else token


@cache
def porter(token: str) -> str:
    if len(token) < 3:
        return token
    # Y marks a y that acts as a consonant.
    vowel = ".*[aeiouy]"
    syllable = ".*?[^aeiouy][aeiouy]"
    short_stem = "[^aeiouywxY][aeiouy][^aeiouy]+$"
    ed_or_ing = f"(?!dee)(?:de|gni)(?={vowel})"
    word = re.sub("(^|[aeiouy])y", r"\1Y", token)[::-1]
    word = _replace_prefix(word, "se(?=ss|i)|s(?!s)")
    word = _replace_prefix(word, f"{ed_or_ing}(?=ta|lb|zi|{short_stem})", "e")
    word = _replace_prefix(
        word, rf"d(?=ee{syllable})|{ed_or_ing}(?:([^aeiouylsz])(?=\1)|Y(?=y))?"
    )
    word = _replace_prefix(word, f"[yY](?={vowel})", "i")
    for rules in (endings.DOUBLE_SUFFIXES, endings.DERIVED_SUFFIXES):
        if match := re.match(
            f"(?>{_build_suffix_pattern(' '.join(rules))})(?={syllable})", word
        ):
            word = rules[match[0][::-1]][::-1] + word[match.end() :]
    word = _replace_prefix(
        word,
        f"(?!noi[^st])(?>{_build_suffix_pattern(' '.join(endings.FINAL_SUFFIXES))})(?={syllable * 2})",
    )
    word = _replace_prefix(word, f"e(?={syllable})(?!{short_stem})")
    return _replace_prefix(word, f"l(?=l)(?={syllable * 2})")[::-1].replace("Y", "y")


@cache
def russian(token: str) -> str:
    vowel = "[аеиоуыэюя]"

    def build_pattern(suffixes: str, suffixes_after_a: str = "") -> str:
        after_a_pattern = (
            f"|{_build_suffix_pattern(suffixes_after_a)}(?=[ая].*{vowel})"
            if suffixes_after_a
            else ""
        )
        return f"(?:{_build_suffix_pattern(suffixes)}(?=.*{vowel}){after_a_pattern})"

    adjectival = f"{build_pattern(endings.ADJECTIVE_SUFFIXES)}{build_pattern(endings.PARTICIPLE_SUFFIXES, endings.PARTICIPLE_AFTER_A)}?"
    inflection = f"(?:{adjectival}|{build_pattern(endings.VERB, endings.VERB_AFTER_A)}|{build_pattern(endings.NOUN_SUFFIXES)})"
    doubled_n = f"(?:н(?=н.*{vowel}))"
    word = token.replace("ё", "е")[::-1]
    word = _replace_prefix(
        word,
        f"{build_pattern(endings.GERUND, endings.GERUND_AFTER_A)}|{build_pattern(endings.REFLEXIVE_SUFFIXES)}?{inflection}?",
    )
    word = _replace_prefix(word, build_pattern("и"))
    word = _replace_prefix(
        word,
        f"{_build_suffix_pattern(endings.DERIVATIONAL_SUFFIXES)}(?=(?:.*?[^аеиоуыэюя]{vowel}){{2}})",
    )
    return _replace_prefix(
        word,
        f"{build_pattern(endings.SUPERLATIVE_SUFFIXES)}{doubled_n}?|{doubled_n}|{build_pattern('ь')}",
    )[::-1]


@cache
def _build_suffix_pattern(suffixes: str) -> str:
    return f"(?:{'|'.join(sorted(suffixes[::-1].split(), key=len, reverse=True))})"


def _replace_prefix(word: str, pattern: str, replacement: str = "") -> str:
    match = re.match(pattern, word)
    return replacement + word[match.end() :] if match else word
