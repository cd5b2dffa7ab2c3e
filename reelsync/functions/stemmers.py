"""English and Russian stemmers for single lowercase words.

The algorithms are Porter, "An algorithm for suffix stripping" (1980), with the changes in the author's reference
implementation, and the Russian stemmer from Porter, "Snowball: A language for stemming algorithms" (2001).
"""

from __future__ import annotations

import re

# Suffixes and their replacements for Porter steps 2 to 4.
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()

# Snowball Russian suffix classes. The AFTER_A classes match only after а or я.
GERUND_AFTER_A = "в вши вшись"
GERUND = "ив ивши ившись ыв ывши ывшись"
ADJECTIVE_SUFFIXES = "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
PARTICIPLE_AFTER_A = "ем нн вш ющ щ"
PARTICIPLE_SUFFIXES = "ивш ывш ующ"
REFLEXIVE_SUFFIXES = "ся сь"
VERB_AFTER_A = "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно"
VERB = "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены ить ыть ишь ую ю"
NOUN_SUFFIXES = "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь ию ью ю ия ья я"
SUPERLATIVE_SUFFIXES = "ейш ейше"
DERIVATIONAL_SUFFIXES = "ост ость"

# A regex search returns the leftmost match, which for an end-anchored pattern is the longest suffix.
_DOUBLE_SUFFIX, _DERIVED_SUFFIX, _FINAL_SUFFIX = (
    re.compile(f"(?:{'|'.join(suffixes)})$")
    for suffixes in (DOUBLE_SUFFIXES, DERIVED_SUFFIXES, FINAL_SUFFIXES)
)
_MAX_SUFFIX_LENGTH = max(map(len, DOUBLE_SUFFIXES))


def _build_suffix_pattern(suffixes: str, suffixes_after_a: str = "") -> str:
    alternatives = suffixes.split() + [
        f"(?<=[ая]){suffix}" for suffix in suffixes_after_a.split()
    ]
    return f"(?:{'|'.join(alternatives)})"


_GERUND = re.compile(f"{_build_suffix_pattern(GERUND, GERUND_AFTER_A)}$")
_REFLEXIVE = re.compile(f"{_build_suffix_pattern(REFLEXIVE_SUFFIXES)}$")
_INFLECTIONS = (
    re.compile(
        f"{_build_suffix_pattern(PARTICIPLE_SUFFIXES, PARTICIPLE_AFTER_A)}?{_build_suffix_pattern(ADJECTIVE_SUFFIXES)}$"
    ),
    re.compile(f"{_build_suffix_pattern(VERB, VERB_AFTER_A)}$"),
    re.compile(f"{_build_suffix_pattern(NOUN_SUFFIXES)}$"),
)
_DERIVATIONAL = re.compile(f"{_build_suffix_pattern(DERIVATIONAL_SUFFIXES)}$")
_RESIDUAL_SUFFIX = re.compile(
    f"(?:(?:(?<=н)н)?{_build_suffix_pattern(SUPERLATIVE_SUFFIXES)}|(?<=н)н|ь)$"
)
_RUSSIAN_VOWEL = re.compile("[аеиоуыэюя]")
_RUSSIAN_SYLLABLE_END = re.compile("[аеиоуыэюя][^аеиоуыэюя]")


def stem_english(word: str) -> str:
    """Return the Porter stem. Words shorter than three characters are unchanged."""
    if len(word) < 3 or not "a" <= word[-1] <= "z":
        return word
    word = _strip_inflection(word)
    for pattern, replacements in (
        (_DOUBLE_SUFFIX, DOUBLE_SUFFIXES),
        (_DERIVED_SUFFIX, DERIVED_SUFFIXES),
    ):
        base, suffix = _split(word, pattern)
        if suffix and _measure(base) > 0:
            word = base + replacements[suffix]
    base, suffix = _split(word, _FINAL_SUFFIX)
    if suffix and _measure(base) > 1 and (suffix != "ion" or base[-1] in "st"):
        word = base
    if (
        word.endswith("e")
        and _measure(word[:-1]) > 0
        and not _is_one_short_syllable(word[:-1])
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def strip_possessive(word: str) -> str:
    """Remove a trailing 's or ’s."""
    return word[:-2] if word.endswith(("'s", "’s")) else word


def stem_russian(word: str) -> str:
    """Return the Snowball Russian stem, normalizing ё to е."""
    word = word.replace("ё", "е")
    if not (vowel := _RUSSIAN_VOWEL.search(word)):
        return word
    # Suffixes are matched only after the first vowel (Snowball's RV region).
    head = word[: vowel.end()]
    tail = word[vowel.end() :]
    tail, gerund = _split(tail, _GERUND)
    if not gerund:
        tail, _ = _split(tail, _REFLEXIVE)
        for inflection in _INFLECTIONS:
            tail, suffix = _split(tail, inflection)
            if suffix:
                break
    tail = tail.removesuffix("и")
    base, suffix = _split(tail, _DERIVATIONAL)
    if suffix and len(_RUSSIAN_SYLLABLE_END.findall(head + base)) > 1:
        tail = base
    return head + _split(tail, _RESIDUAL_SUFFIX)[0]


def _strip_inflection(word: str) -> str:
    """Apply Porter step 1: strip plurals, then -ed and -ing, then normalize a final y."""
    if word.endswith(("sses", "ies")):
        word = word[:-2]
    elif not word.endswith("ss"):
        word = word.removesuffix("s")

    base = word[:-2] if word.endswith("ed") else word.removesuffix("ing")
    if word.endswith("eed"):
        word = word[:-1] if _measure(word[:-3]) > 0 else word
    elif base != word and "v" in _consonant_vowel_pattern(base):
        should_undouble = (
            base[-2:] == base[-1] * 2
            and _consonant_vowel_pattern(base)[-1] == "c"
            and base[-1] not in "lsz"
        )
        if base.endswith(("at", "bl", "iz")) or _is_one_short_syllable(base):
            word = base + "e"
        else:
            word = base[:-1] if should_undouble else base
    return (
        word[:-1] + "i"
        if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1])
        else word
    )


def _split(word: str, suffix_pattern: re.Pattern) -> tuple[str, str]:
    """Split the word into its base and longest matching suffix. The suffix is empty if nothing matches."""
    match = suffix_pattern.search(word, max(len(word) - _MAX_SUFFIX_LENGTH, 0))
    return (word[: match.start()], match[0]) if match else (word, "")


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel to ``v`` and any other character to ``c``. A y after a consonant counts as a vowel."""
    pattern, letter_class = [], ""
    for letter in word:
        letter_class = (
            "v" if letter in "aeiou" or (letter == "y" and letter_class == "c") else "c"
        )
        pattern.append(letter_class)
    return "".join(pattern)


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_one_short_syllable(word: str) -> bool:
    pattern = _consonant_vowel_pattern(word)
    return pattern.endswith("cvc") and pattern.count("v") == 1 and word[-1] not in "wxy"
