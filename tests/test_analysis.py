"""Test tokenization, stemming and Unicode word segmentation on hand-picked and generated words."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from reelsync.functions import stemmers
from reelsync.functions.tokens import RUSSIAN_STOP_WORDS, tokens
from reelsync.functions.word_breaks import located_terms
from reelsync.operators.analysis import explode_terms
from tests import plain_text
from tests.compare import assert_rows_equal, create_dataframe, collect_sorted_tuples

# Example words from the published descriptions of the two stemming algorithms, with their final stems.
ENGLISH_STEMS = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster bled:bled
    motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall
    hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit
    rational:ration valenci:valenc hesitanci:hesit digitizer:digit conformabli:conform radicalli:radic
    differentli:differ vileli:vile analogousli:analog vietnamization:vietnam predication:predic operator:oper
    feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous formaliti:formal sensitiviti:sensit
    sensibiliti:sensibl triplicate:triplic formative:form formalize:formal electriciti:electr electrical:electr
    goodness:good revival:reviv allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop adjustable:adjust
    defensible:defens irritant:irrit replacement:replac adjustment:adjust dependent:depend adoption:adopt
    homologou:homolog communism:commun activate:activ angulariti:angular effective:effect bowdlerize:bowdler
    probate:probat rate:rate cease:ceas controll:control roll:roll generalizations:gener oscillators:oscil
    possibly:possibl archaeology:archaeolog element:element as:as actor's:actor' 1987:1987
"""
RUSSIAN_STEMS = """
    вагон:вагон вагоне:вагон вагонов:вагон важная:важн важнейшие:важн важничал:важнича важности:важност
    важностью:важност вазах:ваз валандался:валанда валялась:валя валялись:валя вальсишку:вальсишк павел:павел
    павлиньи:павлин павшего:павш падает:пада падение:паден падучая:падуч пакостей:пакост пальто:пальт
    пальцами:пальц война:войн звёзды:звезд противоестественном:противоестествен прочитавши:прочита
"""


def apply(spark, column_fn, words):
    return dict(
        collect_sorted_tuples(
            create_dataframe(spark, [(word,) for word in words], "word string").select(
                "word", column_fn(F.col("word"))
            )
        )
    )


@pytest.mark.parametrize(
    ("stemmer", "examples"),
    [(stemmers.stem_english, ENGLISH_STEMS), (stemmers.stem_russian, RUSSIAN_STEMS)],
    ids=["english", "russian"],
)
def test_stemmers_match_published_examples(stemmer, examples):
    expected = dict(pair.split(":") for pair in examples.split())
    assert {word: stemmer(word) for word in expected} == expected


def test_english_stemmer_matches_regex_reference():
    rng = random.Random(1)
    suffixes = [
        *stemmers.DOUBLE_SUFFIXES,
        *stemmers.DERIVED_SUFFIXES,
        *stemmers.FINAL_SUFFIXES,
    ]
    suffixes += (
        "s es ies sses ss ed eed ing y e l ll at bl iz ion sion tion 's".split() * 3
    )
    words = {
        "".join(letters)
        for length in range(1, 6)
        for letters in product("aeysdl", repeat=length)
    }
    for _ in range(60_000):
        base = rng.choices("aeiouyybtlszwx'я𝐀", k=rng.randint(0, 6))
        words.add("".join(base + rng.choices(suffixes, k=rng.randint(1, 3))))
    assert [
        word for word in words if stemmers.stem_english(word) != plain_text.porter(word)
    ] == []


def test_russian_stemmer_matches_regex_reference():
    rng = random.Random(2)
    group_names = (
        "GERUND GERUND_AFTER_A ADJECTIVE PARTICIPLE PARTICIPLE_AFTER_A REFLEXIVE"
    )
    group_names += " VERB VERB_AFTER_A NOUN SUPERLATIVE DERIVATIONAL"
    suffix_groups = [
        getattr(stemmers, name).split() for name in group_names.split()
    ] + [["н", "нн", "ь", "а", "я", "и", "ё"]]
    words = set()
    for _ in range(80_000):
        base = rng.choices("аяоеёнстбвx", k=rng.randint(0, 5))
        words.add(
            "".join(
                base
                + [
                    rng.choice(rng.choice(suffix_groups))
                    for _ in range(rng.randint(1, 4))
                ]
            )
        )
    assert [
        word
        for word in words
        if stemmers.stem_russian(word) != plain_text.russian(word)
    ] == []


def test_russian_stop_words_match_spark_defaults(spark):
    assert RUSSIAN_STOP_WORDS == set(StopWordsRemover.loadDefaultStopWords("russian"))


def test_tokenization(spark):
    long_token = "a'" * 50_000 + "a"
    expected = {
        "Rock'n'Roll, don’t ''stop''": ["rock'n'roll", "don’t", "stop"],
        "3.14 well-known snake_case": ["3", "14", "well", "known", "snake_case"],
        "cafe\N{COMBINING ACUTE ACCENT}s 🎬 ЁЛКА": ["cafe", "s", "ёлка"],
        "İSTANBUL ΟΔΟΣ": ["i", "stanbul", "οδος"],
        " ... ": [],
        None: None,
        long_token: [long_token],
    }
    assert apply(spark, tokens, expected) == expected


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("The ponies running", [(1, "poni"), (2, "run")]),
        ("Война и мир", [(0, "войн"), (2, "мир")]),
        ("Night after nights", [(0, "night"), (1, "after"), (2, "night")]),
        ("actor's", [(0, "actor'")]),
        ("еще ещё his from", [(1, "ещ"), (2, "hi"), (3, "from")]),
        ("онаs a'sed", [(1, "a")]),
        ("the of и", []),
        (None, []),
    ],
)
def test_explode_terms_preserves_token_positions(spark, text, terms):
    expected = [
        (term, len(positions), positions)
        for term, positions in plain_text.positions_by_term(terms).items()
    ]
    assert_rows_equal(
        explode_terms(create_dataframe(spark, [(text,)], "text string")), expected
    )


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        (
            "The 2 QUICK Brown-Foxes",
            [
                (1, "2", 4, 5),
                (2, "quick", 6, 11),
                (3, "brown", 12, 17),
                (4, "fox", 18, 23),
            ],
        ),
        (
            "3.14, 1,000 U.S.A. x.1",
            [
                (0, "3.14", 0, 4),
                (1, "1,000", 6, 11),
                (2, "u.s.a", 12, 17),
                (3, "x", 19, 20),
                (4, "1", 21, 22),
            ],
        ),
        (
            "can't 'go' ___ _x_",
            [(0, "can't", 0, 5), (1, "go", 7, 9), (2, "_x_", 15, 18)],
        ),
        (
            "🎬 cafe\N{COMBINING ACUTE ACCENT}",
            [(0, "🎬", 0, 2), (1, "cafe\N{COMBINING ACUTE ACCENT}", 3, 8)],
        ),
        (
            "👩\N{ZERO WIDTH JOINER}🚀🇫🇷",
            [(0, "👩\N{ZERO WIDTH JOINER}🚀", 0, 5), (1, "🇫🇷", 5, 9)],
        ),
        (
            "映画 カタカナ ภาษา",
            [
                (0, "映", 0, 1),
                (1, "画", 1, 2),
                (2, "カタカナ", 3, 7),
                (3, "ภาษา", 8, 12),
            ],
        ),
        (
            "İZ ΟΔΟΣ человек войны",
            [(0, "iz", 0, 2), (1, "οδοσ", 3, 7), (3, "войн", 16, 21)],
        ),
        ("x" * 300, [(0, "x" * 255, 0, 255), (1, "x" * 45, 255, 300)]),
        (None, []),
    ],
    ids=[
        "words",
        "numbers",
        "connectors",
        "marks",
        "emoji",
        "scripts",
        "case",
        "overlong",
        "null",
    ],
)
def test_server_terms_follow_unicode_word_boundaries(spark, text, terms):
    assert_rows_equal(
        create_dataframe(spark, [(text,)], "text string").select(
            F.inline(located_terms("text"))
        ),
        terms,
    )
