"""Word tokenization and stop word lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches runs of letters, numbers and underscores, allowing single internal apostrophes.
# Possessive quantifiers prevent regex recursion on very long tokens.
TOKEN_PATTERN = r"[\p{L}\p{N}_]++(?:['’][\p{L}\p{N}_]++)*+"

# The standard short English stop word list for full-text search.
ENGLISH_STOP_WORDS = frozenset("""
    a an and are as at be but by for if in into is it no not of on or such that the their then there these they
    this to was will with
    """.split())

# The Snowball Russian stop word list (151-word version).
RUSSIAN_STOP_WORDS = frozenset("""
    и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по только ее мне было вот от меня
    еще нет о из ему теперь когда даже ну вдруг ли если уже или ни быть был него до вас нибудь опять уж вам ведь там
    потом себя ничего ей может они тут где есть надо ней для мы тебя их чем была сам чтоб без будто чего раз тоже
    себе под будет ж тогда кто этот того потому этого какой совсем ним здесь этом один почти мой тем чтобы нее сейчас
    были куда зачем всех никогда можно при наконец два об другой хоть после над больше тот через эти нас про всего
    них какая много разве три эту моя впрочем хорошо свою этой перед иногда лучше чуть том нельзя такой им более
    всегда конечно всю между
    """.split())


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. Under the default collation, a Turkish JVM locale would map I to ı."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens, preserving order. Return null for null input."""
    return F.regexp_extract_all(lower_case(text), F.lit(TOKEN_PATTERN), 0)
