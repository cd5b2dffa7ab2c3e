"""Test the text jobs against brute-force Python reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import pytest

from reelsync.functions.tokens import ENGLISH_STOP_WORDS, RUSSIAN_STOP_WORDS
from reelsync.plans.text import corpus, suggestions, terms
from reelsync.sources.tables import StoredTable
from reelsync.streaming.term_index import streaming_term_index
from tests.compare import assert_rows_equal, collect_dicts, sql_rows
from tests.plain_text import (
    analyze,
    dictionary_of,
    film_postings,
    positions_by_term,
    stem,
    tokenize,
)

TEXT_FIELDS = {
    "filmwork": "title description type genres_names actors_names writers_names directors_names".split(),
    "person": ["full_name", "roles", "birth_day"],
    "genre": ["name", "description"],
}
EDITED_FILMS_SQL = "FROM {{catalog_merge_changes}} WHERE entity = 'filmwork'"


@cache
def document_texts(data_dir):
    """Return every text field value, keyed by (index name, document ID, field, ordinal)."""
    texts = {}
    for document in sql_rows(data_dir, "FROM {{all_documents}}"):
        for field in TEXT_FIELDS[document["index_name"]]:
            value = document[field]
            for ordinal, text in enumerate(
                value if isinstance(value, list) else [value]
            ):
                texts[document["index_name"], document["id"], field, ordinal] = text
    return texts


@cache
def all_postings(data_dir):
    postings = []
    for key, text in document_texts(data_dir).items():
        positioned_terms = (
            enumerate(tokenize(text))
            if key[2] in ("type", "birth_day")
            else analyze(text)
        )
        postings += [
            (*key, term, len(positions), positions)
            for term, positions in positions_by_term(positioned_terms).items()
        ]
    return postings


def test_stop_filter_preserves_token_positions(spark, data_dir):
    tokens = sql_rows(data_dir, "FROM {{corpus_tokens}}")
    stop_words = {*ENGLISH_STOP_WORDS, *RUSSIAN_STOP_WORDS}
    assert_rows_equal(
        corpus.corpus_stop_filter(spark, data_dir),
        [row for row in tokens if row["token"] not in stop_words],
    )


def test_stems_cover_the_vocabulary(spark, data_dir):
    counts = Counter(
        row["token"] for row in sql_rows(data_dir, "FROM {{corpus_tokens}}")
    )
    assert_rows_equal(
        corpus.corpus_stems(spark, data_dir),
        [(token, stem(token), count) for token, count in counts.items()],
    )


@pytest.mark.parametrize("job", [terms.term_index_build, terms.term_table])
def test_postings(spark, data_dir, job):
    assert_rows_equal(job(spark, data_dir), all_postings(data_dir))


def test_member_terms(spark, data_dir, tmp_path):
    expected = [
        (
            *(member[column] for column in ("film_id", "path", "ordinal", "member_id")),
            term,
            len(positions),
            positions,
        )
        for member in sql_rows(data_dir, "FROM {{nested_members}}")
        for term, positions in positions_by_term(analyze(member["name"])).items()
    ]
    for _ in range(2):
        assert_rows_equal(
            terms.member_term_index(spark, data_dir, str(tmp_path)), expected
        )


def test_term_statistics(spark, data_dir):
    docs_by_field = defaultdict(set)
    docs_by_term = defaultdict(set)
    occurrences = Counter()
    for index, doc_id, field, _, term, frequency, _ in all_postings(data_dir):
        docs_by_field[index, field].add(doc_id)
        docs_by_term[index, field, term].add(doc_id)
        occurrences[index, field, term] += frequency
    expected = [
        (
            *key,
            len(ids),
            occurrences[key],
            math.log(
                1 + (len(docs_by_field[key[:2]]) - len(ids) + 0.5) / (len(ids) + 0.5)
            ),
        )
        for key, ids in docs_by_term.items()
    ]
    assert_rows_equal(terms.term_statistics(spark, data_dir), expected)


def test_incremental_postings_update_matches_full_rebuild(spark, data_dir, tmp_path):
    old_postings = film_postings(sql_rows(data_dir, "FROM film"))
    new_postings = film_postings(sql_rows(data_dir, EDITED_FILMS_SQL))
    expected = [
        (
            *key,
            (
                "add"
                if key not in old_postings
                else "remove" if key not in new_postings else "update"
            ),
            new_postings.get(key, []),
        )
        for key in old_postings | new_postings
        if old_postings.get(key) != new_postings.get(key)
    ]
    assert_rows_equal(terms.term_index_update(spark, data_dir, str(tmp_path)), expected)
    postings_table = StoredTable(
        spark, f"{tmp_path}/film_postings", terms.FILM_POSTING_SCHEMA, terms.POSTING_KEY
    )
    assert_rows_equal(
        postings_table.read(),
        [(*key, positions) for key, positions in new_postings.items()],
    )
    assert terms.term_index_update(spark, data_dir, str(tmp_path)).isEmpty()


def test_streaming_term_dictionary_matches_full_rebuild(spark, data_dir):
    assert_rows_equal(
        streaming_term_index(spark, data_dir),
        dictionary_of(sql_rows(data_dir, EDITED_FILMS_SQL)),
    )


def test_server_term_offsets_map_to_source_words(spark, data_dir):
    texts = document_texts(data_dir)
    actual_terms = defaultdict(list)
    for row in collect_dicts(terms.server_exact_terms(spark, data_dir)):
        key = row["index_name"], row["id"], row["field"], row["ordinal"]
        utf16_bytes = texts[key].encode("utf-16-le")
        word = (
            utf16_bytes[2 * row["start_offset"] : 2 * row["end_offset"]]
            .decode("utf-16-le")
            .lower()
        )
        assert row["term"] == (
            word if row["field"] in ("type", "birth_day") else stem(word)
        )
        actual_terms[key].append((row["position"], row["term"]))
    # Both tokenizers must agree on text that contains only ASCII letters and spaces.
    for key, text in texts.items():
        if (
            text
            and text.isascii()
            and text.replace(" ", "").isalpha()
            and key[2] != "type"
        ):
            assert sorted(actual_terms[key]) == analyze(text)


def test_spelling_suggestions_consider_all_candidates(spark, data_dir):
    film_tokens = sql_rows(
        data_dir, "SELECT DISTINCT film_id, token FROM {{corpus_tokens}}"
    )
    doc_freqs = Counter(row["token"] for row in film_tokens)
    common_tokens = {token for token, count in doc_freqs.items() if count >= 3}
    alphabet = set("".join(common_tokens))
    expected = []
    for token in (
        token for token, count in doc_freqs.items() if count == 1 and len(token) >= 4
    ):
        edits = set()
        for head, tail in ((token[:i], token[i:]) for i in range(len(token) + 1)):
            edits |= {head + tail[1:], head + tail[1:2] + tail[:1] + tail[2:]}
            edits |= {
                head + letter + suffix
                for letter in alphabet
                for suffix in (tail, tail[1:])
            }
        if candidates := edits & common_tokens:
            suggestion = min(candidates, key=lambda word: (-doc_freqs[word], word))
            expected.append((token, suggestion, doc_freqs[suggestion], len(candidates)))
    assert expected
    assert_rows_equal(suggestions.spelling_suggestions(spark, data_dir), expected)


def test_approx_vocabulary_size_is_within_tolerance(spark, data_dir):
    tokens_by_film = {
        film["id"]: tokenize(film["description"])
        for film in sql_rows(data_dir, "FROM film")
    }
    film_ids_by_scope = {
        genre["id"]: set() for genre in sql_rows(data_dir, "FROM genre")
    } | {"all": set(tokens_by_film)}
    for member in sql_rows(data_dir, "FROM {{film_members}} WHERE path = 'genres'"):
        film_ids_by_scope[member["member_id"]].add(member["film_id"])
    rows = collect_dicts(corpus.approx_vocabulary_size(spark, data_dir))
    assert sorted(row["scope"] for row in rows) == sorted(film_ids_by_scope)
    for row in rows:
        scope_tokens = [
            token
            for film_id in film_ids_by_scope[row["scope"]]
            for token in tokens_by_film[film_id]
        ]
        assert row["tokens"] == len(scope_tokens)
        assert row["vocabulary"] == pytest.approx(
            len(set(scope_tokens)), rel=0.05, abs=2
        )
