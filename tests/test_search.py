"""Test the search jobs against brute-force Python reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelsync.operators.similarity import find_similar_texts
from reelsync.plans.search import full_text
from reelsync.plans.search.members import search_members
from reelsync.plans.search.similar import approx_more_like_this
from tests.compare import (
    assert_rows_equal,
    create_dataframe,
    sql_rows,
    collect_sorted_tuples,
)
from tests.plain_text import analyze, extract_terms


def test_ranked_search_matches_bm25_reference(spark, data_dir):
    term_freqs = {
        film["id"]: tf
        for film in sql_rows(data_dir, "FROM film")
        if (tf := Counter(extract_terms(film["description"])))
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs.values()) / len(term_freqs)

    def score_term(term, tf):
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * 2.2
            * tf[term]
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length))
        )

    expected = []
    for genre in sql_rows(data_dir, "FROM genre"):
        query_terms = set(extract_terms(genre["description"]))
        scores = {
            film_id: sum(score_term(term, tf) for term in query_terms & set(tf))
            for film_id, tf in term_freqs.items()
            if query_terms & set(tf)
        }
        top_hits = sorted(
            scores.items(), key=lambda item: (-round(item[1], 6), item[0])
        )[:10]
        expected += [
            (genre["id"], rank, film_id, score)
            for rank, (film_id, score) in enumerate(top_hits, 1)
        ]
    assert_rows_equal(full_text.search_ranked_films(spark, data_dir), expected)


def test_phrases_match_by_position(spark, data_dir):
    expected = []
    for film in sql_rows(data_dir, "FROM film"):
        for field in ("title", "description"):
            terms_by_position = dict(analyze(film[field]))
            for phrase in full_text.SAMPLE_PHRASES:
                phrase_terms = analyze(phrase)
                starts = [
                    start
                    for start in terms_by_position
                    if all(
                        terms_by_position.get(start + position - phrase_terms[0][0])
                        == term
                        for position, term in phrase_terms
                    )
                ]
                if starts:
                    expected.append(
                        (phrase, film["id"], field, len(starts), min(starts))
                    )
    assert expected
    assert_rows_equal(full_text.search_phrases(spark, data_dir), expected)


def test_phrase_search_handles_overlaps_and_leading_stop_words(spark, odd_dir):
    matches_df = full_text.search_phrases(
        spark, odd_dir, ["the night after night", "of the", "the night after night"]
    )
    assert_rows_equal(
        matches_df.filter("film_id = ''"),
        [("the night after night", "", "description", 2, 0)],
    )


def test_facets_count_hits_across_fields(spark, data_dir):
    counts = Counter()
    for film in sql_rows(data_dir, "FROM {{film_documents}}"):
        names = [
            name
            for field, value in film.items()
            if field.endswith("_names")
            for name in value
        ]
        film_terms = {
            term
            for text in (film["title"], film["description"], *names)
            for term in extract_terms(text)
        }
        rating = None if film["rating"] is None else str(math.floor(film["rating"]))
        facets = {("total", "all"), ("type", film["type"]), ("rating", rating)}
        facets |= {("genre", genre["id"]) for genre in film["genres"]}
        for query in full_text.SAMPLE_QUERIES:
            if set(extract_terms(query)) <= film_terms:
                counts.update(
                    (query, facet, value)
                    for facet, value in facets
                    if value is not None
                )
    assert counts
    assert_rows_equal(
        full_text.search_facets(spark, data_dir),
        [(*key, count) for key, count in counts.items()],
    )


def test_member_search_requires_all_terms_in_same_name(spark, data_dir):
    members_by_terms = defaultdict(list)
    for member in sql_rows(data_dir, "FROM {{film_members}} WHERE path <> 'genres'"):
        members_by_terms[frozenset(extract_terms(member["name"]))].append(member)
    expected = []
    names_sql = "SELECT DISTINCT first_name || ' ' || last_name AS name FROM catalog_change WHERE entity = 'person'"
    for edit in sql_rows(data_dir, names_sql):
        query_terms = set(extract_terms(edit["name"]))
        matches = [
            member
            for name_terms, members in members_by_terms.items()
            if query_terms and query_terms <= name_terms
            for member in members
        ]
        for path in {member["path"] for member in matches}:
            counts = (
                len({member[key] for member in matches if member["path"] == path})
                for key in ("member_id", "film_id")
            )
            expected.append((edit["name"], path, *counts))
    assert expected
    assert_rows_equal(search_members(spark, data_dir), expected)


def compute_recall(matches, texts):
    """Validate every match against the exact TF-IDF cosine similarity, then return recall@5."""
    term_freqs = {
        doc_id: tf
        for doc_id, text in texts.items()
        if len(tf := Counter(extract_terms(text))) >= 5
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    doc_index, term_index = (
        {key: i for i, key in enumerate(keys)} for keys in (term_freqs, doc_freqs)
    )
    vectors = np.zeros((len(doc_index), len(term_index)))
    for doc_id, tf in term_freqs.items():
        for term, count in tf.items():
            vectors[doc_index[doc_id], term_index[term]] = count * math.log(
                1 + len(term_freqs) / doc_freqs[term]
            )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    exact_top_scores = [
        [score for score in np.sort(row)[:-6:-1] if score >= 0.7] for row in cosines
    ]

    assert len({pair[:2] for pair in matches}) == len(matches)
    assert max(Counter(doc_id for doc_id, _, _ in matches).values()) <= 5
    for doc_id, neighbor_id, similarity in matches:
        assert similarity >= 0.7 and similarity == pytest.approx(
            cosines[doc_index[doc_id], doc_index[neighbor_id]]
        )
    true_positives = sum(
        similarity >= exact_top_scores[doc_index[doc_id]][-1] - 1e-9
        for doc_id, _, similarity in matches
    )
    return true_positives / sum(map(len, exact_top_scores))


def test_similar_films_have_exact_scores_and_high_recall(spark, data_dir):
    texts = {
        film["id"]: film["description"] for film in sql_rows(data_dir, "FROM film")
    }
    assert (
        compute_recall(
            collect_sorted_tuples(approx_more_like_this(spark, data_dir)), texts
        )
        >= 0.9
    )


def test_similarity_recall_with_many_duplicates_and_near_duplicates(spark):
    rng = random.Random(3)

    def generate_text(num_words):
        return " ".join(f"w{rng.randrange(3000)}" for _ in range(num_words))

    duplicate_text = generate_text(30)
    base_text = generate_text(120)
    texts = {f"copy{i}": duplicate_text for i in range(300)}
    texts |= {
        f"variant{i}": f"{base_text} unique{i} {generate_text(i % 5)}"
        for i in range(300)
    }
    texts |= {f"other{i}": generate_text(30) for i in range(300)}
    matches_df = find_similar_texts(
        create_dataframe(spark, texts.items(), "id string, text string"),
        5,
        0.7,
        5,
        bucket_size=16,
    )
    assert compute_recall(collect_sorted_tuples(matches_df), texts) >= 0.9


def test_similarity_recall_when_one_third_of_films_are_near_duplicates(
    spark, large_sample_dir
):
    rng = random.Random(5)
    texts = {
        film["id"]: film["description"]
        for film in sql_rows(large_sample_dir, "FROM film ORDER BY id LIMIT 6000")
    }
    words = " ".join(filter(None, texts.values())).split()
    original = next(
        text.split() for text in texts.values() if text and 50 < len(text.split()) < 70
    )
    for film_id in list(texts)[::3]:
        edited = list(original)
        for position in rng.sample(range(len(edited)), rng.randint(1, 4)):
            edited[position] = rng.choice(
                ["", rng.choice(words), f"{edited[position]} {rng.choice(words)}"]
            )
        texts[film_id] = " ".join(edited)
    matches_df = find_similar_texts(
        create_dataframe(spark, texts.items(), "id string, text string").repartition(8),
        5,
        0.7,
        5,
    )
    assert compute_recall(collect_sorted_tuples(matches_df), texts) >= 0.95
