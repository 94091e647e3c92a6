"""Tests for text indexing and search."""

import json
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from os.path import commonprefix

import pytest
import regex

from docloom.operators.text_index import TextIndex
from docloom.operators.text_search import expand_fuzzy_terms
from docloom.plans import embeddings_sql, indexes, text_search, text_search_sql
from docloom.sources.store import Store
from docloom.sources.tables import create_small_df
from tests.support import plain_json as plain
from tests.support.compare import assert_same_rows, only
from tests.support.streams import run_with_restart
from tests.support.tables import run_duckdb_query, read_table_rows, write_tables

JOBS_WITH_SQL = {
    text_search.text_search_any: text_search_sql.ANY_TERM_MATCHES,
    text_search.text_search_all: text_search_sql.ALL_TERMS_MATCHES,
    text_search.text_search_fuzzy: text_search_sql.FUZZY_ANY_TERM_MATCHES,
    text_search.text_search_fuzzy_all: text_search_sql.FUZZY_ALL_TERMS_MATCHES,
    text_search.text_search_ranked: text_search_sql.BEST_MATCHES,
    text_search.fuzzy_term_expansion: text_search_sql.TERM_EXPANSIONS,
    text_search.text_index_build: text_search_sql.POSTINGS,
    text_search.movies_in_genres: text_search_sql.MOVIES_IN_GENRES,
}


@cache
def distance(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


def is_within_edit_distance(one, other, max_edits):
    if not max_edits or abs(len(one) - len(other)) > max_edits or one == other:
        return one == other
    prefix_len = len(commonprefix([one, other]))
    return any(
        is_within_edit_distance(
            one[prefix_len + i :], other[prefix_len + j :], max_edits - 1
        )
        for i, j in ((0, 1), (1, 0), (1, 1))
    )


def terms(text):
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def extract_path_terms(body):
    string_fields = (
        (path, value)
        for path, _, value in plain.walk(body)
        if isinstance(value, str) and path != "_id"
    )
    return [(path, term) for path, value in string_fields for term in terms(value)]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(
        job(spark, data_dir), run_duckdb_query(data_dir, JOBS_WITH_SQL[job])
    )


def test_streaming_index_matches_batch_index_and_is_searchable(
    spark, data_dir, tmp_path
):
    dictionary_df = run_with_restart(
        spark, text_search.text_index_stream, data_dir, "movies", tmp_path, "index_dir"
    )
    assert_same_rows(
        dictionary_df, run_duckdb_query(data_dir, text_search_sql.DICTIONARY)
    )
    for job in (text_search.text_search_ranked, text_search.text_search_fuzzy_all):
        assert_same_rows(
            job(spark, data_dir, index_dir=str(tmp_path / "out")),
            run_duckdb_query(data_dir, JOBS_WITH_SQL[job]),
        )


@pytest.mark.parametrize(
    ("query", "options", "expected"),
    [
        ("night harbour", {}, ["Harbour Lights", "The Night Porter's Ledger"]),
        ("ledger NIGHT", {"match_all": True}, ["The Night Porter's Ledger"]),
        ("harbr", {}, []),
        ("harbr ligts", {"match_all": True, "fuzzy": True}, ["Harbour Lights"]),
    ],
)
def test_search_movies_returns_matching_titles(
    spark, tmp_path, query, options, expected
):
    titles = ["Harbour Lights", "The Night Porter's Ledger", "Nightfall"]
    source = write_tables(
        tmp_path, movies=[{"_id": title, "title": title} for title in titles]
    )
    assert (
        sorted(
            row.title
            for row in text_search.search_movies(
                spark, source, query, **options
            ).collect()
        )
        == expected
    )


def test_catalog_lists_complete_indexes_with_sizes(spark, odd_dir, out_dir):
    assert indexes.list_search_indexes(spark, out_dir).isEmpty()
    text_entry, vector_entry = sorted(
        indexes.search_index_catalog(spark, odd_dir, index_dir=out_dir).collect()
    )
    postings = run_duckdb_query(odd_dir, text_search_sql.POSTINGS)
    valid_vector_count = sum(
        row["verdict"] == "ok"
        for row in run_duckdb_query(odd_dir, embeddings_sql.VECTOR_VALIDATION_RESULTS)
    )
    assert (text_entry.documents, text_entry.entries) == (
        len({row["movie_id"] for row in postings}),
        len(postings),
    )
    assert (vector_entry.documents, vector_entry.entries) == (
        valid_vector_count,
        valid_vector_count,
    )
    definition = json.loads(vector_entry.definition)
    assert (
        definition.items()
        >= {"kind": "vector", "dimensions": 384, "similarity": "cosine"}.items()
    )


def test_rebuild_replaces_index(spark, tmp_path, out_dir):
    for title in ("First", "Second"):
        source = write_tables(tmp_path / title, movies=[{"_id": "1", "title": title}])
        text_search.text_index_build(spark, source, index_dir=out_dir)
    index = TextIndex.load(Store(spark, out_dir).current(), text_search.MOVIE_INDEX)
    assert (
        only(index.postings, "term")
        == only(index.dictionary, "term")
        == [{"term": "second"}]
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_expansion_finds_exactly_the_pairs_within_edit_distance(spark, max_edits):
    words = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("a𝒜", repeat=length)
    ]
    words += ["".join(letters) for letters in product("éèж", repeat=4)]
    query_terms_df = create_small_df(
        spark, [("f", word) for word in words], "field string, query_term string"
    )
    dictionary_df = query_terms_df.selectExpr(
        "field", "query_term AS term", "1 AS document_frequency"
    )
    expected = [
        {"query_term": query_term, "term": term, "edits": distance(query_term, term)}
        for query_term, term in product(words, words)
        if distance(query_term, term) <= max_edits
    ]
    assert_same_rows(
        expand_fuzzy_terms(query_terms_df, dictionary_df, max_edits).select(
            "query_term", "term", "edits"
        ),
        expected,
    )


def test_dynamic_index_counts_documents_and_occurrences_per_term(spark, data_dir):
    document_frequencies = Counter()
    occurrences = Counter()
    for (db, coll, _), line in plain.deduplicate_dump_lines(data_dir).items():
        term_keys = [
            (db, coll, *path_term) for path_term in extract_path_terms(line["body"])
        ]
        occurrences.update(term_keys)
        document_frequencies.update(set(term_keys))
    columns = ("db", "coll", "path", "term", "document_frequency", "occurrences")
    expected = [
        dict(zip(columns, (*key, document_frequencies[key], count)))
        for key, count in occurrences.items()
    ]
    assert_same_rows(text_search.dynamic_text_index(spark, data_dir), expected)


def test_dynamic_index_search_filters_by_path(spark, data_dir, out_dir):
    postings_by_term = defaultdict(set)
    for (db, coll, document_id), line in plain.deduplicate_dump_lines(data_dir).items():
        for path, term in extract_path_terms(line["body"]):
            if path in (*text_search.SEARCHED_PATHS, "status"):
                postings_by_term[term].add((db, coll, path, document_id))
    expected, columns = [], (
        "request_id",
        "db",
        "coll",
        "path",
        "document_id",
        "matched_terms",
    )
    for request in read_table_rows(data_dir, "search_requests"):
        query_terms, match_counts = (
            set(terms(request["query_text"])) if request["kind"] == "text" else ()
        ), Counter()
        for query_term in query_terms:
            expanded_terms = (
                [
                    term
                    for term in postings_by_term
                    if is_within_edit_distance(query_term, term, 2)
                ]
                if request["fuzzy"]
                else [query_term]
            )
            match_counts.update(
                {
                    posting
                    for term in expanded_terms
                    for posting in postings_by_term.get(term, ())
                }
            )
        min_matches = len(query_terms) if request["match_criteria"] == "all" else 1
        matching_rows = (
            (request["request_id"], *posting, count)
            for posting, count in match_counts.items()
            if count >= min_matches
        )
        expected += [dict(zip(columns, row)) for row in matching_rows]
    result = text_search.dynamic_text_search(spark, data_dir, index_dir=out_dir)
    assert_same_rows(result, [row for row in expected if row["path"] != "status"])
    filtered_result = text_search.search_dynamic_index(
        spark, out_dir, data_dir, paths=["status", "note"], db="shop"
    )
    assert_same_rows(
        filtered_result,
        [
            row
            for row in expected
            if row["path"] in ("status", "note") and row["db"] == "shop"
        ],
    )
    assert Store(spark, out_dir).current().number == 1


def test_cdc_synced_index_matches_index_of_final_documents(spark, data_dir, tmp_path):
    result = run_with_restart(
        spark,
        text_search.cdc_search_index_sync,
        data_dir,
        "change_events",
        tmp_path,
        "index_dir",
    )
    term_frequencies = Counter(
        (key, *path_term)
        for key, body in plain.replay_order_changes(data_dir)[0].items()
        for path_term in extract_path_terms(body)
    )
    columns = ("order_id", "path", "term", "term_frequency")
    assert_same_rows(
        result,
        [dict(zip(columns, (*key, count))) for key, count in term_frequencies.items()],
    )
    stored_index = TextIndex.load(
        Store(spark, str(tmp_path / "out")).current(), text_search.DYNAMIC_INDEX
    )
    rebuilt_index = TextIndex.over(stored_index.postings)
    assert_same_rows(stored_index.dictionary, rebuilt_index.dictionary)
    assert_same_rows(stored_index.fields, rebuilt_index.fields)


def test_search_rejects_stale_index(spark, tmp_path, out_dir):
    source = write_tables(tmp_path, movies=[{"_id": "1", "title": "First"}])
    text_search.text_index_build(spark, source, index_dir=out_dir)
    assert (
        text_search.search_movies(spark, source, "first", index_dir=out_dir).count()
        == 1
    )
    with pytest.raises(ValueError, match="have changed"):
        text_search.search_movies(
            spark,
            write_tables(source, movies=[{"_id": "2"}]),
            "first",
            index_dir=out_dir,
        )
