"""Jobs that build text indexes and run batch text searches over the movies.

Search jobs read the index that ``text_index_build`` or ``text_index_stream`` wrote to ``index_dir``, and reject an
index built from different source files. Without ``index_dir`` they compute the required index data from the movies on
the fly, which is cheaper for a single batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions.shop import ORDERS, SHOP
from docloom.functions.values import has_any, intersect_values
from docloom.operators import text_index, text_search
from docloom.operators.text_index import (
    TERM_KEY,
    TextIndex,
    build_text_index,
    extract_field_texts,
)
from docloom.session import materialize, resolve_output_folder
from docloom.sources.change_feed import filter_collection_changes, stream_changes
from docloom.sources.dumps import (
    COLLECTION_KEY,
    LATEST_RUN,
    read_collection_documents,
    read_backup_documents,
)
from docloom.sources.store import Store
from docloom.sources.tables import (
    read_table,
    create_small_df,
    stream_table,
    get_table_fingerprint,
)
from docloom.streaming.replica import maintain_search_index
from docloom.streaming.runner import await_queries
from docloom.streaming.search import maintain_text_index

MOVIE_INDEX = "movie_text"
DYNAMIC_INDEX = "all_strings"
SEARCHED_FIELDS = ("title", "plot", "fullplot")
INDEXED_FIELDS = (*SEARCHED_FIELDS, "genres")
SEARCHED_PATHS = (
    "text",
    "note",
    "memo text",
    "shipping.address.city",
    "meta.checks[].area",
)
SEARCH_SCHEMA = "request_id bigint, field string, text string, match_all boolean"


def get_movie_index(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None,
    fields: Sequence[str] = SEARCHED_FIELDS,
    fuzzy: bool = False,
) -> TextIndex:
    """Load the stored index, or compute one from the movies if ``index_dir`` is not set.

    A ``fuzzy`` search reads the computed index twice, so its term sets are materialized.
    """
    if not index_dir:
        term_sets = text_index.extract_term_sets(
            extract_field_texts(read_table(spark, data_dir, "movies"), fields)
        )
        return TextIndex.over(
            text_index.build_boolean_postings(
                materialize(term_sets) if fuzzy else term_sets
            )
        )
    version = Store(spark, index_dir).current()
    stored_fingerprint = version.notes.get("index_sources", {}).get(MOVIE_INDEX)
    if stored_fingerprint and stored_fingerprint != get_table_fingerprint(
        spark, data_dir, "movies"
    ):
        raise ValueError(
            f"the movies have changed since the text index in {index_dir} was built"
        )
    return TextIndex.load(version, MOVIE_INDEX)


def _read_search_requests(spark: SparkSession, data_dir: str, fuzzy: bool) -> DataFrame:
    return (
        read_table(spark, data_dir, "search_requests")
        .filter((F.col("kind") == "text") & F.col("search_path").isin(*SEARCHED_FIELDS))
        .filter(F.col("fuzzy").eqNullSafe(True) == fuzzy)
        .selectExpr(
            "request_id",
            "search_path AS field",
            "query_text AS text",
            "match_criteria <=> 'all' AS match_all",
        )
    )


def _find_matching_movies(
    index: TextIndex, searches: DataFrame, data_dir: str, fuzzy: bool
) -> DataFrame:
    matches = text_search.search(index, searches, text_search.MAX_EDITS if fuzzy else 0)
    movies = read_table(searches.sparkSession, data_dir, "movies").withColumnRenamed(
        "_id", "doc_id"
    )
    return (
        materialize(matches)
        .join(movies, "doc_id")
        .selectExpr(
            "request_id", "doc_id AS movie_id", "title", "year", "plot", "matched_terms"
        )
    )


def _run_search_requests(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None,
    *,
    fuzzy: bool,
    match_all: bool,
) -> DataFrame:
    searches = _read_search_requests(spark, data_dir, fuzzy).filter(
        F.col("match_all") == match_all
    )
    return _find_matching_movies(
        get_movie_index(spark, data_dir, index_dir, fuzzy=fuzzy),
        searches,
        data_dir,
        fuzzy,
    )


def search_movies(
    spark: SparkSession,
    data_dir: str,
    query: str,
    *,
    field: str = "title",
    match_all: bool = False,
    fuzzy: bool = False,
    index_dir: str | None = None,
) -> DataFrame:
    """Run a single ad hoc text search instead of the stored requests."""
    if field not in SEARCHED_FIELDS:
        raise ValueError(f"field must be one of {SEARCHED_FIELDS}, not {field!r}")
    search = create_small_df(spark, [(1, field, query, match_all)], SEARCH_SCHEMA)
    index = get_movie_index(spark, data_dir, index_dir, [field], fuzzy)
    return _find_matching_movies(index, search, data_dir, fuzzy).drop("request_id")


def text_search_any(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Run the searches that require at least one term to match."""
    return _run_search_requests(
        spark, data_dir, index_dir, fuzzy=False, match_all=False
    )


def text_search_all(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Run the searches that require all terms to match."""
    return _run_search_requests(spark, data_dir, index_dir, fuzzy=False, match_all=True)


def text_search_fuzzy(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Run the fuzzy searches that require at least one term to match within an edit distance of two."""
    return _run_search_requests(spark, data_dir, index_dir, fuzzy=True, match_all=False)


def text_search_fuzzy_all(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Run the fuzzy searches that require all terms to match within an edit distance of two."""
    return _run_search_requests(spark, data_dir, index_dir, fuzzy=True, match_all=True)


def text_search_ranked(
    spark: SparkSession, data_dir: str, *, k: int = 10, index_dir: str | None = None
) -> DataFrame:
    """Return the top ``k`` movies by BM25 score for each non-fuzzy search."""
    searches = _read_search_requests(spark, data_dir, fuzzy=False)
    if index_dir:
        index = get_movie_index(spark, data_dir, index_dir)
    else:
        texts = extract_field_texts(
            read_table(spark, data_dir, "movies"), SEARCHED_FIELDS
        )
        index = text_search.build_query_scoped_index(
            text_index.build_postings(texts), searches
        )
    return text_search.ranked_search(index, searches, k).selectExpr(
        "request_id", "rank", "doc_id AS movie_id", "score"
    )


def fuzzy_term_expansion(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Expand each fuzzy query term to the indexed terms it matches, with edit distance and document frequency."""
    query_terms = text_search.extract_query_terms(
        _read_search_requests(spark, data_dir, fuzzy=True)
    )
    expansions = text_search.expand_fuzzy_terms(
        query_terms, get_movie_index(spark, data_dir, index_dir).dictionary
    )
    return expansions.select(
        "request_id", "query_term", "term", "edits", "document_frequency"
    )


def text_index_build(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Build and store the index over all text fields of the movies, and return its postings."""
    fingerprint = get_table_fingerprint(spark, data_dir, "movies")
    texts = extract_field_texts(read_table(spark, data_dir, "movies"), INDEXED_FIELDS)
    with Store(spark, index_dir).publish() as draft:
        index = build_text_index(draft, MOVIE_INDEX, texts, {"fields": INDEXED_FIELDS})
        draft.notes.setdefault("index_sources", {})[MOVIE_INDEX] = fingerprint
    return index.postings.join(index.dictionary, TERM_KEY).selectExpr(
        "field",
        "term",
        "doc_id AS movie_id",
        "bigint(term_frequency) AS term_frequency",
        "document_frequency",
    )


def text_index_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    index_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally add streamed movies to the stored index, and return its term dictionary."""
    store = Store(spark, index_dir)
    await_queries(
        maintain_text_index(
            stream_table(spark, data_dir, "movies"),
            INDEXED_FIELDS,
            store,
            MOVIE_INDEX,
            every,
        )
    )
    return TextIndex.load(store.current(), MOVIE_INDEX).dictionary


def dynamic_text_index(
    spark: SparkSession,
    data_dir: str,
    *,
    run: str = LATEST_RUN,
    index_dir: str | None = None,
) -> DataFrame:
    """Index all strings in the schemaless documents without a field mapping, and return the term dictionary."""
    texts = text_index.extract_dynamic_texts(
        read_backup_documents(spark, data_dir, run), COLLECTION_KEY
    )
    with Store(spark, index_dir).publish() as draft:
        index = build_text_index(draft, DYNAMIC_INDEX, texts, {"dynamic": True})
    return index.dictionary.select(
        "field.*", "term", "document_frequency", "occurrences"
    )


def search_dynamic_index(
    spark: SparkSession,
    index_dir: str,
    data_dir: str,
    *,
    paths: Sequence[str] = SEARCHED_PATHS,
    db: str | None = None,
    coll: str | None = None,
) -> DataFrame:
    """Run each text request in ``data_dir`` against all ``paths`` of a stored dynamic index, without rebuilding it.

    Paths use dot notation, with ``[]`` for array elements. ``db`` and ``coll`` filter by database and collection.
    """
    index = TextIndex.load(Store(spark, index_dir).current(), DYNAMIC_INDEX)
    fields = index.fields.select("field", "field.path")
    for key_name, filter_value in zip(COLLECTION_KEY, (db, coll)):
        if filter_value is not None:
            fields = fields.filter(F.col("field")[key_name] == filter_value)
    requests = read_table(spark, data_dir, "search_requests").filter("kind = 'text'")
    path_requests = requests.withColumn(
        "path", F.explode(F.lit(sorted(set(paths))))
    ).join(fields, "path")
    searches = materialize(
        path_requests.selectExpr(
            "request_id",
            "field",
            "query_text text",
            "match_criteria <=> 'all' match_all",
            "fuzzy",
        )
    )
    exact_matches = text_search.search(index, searches.filter("fuzzy IS NOT TRUE"))
    matches = exact_matches.union(
        text_search.search(index, searches.filter("fuzzy"), text_search.MAX_EDITS)
    )
    return matches.selectExpr(
        "request_id", "field.*", "doc_id AS document_id", "matched_terms"
    )


def dynamic_text_search(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: Sequence[str] = SEARCHED_PATHS,
    index_dir: str | None = None,
) -> DataFrame:
    """Index all strings in the schemaless collections, then run the text requests against the given ``paths``."""
    resolved_index_dir = resolve_output_folder(spark, index_dir)
    dynamic_text_index(spark, data_dir, index_dir=resolved_index_dir)
    return search_dynamic_index(spark, resolved_index_dir, data_dir, paths=paths)


def cdc_search_index_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    run: str = LATEST_RUN,
    index_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sync the dynamic index of the orders with their change stream, and return its postings.

    Overwritten and deleted text no longer matches searches. ``search_dynamic_index`` can read the index at any time.
    """
    store = Store(spark, index_dir)
    backup = read_collection_documents(spark, data_dir, run, SHOP, ORDERS)
    changes = filter_collection_changes(
        stream_changes(spark, data_dir), SHOP, ORDERS
    ).filter("document_id IS NOT NULL")
    await_queries(
        maintain_search_index(
            backup,
            changes,
            dict(zip(COLLECTION_KEY, (SHOP, ORDERS))),
            store,
            DYNAMIC_INDEX,
            every,
        )
    )
    return TextIndex.load(store.current(), DYNAMIC_INDEX).postings.selectExpr(
        "doc_id AS order_id",
        "field.path",
        "term",
        "bigint(term_frequency) AS term_frequency",
    )


def movies_in_genres(
    spark: SparkSession,
    data_dir: str,
    *,
    genres: Sequence[str] = ("Action", "Adventure", "Sci-Fi"),
) -> DataFrame:
    """Return the movies in at least one of ``genres``, along with the genres that matched."""
    matched_genres = intersect_values(F.col("genres"), genres).alias("matched_genres")
    movies = read_table(spark, data_dir, "movies").filter(
        has_any(F.col("genres"), genres)
    )
    return movies.select(
        F.col("_id").alias("movie_id"), "title", "year", "genres", matched_genres
    )
