"""Run a batch of full-text queries by joining their terms with an inverted index.

A query is a row of ``request_id``, ``field``, ``text`` and ``match_all``. Only the postings of the query
terms are shuffled, unless the batch itself is too large to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.functions.text import terms
from docloom.operators.lookup import join_on_key
from docloom.operators.ordered import best_scores
from docloom.operators.stages import with_computed
from docloom.operators.text_index import TERM_KEY, TextIndex
from docloom.session import materialize

# Maximum edit distance per term in a fuzzy search.
MAX_EDITS = 2
BM25_SATURATION, BM25_LENGTH_WEIGHT = 1.2, 0.75


def extract_query_terms(queries: DataFrame) -> DataFrame:
    """Return one row per query and distinct ``query_term``, with the number of terms ``needed`` for a match."""
    return queries.withColumn("terms", F.array_distinct(terms("text"))).select(
        "request_id",
        "field",
        F.when(F.col("match_all"), F.size("terms")).otherwise(1).alias("needed"),
        F.explode("terms").alias("query_term"),
    )


def expand_fuzzy_terms(
    query_terms: DataFrame, dictionary: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Join each ``query_term`` with every dictionary ``term`` in its field within edit distance ``max_edits``.

    Each term is split into ``max_edits + 1`` segments, so at least one appears unchanged in a matching query term,
    possibly shifted. Joining on segments finds all matches without an all-pairs comparison. The bounds on
    the shift are from Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2012).
    """
    length = F.col("length")
    segment_index = F.col("piece")
    start, end = (
        F.floor(length * index / (max_edits + 1)).cast("int")
        for index in (segment_index, segment_index + 1)
    )
    segments = (
        dictionary.withColumn("length", F.char_length("term"))
        .withColumn("piece", F.explode(F.lit(list(range(max_edits + 1)))))
        .withColumn("letters", F.col("term").substr(start + 1, end - start))
    )
    offsets = range(-max_edits, max_edits + 1)
    alignments = [
        f"struct({length_diff} AS longer, {index} AS piece, {shift} AS shift)"
        for length_diff in offsets
        for index in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= index and abs(length_diff - shift) <= max_edits - index
    ]
    query_length = F.char_length("query_term")
    shift = F.col("shift")
    probes = (
        query_terms.select("*", F.inline(F.array(*map(F.expr, alignments))))
        .withColumn("length", query_length - F.col("longer"))
        .filter((length > 0) & (start + shift >= 0) & (end + shift <= query_length))
        .withColumn(
            "letters", F.col("query_term").substr(start + shift + 1, end - start)
        )
    )
    return (
        segments.join(probes, ["field", "length", "piece", "letters"])
        .select(*query_terms.columns, "term", "document_frequency")
        .transform(
            with_computed, "edits", F.levenshtein("query_term", "term", max_edits)
        )
        .filter(F.col("edits") >= 0)
        .distinct()
    )


def _matches(hits: DataFrame, matched_terms: Column, *extra_aggs: Column) -> DataFrame:
    grouped = hits.groupBy("request_id", "field", "doc_id", "needed")
    match_counts = grouped.agg(
        matched_terms.cast("int").alias("matched_terms"), *extra_aggs
    )
    return match_counts.filter("matched_terms >= needed").drop("needed")


def search(index: TextIndex, queries: DataFrame, max_edits: int = 0) -> DataFrame:
    """Return each matching ``request_id``, ``field`` and ``doc_id``, with the count of distinct query terms matched."""
    query_terms = extract_query_terms(queries)
    if max_edits:
        expansions = expand_fuzzy_terms(
            query_terms.select("field", "query_term").distinct(),
            index.dictionary,
            max_edits,
        )
        query_terms = materialize(query_terms.join(expansions, ["field", "query_term"]))
        matched_terms = F.count_distinct("query_term")
    else:
        query_terms = query_terms.withColumnRenamed("query_term", "term")
        matched_terms = F.count("*")
    return _matches(
        index.part("postings", query_terms).join(query_terms, TERM_KEY), matched_terms
    )


def build_query_scoped_index(postings: DataFrame, queries: DataFrame) -> TextIndex:
    """Build an index that is valid only for these queries, in a single pass over postings that are not stored."""
    query_terms = (
        extract_query_terms(queries)
        .selectExpr("field", "query_term AS term", "true AS is_wanted")
        .distinct()
    )
    return TextIndex.over(
        materialize(
            postings.join(query_terms, TERM_KEY, "left").filter("is_wanted OR is_first")
        )
    )


def ranked_search(index: TextIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query by BM25, with ``score`` and ``rank``."""
    num_docs = F.col("documents")
    doc_freq = F.col("document_frequency")
    query_terms = extract_query_terms(queries).withColumnRenamed("query_term", "term")
    term_stats = query_terms.join(
        index.part("dictionary", query_terms).drop("occurrences"), TERM_KEY
    )
    weighted_terms = join_on_key(
        term_stats, index.fields, "field", "field", "inner"
    ).select(
        *query_terms.columns,
        F.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity"),
        (F.col("occurrences") / num_docs).alias("mean_length"),
    )
    term_freq = F.col("term_frequency")
    relative_length = F.col("field_length") / F.col("mean_length")
    length_norm = BM25_SATURATION * (
        1 - BM25_LENGTH_WEIGHT + BM25_LENGTH_WEIGHT * relative_length
    )
    score = F.sum(
        F.col("rarity") * (BM25_SATURATION + 1) * term_freq / (term_freq + length_norm)
    ).alias("score")
    hits = index.part("postings", query_terms).join(weighted_terms, TERM_KEY)
    return best_scores(_matches(hits, F.count("*"), score), "request_id", "doc_id", k)
