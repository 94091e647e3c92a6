"""An inverted index made up of three tables. When stored, it is hash-partitioned by field and term."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.functions import json_read
from docloom.functions.text import terms
from docloom.operators.stages import with_computed
from docloom.session import cached
from docloom.sources.store import Draft, Version

TERM_KEY = ["field", "term"]
_INDEX_TABLES = ("postings", "dictionary", "fields")


def extract_field_texts(
    documents: DataFrame, fields: Sequence[str], id_column: str = "_id"
) -> DataFrame:
    """Unpivot string or string array columns into rows of ``doc_id``, ``field`` and ``text``."""
    text_structs = [
        F.struct(F.lit(name).alias("field"), F.concat_ws(" ", name).alias("text"))
        for name in fields
    ]
    return documents.select(
        F.col(id_column).alias("doc_id"), F.inline(F.array(*text_structs))
    )


def extract_dynamic_texts(
    documents: DataFrame, scope_columns: Sequence[str]
) -> DataFrame:
    """Extract ``doc_id``, ``field`` and ``text`` rows from strings at any depth of JSON documents, except ``_id``.

    ``field`` is a struct of the ``scope_columns`` and the string's ``path``.
    """
    return (
        documents.select(
            *scope_columns, "document_id", F.inline(json_read.nodes(F.col("doc")))
        )
        .withColumn("text", json_read.string_only(F.col("value")))
        .filter("text IS NOT NULL AND path <> '_id'")
        .groupBy(*scope_columns, "document_id", "path")
        .agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
        .select(
            F.col("document_id").alias("doc_id"),
            F.struct(*scope_columns, "path").alias("field"),
            "text",
        )
    )


def build_postings(texts: DataFrame) -> DataFrame:
    """Build one posting per field, term and document. Run-length encoding the sorted terms avoids a shuffle."""
    sorted_terms = F.col("ordered")
    ends = F.col("ends")
    run_ends = F.filter(
        F.sequence(F.lit(1), F.size(sorted_terms)),
        lambda i: ~F.get(sorted_terms, i).eqNullSafe(sorted_terms[i - 1]),
    )

    def to_posting(end: Column, run_index: Column) -> Column:
        frequency = end - F.zeroifnull(F.get(ends, run_index - 1))
        return F.struct(
            sorted_terms[end - 1].alias("term"),
            frequency.alias("term_frequency"),
            (run_index == 0).alias("is_first"),
        )

    return (
        with_computed(texts, "ordered", F.sort_array(terms("text")))
        .filter(F.size(sorted_terms) > 0)
        .withColumns({"ends": run_ends, "field_length": F.size(sorted_terms)})
        .select(
            "field", "doc_id", "field_length", F.inline(F.transform(ends, to_posting))
        )
    )


def extract_term_sets(texts: DataFrame) -> DataFrame:
    """Tokenize each text into an array of distinct ``terms``."""
    return with_computed(texts, "terms", F.array_distinct(terms("text"))).drop("text")


def build_boolean_postings(term_sets: DataFrame) -> DataFrame:
    """Build postings with a term frequency of 1 from ``extract_term_sets``. Half the cost, but unsuitable for ranking."""
    exploded = term_sets.select(
        "field", "doc_id", F.size("terms").alias("field_length"), F.posexplode("terms")
    )
    return exploded.selectExpr(
        "field",
        "doc_id",
        "field_length",
        "col term",
        "1 term_frequency",
        "pos = 0 is_first",
    )


@dataclass(frozen=True)
class TextIndex:
    """The tables of an inverted index.

    * ``postings``: ``field``, ``term``, ``doc_id``, ``term_frequency``, the ``field_length`` in terms, and
      ``is_first``, which flags one posting per text.
    * ``dictionary``: the ``document_frequency`` and total ``occurrences`` per field and term.
    * ``fields``: per field, the number of ``documents`` with at least one term and the total term ``occurrences``.
    """

    postings: DataFrame
    dictionary: DataFrame
    fields: DataFrame
    read_near: Callable[[str, DataFrame], DataFrame] | None = None

    @classmethod
    def over(cls, postings: DataFrame, sign: Column | int = 1) -> "TextIndex":
        """Build a searchable index from postings without storing it. A ``sign`` of -1 negates the counts."""
        increment = F.lit(sign)
        dictionary = postings.groupBy(*TERM_KEY).agg(
            F.sum(increment).alias("document_frequency"),
            F.sum(increment * F.col("term_frequency")).alias("occurrences"),
        )
        by_field = postings.filter("is_first").groupBy("field")
        fields = by_field.agg(
            F.sum(increment).alias("documents"),
            F.sum(increment * F.col("field_length")).alias("occurrences"),
        )
        return cls(postings, dictionary, fields)

    @classmethod
    def load(cls, version: Version, name: str) -> "TextIndex":
        def read(table: str, lookup_keys: DataFrame | None = None) -> DataFrame:
            return version.read(f"{name}.{table}", lookup_keys)

        return cls(*map(read, _INDEX_TABLES), read_near=read)

    def part(self, table: str, lookup_keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the (field, term) keys, using bucket pruning for a stored table."""
        return (
            self.read_near(table, lookup_keys)
            if self.read_near
            else getattr(self, table)
        )


def build_text_index(
    draft: Draft, name: str, texts: DataFrame, definition: dict
) -> TextIndex:
    """Create or replace a stored index. It is listed once the draft is published."""
    for table in _INDEX_TABLES:
        draft.drop(f"{name}.{table}")
    append_to_text_index(draft, name, texts, definition)
    return TextIndex.load(draft, name)


def append_to_text_index(
    draft: Draft, name: str, texts: DataFrame, definition: dict
) -> None:
    """Add the texts of new documents to a stored index, rewriting only their terms in the dictionary."""
    postings = build_postings(texts)
    if not draft.has(f"{name}.postings"):
        draft.create(f"{name}.postings", postings.schema, bucket_by=TERM_KEY)
    _apply_count_deltas(
        draft, name, TextIndex.over(draft.append(f"{name}.postings", postings))
    )
    draft.notes.setdefault("indexes", {})[name] = {"kind": "text", **definition}


def update_text_index(
    draft: Draft, name: str, old_texts: DataFrame, new_texts: DataFrame
) -> None:
    """Incrementally replace documents' old texts with their new ones, skipping unchanged texts."""
    text_key = ["field", "doc_id"]
    sign = F.col("sign")
    joined = old_texts.selectExpr(*text_key, "text AS old").join(
        new_texts.selectExpr(*text_key, "text AS new"), text_key, "full"
    )
    with cached(joined.filter("NOT old <=> new")) as changed:
        removed, added = (
            build_postings(changed.selectExpr(*text_key, f"{side} AS text"))
            for side in ("old", "new")
        )
        deltas = removed.withColumn("sign", F.lit(-1)).union(
            added.withColumn("sign", F.lit(1))
        )
        value_columns = [
            column for column in added.columns if column not in (*text_key, "term")
        ]
        latest = deltas.groupBy(*text_key, "term").agg(
            *(F.max(F.when(sign > 0, F.col(c))).alias(c) for c in value_columns)
        )
        draft.upsert(
            f"{name}.postings",
            latest,
            [*text_key, "term"],
            deleted="term_frequency IS NULL",
        )
        _apply_count_deltas(draft, name, TextIndex.over(deltas, sign))


def _apply_count_deltas(draft: Draft, name: str, delta: TextIndex) -> None:
    table_specs = (
        ("dictionary", delta.dictionary, TERM_KEY, TERM_KEY),
        ("fields", delta.fields, ["field"], ()),
    )
    for table, counts, key, bucket_by in table_specs:
        sums = [
            F.sum(column).alias(column)
            for column in counts.columns
            if column not in key
        ]
        draft.accumulate(
            f"{name}.{table}",
            counts,
            key,
            sums,
            bucket_by=bucket_by,
            deleted="occurrences = 0",
        )
