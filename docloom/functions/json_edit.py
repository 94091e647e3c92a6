"""Editing and serialization of schemaless JSON.

Edit a variant from ``exact_json.parse`` and serialize it with ``exact_json.write`` to preserve JSON nulls and the
exact values of unmodified members.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from docloom.functions import exact_json
from docloom.functions.json_read import depth, elements, members


def merge_top_level(document: Column, source: Column) -> Column:
    """Shallow-merge ``source`` into ``document``, adding or replacing top-level members."""
    merged = F.map_zip_with(
        members(document), members(source), lambda _, old, new: F.coalesce(new, old)
    )
    return F.to_variant_object(merged)


def set_member(document: Column, path: Sequence[str], value: Column) -> Column:
    """Set the member at ``path``. Missing or non-object parents become objects."""
    if not path:
        return value.cast("variant")
    existing = _members_or_empty(document)
    updated = F.create_map(
        F.lit(path[0]), set_member(existing[path[0]], path[1:], value)
    )
    return F.to_variant_object(
        F.map_concat(F.map_filter(existing, lambda name, _: name != path[0]), updated)
    )


def add_to_number(number: Column, amount: float) -> Column:
    """Add ``amount`` to a JSON number, using decimals when both operands fit so that 0.1 + 0.2 serializes as 0.3."""

    def as_decimal(value: Column) -> Column:
        decimal = value.try_cast("decimal(37,15)")
        return F.when(decimal.cast("double") == value.try_cast("double"), decimal)

    decimal_sum = as_decimal(number) + as_decimal(F.lit(amount))
    return F.coalesce(
        decimal_sum.cast("variant"),
        (number.try_cast("double") + amount).cast("variant"),
    )


def remove_members(value: Column, names: Sequence[str]) -> Column:
    """Remove the given top-level members from an object. Non-object values are returned unchanged."""
    remaining = F.map_filter(members(value), lambda name, _: ~name.isin(*names))
    return F.coalesce(F.to_variant_object(remaining), value)


def remove_in_elements(
    document: Column, array_member: str, names: Sequence[str]
) -> Column:
    """Remove members from each object in a top-level array. No-op if ``array_member`` is not an array."""

    def prune_array(name: Column, value: Column) -> Column:
        pruned = F.to_variant_object(
            F.transform(elements(value), lambda element: remove_members(element, names))
        )
        return F.coalesce(F.when(name == array_member, pruned), value)

    return F.to_variant_object(F.transform_values(members(document), prune_array))


def merge_patch(document: Column, patch: Column) -> Column:
    """Apply a JSON object string to a JSON string as an RFC 7396 merge patch. A null patch is a no-op.

    Column expressions cannot recurse, so the result is built as a list of fragments, each holding serialized text and
    an optional value with a pending patch. Each iteration expands one level, up to the depth of the row's patch.
    """
    fragments_type = (
        "array<struct<text: string, target: variant, patch: map<string,variant>>>"
    )

    def make_fragment(
        text: Column, target: Column | None = None, subpatch: Column | None = None
    ) -> Column:
        return F.struct(
            text.alias("text"),
            F.lit(target).alias("target"),
            F.lit(subpatch).alias("patch"),
        )

    def render_member(entry: Column, i: Column) -> Column:
        old, new = entry.value.old, entry.value.new
        serialized = F.when(members(new).isNull(), F.to_json(F.coalesce(new, old)))
        return make_fragment(
            F.concat_ws(
                "",
                F.when(i > 0, ","),
                quote_json_string(entry.key),
                F.lit(":"),
                serialized,
            ),
            old,
            members(new),
        )

    def expand_fragment(fragment: Column) -> Column:
        maps = _members_or_empty(fragment.target), fragment.patch
        pairs = F.map_zip_with(
            *maps, lambda _, old, new: F.struct(old.alias("old"), new.alias("new"))
        )
        body = F.transform(
            F.filter(
                F.map_entries(pairs), lambda entry: ~F.is_variant_null(entry.value.new)
            ),
            render_member,
        )
        start, end = (
            F.array(make_fragment(text))
            for text in (F.concat(fragment.text, F.lit("{")), F.lit("}"))
        )
        return F.when(fragment.patch.isNull(), F.array(fragment)).otherwise(
            F.concat(start, body, end)
        )

    initial = F.array(
        make_fragment(
            F.lit(""), exact_json.parse(document), members(exact_json.parse(patch))
        )
    ).cast(fragments_type)
    steps = F.array_repeat(F.lit(0), depth(patch))
    fragments = F.aggregate(
        steps, initial, lambda acc, _: F.flatten(F.transform(acc, expand_fragment))
    )
    return F.when(patch.isNull(), document).otherwise(
        exact_json.unmask_json(F.array_join(fragments.text, ""))
    )


def _members_or_empty(value: Column) -> Column:
    return F.coalesce(members(value), F.create_map().cast("map<string,variant>"))


def quote_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal. Null input returns null."""
    return F.when(text.isNotNull(), F.btrim(F.to_json(F.array(text)), F.lit("[]")))


def build_json_object(fields: Mapping[str, Column]) -> Column:
    """Build a compact JSON object from already serialized values, embedded verbatim. Null values are omitted."""
    entries = [
        F.concat(F.lit(f"{json.dumps(name)}:"), text) for name, text in fields.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *entries), F.lit("}"))


def serialize(document: Column, pretty: bool = False) -> Column:
    """Serialize a typed document to JSON, writing null fields as JSON null."""
    return F.to_json(
        document, {"ignoreNullFields": "false", "pretty": str(pretty).lower()}
    )
