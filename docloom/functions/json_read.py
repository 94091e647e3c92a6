"""Reading schemaless JSON with Spark's VARIANT type.

A missing member is SQL null and a JSON null is a variant null, so the two can be distinguished. Paths use
``variant_get`` syntax, such as ``$.lines[0].sku``; names are case-sensitive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
NUMBER_TOKEN = r"-?[0-9][0-9.eE+-]*+"
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_UTC_TIME = r"^((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)Z\z"


def parse(text: Column | str) -> Column:
    """Parse JSON that is known to be well formed into a variant. Null input returns null."""
    return F.try_parse_json(text)


def parse_numbers_as_strings(text: Column | str) -> Column:
    """Like ``parse``, but read numbers as strings with their original formatting, such as ``1.50`` or ``1e3``."""
    next_number_pattern = rf'\G((?:{STRING_TOKEN}|[^"0-9-]++)*+)({NUMBER_TOKEN})'
    return parse(F.regexp_replace(text, next_number_pattern, '$1"$2"'))


def get_path(value: Column, path: str) -> Column:
    """Return the value at ``path``, or SQL null if the path does not exist."""
    return value if path == "$" else F.try_variant_get(value, path, "variant")


def exists(value: Column, path: str) -> Column:
    """Check whether the path exists, even if its value is JSON null."""
    return get_path(value, path).isNotNull()


def is_json_null(value: Column, path: str) -> Column:
    return F.is_variant_null(get_path(value, path))


def is_null_or_missing(value: Column, path: str) -> Column:
    return ~exists(value, path) | is_json_null(value, path)


def json_type(value: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; SQL null for a missing value."""
    type_names = F.expr(
        "map('OBJ', 'object', 'ARR', 'array', 'STR', 'string', 'BOO', 'boolean', 'VOI', 'null')"
    )
    type_name = F.try_element_at(
        type_names, F.substring(F.schema_of_variant(value), 1, 3)
    )
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))


def members(value: Column, path: str = "$") -> Column:
    """Extract a JSON object as a map from name to variant. Other types return null."""
    return F.try_variant_get(value, path, "map<string,variant>")


def elements(value: Column, path: str = "$") -> Column:
    """Extract a JSON array as an array of variants. Other types return null."""
    return F.try_variant_get(value, path, "array<variant>")


def member_names(value: Column) -> Column:
    """Return the top-level keys in code-point order, including those whose value is JSON null."""
    return F.sort_array(F.map_keys(members(value)))


def string_only(value: Column, path: str = "$") -> Column:
    """Extract a decoded JSON string. Other types return null instead of being coerced."""
    extracted = get_path(value, path)
    return F.when(F.schema_of_variant(extracted) == "STRING", extracted.cast("string"))


def number_only(value: Column, path: str = "$") -> Column:
    """Extract a JSON number as a double. Numeric strings and booleans return null."""
    extracted = get_path(value, path)
    return F.when(
        ~F.schema_of_variant(extracted).isin("STRING", "BOOLEAN"),
        extracted.try_cast("double"),
    )


def datetime_only(value: Column, path: str = "$") -> Column:
    """The time of an object like ``{"$date": "2024-05-14T09:30:00Z"}``. Bare strings and numbers give null."""
    return F.regexp_extract(
        string_only(value, f"{path}['$date']"), _UTC_TIME, 1
    ).try_cast("timestamp_ntz")


def parse_number(text: Column) -> Column:
    """Parse a JSON number as a double, ignoring surrounding spaces. Invalid input returns null."""
    return F.regexp_extract(F.trim(text), _NUMBER, 0).try_cast("double")


def lenient_number(value: Column, path: str = "$") -> Column:
    """Extract a JSON number or a numeric string as a double."""
    return F.coalesce(number_only(value, path), parse_number(string_only(value, path)))


def lenient_text(value: Column, path: str, max_bytes: int) -> Column:
    """Extract any scalar as a string. JSON null, objects, arrays and text over ``max_bytes`` return null."""
    extracted = get_path(value, path)
    text = extracted.cast("string")
    return F.when(
        json_type(extracted).isin("string", "number", "boolean")
        & (F.octet_length(text) <= max_bytes),
        text,
    )


def depth(text: Column) -> Column:
    """Return the maximum nesting depth of objects and arrays in a JSON string."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        current_depth = acc[0] + F.when(bracket.isin("{", "["), 1).otherwise(-1)
        return F.array(current_depth, F.greatest(current_depth, acc[1]))

    brackets = F.regexp_extract_all(
        F.regexp_replace(text, STRING_TOKEN, ""), F.lit(r"[\[\]{}]"), 0
    )
    return F.aggregate(brackets, F.lit([0, 0]), update_depth)[1]


def nodes(text: Column, enter_arrays: bool = True) -> Column:
    """Flatten a JSON object string into an array of ``(path, is_member, value)``, one per value at any depth.

    Paths join member names with dots and append ``[]`` for array elements. The traversal is breadth-first and
    expands one level per iteration, up to each row's nesting depth.
    """

    def make_node(path: Column, value: Column, is_member: bool = True) -> Column:
        return F.struct(
            path.alias("path"),
            F.lit(is_member).alias("is_member"),
            value.alias("value"),
        )

    def get_member_nodes(prefix: Column, value: Column) -> Column:
        return F.transform(
            F.map_entries(members(value)),
            lambda kv: make_node(F.concat(prefix, kv.key), kv.value),
        )

    def get_children(parent: Column) -> Column:
        candidates = [get_member_nodes(F.concat(parent.path, F.lit(".")), parent.value)]
        if enter_arrays:
            path = F.concat(parent.path, F.lit("[]"))
            candidates.append(
                F.transform(
                    elements(parent.value),
                    lambda item: make_node(path, item, is_member=False),
                )
            )
        return F.coalesce(*candidates, F.array())

    def expand_level(acc: Column, _: Column) -> Column:
        next_level = F.flatten(F.transform(acc.level, get_children))
        return F.struct(
            F.concat(acc.above, acc.level).alias("above"), next_level.alias("level")
        )

    nodes_type = "array<struct<path: string, is_member: boolean, value: variant>>"
    top_level = get_member_nodes(F.lit(""), parse(text))
    initial = F.struct(F.array(), top_level).cast(
        f"struct<above: {nodes_type}, level: {nodes_type}>"
    )
    steps = F.array_repeat(F.lit(0), depth(text) - 1)
    return F.aggregate(
        steps, initial, expand_level, lambda acc: F.concat(acc.above, acc.level)
    )


def member_paths(text: Column, enter_arrays: bool = True) -> Column:
    """Return the path of every member at any depth, in the format used by ``nodes``."""
    return F.filter(nodes(text, enter_arrays), lambda node: node.is_member).path
