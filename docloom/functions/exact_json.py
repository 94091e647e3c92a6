"""Lossless editing and comparison of JSON as variants.

A variant rounds numbers with an exponent or more than 38 digits, and loses unpaired surrogates. ``parse`` masks both
as strings tagged with a sentinel, and ``write`` restores them. The sentinel is a Unicode noncharacter. Occurrences of
it in the input are masked in the same way, so document content cannot collide with a masked value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docloom.functions import json_read
from docloom.functions.json_read import NUMBER_TOKEN, STRING_TOKEN

_MARK, _MARK_ESCAPE = "\ufdd0", "ufdd0"
_LOSSY_NUMBER = r"-?(?:[0-9.]{39}|[0-9][0-9.]*+[eE])[0-9.eE+-]*+"
_MAY_BE_LOSSY = rf"[0-9](?:[eE][-+]?[0-9]++(?![\w\"])|[0-9.]{{38}})|\\u[dDfF]|{_MARK}"
_SAFE_ESCAPE = rf"\\ud[89ab]..\\ud[c-f]..|\\(?!ud[89a-f]|{_MARK_ESCAPE})."
_UP_TO_LOSSY_ESCAPE = rf"(?i)\G((?:[^\\]++|{_SAFE_ESCAPE})*+)\\"
_UP_TO_LOSSY_NUMBER = rf'\G((?:{STRING_TOKEN}|[^"0-9-]++|(?!{_LOSSY_NUMBER}){NUMBER_TOKEN})*+)({_LOSSY_NUMBER})'
_NUMBER_PARTS = rf'^(?:"{_MARK}#)?(-?)([0-9]++)\.?([0-9]*+)[eE]?([-+0-9]*+)'


def parse(text: Column | str) -> Column:
    """Parse well-formed JSON into a masked variant for editing. To read values, use ``json_read.parse`` instead."""
    escaped = _replace(text, _MARK, f"\\{_MARK_ESCAPE}")
    parts = F.split(F.regexp_replace(escaped, _UP_TO_LOSSY_ESCAPE, f"$1{_MARK}"), _MARK)
    normalized_parts = F.transform(
        parts, lambda part, i: F.when(i == 0, part).otherwise(_lower_escape(part))
    )
    masked = F.regexp_replace(
        F.array_join(normalized_parts, _MARK), _UP_TO_LOSSY_NUMBER, f'$1"{_MARK}#$2"'
    )
    return json_read.parse(
        F.coalesce(F.when(F.rlike(text, F.lit(_MAY_BE_LOSSY)), masked), text)
    )


def write(value: Column | str) -> Column:
    """Serialize a variant from ``parse``, or a map or array of them, to JSON."""
    return unmask_json(F.to_json(value))


def unmask_json(masked_json: Column) -> Column:
    """Restore the original values in JSON assembled from the ``to_json`` output of masked variants."""
    return _replace(
        F.regexp_replace(masked_json, f'"{_MARK}#([^"]*+)"', "$1"), _MARK, "\\"
    )


def mask_string(string: Column | str) -> Column:
    """Mask a plain string, such as a member name, to match its form inside a variant from ``parse``."""
    return _replace(F.lit(string), _MARK, _MARK + _MARK_ESCAPE)


def unmask_string(string: Column) -> Column:
    return _replace(string, _MARK + _MARK_ESCAPE, _MARK)


def json_equals(left: Column, right: Column) -> Column:
    """Compare the ``to_json`` output of two variants from ``parse`` for null-safe JSON equality.

    Variants serialize with sorted keys, uniform escapes and no trailing zeros, so equal values produce identical
    strings unless they contain masked numbers. Those are compared token by token.
    """

    def tokenize(masked_json: Column) -> Column:
        tokens = F.regexp_extract_all(
            masked_json, F.lit(rf'{STRING_TOKEN}|{NUMBER_TOKEN}|[^"0-9-]++'), 0
        )
        return F.transform(
            tokens,
            lambda token: F.coalesce(
                F.when(token.rlike(_NUMBER_PARTS), _normalize_number(token)), token
            ),
        )

    return left.eqNullSafe(right) | (
        F.concat_ws("", left, right).contains(_MARK)
        & tokenize(left).eqNullSafe(tokenize(right))
    )


def _normalize_number(number: Column) -> Column:
    """Return a number's canonical form: its sign, significant digits and the position of the leading digit."""
    sign, integer, fraction, exponent = (
        F.regexp_extract(number, _NUMBER_PARTS, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer, fraction), F.lit("0"))
    exponent_value = F.when(exponent == "", 0).otherwise(
        exponent.try_cast("decimal(36,0)")
    )
    magnitude = exponent_value + F.length(digits) - F.length(fraction)
    return F.when(digits == "", "0").otherwise(
        F.concat(sign, F.rtrim(digits, F.lit("0")), F.lit("e"), magnitude)
    )


def _lower_escape(text: Column) -> Column:
    return F.overlay(text, F.lower(F.left(text, F.lit(len(_MARK_ESCAPE)))), 1)


def _replace(text: Column | str, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
