"""Strict parsing of JSON objects."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_replace,
    size,
    when,
)

from tallyard.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "flaw",
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_COLON = r"\s*+:\s*+"
# Number literals that the parser reformats: those with a fraction or exponent, and negative zero.
_LOSSY_NUMBER = (
    r"(?=-0|-?\d++[.eE])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}])"
)
_NEXT_LOSSY_NUMBER = rf'\G((?:[^"]++|{_STRING}(?!{_COLON}{_LOSSY_NUMBER}))*+{_STRING}{_COLON})({_LOSSY_NUMBER})'
# This pattern runs on every message. It starts at the colon, which is much rarer than a quote.
_LOSSY_NUMBER_PREFILTER = r':(?<=["\s]:)\s*+(?:-0|-?\d++[.eE])'


def preserve_number_literals(text: Column) -> Column:
    """Quote JSON member values such as ``1.50`` or ``5e2`` so that parsing keeps them verbatim.

    This does not affect whether the JSON is well formed. Few inputs contain such a number, and
    the rest only incur the prefilter search.
    """
    quoted = regexp_replace(text, _NEXT_LOSSY_NUMBER, '$1"$2"')
    return when(text.rlike(_LOSSY_NUMBER_PREFILTER), quoted).otherwise(text)


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse one JSON object with the given DDL fields. Unwrap it with :func:`get_parsed_value`.

    A field of the wrong type is null and leaves the others intact. The text is parsed inside an
    array because ``from_json`` would otherwise ignore whatever follows the first value, silently
    dropping the second of two batches concatenated on one line.
    """
    wrapped = concat(lit('{"values":['), text, lit('],"ended":true}'))
    schema = f"values array<struct<{fields_ddl}>>, ended boolean, flaw string"
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def get_parsed_value(parsed: Column) -> Column:
    return get(parsed["values"], 0)


def is_flawless(parsed: Column) -> Column:
    """Check whether :func:`parse_object` found exactly one well-formed object matching the schema.

    Text flagged by :func:`may_close_array` can be a false positive. :func:`is_object` is exact.
    """
    is_single_value = parsed["ended"].isNotNull() & size(parsed["values"]).eqNullSafe(1)
    return (
        parsed["flaw"].isNull() & is_single_value & get_parsed_value(parsed).isNotNull()
    )


def may_close_array(text: Column) -> Column:
    """Check whether text might close the wrapper array of :func:`parse_object` undetected.

    That requires a ``]`` at the start, or after an object, a null or whitespace. Any other element
    would mark the record as corrupt. False positives are possible, but false negatives are not.
    """
    return text.contains("]") & text.rlike(r"\](?<![^}l\s]\])")


def is_object(text: Column) -> Column:
    """Check whether text is a single well-formed JSON object, regardless of its fields.

    No trailing content is valid both inside an array and inside an object, so it is parsed in both.
    """
    keys = json_object_keys(concat(lit('{"value":'), text, lit("}")))
    return let(parse_object(text, ""), is_flawless) & keys.isNotNull()


def may_contain_word(text: Column, word: str) -> Column:
    """Check whether a string in JSON text, at any encoding depth, might contain an ASCII word.

    There are no false negatives: the word either appears verbatim or has a Unicode-escaped letter.
    """
    return text.rlike(re.escape(word)) | text.rlike(r"\\u00[2-7]")
