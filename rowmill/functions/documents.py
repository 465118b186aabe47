"""SQL helpers for parsing payloads of unknown schema into VARIANT values and querying them."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    VariantType,
)

from rowmill.functions.numbers import is_protected, restore_numbers
from rowmill.functions.sql import SENTINEL, all_of, bind, literal

# Cheap prefilters on the raw ``payload`` text. False positives are possible, false negatives not.
MAY_HAVE_EMPTY_ARRAY = r"(payload RLIKE r'\[\s*+\]')"
MAY_HAVE_NULL_AMONG_OBJECTS = r"(contains(payload, 'null') AND payload RLIKE r'(?:\[|\}\s*+,)\s*+null\s*+(?:\]|,\s*+[{n])')"
MAY_HAVE_BAD_ELEMENT = r"""(payload RLIKE r'\[\s*+[^{\]]|\}\s*+,\s*+(?!\{|"\w++":)')"""
MAY_YIELD_NO_ROWS = r"(payload RLIKE r'\[\s*+[^{]')"
MAY_HAVE_FRACTION = r"(payload RLIKE r'[:,\[]\s*+(?:-0|-?\d++[.eE])')"

# Spark infers, plans and compiles types recursively, so deep nesting is slow and can overflow the
# stack. Records nested deeper than this are rewritten as shallow surrogate payloads.
MAX_TYPED_DEPTH = 40
# VARIANT parsing is also recursive. This depth fits in a task's default stack, but reading such a
# value as text, or reading a sibling key with special characters, needs a larger one: -Xss8m.
_MAX_VARIANT_DEPTH = 2000
_UNLIMITED = 2**31 - 1

# Keys supported by the ``variant_get`` path syntax. Other keys fall back to a map lookup.
_PATH_SAFE_KEY = re.compile(r"\w[\w .-]*")


@dataclass(frozen=True)
class VariantPath:
    """A path into a VARIANT value. Its properties return SQL expressions that read the path.

    ``VariantPath("doc")["client"]["os"].text`` reads the key ``os`` of the object ``client``. Keys
    are case-sensitive. A missing path or a type mismatch evaluates to NULL.
    """

    base: str
    path: str = "$"

    def __getitem__(self, key: str) -> VariantPath:
        if _PATH_SAFE_KEY.fullmatch(key):
            return VariantPath(self.base, f'{self.path}["{key}"]')
        return VariantPath(f"try_element_at({self.members}, {literal(key)})")

    def cast(self, type_name: str) -> str:
        """Cast the value using Spark's rules, which also coerce the string "7" to an integer."""
        return (
            f"try_variant_get({self.base}, {literal(self.path)}, {literal(type_name)})"
        )

    def checked(self, data_type: DataType) -> str:
        """Cast to a scalar type only if the JSON type matches. Any value can be cast to string."""
        if isinstance(data_type, VariantType):
            return f"try_parse_json({restore_numbers(f'to_json({self.value})')})"
        value = self.cast(data_type.simpleString())
        json_type = f"schema_of_variant({self.value})"
        is_protected_number = is_protected(self.text)
        if isinstance(data_type, StringType):
            return restore_numbers(value)
        if isinstance(data_type, IntegralType):
            type_matches = f"{json_type} = 'BIGINT' OR {is_protected_number}"
        elif isinstance(data_type, NumericType):
            type_matches = (
                f"{json_type} NOT IN ('STRING', 'BOOLEAN') OR {is_protected_number}"
            )
        elif isinstance(data_type, BooleanType):
            type_matches = f"{json_type} = 'BOOLEAN'"
        else:
            return value
        # Evaluate the cast first, because it rejects objects and arrays without traversing them.
        return f"IF({value} IS NOT NULL AND ({type_matches}), {value}, NULL)"

    @property
    def value(self) -> str:
        """The value as a VARIANT. JSON null is preserved; only a missing path is SQL NULL."""
        return self.base if self.path == "$" else self.cast("variant")

    @property
    def text(self) -> str:
        """The decoded string, or JSON text for any other type."""
        return self.cast("string")

    @property
    def members(self) -> str:
        return self.cast("map<string,variant>")

    @property
    def elements(self) -> str:
        return self.cast("array<variant>")

    @property
    def is_present(self) -> str:
        return f"({self.value} IS NOT NULL)"

    @property
    def is_filled(self) -> str:
        """Whether the path exists and its value is not JSON null."""
        return f"({self.is_present} AND NOT is_variant_null({self.value}))"

    @property
    def is_object(self) -> str:
        return f"({self.cast('struct<>')} IS NOT NULL)"

    @property
    def length(self) -> str:
        """The array length, computed without copying the elements."""
        return f"array_size({self.cast('array<struct<>>')})"

    @property
    def is_array(self) -> str:
        return f"({self.length} IS NOT NULL)"


def parser_options(for_variant: bool) -> str:
    """Return JSON parser options that allow single quotes, unquoted keys and any size, not NaN."""
    return (
        "'allowSingleQuotes', 'true', 'allowUnquotedFieldNames', 'true', "
        f"'allowNonNumericNumbers', 'false', 'maxNumLen', '{_UNLIMITED}', "
        f"'maxStringLen', '{_UNLIMITED}', "
        f"'maxNestingDepth', '{_MAX_VARIANT_DEPTH if for_variant else _UNLIMITED}'"
    )


def parse_document(json_expr: str = "payload") -> str:
    """Build SQL that parses ``payload``, or a ``json_expr`` derived from it, into a VARIANT.

    Evaluates to NULL unless the input is a single JSON object. A valid record that exceeds the
    VARIANT depth limit fails the job instead of being treated as malformed.
    """
    # Spark stops parsing after the first value and would ignore trailing content. To detect it,
    # wrap the payload in an array that must end with the payload's own hash.
    checksum = "xxhash64(payload)"
    document = VariantPath("get(sealed, 0)")
    trailer = VariantPath("get(sealed, 1)")
    is_single_object = f"{trailer.cast('bigint')} = {checksum} AND {document.is_object}"
    is_valid = bind(
        "skimmed",
        f"from_json(concat('[', payload, ',{{\"{SENTINEL}\":', {checksum}, '}}]'), "
        f"'array<struct<`{SENTINEL}`: bigint>>', map({parser_options(False)}))",
        f"get(skimmed, 0) IS NOT NULL AND get(skimmed, 1).`{SENTINEL}` = {checksum}",
    )
    depth_error = (
        "raise_error('too deep to be read value by value: ' || left(payload, 200))"
    )
    return bind(
        "sealed",
        f"from_json(concat('[', {json_expr}, ',', {checksum}, ']'), 'array<variant>', "
        f"map({parser_options(True)}))",
        f"CASE WHEN {is_single_object} THEN {document.value} "
        f"WHEN octet_length(payload) > {_MAX_VARIANT_DEPTH} AND {is_valid} THEN {depth_error} END",
    )


def is_too_deep() -> str:
    """Build a SQL predicate for whether ``payload`` is nested deeper than ``MAX_TYPED_DEPTH``.

    The regex only runs on the few payloads with enough brackets. It consumes everything within the
    depth limit, so a remaining opening bracket means the limit is exceeded.
    """
    token_pattern = r"""[^\[\]{}"']++|"(?:[^"\\]++|\\.)*+"?|'(?:[^'\\]++|\\.)*+'?"""
    shallow_pattern = f"(?:{token_pattern})*+"
    for _ in range(MAX_TYPED_DEPTH):
        shallow_pattern = rf"(?:{token_pattern}|[\[{{]{shallow_pattern}(?:[\]}}]|\z))*+"
    too_deep_pattern = literal(rf"\A{shallow_pattern}[\[{{]")
    bracket_count = (
        "octet_length(payload) - octet_length(replace(replace(payload, '{'), '['))"
    )
    prefilters = [
        f"{bound} > {MAX_TYPED_DEPTH}"
        for bound in ("octet_length(payload) div 2", bracket_count)
    ]
    return all_of([*prefilters, f"payload RLIKE {too_deep_pattern}"])


def branches_contain_only_objects(root: str) -> str:
    """Build a SQL predicate for whether a VARIANT's branching arrays contain only objects.

    Assumes the value is within ``MAX_TYPED_DEPTH``. Traverses array elements breadth-first; a
    non-object node yields NULL, which ``flatten`` propagates to the final result.
    """
    arrays = f"array_compact(map_values({VariantPath('node').cast('map<string,array<variant>>')}))"
    children = f"flatten(transform(nodes, node -> flatten({arrays})))"
    levels = f"sequence(0, {MAX_TYPED_DEPTH // 2})"
    return f"(aggregate({levels}, array({root}), (nodes, level) -> {children}) IS NOT NULL)"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key. For VARIANT, this can only be set per session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
