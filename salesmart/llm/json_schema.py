"""Validate JSON against a per-row JSON Schema in a single column expression.

The value and schema are variants, traversed breadth first as nodes that pair a nested value with
its subschema. These keywords are checked at any depth: `type`, `enum`, `required`, `properties`,
`additionalProperties`, `items`, `minimum`, `maximum`, `minLength`, `maxLength`, `minItems` and
`maxItems`. Annotations such as `description` are ignored. Any other keyword that applies to a
value, such as `$ref` or `pattern`, is reported as an `unsupported_keyword` violation, as is a list
under `items`, so that a partially validated value never passes as valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the first character of a serialized value to its JSON type. Anything else is a number.
_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_MEMBERS = "map<string, variant>"
_ELEMENTS = "array<variant>"
_NODES_TYPE = "array<struct<path string, value variant, schema variant>>"
_VALIDATION_KEYWORDS = """type enum required properties additionalProperties items minimum maximum minLength
    maxLength minItems maxItems""".split()
_ANNOTATIONS = (
    """$schema $id $anchor $comment $defs definitions title description default examples
    deprecated readOnly writeOnly""".split()
)


def find_violations(value: Column, schema_text: Column) -> Column:
    """A variant's sorted faults, such as `$.days: maximum`. A null schema or value has none."""

    def make_state(nodes: Column, violations: Column) -> Column:
        non_null = F.filter(
            nodes, lambda part: F.isnotnull(part.value) & F.isnotnull(part.schema)
        )
        return F.struct(non_null, violations).cast(
            f"struct<parts {_NODES_TYPE}, faults array<string>>"
        )

    def validate_level(acc: Column, _: Column) -> Column:
        violations = F.flatten(F.transform(acc.parts, _validate_node))
        children = F.flatten(F.transform(acc.parts, _get_child_nodes))
        return make_state(children, F.concat(acc.faults, violations))

    # The number of objects in a schema is an upper bound on its depth.
    max_depth = F.coalesce(F.regexp_count(schema_text, F.lit(r"\{")), F.lit(0))
    initial = make_state(
        F.array(_make_node(F.lit("$"), value, F.try_parse_json(schema_text))), F.array()
    )
    return F.sort_array(
        F.aggregate(F.sequence(F.lit(0), max_depth), initial, validate_level).faults
    )


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_keyword(part: Column, name: str, as_type: str) -> Column:
    return F.try_variant_get(part.schema, f"$.{name}", as_type)


def _get_value(part: Column, as_type: str) -> Column:
    return F.try_variant_get(part.value, "$", as_type)


def _validate_node(part: Column) -> Column:
    value_json = F.to_json(part.value)
    type_map = F.create_map(*(F.lit(text) for pair in _TYPES.items() for text in pair))
    json_type = F.coalesce(
        F.try_element_at(type_map, F.substring(value_json, 1, 1)), F.lit("number")
    )
    number = F.when(json_type == "number", _get_value(part, "double"))
    length = F.when(json_type == "string", F.length(_get_value(part, "string")))
    n_items = F.array_size(_get_value(part, _ELEMENTS))
    allowed_types = F.coalesce(
        _get_keyword(part, "type", "array<string>"),
        F.split(_get_keyword(part, "type", "string"), " "),
    )
    is_integer = F.coalesce(number % 1 == 0, F.lit(False))
    is_allowed_integer = is_integer & F.array_contains(allowed_types, "integer")
    # Keep the keyword on the left so that the value is not evaluated when the keyword is absent.
    violated = {
        "not allowed": ~F.try_variant_get(part.schema, "$", "boolean"),
        "type": ~(F.array_contains(allowed_types, json_type) | is_allowed_integer),
        "enum": ~F.exists(
            _get_keyword(part, "enum", _ELEMENTS), lambda x: F.to_json(x) == value_json
        ),
        "minimum": _get_keyword(part, "minimum", "double") > number,
        "maximum": _get_keyword(part, "maximum", "double") < number,
        "minLength": _get_keyword(part, "minLength", "long") > length,
        "maxLength": _get_keyword(part, "maxLength", "long") < length,
        "minItems": _get_keyword(part, "minItems", "long") > n_items,
        "maxItems": _get_keyword(part, "maxItems", "long") < n_items,
    }
    violations = [
        F.when(violated[rule], F.concat(part.path, F.lit(f": {rule}")))
        for rule in violated
    ]
    missing_keys = F.array_except(
        _get_keyword(part, "required", "array<string>"),
        F.map_keys(_get_value(part, _MEMBERS)),
    )
    required_violations = F.transform(
        missing_keys, lambda name: F.format_string("%s.%s: required", part.path, name)
    )
    violation_arrays = (
        F.coalesce(arr, F.array())
        for arr in (required_violations, _find_unsupported_keywords(part))
    )
    return F.concat(F.array_compact(F.array(*violations)), *violation_arrays)


def _find_unsupported_keywords(part: Column) -> Column:
    def is_unsupported(name: Column) -> Column:
        is_tuple_items = (name == "items") & F.isnotnull(
            _get_keyword(part, "items", _ELEMENTS)
        )
        return ~name.isin(*_VALIDATION_KEYWORDS, *_ANNOTATIONS) | is_tuple_items

    names = F.filter(
        F.map_keys(F.try_variant_get(part.schema, "$", _MEMBERS)), is_unsupported
    )
    return F.transform(
        names,
        lambda name: F.format_string("%s: unsupported_keyword %s", part.path, name),
    )


def _get_child_nodes(part: Column) -> Column:
    def make_member_node(entry: Column) -> Column:
        property_schema = F.try_element_at(
            _get_keyword(part, "properties", _MEMBERS), entry.key
        )
        schema = F.coalesce(
            property_schema, _get_keyword(part, "additionalProperties", "variant")
        )
        return _make_node(F.concat_ws(".", part.path, entry.key), entry.value, schema)

    def make_element_node(value: Column, index: Column) -> Column:
        path = F.format_string("%s[%d]", part.path, index)
        return _make_node(path, value, _get_keyword(part, "items", "variant"))

    members = F.transform(F.map_entries(_get_value(part, _MEMBERS)), make_member_node)
    return F.coalesce(
        members, F.transform(_get_value(part, _ELEMENTS), make_element_node), F.array()
    )
