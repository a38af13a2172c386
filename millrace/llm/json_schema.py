"""JSON Schema validation as a single expression, where both the value and the schema are columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    create_map,
    exists,
    flatten,
    format_string,
    left,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from millrace.functions.jsons import elements, get_field, eval_once
from millrace.llm.columns import index_range

_OBJECT_MAP_TYPE = "map<string, variant>"
# Maps the first character of JSON text to its type. Any other character indicates a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# Standard keywords that are not validated. "then" and "else" are omitted because they have no effect
# without "if", as are "minContains" and "maxContains", which need "contains".
_UNSUPPORTED_KEYWORDS = """
    $ref $dynamicRef $recursiveRef allOf anyOf oneOf not if pattern multipleOf prefixItems contains unevaluatedItems
    minProperties maxProperties patternProperties propertyNames dependencies dependentRequired dependentSchemas
    unevaluatedProperties
""".split()


def find_violations(value: Column, schema: Column) -> Column:
    """The sorted ``path:keyword`` of every check that a variant fails, such as ``$.city:required``.

    The keywords are ``type``, ``enum``, ``const``, ``minimum``, ``maximum``, ``exclusiveMinimum``,
    ``exclusiveMaximum``, ``minLength``, ``maxLength``, ``minItems``, ``maxItems``, ``uniqueItems``,
    ``required``, ``properties``, ``additionalProperties`` and ``items``, to any depth. Value and
    schema are walked a level at a time.

    No value passes unchecked: any other constraint on it, or a list as ``items``, is reported as in
    ``$.city:unsupported_keyword:pattern``. Annotations, such as ``title`` and ``format``, check nothing.
    """

    def validate_level(state: Column, _: Column) -> Column:
        violations = concat(
            state["failed"], flatten(transform(state["level"], _validate_node))
        )
        return struct(
            flatten(transform(state["level"], _children)).alias("level"),
            violations.alias("failed"),
        )

    root = array(_node(lit("$"), value, schema))
    initial_state = struct(root, array()).cast(
        "struct<level: array<struct<path: string, value: variant, schema: variant>>, failed: array<string>>"
    )
    max_depth = regexp_count(to_json(schema), lit("[{]")) + 1
    return aggregate(
        index_range(max_depth),
        initial_state,
        validate_level,
        lambda state: sort_array(state["failed"]),
    )


def _node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _children(node: Column) -> Column:
    path = node["path"]
    value = node["value"]
    schema = node["schema"]

    def build_property_node(entry: Column) -> Column:
        declared_schema = get_field(schema, "properties").try_cast(_OBJECT_MAP_TYPE)[
            entry["key"]
        ]
        property_schema = coalesce(
            declared_schema, get_field(schema, "additionalProperties")
        )
        return _node(
            concat_ws(".", path, entry["key"]), entry["value"], property_schema
        )

    def build_element_node(element: Column, index: Column) -> Column:
        return _node(
            format_string("%s[%d]", path, index), element, get_field(schema, "items")
        )

    property_nodes = transform(
        map_entries(value.try_cast(_OBJECT_MAP_TYPE)), build_property_node
    )
    children = coalesce(
        property_nodes, transform(elements(value), build_element_node), array()
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _validate_node(node: Column) -> Column:
    path = node["path"]
    value = node["value"]
    schema = node["schema"]

    def check_constraints(value_json: Column) -> Column:
        type_by_first_char = create_map(
            *(lit(part) for pair in _TYPE_BY_FIRST_CHAR.items() for part in pair)
        )
        json_type = coalesce(
            type_by_first_char[left(value_json, lit(1))], lit("number")
        )
        number = when(json_type == "number", value_json.try_cast("double"))
        actual_types = array_compact(array(json_type, when(number % 1 == 0, "integer")))
        declared_type = get_field(schema, "type")
        allowed_types = coalesce(
            declared_type.try_cast("array<string>"),
            array(declared_type.try_cast("string")),
        )
        failure_conditions = {
            "additionalProperties": to_json(schema) == "false",
            "type": ~arrays_overlap(actual_types, allowed_types),
            "enum": ~exists(
                elements(get_field(schema, "enum")),
                lambda choice: to_json(choice) == value_json,
            ),
            "const": to_json(get_field(schema, "const")) != value_json,
        }
        measures = {
            ("minimum", "maximum"): number,
            ("minLength", "maxLength"): when(
                json_type == "string", length(value.try_cast("string"))
            ),
            ("minItems", "maxItems"): array_size(elements(value)),
        }
        for (min_keyword, max_keyword), measure in measures.items():
            failure_conditions[min_keyword] = measure < get_field(
                schema, min_keyword
            ).try_cast("double")
            failure_conditions[max_keyword] = measure > get_field(
                schema, max_keyword
            ).try_cast("double")
        for keyword, inclusive_keyword, sign in (
            ("exclusiveMinimum", "minimum", 1),
            ("exclusiveMaximum", "maximum", -1),
        ):
            # In older drafts this keyword is a boolean flag that makes the inclusive bound exclusive.
            keyword_json = to_json(get_field(schema, keyword))
            bound = when(
                keyword_json == "true", to_json(get_field(schema, inclusive_keyword))
            ).otherwise(keyword_json)
            failure_conditions[keyword] = sign * number <= sign * bound.try_cast(
                "double"
            )
        elements_json = transform(elements(value), lambda element: to_json(element))
        is_array = json_type == "array"
        requires_unique = to_json(get_field(schema, "uniqueItems")) == "true"
        failure_conditions["uniqueItems"] = when(
            is_array & requires_unique,
            size(array_distinct(elements_json)) < size(elements_json),
        )
        failure_conditions["unsupported_keyword:items"] = (
            is_array & elements(get_field(schema, "items")).isNotNull()
        )
        violations = (
            when(condition, concat(path, lit(f":{keyword}")))
            for keyword, condition in failure_conditions.items()
        )
        return array_compact(array(*violations))

    missing_keys = array_except(
        get_field(schema, "required").try_cast("array<string>"),
        map_keys(value.try_cast(_OBJECT_MAP_TYPE)),
    )
    required_violations = transform(
        coalesce(missing_keys, array()),
        lambda name: format_string("%s.%s:required", path, name),
    )
    keywords = coalesce(map_keys(schema.try_cast(_OBJECT_MAP_TYPE)), array())
    unsupported = F.filter(
        keywords, lambda keyword: keyword.isin(_UNSUPPORTED_KEYWORDS)
    )
    unsupported_violations = transform(
        unsupported,
        lambda keyword: format_string("%s:unsupported_keyword:%s", path, keyword),
    )
    return concat(
        eval_once(to_json(value), check_constraints),
        required_violations,
        unsupported_violations,
    )
