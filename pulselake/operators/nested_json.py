"""Operators that traverse arbitrarily nested JSON documents.

Spark expressions cannot recurse, so documents of unknown depth are processed one at a time in
Python Arrow UDFs. These accept any valid document, including those Spark's parser rejects for
nesting depth or duplicate keys, and skip nulls and malformed JSON.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    format_string,
    inline,
    lit,
    map_entries,
    parse_json,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from pulselake.functions import json_values
from pulselake.functions.json_tokens import MalformedJson, content, tokenize

# Matches word boundaries inside a camelCase name.
_WORD_START = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=.)(?=[A-Z][a-z])", re.DOTALL)

_LITERAL_LEAVES = {
    "true": ("boolean", None, "true"),
    "false": ("boolean", None, "false"),
    "null": ("null", None, None),
}

_LEAVES_SCHEMA = "array<struct<leaf_path:string,leaf_kind:string,leaf_number:double,leaf_text:string>>"
_ARROW_LEAF = pa.struct(
    {
        "leaf_path": pa.string(),
        "leaf_kind": pa.string(),
        "leaf_number": pa.float64(),
        "leaf_text": pa.string(),
    }
)
_RENAMED_SCHEMA = (
    "struct<normalized_json:string,member_names:string,member_count:bigint>"
)
_ARROW_RENAMED = pa.struct(
    {
        "normalized_json": pa.string(),
        "member_names": pa.string(),
        "member_count": pa.int64(),
    }
)


def leaves(documents: DataFrame, json_column: str, keep: Sequence[str]) -> DataFrame:
    """Flatten JSON objects or arrays into one row per leaf, with a path such as ``a.b[0].c``.

    Leaves with the same path are all retained, including those from duplicate keys.
    """

    @arrow_udf(_LEAVES_SCHEMA)
    def list_leaves(json_strings: pa.Array) -> pa.Array:
        return pa.array(
            _walk_valid_json(_extract_leaves, json_strings), pa.list_(_ARROW_LEAF)
        )

    return documents.select(*keep, inline(list_leaves(json_column)))


def shallow_leaves(
    documents: DataFrame, json_column: str, keep: Sequence[str], max_depth: int
) -> DataFrame:
    """Flatten JSON like :func:`leaves`, up to ``max_depth`` levels and without a Python UDF.

    A container beyond that depth is returned as a single leaf with the container's JSON type.
    """
    path, node = col("leaf_path"), col("node")

    def build_child(child_path: Column, value: Column) -> Column:
        return struct(child_path.alias("leaf_path"), value.alias("node"))

    members = transform(
        map_entries(try_variant_get(node, "$", "map<string,variant>")),
        lambda member: build_child(
            concat_ws(".", path, member["key"]), member["value"]
        ),
    )
    items = transform(
        try_variant_get(node, "$", "array<variant>"),
        lambda item, index: build_child(
            concat_ws("", path, format_string("[%d]", index)), item
        ),
    )
    root_path = lit(None).cast("string").alias("leaf_path")
    nodes = documents.select(*keep, root_path, parse_json(json_column).alias("node"))
    for _ in range(max_depth):
        nodes = nodes.select(
            *keep, inline(coalesce(members, items, array(build_child(path, node))))
        )
    value = col("value")
    return nodes.withColumn("value", to_json(node)).select(
        *keep,
        path,
        json_values.kind(value).alias("leaf_kind"),
        json_values.number(value).alias("leaf_number"),
        when(value.isin("true", "false"), value)
        .otherwise(json_values.string(value))
        .alias("leaf_text"),
    )


def parse_failure_reason(text: Column) -> Column:
    """Classify a Spark parse failure as ``malformed``, ``repeated_member`` or ``beyond_limits``.

    Spark rejects valid JSON that has duplicate keys or exceeds its depth or size limits.
    """

    @arrow_udf("string")
    def classify_failures(json_strings: pa.Array) -> pa.Array:
        return pa.array(
            map(_parse_failure_reason, json_strings.to_pylist()), pa.string()
        )

    return classify_failures(text)


def snake_case(name: str) -> str:
    """``lastNight5MinHigh`` becomes ``last_night5_min_high`` and ``avgHRV`` becomes ``avg_hrv``."""
    return _WORD_START.sub("_", name).lower()


def rename_members(
    documents: DataFrame,
    json_column: str,
    keep: Sequence[str],
    rename: Callable[[str], str] = snake_case,
) -> DataFrame:
    """Rename every key in each JSON document, keeping the last value when keys collide.

    Returns the rewritten document, its distinct keys and its member count.
    Scalar values keep their original JSON text.
    """

    @arrow_udf(f"array<{_RENAMED_SCHEMA}>")
    def rewrite_batch(json_strings: pa.Array) -> pa.Array:
        @cache
        def rename_key(quoted_key: str) -> _MemberName:
            name = rename(content(quoted_key))
            return _MemberName(name, f"{json.dumps(name)}:")

        results = _walk_valid_json(
            lambda text: [_serialise_renamed(_parse_and_rename(text, rename_key))],
            json_strings,
        )
        return pa.array(results, pa.list_(_ARROW_RENAMED))

    return documents.select(*keep, inline(rewrite_batch(json_column)))


class _MemberName(NamedTuple):
    name: str
    spelling: str


def _walk_valid_json(
    walk: Callable[[str], list], json_strings: pa.Array
) -> Iterator[list]:
    for text in json_strings.to_pylist():
        try:
            yield walk(text or "")
        except MalformedJson:
            yield []


def _parse_failure_reason(text: str) -> str:
    seen_keys, has_duplicates = [set()], False
    try:
        for name, token in tokenize(text):
            if name:
                has_duplicates |= content(name) in seen_keys[-1]
                seen_keys[-1].add(content(name))
            if token is None:
                seen_keys.pop()
            elif token in "[{":
                seen_keys.append(set())
    except MalformedJson:
        return "malformed"
    return "repeated_member" if has_duplicates else "beyond_limits"


def _extract_leaves(text: str) -> list[tuple[str, str, float | None, str | None]]:
    """Extract all leaves. Full paths are built only for leaves, to keep deep nesting cheap."""
    leaf_rows, path_segments, stack = [], [], []
    for name, token in tokenize(text):
        if token is None:
            stack.pop()
            continue
        if stack:
            depth, indices = stack[-1]
            segment = (
                ("." if depth else "") + content(name) if name else f"[{next(indices)}]"
            )
            path_segments[depth:] = [segment] if segment else []
        if token in "[{":
            stack.append((len(path_segments), count()))
        elif stack:
            leaf_rows.append(("".join(path_segments), *_parse_leaf(token)))
    return leaf_rows


def _parse_leaf(token: str) -> tuple[str, float | None, str | None]:
    if token[0] == '"':
        return "string", None, content(token)
    return _LITERAL_LEAVES.get(token) or ("number", float(token), None)


def _parse_and_rename(text: str, rename_key: Callable[[str], _MemberName]) -> list:
    """Parse a document into a single-element list, renaming keys and leaving scalars as raw text."""
    stack = [[]]
    for name, token in tokenize(text):
        if token is None:
            stack.pop()
            continue
        node = {} if token == "{" else [] if token == "[" else token
        if name:
            stack[-1][rename_key(name)] = node
        else:
            stack[-1].append(node)
        if node is not token:
            stack.append(node)
    return stack[0]


def _serialise_renamed(stack: list) -> tuple[str, str, int]:
    """Return the JSON text, distinct keys and member count of a :func:`_parse_and_rename` result."""
    fragments, names = [], []
    while stack:
        match node := stack.pop():
            case str():
                fragments.append(node)
            case list():
                body = [part for item in node for part in (",", item)]
                stack += reversed(["[", *body[1:], "]"])
            case dict():
                names += [key.name for key in node]
                body = [part for key in node for part in (",", key.spelling, node[key])]
                stack += reversed(["{", *body[1:], "}"])
    return "".join(fragments), ",".join(sorted(set(names))), len(names)
