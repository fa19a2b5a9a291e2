"""Format conversations with tool calls as canonical JSON.

A turn has a ``conv_id``, a ``turn`` number, a ``role`` and a ``text``. Two roles have JSON payloads:

- ``tool_call``: one call or an array of calls, ``{"id", "name", "arguments", "depends_on"}``, where ``arguments``
  is an object or a JSON-encoded object, and ``depends_on`` lists the IDs of calls that must come first;
- ``tool_result``: ``{"call_id", "content"}``.

Logs record results in arrival order. This module hash-joins calls and results on call ID, sorts each turn's
calls topologically, and places each result directly after its call.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    from_json,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    try_parse_json,
    variant_get,
    when,
    xxhash64,
)

from skytally.llm.json_schema import schema_violations
from skytally.llm.spans import let
from skytally.sources.scratch import ScratchFolder, broadcast_if_small

CALL_ROLE = "tool_call"
RESULT_ROLE = "tool_result"

_CALLS_SCHEMA = "ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING, depends_on: ARRAY<STRING>>>"
_RESULT_SCHEMA = "call_id STRING, content STRING"
_CALL_KEY = ["conversation", "call_id"]


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Mapping], turns_per_part: int = 1024
) -> DataFrame:
    """Serialize each conversation, validating every call's arguments against its JSON Schema in ``tools``.

    Returns ``conv_id``, ``part``, ``piece``, ``n_messages``, ``n_calls``, ``n_linked`` (calls matched to a result),
    ``problems`` (sorted), ``valid`` and ``json``: ``{"messages":[...]}`` with recursively sorted keys and no
    whitespace. To bound row size, each range of ``turns_per_part`` turn numbers forms a ``part``. A part that
    still exceeds that many rows because of duplicate turn numbers is hash-partitioned into ``piece`` rows.

    Validation errors are reported without dropping any messages. The first call and first result with a given ID
    are linked; later ones are flagged as duplicates. Calls in a dependency cycle follow the others in input order,
    and malformed JSON is kept as a plain message. Identical rows are deduplicated, ties in ``turn`` are broken by
    a hash of role and text, and null turns sort first. A null text is treated as empty, a null role as ``unknown``,
    and all rows with a null ``conv_id`` as one conversation.
    """
    scratch = ScratchFolder(turns.sparkSession, "tool-calls")
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    turns = turns.select(
        struct("conv_id").alias("conversation"),
        struct("turn", xxhash64(role, text).alias("tie"), lit(0).alias("rank")).alias(
            "place"
        ),
        role.alias("role"),
        text.alias("text"),
    )
    parsed = turns.withColumns(
        {
            "calls": when(
                col("role") == CALL_ROLE,
                array_compact(from_json("text", _CALLS_SCHEMA)),
            ),
            "result": when(
                col("role") == RESULT_ROLE, from_json("text", _RESULT_SCHEMA)
            ),
        }
    )
    has_calls = coalesce(size("calls"), lit(0)) > 0
    has_result = col("result.call_id").isNotNull()
    calls = scratch.store("calls", _validate_calls(parsed.filter(has_calls), tools))
    results = scratch.store(
        "results", parsed.filter(has_result).select("conversation", "place", "result.*")
    )
    links = scratch.store("links", _index_calls_and_results(calls, results)).hint(
        "shuffle_hash"
    )
    entries = [
        _plain_entries(parsed.filter(~has_calls & ~has_result)),
        _call_entries(calls, links),
        _result_entries(results, links),
        _dependency_entries(calls, links),
    ]
    return _serialize_entries(
        reduce(DataFrame.unionByName, entries), turns, turns_per_part, scratch
    )


def _validate_calls(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per call, ranked within its turn, with its JSON ``message`` and validation ``problems``."""
    ordered = turns.select(
        "conversation", "place", _topological_order(col("calls")).alias("calls")
    )
    calls = ordered.select(
        "conversation",
        "place",
        size("calls.placed").alias("n_placed"),
        posexplode(concat("calls.placed", "calls.waiting")).alias("rank", "call"),
    ).withColumn("arguments", try_parse_json(coalesce("call.arguments", lit("{}"))))
    name = col("call.name")
    arguments = col("arguments")
    errors = when(arguments.isNull(), lit(["malformed arguments"]))
    for tool, schema in tools.items():
        errors = errors.when(name == tool, schema_violations(arguments, schema, tool))
    raw_arguments = variant_get(
        to_variant_object(array("call.arguments")), "$[0]", "variant"
    )
    call = _sorted_struct(
        arguments=coalesce(arguments, raw_arguments), id=col("call.id"), name=name
    )
    cycle_errors = _collect_problems(
        {"cyclic dependency": col("rank") >= col("n_placed")}
    )
    return calls.select(
        "conversation",
        col("call.id").alias("call_id"),
        col("place").withField("rank", col("rank")).alias("place"),
        "call.depends_on",
        to_json(_sorted_struct(role=lit("assistant"), tool_calls=array(call))).alias(
            "message"
        ),
        concat(errors.otherwise(lit(["unknown tool"])), cycle_errors).alias("problems"),
    )


def _topological_order(calls: Column) -> Column:
    """Topologically sort one turn's calls, level by level, using Kahn's algorithm.

    Returns a struct with the sorted calls in ``placed`` and any calls blocked by a cycle in ``waiting``.
    """

    def process_level(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return coalesce(
                arrays_overlap(call.depends_on, state.waiting.id), lit(False)
            )

        def advance(ready: Column) -> Column:
            blocked = F.filter(state.waiting, is_blocked)
            return _sorted_struct(
                moved=size(ready) > 0,
                placed=concat(state.placed, ready),
                waiting=blocked,
            )

        return when(
            state.moved,
            let(F.filter(state.waiting, lambda call: ~is_blocked(call)), advance),
        ).otherwise(state)

    return aggregate(
        calls,
        _sorted_struct(moved=lit(True), placed=F.slice(calls, 1, 0), waiting=calls),
        process_level,
    )


def _index_calls_and_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the positions of the first call and the first result for each call ID in a conversation."""
    first_calls = (
        calls.filter("call_id IS NOT NULL")
        .groupBy(*_CALL_KEY)
        .agg(F.min("place").alias("called"))
    )
    first_results = results.groupBy(*_CALL_KEY).agg(F.min("place").alias("answered"))
    return first_calls.join(first_results.hint("shuffle_hash"), _CALL_KEY, "left")


def _plain_entries(turns: DataFrame) -> DataFrame:
    message = to_json(_sorted_struct(content=col("text"), role=col("role")))
    problems = _collect_problems(
        {f"malformed {role}": col("role") == role for role in (CALL_ROLE, RESULT_ROLE)}
    )
    return _entries(turns, "plain", col("place"), message, problems)


def _call_entries(calls: DataFrame, links: DataFrame) -> DataFrame:
    problems = _collect_problems(
        {
            "call without id": col("call_id").isNull(),
            "duplicate call": col("place") != col("called"),
            "call without result": col("answered").isNull(),
        }
    )
    linked = calls.join(links, _CALL_KEY, "left")
    return _entries(
        linked, "call", col("place"), col("message"), concat("problems", problems)
    )


def _result_entries(results: DataFrame, links: DataFrame) -> DataFrame:
    is_linked = col("place") == col("answered")
    message = to_json(
        _sorted_struct(
            content=coalesce("content", lit("")),
            role=lit("tool"),
            tool_call_id=col("call_id"),
        )
    )
    problems = _collect_problems(
        {
            "result without call": col("called").isNull(),
            "duplicate result": ~is_linked,
            "result before call": col("place.turn") < col("called.turn"),
        }
    )
    position = when(is_linked, col("called")).otherwise(col("place"))
    kind = when(is_linked, "linked").otherwise("stray")
    return _entries(
        results.join(links, _CALL_KEY, "left"), kind, position, message, problems
    )


def _dependency_entries(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Flag dependencies on calls that are missing or first made in a later turn, using entries with a null message."""
    dependencies = calls.select(
        "conversation", "place", explode("depends_on").alias("call_id")
    )
    unmet = dependencies.join(links, _CALL_KEY, "left").filter(
        "called IS NULL OR (called.turn, called.tie) > (place.turn, place.tie)"
    )
    return _entries(
        unmet, "note", col("place"), lit(None).cast("string"), lit(["unmet dependency"])
    )


def _entries(
    df: DataFrame,
    kind: Column | str,
    position: Column,
    message: Column,
    problems: Column,
) -> DataFrame:
    """Project ``df`` onto the common entry schema.

    Entries sort by ``place`` and then ``kind``, which puts a ``linked`` result directly after its ``call``.
    """
    columns = (
        position.alias("place"),
        lit(kind).alias("kind"),
        message.alias("message"),
        problems.alias("problems"),
    )
    return df.select("conversation", *columns)


def _serialize_entries(
    entries: DataFrame, turns: DataFrame, turns_per_part: int, scratch: ScratchFolder
) -> DataFrame:
    part = floor(coalesce("place.turn", lit(0)) / turns_per_part).alias("part")
    piece_counts = turns.groupBy("conversation", part).agg(
        ceil(count("*") / turns_per_part).alias("n_pieces")
    )
    oversized_parts = broadcast_if_small(
        scratch.store("crowded", piece_counts.filter("n_pieces > 1"))
    )
    piece = pmod("place.tie", coalesce("n_pieces", lit(1))).alias("piece")
    messages = array_compact("entries.message")
    problems = sort_array(array_distinct(flatten("entries.problems")))
    return (
        entries.select("*", part)
        .join(oversized_parts, ["conversation", "part"], "left")
        .groupBy("conversation", "part", piece)
        .agg(
            sort_array(
                collect_set(struct("place", "kind", "message", "problems"))
            ).alias("entries")
        )
        .select(
            "conversation.conv_id",
            "part",
            "piece",
            size(messages).alias("n_messages"),
            size(F.filter("entries.kind", lambda kind: kind == "call")).alias(
                "n_calls"
            ),
            size(F.filter("entries.kind", lambda kind: kind == "linked")).alias(
                "n_linked"
            ),
            problems.alias("problems"),
            (size(problems) == 0).alias("valid"),
            concat(lit('{"messages":['), array_join(messages, ","), lit("]}")).alias(
                "json"
            ),
        )
    )


def _sorted_struct(**fields: Column) -> Column:
    return struct(*(fields[name].alias(name) for name in sorted(fields)))


def _collect_problems(conditions: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, problem) for problem, condition in conditions.items()))
    )
