"""Convert chat logs with tool use into ordered, validated events in canonical JSON.

Logs record tool results in arrival order, and a turn's calls in arbitrary order. For training,
every result must follow its call, and every call must follow the results it depends on. An
argument references another call's result with the value ``{"$result": "<that call's id>"}``.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwright.llm.json_schema import (
    to_canonical_json,
    parse_strict_json,
    require_supported_schema,
    iter_schema_violations,
)
from cartwright.operators.joins import lookup
from cartwright.operators.ordered import OrderedGroups
from cartwright.sources.scratch import materialize, release

MESSAGE_SCHEMA = """
    conv_id BIGINT, turn BIGINT, role STRING, text STRING,
    tool_calls ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING>>, tool_call_id STRING"""
REFERENCE_KEY = "$result"

_EVENT_SCHEMA = """
    conv_id BIGINT, turn BIGINT, message BIGINT, stage INT, index INT, kind STRING, call_id STRING,
    uses ARRAY<STRING>, problems ARRAY<STRING>, json STRING"""
_EVENT_SORT_KEYS = ["turn", "message", "stage", "index"]
_CALL_KEYS = ["conv_id", "call_id"]


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Link tool calls to their results and return one row per event.

    The output has ``conv_id``, ``position``, ``kind``, ``call_id``, ``problems`` and ``json``.
    ``messages`` must have the columns of ``MESSAGE_SCHEMA``, and ``tools`` maps tool names to JSON
    Schemas. An event is a ``message``, a ``tool_call`` or a ``tool_result``. A turn's text comes
    first, then its calls in topological stages, each stage followed by its results.

    Invalid events are kept and flagged in ``problems``. A call may be flagged ``unknown_tool``,
    ``malformed_arguments``, ``invalid_arguments: ...``, ``cyclic_dependency`` (it then sorts last
    in its turn), ``unmet_dependency`` (on a missing, unanswered or later call) or ``unanswered``.
    A result without a call is flagged ``orphan`` and keeps its logged position. When calls or
    results share an id, all but the first are flagged ``duplicate``.

    Input rows are deduplicated, and rows with a null ``conv_id`` are dropped. Null turns sort
    first, messages within a turn are ordered by content hash, and other nulls are preserved.
    Conversations are never collected into a single row or task, so they can be of any length.
    """
    for schema in tools.values():
        require_supported_schema(schema)
    event_schema = StructType.fromDDL(_EVENT_SCHEMA)
    arrow_schema = to_arrow_schema(event_schema)

    def to_event_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                event
                for message in batch.to_pylist()
                for event in _extract_events(message, tools)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    events = materialize(
        messages.where(col("conv_id").isNotNull())
        .select(*StructType.fromDDL(MESSAGE_SCHEMA).names)
        .distinct()
        .withColumn("message", xxhash64(to_json(struct("*"))))
        .mapInArrow(to_event_batches, event_schema)
    )
    linked = materialize(
        _join_calls_and_results(events.withColumn("place", struct(*_EVENT_SORT_KEYS)))
    )
    release(events)

    sort_keys = [
        "turn",
        "message",
        "stage",
        "is_result",
        "index",
        "logged_turn",
        "logged_message",
    ]
    numbered = OrderedGroups(["conv_id"], sort_keys, sized_by=linked).running_sum(
        linked, n=lit(1)
    )
    position = (col("n") - 1).alias("position")
    return numbered.select("conv_id", position, "kind", "call_id", "problems", "json")


def _join_calls_and_results(events: DataFrame) -> DataFrame:
    """Join calls and results by id, give each result its call's sort keys, and flag mismatches."""
    is_call = col("kind") == "tool_call"
    is_result = col("kind") == "tool_result"
    keyed_events = events.where(col("call_id").isNotNull())
    calls = (
        keyed_events.where(is_call)
        .groupBy(*_CALL_KEYS)
        .agg(F.min("place").alias("call"))
    )
    results = (
        keyed_events.where(is_result)
        .groupBy(*_CALL_KEYS)
        .agg(F.min("place").alias("result"))
    )
    # Both sides have one narrow row per id, so each partition's hash table stays small.
    links = calls.join(results.hint("shuffle_hash"), _CALL_KEYS, "full")

    dependencies = events.select("conv_id", "place", explode("uses").alias("call_id"))
    is_met = col("result").isNotNull() & (col("call") <= col("place"))
    unmet_dependencies = (
        lookup(dependencies, links, _CALL_KEYS)
        .where(~is_met.eqNullSafe(True))
        .select("conv_id", "place", lit("unmet_dependency").alias("unmet"))
        .distinct()
    )

    first_position = when(is_call, col("call")).otherwise(col("result"))
    link_problems = array(
        "unmet",
        when(is_call & col("result").isNull(), "unanswered"),
        when(is_result & col("call").isNull(), "orphan"),
        when(first_position != col("place"), "duplicate"),
    )
    sort_position = coalesce(when(is_result, col("call")), "place")
    return (
        lookup(keyed_events, links, _CALL_KEYS)
        .unionByName(events.where(col("call_id").isNull()), allowMissingColumns=True)
        .join(unmet_dependencies, ["conv_id", "place"], "left")
        .select(
            *_CALL_KEYS,
            *(sort_position[name].alias(name) for name in _EVENT_SORT_KEYS),
            is_result.alias("is_result"),
            col("place.turn").alias("logged_turn"),
            col("place.message").alias("logged_message"),
            "kind",
            concat("problems", array_compact(link_problems)).alias("problems"),
            "json",
        )
    )


def _extract_events(message: dict, tools: Mapping[str, Mapping]) -> Iterator[dict]:
    """Yield an event for the message, unless it only contains tool calls, then one per call."""
    base_row = {name: message[name] for name in ("conv_id", "turn", "message")}
    base_row |= {"stage": -1, "index": 0, "problems": []}

    def build_event(kind: str, fields: dict, **columns) -> dict:
        return {
            **base_row,
            "kind": kind,
            "json": to_canonical_json({"type": kind, **fields}),
            **columns,
        }

    calls = [call for call in message["tool_calls"] or [] if call]
    if message["role"] == "tool":
        call_id = message["tool_call_id"]
        yield build_event(
            "tool_result", {"id": call_id, "content": message["text"]}, call_id=call_id
        )
    elif message["text"] or not calls:
        yield build_event(
            "message", {"role": message["role"], "content": message["text"]}
        )

    validated = [_validate_arguments(call, tools) for call in calls]
    stages = _compute_dependency_depths(
        [call["id"] for call in calls], [deps for _, deps, _ in validated]
    )
    for index, (call, (arguments, deps, problems)) in enumerate(zip(calls, validated)):
        yield build_event(
            "tool_call",
            {"id": call["id"], "name": call["name"], "arguments": arguments},
            call_id=call["id"],
            stage=stages.get(index, len(calls)),
            index=index,
            uses=deps if index in stages else [],
            problems=problems if index in stages else [*problems, "cyclic_dependency"],
        )


def _validate_arguments(
    call: dict, tools: Mapping[str, Mapping]
) -> tuple[object, list, list]:
    """Return a call's parsed arguments (raw text if malformed), dependency ids and problems."""
    dependencies = []

    def mask_references(value):
        if isinstance(value, list):
            return [mask_references(element) for element in value]
        if not isinstance(value, dict):
            return value
        if value.keys() == {REFERENCE_KEY} and isinstance(value[REFERENCE_KEY], str):
            dependencies.append(value[REFERENCE_KEY])
            return ...
        return {name: mask_references(member) for name, member in value.items()}

    problems = [] if call["name"] in tools else ["unknown_tool"]
    try:
        arguments = parse_strict_json(call["arguments"] or "{}")
        to_canonical_json(
            arguments
        ).encode()  # A lone surrogate is valid JSON but not valid UTF-8.
        violations = list(
            iter_schema_violations(
                mask_references(arguments), tools.get(call["name"], True)
            )
        )
    except (ValueError, RecursionError):
        return call["arguments"], [], [*problems, "malformed_arguments"]
    return (
        arguments,
        dependencies,
        [*problems, *(f"invalid_arguments: {violation}" for violation in violations)],
    )


def _compute_dependency_depths(
    call_ids: list[str | None], dependencies: list[list[str]]
) -> dict[int, int]:
    """Map call indices to topological depth, omitting calls in or downstream of a cycle."""
    first_index_by_id = {
        call_id: index for index, call_id in reversed(list(enumerate(call_ids)))
    }
    sorter = TopologicalSorter()
    for index, upstream_ids in enumerate(dependencies):
        sorter.add(
            index,
            *(
                first_index_by_id[call_id]
                for call_id in upstream_ids
                if call_id in first_index_by_id
            ),
        )
    with suppress(CycleError):
        sorter.prepare()
    stages, depth = {}, 0
    while ready := sorter.get_ready():
        stages |= dict.fromkeys(ready, depth)
        sorter.done(*ready)
        depth += 1
    return stages
