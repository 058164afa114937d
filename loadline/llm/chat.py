"""Format conversations, including their tool calls and results, as canonical JSON.

The input consists of three tables:

- turns: ``conv_id``, ``turn``, ``role``, ``text``
- calls: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text), ``depends_on``
  (the ids of the calls whose results it needs)
- results: ``conv_id``, ``call_id``, ``content``

Rows are deduplicated on these columns, and other columns are ignored. All rows with a null
``conv_id`` are treated as one conversation.
"""

import contextlib
import graphlib
import itertools
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    from_json,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from loadline.frames import union_by_name
from loadline.functions.basics import names_where
from loadline.llm.exact_json import canonical, parse
from loadline.llm.rows import broadcast_if_small
from loadline.llm.tool_arguments import check_schema, find_violations
from loadline.operators.ordered import number_rows
from loadline.operators.skew import SLICE_COLUMN
from loadline.session import slice_rows
from loadline.workspace import materialize, materialize_all, materialize_with_cleanup

STEPS_PER_PART = 512

_MAX_LONG = 2**63 - 1
_ORPHAN_RESULT_ERROR = "result without a call"
_CALL_TEMPLATE = (
    '{"role":"assistant","tool_calls":[{"arguments":%s,"id":%s,"name":%s}]}'
)
_STEP_ORDER = ("turn", "is_turn", "level", "call_id", "content")
_VALIDATION_RESULT_TYPE = pa.struct(
    {"canonical": pa.string(), "problems": pa.list_(pa.string())}
)
_LEVELS_TYPE = pa.list_(pa.struct({"call_id": pa.string(), "level": pa.int32()}))


def link_calls(
    calls: DataFrame, results: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    """Return each call with its ``result``, ``level`` and ``problems``, plus any orphan results.

    ``tools`` maps tool names to the JSON schemas of their arguments. Arguments that are valid JSON
    are also returned in ``canonical`` form. The level is the length of the call's longest
    dependency chain within its turn. It is null if the call depends on a cycle, a later turn or an
    unknown id.

    Rows that fail validation are retained. A null id never matches. Distinct calls that share an
    id all get its result. If an id has conflicting results, the lexicographically smallest is used.
    """
    for schema in tools.values():
        check_schema(schema)
    return materialize_with_cleanup(
        calls.sparkSession, lambda: _join_calls_to_results(calls, results, tools)
    )


def format_conversations(
    turns: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    tools: Mapping[str, Mapping],
    steps_per_part: int = STEPS_PER_PART,
) -> DataFrame:
    """Return ``json``, ``n_turns``, ``n_calls`` and ``problems`` per conversation and ``part``.

    A turn's calls precede its text, ordered by level and then id, each followed by its result.
    Null turns, calls without a level and orphan results sort last, and content breaks ties. Null
    roles and texts are written as null, and arguments that are not valid JSON as a string. Texts
    are never truncated, and empty inputs produce no rows.

    Each conversation is one JSON document, and is ``valid`` if none of its parts has a problem.
    The document is split into ``parts`` every ``steps_per_part`` turns and calls, so it does not
    have to fit in one task. Concatenating the parts in order gives the same text for any part size.
    """
    content = struct("role", "text", "name", "arguments", "result", "problems")
    step_struct = struct(
        *_STEP_ORDER,
        *(
            "role",
            "text",
            "name",
            "arguments",
            "canonical",
            "answered",
            "result",
            "problems",
        ),
        array_contains("problems", _ORPHAN_RESULT_ERROR).alias("stray"),
    )
    text_turns = turns.select("conv_id", "turn", "role", "text")
    steps = union_by_name(link_calls(calls, results, tools), text_turns).withColumns(
        {
            "conversation": struct("conv_id"),
            "turn": coalesce("turn", lit(_MAX_LONG)),
            "is_turn": isnull("problems"),
            "level": coalesce("level", lit(_MAX_LONG)),
            "content": xxhash64(to_json(content)),
        }
    )

    def count_steps(predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter("steps", predicate)).cast("long")

    def format_problems(step: Column) -> Column:
        return transform(
            step["problems"], lambda text: concat_ws(": ", step["call_id"], text)
        )

    problems = sort_array(flatten(array_compact(transform("steps", format_problems))))
    prefix = when(col("part") == 0, '{"messages":[').otherwise(",")
    suffix = when(col("part") == col("parts") - 1, "]}").otherwise("")
    return (
        _assign_parts(steps, steps_per_part)
        .groupBy("conv_id", "part", "parts", "valid")
        .agg(sort_array(collect_set(step_struct)).alias("steps"))
        .select(
            *("conv_id", "part", "parts"),
            count_steps(lambda step: step["is_turn"]).alias("n_turns"),
            count_steps(lambda step: ~step["stray"]).alias("n_calls"),
            problems.alias("problems"),
            concat(prefix, arrow_udf(_serialise, "string")("steps"), suffix).alias(
                "json"
            ),
            "valid",
        )
        .withColumn("valid", coalesce("valid", size("problems") == 0))
    )


def split_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a combined turn log into text turns, tool calls and tool results.

    The text of a "tool_call" is a JSON object with ``id``, ``name``, ``arguments`` as a JSON
    string, and optionally ``depends_on``. The text of a "tool_result" has ``id`` and ``content``.
    Fields that cannot be parsed become null, and so surface in the conversation's problems.
    """
    schema = "id string, name string, arguments string, depends_on array<string>, content string"
    parsed = turns.select(
        "conv_id", "turn", "role", from_json("text", schema).alias("body")
    )
    parsed = parsed.select("conv_id", "turn", "role", "body.*").withColumnRenamed(
        "id", "call_id"
    )
    is_call, is_result = (
        col("role").eqNullSafe(role) for role in ("tool_call", "tool_result")
    )
    return (
        turns.where(~is_call & ~is_result),
        parsed.where(is_call),
        parsed.where(is_result),
    )


def _assign_parts(steps: DataFrame, steps_per_part: int) -> DataFrame:
    """Add ``part`` and ``parts``, and set ``valid`` for conversations that may need splitting."""
    large_conversations = _find_large_conversations(steps, steps_per_part)
    single_part = {
        "part": expr("0L"),
        "parts": expr("1L"),
        "valid": expr("boolean(null)"),
    }
    unsplit = steps.join(large_conversations, "conversation", "left_anti").withColumns(
        single_part
    )
    if large_conversations.isEmpty():
        return unsplit
    partitioned = materialize(
        steps.join(large_conversations, "conversation", "left_semi")
        .distinct()
        .repartitionByRange("conversation", *_STEP_ORDER)
        .withColumn(SLICE_COLUMN, spark_partition_id())
    )
    totals = partitioned.groupBy("conversation").agg(
        expr(f"(count(*) - 1) div {steps_per_part} + 1 AS parts"),
        (count(get("problems", 0)) == 0).alias("valid"),
    )
    numbered = number_rows(partitioned, ["conversation"], _STEP_ORDER, "part")
    numbered = numbered.join(broadcast_if_small(materialize(totals)), "conversation")
    return union_by_name(
        unsplit, numbered.withColumn("part", expr(f"(part - 1) div {steps_per_part}"))
    )


def _find_large_conversations(df: DataFrame, limit: int) -> DataFrame:
    sizes = df.groupBy("conversation").count()
    return broadcast_if_small(materialize(sizes.where(col("count") > limit)))


def _join_calls_to_results(
    calls: DataFrame, results: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    @arrow_udf(from_arrow_type(_VALIDATION_RESULT_TYPE))
    def validate_calls(names: pa.Array, arguments: pa.Array) -> pa.Array:
        pairs = zip(names.to_pylist(), arguments.to_pylist())
        return pa.array(
            (_validate_arguments(*pair, tools) for pair in pairs),
            _VALIDATION_RESULT_TYPE,
        )

    calls, deduped_results = materialize_all(
        calls.select("conv_id", "turn", "call_id", "name", "arguments", "depends_on")
        .distinct()
        .withColumns(
            {
                "key": _call_key("call_id"),
                "verdict": validate_calls("name", "arguments"),
            }
        ),
        results.groupBy("conv_id", "call_id", when(isnull("call_id"), col("content")))
        .agg(
            F.min("content").alias("result"),
            (F.min("content") < F.max("content")).alias("clash"),
        )
        .select(
            "conv_id", "call_id", "result", "clash", _call_key("call_id").alias("key")
        )
        .withColumn("answered", lit(True)),
    )
    aggregations = count("*").alias("uses"), F.min("turn").alias("at")
    id_stats = materialize(calls.groupBy("key").agg(*aggregations))
    # Both sides have one row per id here, so a skewed id affects only the final join.
    call_lookup = materialize(
        id_stats.join(_compute_levels(calls, id_stats), "key", "left")
        .hint("shuffle_hash")
        .join(deduped_results.where(isnotnull("key")), "key", "full")
    )
    problem_conditions = {
        "no call id": isnull("call_id"),
        "call id is not unique": col("uses") > 1,
        "unresolved dependency": col("stuck"),
        "no result": isnull("answered"),
        "conflicting results": col("clash"),
    }
    linked_calls = calls.join(
        call_lookup.drop("conv_id", "call_id"), "key", "left"
    ).select(
        *(
            "conv_id",
            "turn",
            "call_id",
            "name",
            "arguments",
            "verdict.canonical",
            "result",
        ),
        isnotnull("answered").alias("answered"),
        when(isnull("stuck"), 0).when(~col("stuck"), col("level")).alias("level"),
        concat("verdict.problems", names_where(problem_conditions)).alias("problems"),
    )
    orphan_results = union_by_name(
        call_lookup.where(isnull("uses")), deduped_results.where(isnull("key"))
    ).select(
        "conv_id",
        "call_id",
        "result",
        "answered",
        lit([_ORPHAN_RESULT_ERROR]).alias("problems"),
    )
    return union_by_name(linked_calls, orphan_results)


def _call_key(id_column: str) -> Column:
    return when(
        isnotnull(id_column), struct("conv_id", col(id_column).alias("call_id"))
    )


def _compute_levels(calls: DataFrame, id_stats: DataFrame) -> DataFrame:
    """Compute the ``level`` of calls with same-turn dependencies; flag unresolved ones ``stuck``.

    A conversation is topologically sorted in a single task if its dependency edges fit, and with
    iterative joins otherwise. Both strategies give the same result.
    """
    turn, dependency_turn = (coalesce(name, lit(_MAX_LONG)) for name in ("turn", "at"))
    is_resolvable = isnotnull("uses") & (dependency_turn <= turn)
    edges = materialize(
        calls.where(isnotnull("key"))
        .select(
            "conv_id",
            "key",
            "turn",
            explode(array_compact("depends_on")).alias("needs"),
        )
        .withColumn("needs", _call_key("needs"))
        .join(id_stats.withColumnRenamed("key", "needs"), "needs", "left")
        .where(~(is_resolvable & (dependency_turn < turn)))
        # Model an unresolvable dependency as a self-loop, so it is handled like any other cycle.
        .select(
            "key",
            when(is_resolvable, col("needs")).otherwise(col("key")).alias("needs"),
        )
        .withColumn("conversation", struct("key.conv_id"))
    )
    large_conversations = _find_large_conversations(
        edges, slice_rows(calls.sparkSession)
    )
    levels = _compute_levels_in_tasks(
        edges.join(large_conversations, "conversation", "left_anti")
    )
    if large_conversations.isEmpty():
        return levels
    return union_by_name(
        levels,
        _compute_levels_by_joins(
            edges.join(large_conversations, "conversation", "left_semi")
        ),
    )


def _compute_levels_in_tasks(waits: DataFrame) -> DataFrame:
    @arrow_udf(from_arrow_type(_LEVELS_TYPE))
    def compute_graph_levels(graphs: pa.Array) -> pa.Array:
        return pa.array(map(_topological_levels, graphs.to_pylist()), _LEVELS_TYPE)

    id_type = waits.schema["key"].dataType["call_id"].dataType
    edge = array("key.call_id", "needs.call_id").cast("array<string>")
    return (
        waits.groupBy(col("key.conv_id").alias("conv_id"))
        .agg(collect_list(edge).alias("graph"))
        .withColumn("levels", compute_graph_levels("graph"))
        .select("conv_id", inline_outer("levels"))
        .withColumn("call_id", col("call_id").cast(id_type))
        .select(
            _call_key("call_id").alias("key"), "level", isnull("level").alias("stuck")
        )
    )


def _topological_levels(waits: list[list[str]]) -> list[tuple[str, int | None]]:
    """Run Kahn's algorithm on (call, dependency) edges. Calls blocked by a cycle get no level."""
    sorter, levels = graphlib.TopologicalSorter(), {}
    for call, dependency in waits:
        sorter.add(call, dependency)
    with contextlib.suppress(graphlib.CycleError):
        sorter.prepare()
    for level, ready in enumerate(iter(sorter.get_ready, ())):
        levels |= dict.fromkeys(ready, level)
        sorter.done(*ready)
    return [(call, levels.get(call)) for call in dict(waits)]


def _compute_levels_by_joins(waits: DataFrame) -> DataFrame:
    """Run Kahn's algorithm with joins. Each iteration resolves the edges to unblocked calls."""
    waits = waits.select("key", "needs", lit(None).cast("int").alias("level"))
    for level in itertools.count(1):
        blocked_calls = (
            waits.where(isnull("level")).select(col("key").alias("busy")).distinct()
        )
        observation = Observation()
        just_resolved = col("level") == level
        is_pending = isnull("level")
        waits = materialize(
            waits.join(blocked_calls, col("needs") == col("busy"), "left")
            .withColumn("level", coalesce("level", when(isnull("busy"), level)))
            .drop("busy")
            .observe(
                observation,
                (bool_or(just_resolved) & bool_or(is_pending)).alias("go_on"),
            )
        )
        if not observation.get["go_on"]:
            break
    is_unresolved = bool_or(isnull("level")).alias("stuck")
    return waits.groupBy("key").agg(F.max("level").alias("level"), is_unresolved)


def _validate_arguments(
    name: str | None, arguments_json: str | None, tools: Mapping[str, Mapping]
) -> tuple[str | None, list[str]]:
    problems = [] if name in tools else ["unknown tool"]
    try:
        value = parse(arguments_json)
    except ValueError:
        return None, [*problems, "arguments are not valid JSON"]
    return canonical(value), [*problems, *find_violations(value, tools.get(name, True))]


def _serialise(parts: pa.Array) -> pa.Array:
    """Serialise each part as comma-separated JSON messages."""
    part_messages = (
        (message for step in part.as_py() for message in _iter_messages(step))
        for part in parts
    )
    return pa.array(map(",".join, part_messages), pa.string())


def _iter_messages(step: dict) -> Iterator[str]:
    if step["is_turn"]:
        yield canonical({"role": step["role"], "content": step["text"]})
    elif not step["stray"]:
        arguments = step["canonical"] or canonical(step["arguments"])
        yield _CALL_TEMPLATE % (
            arguments,
            canonical(step["call_id"]),
            canonical(step["name"]),
        )
    if step["answered"]:
        result = {
            "role": "tool",
            "tool_call_id": step["call_id"],
            "content": step["result"],
        }
        yield canonical(result)
