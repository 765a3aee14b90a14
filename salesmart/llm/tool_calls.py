"""Format tool-use conversations: link, order, validate and serialise their messages.

The input log has one row per message, with `conv_id`, `turn`, `role` and `text`. A `tool_call`
message also has `call_id`, `tool`, JSON `arguments` and `depends_on`, which lists the calls whose
results it uses. A `tool_result` message has the `call_id` of the corresponding call.

Only built-in expressions are used. Calls and results are linked and ordered on a narrow projection.
Full messages are shuffled once, by conversation, then joined to their links and numbered within
each partition (a second shuffle is needed if the tools table is too large to broadcast).
Conversations large enough to cause skew are instead numbered across multiple tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.json_schema import find_violations
from salesmart.operators.frames import materialize_and_clean_up, materialize
from salesmart.operators.joins import HotKeys, balanced_lookup
from salesmart.operators.sequences import with_running_totals
from salesmart.session import get_shuffle_partitions

CALL, RESULT = "tool_call", "tool_result"

_COLUMN_TYPES = {
    "turn": "long",
    "role": "string",
    "text": "string",
    "call_id": "string",
    "tool": "string",
    "arguments": "string",
    "depends_on": "array<string>",
}
_SORT_COLUMNS = ["circular", "slot", "call_id", "content"]
_DIAGNOSTIC_COLUMNS = [
    "position",
    "called",
    "many_calls",
    "many_results",
    "needs_unknown",
    "circular",
]
# Sentinel bucket for conversations that are too large for one task.
_OVERSIZED_BUCKET = -1


def format_messages(log: DataFrame, tools: DataFrame) -> DataFrame:
    """Return `conv_id`, `position`, `turn`, `role`, `problems` and `json` per distinct message.

    `tools` has a `name` and a JSON Schema in `parameters`. If a name has several schemas, the
    lexicographically largest is used. Other columns of either table are ignored.

    `position` is the zero-based index in topological order. Messages are ordered by turn, except
    that a result is deferred until after its call, and a call until after the results it depends
    on. Calls in or downstream of a dependency cycle sort last. Null turns sort first, and ties are
    broken by `call_id` and then by message hash. Rows with a null `conv_id` form one conversation.

    `json` has sorted keys, no spaces and no null fields, and numbers in their shortest decimal
    form. Arguments that are not JSON are kept as a string. `problems` lists `no_result`, `no_call`,
    `repeated_call_id`, `several_results`, `unknown_dependency`, `circular_dependency`,
    `unknown_tool`, `unreadable_arguments` and any violations of the tool's schema, including
    `unsupported_keyword` for each schema rule that could not be checked.
    """
    spark = log.sparkSession
    n_buckets = get_shuffle_partitions(spark)
    conv_hash = F.xxhash64("conv_id")
    hot_keys = list(HotKeys(log.select(conv_hash.alias("key"))).salts("key"))
    bucket = F.when(conv_hash.isin(hot_keys), _OVERSIZED_BUCKET).otherwise(
        F.pmod(conv_hash, n_buckets)
    )
    typed_columns = [
        F.col(name).cast(dtype).alias(name) for name, dtype in _COLUMN_TYPES.items()
    ]
    messages = log.select(bucket.cast("int").alias("bucket"), "conv_id", *typed_columns)

    links = materialize_and_clean_up(spark, lambda: _resolve_link_placements(messages))
    ordered = _number_bucketed_messages(messages, links, n_buckets)
    if hot_keys:
        ordered = ordered.unionByName(_number_oversized_conversations(messages, links))
    schemas = tools.groupBy(F.col("name").alias("tool")).agg(
        F.coalesce(F.max("parameters"), F.lit("{}")).alias("parameters")
    )

    is_call = F.col("role") == CALL
    is_result = F.col("role") == RESULT
    arguments = F.col("parsed")
    checks = {
        "no_result": is_call & F.isnull("many_results"),
        "no_call": is_result & F.isnull("many_calls"),
        "repeated_call_id": F.col("many_calls"),
        "several_results": F.col("many_results"),
        "unknown_dependency": is_call & F.col("needs_unknown"),
        "circular_dependency": is_call & F.col("circular"),
        "unknown_tool": is_call & F.isnull("parameters"),
        "unreadable_arguments": is_call & F.isnull(arguments),
    }
    problems = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    output_arguments = F.coalesce(arguments, F.col("arguments").cast("variant"))
    dependencies = F.sort_array(F.array_distinct(F.array_compact("depends_on")))
    fields = F.struct(
        F.when(is_call, output_arguments).alias("arguments"),
        F.when(is_call | is_result, F.col("call_id")).alias("call_id"),
        F.col("text").alias("content"),
        F.when(is_call, dependencies).alias("depends_on"),
        F.col("role"),
        F.when(is_call, F.col("tool")).when(is_result, F.col("called")).alias("tool"),
    )
    return (
        balanced_lookup(
            ordered, schemas, "tool", probe=messages, spread_by=["conv_id", "position"]
        )
        .withColumn("parsed", F.when(is_call, F.try_parse_json("arguments")))
        .select(
            "conv_id",
            "position",
            "turn",
            "role",
            F.concat(problems, find_violations(arguments, F.col("parameters"))).alias(
                "problems"
            ),
            F.to_json(fields, {"ignoreNullFields": "true"}).alias("json"),
        )
    )


def build_transcripts(formatted: DataFrame, messages_per_part: int = 1000) -> DataFrame:
    """Return a JSON array of `messages` and `n_problems` for each `part` of each conversation."""
    part = F.floor(F.col("position") / messages_per_part).alias("part")
    sorted_messages = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    return formatted.groupBy("conv_id", part).agg(
        F.concat(F.lit("["), F.array_join(sorted_messages, ","), F.lit("]")).alias(
            "messages"
        ),
        F.sum(F.size("problems")).alias("n_problems"),
    )


def _link_key(call_id: Column) -> Column:
    """Build a join key from `conv_id` and `call_id`, or null if `call_id` is null."""
    return F.when(
        call_id.isNotNull(),
        F.to_json(F.array(F.col("conv_id").cast("string"), call_id)),
    )


def _make_placement(circular: Column, turn: Column, chain: Column) -> Column:
    """Build a call's placement: its effective `turn` and the `chain` of calls that deferred it."""
    fields = {
        "circular": circular,
        "turn": turn,
        "depth": F.size(chain),
        "chain": chain,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _with_message_keys(messages: DataFrame) -> DataFrame:
    """Add the message hash `content` and, for calls and results with an id, the join key `link`."""
    return messages.withColumns(
        {
            "content": F.xxhash64(F.to_json(F.struct(*_COLUMN_TYPES))),
            "link": F.when(
                F.col("role").isin(CALL, RESULT), _link_key(F.col("call_id"))
            ),
        }
    )


def _resolve_link_placements(messages: DataFrame) -> DataFrame:
    """Return one row per `link` with the placement and diagnostics its calls and results share.

    `many_calls` and `many_results` flag multiple distinct calls or results, and are null when
    there are none.
    """
    linkable = _with_message_keys(messages.dropna(subset="call_id"))
    has_conflict = F.min("content") != F.max("content")
    call_rows = linkable.where(F.col("role") == CALL).drop(
        "text", "arguments", "call_id", "role"
    )
    call_rows = materialize(call_rows)
    calls = call_rows.groupBy("link", "bucket").agg(
        has_conflict.alias("many_calls"),
        F.min("tool").alias("called"),
        _make_placement(
            F.lit(False), F.max("turn"), F.array().cast("array<string>")
        ).alias("place"),
    )
    results = linkable.where(F.col("role") == RESULT).groupBy("link", "bucket")
    results = results.agg(
        has_conflict.alias("many_results"), F.max("turn").alias("answered_at")
    )
    links = materialize(
        calls.join(results.hint("shuffle_hash"), ["link", "bucket"], "full")
    )

    dependency_key = F.explode(
        F.array_compact(F.transform("depends_on", _link_key))
    ).alias("needs")
    edges = call_rows.select("link", "turn", dependency_key).groupBy("link", "needs")
    edges = materialize(edges.agg(F.max("turn").alias("turn")))
    placements = links.dropna(subset="many_calls").select(
        "link", "place", "answered_at"
    )
    constraints = _find_ordering_constraints(edges, placements, "left")
    deferred = _defer_dependent_calls(placements, edges, constraints).select(
        "link", F.col("place").alias("moved_to")
    )
    return (
        links.join(deferred, "link", "left")
        .join(constraints.drop("behind"), "link", "left")
        .withColumn("place", F.coalesce("moved_to", "place").dropFields("chain"))
        .drop("moved_to", "answered_at")
    )


def _find_ordering_constraints(
    edges: DataFrame, placements: DataFrame, how: str
) -> DataFrame:
    """Find calls that may be ordered before one of their dependencies in `placements`.

    `behind` is the earliest placement after all such dependencies. A left join also returns calls
    with a dependency missing from `placements`, flagged as `needs_unknown`.
    """
    upstream = placements.withColumnRenamed("link", "needs")
    chain = F.array_append("place.chain", F.col("needs"))
    circular = F.col("place.circular") | F.array_contains(chain, F.col("link"))
    ready_at = F.greatest("place.turn", "answered_at")
    is_known = F.isnotnull("place")
    is_satisfied = F.coalesce(~circular & (ready_at < F.col("turn")), F.lit(False))
    return materialize(
        balanced_lookup(edges, upstream, "needs", how, spread_by=["link"])
        .where(~is_satisfied)
        .groupBy("link")
        .agg(
            F.max(F.when(is_known, _make_placement(circular, ready_at, chain))).alias(
                "behind"
            ),
            F.bool_or(~is_known).alias("needs_unknown"),
        )
    )


def _defer_dependent_calls(
    placements: DataFrame, edges: DataFrame, constraints: DataFrame
) -> DataFrame:
    """Defer calls past their dependencies until placements converge, and return the deferred calls.

    An already ordered log takes one iteration regardless of dependency depth, and each iteration
    materializes only the deferred calls. A call that appears in its own dependency chain is part
    of a cycle, so it and its downstream calls are not deferred any further.
    """
    should_defer = ~F.col("place.circular") & (
        F.col("behind").dropFields("chain") > F.col("place").dropFields("chain")
    )
    deferred = placements.limit(0)
    while True:
        out_of_order = (
            _upsert_placements(placements, deferred)
            .join(constraints, "link")
            .where(should_defer)
        )
        updates = materialize(
            out_of_order.select("link", F.col("behind").alias("place"), "answered_at")
        )
        if updates.isEmpty():
            return deferred
        deferred = materialize(_upsert_placements(deferred, updates))
        constraints = _find_ordering_constraints(edges, updates, "inner")


def _upsert_placements(placements: DataFrame, updates: DataFrame) -> DataFrame:
    return placements.join(updates, "link", "left_anti").unionByName(updates)


def _with_slots(linked: DataFrame) -> DataFrame:
    """Add sort keys `circular` and `slot`. Within a turn, calls get even steps and results odd."""
    step = 2 * F.col("place.depth") + (F.col("role") == RESULT).cast("int")
    earliest_slot = F.struct(F.col("place.turn").alias("turn"), step.alias("step"))
    return linked.withColumns(
        {
            "circular": F.coalesce("place.circular", F.lit(False)),
            "slot": F.greatest(F.struct("turn", F.lit(0).alias("step")), earliest_slot),
        }
    )


def _number_bucketed_messages(
    messages: DataFrame, links: DataFrame, n_buckets: int
) -> DataFrame:
    """Deduplicate and number the messages of normal-sized conversations.

    The join and the window share one shuffle.
    """
    messages, links = (
        df.where(F.col("bucket") != _OVERSIZED_BUCKET).repartitionById(
            n_buckets, "bucket"
        )
        for df in (messages, links)
    )
    window = Window.partitionBy("conv_id", "bucket").orderBy(*_SORT_COLUMNS)
    rank_columns = {
        "position": F.dense_rank().over(window).cast("long") - 1,
        "copy": F.row_number().over(window) - F.rank().over(window),
    }
    linked = _with_slots(
        _with_message_keys(messages).join(links, ["link", "bucket"], "left")
    )
    deduplicated = linked.withColumns(rank_columns).where(F.col("copy") == 0)
    return deduplicated.select("conv_id", *_COLUMN_TYPES, *_DIAGNOSTIC_COLUMNS)


def _number_oversized_conversations(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Deduplicate and number the messages of oversized conversations.

    Positions are computed on a narrow projection without the message text, then joined back.
    """
    messages, links = (
        df.where(F.col("bucket") == _OVERSIZED_BUCKET).drop("bucket")
        for df in (messages, links)
    )
    messages = _with_message_keys(messages).withColumn(
        "message", F.struct("conv_id", "content")
    )

    def compute_positions() -> DataFrame:
        keys = materialize(
            messages.drop("text", "tool", "arguments", "depends_on").distinct()
        )
        linked = _with_slots(
            balanced_lookup(keys, links, "link", spread_by=["message"])
        )
        narrow = linked.drop("link", "place", "turn", "role").withColumn(
            "one", F.lit(1)
        )
        numbered = with_running_totals(narrow, ["conv_id"], _SORT_COLUMNS, ["one"])
        numbered = numbered.withColumn("position", F.col("running_one") - 1)
        return numbered.select("message", *_DIAGNOSTIC_COLUMNS)

    positions = materialize_and_clean_up(messages.sparkSession, compute_positions)
    deduplicated = messages.dropDuplicates(["message"]).join(positions, "message")
    return deduplicated.select("conv_id", *_COLUMN_TYPES, *_DIAGNOSTIC_COLUMNS)
