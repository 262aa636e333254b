"""Reconstruct conversation threads from quoted text and format them as chat turns.

Mail archives and forum dumps often lack reply headers and duplicate each message in the quotes of
later replies. This module uses the quotes to link replies to their parents, then strips them.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from featuresweep.llm.ordering import with_exclusive_prefix_sum
from featuresweep.llm.quotations import parse_message
from featuresweep.llm.texts import as_objects, apply_text_udf
from featuresweep.operators.joins import lookup_join
from featuresweep.sources.workspace import materialize, materialize_with_size

TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_PASSAGE_TYPE = pa.struct({"hash": pa.int64(), "level": pa.int32(), "size": pa.int32()})
_PARSED_MESSAGE_TYPE = pa.struct(
    {"text": pa.string(), "passages": pa.list_(_PASSAGE_TYPE)}
)


def link_conversations(
    messages: DataFrame,
    id_column: str = "message_id",
    time_column: str = "sent_at",
    role_column: str = "role",
    text_column: str = "text",
    scope_column: str | None = None,
    template: str = TURN_TEMPLATE,
) -> DataFrame:
    """Link each message to its parent and number the turns of every conversation.

    A quoted passage is attributed to the earliest message that contains it unquoted, within the
    same scope (e.g. a mailing list or topic) if one is given. A message's parent is the earlier
    message it quotes at the shallowest level, with ties broken by most quoted text and then by
    most recent message. Messages are ordered by time and then id, with null times first.

    Returns one row per message: ``message_id``, ``scope``, ``sent_at``, ``parent_id``,
    ``conversation_id`` (the root message id), ``branch_id``, ``depth``, ``position`` (zero-based,
    by depth and then time, so every reply follows its parent), ``role``, ``text`` (without quotes)
    and ``formatted`` (role and text rendered with ``template``). A message's first reply continues
    its branch, and each later reply starts a new one. Conversations are never collected into a
    single row, regardless of size.

    A message with no matched quotes, or with null or empty text, starts a conversation. Texts are
    not truncated. Null roles become "unknown", and null is treated as its own scope. Rows with a
    null id are dropped, and duplicate ids keep the first row by time, role, text and scope. Other
    columns are ignored, regardless of name. Empty input gives empty output.
    """
    scope = messages[scope_column] if scope_column else lit(None).cast("string")
    df = messages.select(id_column, time_column, role_column, text_column, scope)
    df = df.toDF("id", "sent_at", "role", "text", "scope").where("id IS NOT NULL")
    deduplicated = df.groupBy("id").agg(
        expr("min(struct(sent_at, role, text, scope)) AS row")
    )
    parsed_message = apply_text_udf(
        _parse_messages,
        from_arrow_type(_PARSED_MESSAGE_TYPE).simpleString(),
        "row.text",
    )
    parsed = materialize(
        deduplicated.select(
            "id",
            "row.scope",
            "row.sent_at",
            coalesce("row.role", lit("unknown")).alias("role"),
            parsed_message.text.alias("text"),
            parsed_message.passages.alias("passages"),
        )
    )

    linked = materialize(
        parsed.select("id", "sent_at").join(_find_parents(parsed), "id", "left")
    )
    ordered = with_exclusive_prefix_sum(
        _with_roots(linked).withColumn("one", lit(1)),
        ["root", "depth", "sent_at", "id"],
        "one",
    )
    root_offsets = ordered.where("depth = 0").selectExpr(
        "root", "total_before AS start"
    )
    turns = ordered.join(root_offsets, "root").drop("sent_at").join(parsed, "id")
    return turns.select(
        col("id").alias("message_id"),
        "scope",
        "sent_at",
        "parent_id",
        col("root").alias("conversation_id"),
        coalesce("fork", "root").alias("branch_id"),
        "depth",
        expr("total_before - start AS position"),
        "role",
        "text",
        format_string(template, "role", "text").alias("formatted"),
    )


def assemble_dialogues(turns: DataFrame, max_turns: int = 64) -> DataFrame:
    """Group linked messages into dialogues in which each turn replies to the previous one.

    Returns one row per conversation branch and ``part`` of at most ``max_turns`` turns, so each
    message appears in exactly one row. ``messages`` lists the turns, ``text`` is the formatted
    chat, and ``answers_id`` is the parent of the first turn, if any.
    """
    if max_turns < 1:
        raise ValueError("A dialogue must hold at least one turn.")
    message = struct("message_id", "role", "text").alias("message")
    sorted_turns = sort_array(
        collect_list(struct("depth", "parent_id", message, "formatted"))
    )
    group_keys = ["scope", "conversation_id", "branch_id", "part"]
    grouped = turns.withColumn("part", expr(f"depth DIV {max_turns}")).groupBy(
        group_keys
    )
    return grouped.agg(sorted_turns.alias("turns")).selectExpr(
        *group_keys,
        "turns[0].parent_id AS answers_id",
        "turns.message AS messages",
        "array_join(turns.formatted, '') AS text",
    )


def _parse_messages(texts: pa.Array) -> pa.Array:
    return pa.array(list(map(parse_message, as_objects(texts))), _PARSED_MESSAGE_TYPE)


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Find parents by joining quotes to originals. One original per passage prevents fan-out."""
    passages = parsed.selectExpr(
        "struct(sent_at, id) AS message", "scope", "inline(passages)"
    )
    passages = passages.withColumn("hash", xxhash64("scope", "hash"))
    originals = (
        passages.where("level = 0")
        .groupBy("hash")
        .agg(F.min("message").alias("original"))
    )
    quotes = lookup_join(passages.where("level > 0"), originals, "hash").where(
        "original < message"
    )
    candidates = quotes.groupBy("message.id", "level", "original").agg(
        F.sum("size").alias("size")
    )
    parent_expr = "max(struct(-level, size, original)).original.id AS parent_id"
    return candidates.groupBy("id").agg(expr(parent_expr))


def _with_roots(linked: DataFrame) -> DataFrame:
    """Add each message's ``root``, ``depth`` and nearest ``fork`` on the path to the root.

    A fork is any reply other than its parent's first. Uses pointer jumping, which doubles the
    distance covered on each iteration.
    """
    replies = linked.where("parent_id IS NOT NULL").groupBy("parent_id")
    first_replies = replies.agg(expr("min(struct(sent_at, id)).id")).toDF(
        "continued_id", "id"
    )
    paths = linked.join(first_replies, "id", "left").selectExpr(
        *linked.columns,
        "if(continued_id IS NULL, id, NULL) AS fork",
        "coalesce(parent_id, id) AS root",
        "bigint(parent_id IS NOT NULL) AS depth",
        "parent_id IS NULL AS arrived",
    )
    while True:
        paths, n_unresolved = materialize_with_size(paths, "int(NOT arrived)")
        if not n_unresolved:
            return paths.drop("arrived")
        ancestors = paths.selectExpr(
            "id AS root", "struct(fork, root, depth, arrived) AS up"
        )
        unresolved = paths.where("NOT arrived").join(ancestors, "root")
        update_exprs = [
            "coalesce(fork, up.fork)",
            "up.root",
            "depth + up.depth",
            "up.arrived",
        ]
        paths = paths.where("arrived").union(
            unresolved.selectExpr(*linked.columns, *update_exprs)
        )
