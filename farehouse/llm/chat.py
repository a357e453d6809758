"""Render conversations as training text with a loss mask, and parse them back, using only Spark expressions.

    <turn>user<text>Hello<more>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

Consecutive messages with the same role are merged into one turn, separated by `<more>`. A control token inside a role
or text is escaped by inserting a backslash after its `<`, even if it already has backslashes there. Nothing else is
changed, so every message round-trips exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.frames import stored
from farehouse.llm.words import text_or_empty
from farehouse.operators.joins import SkewAwareLookup
from farehouse.operators.running import running_total

OPEN = "<turn>"
BODY = "<text>"
MORE = "<more>"
CLOSE = "</turn>\n"
_CONTROL_TOKEN_SUFFIX = r"(\\*(?:/?turn|text|more)>)"

TURNS_PER_PART = 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + _CONTROL_TOKEN_SUFFIX, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + _CONTROL_TOKEN_SUFFIX, "<$1")


def format_conversations(
    messages: DataFrame,
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `n_parts`, `text` and `loss_spans`.

    A conversation of up to `turns_per_part` messages is one part, regardless of its turn numbers. A longer one is split
    into parts of that size, numbered from 0, so that it is never collected in a single task. Each part is well-formed
    on its own. `loss_spans` holds the `start` and exclusive `end`, in code points, of each `loss_role` message in it.

    Messages are ordered by turn (nulls last), role and text. A null role or text is treated as an empty string,
    duplicate rows are preserved, and all rows with a null `conv_id` form one conversation.
    """
    message = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    parts = _assign_parts(
        messages.select("conv_id", message.alias("said")), turns_per_part
    )
    grouped = parts.groupBy("conv_id", "part", "n_parts").agg(
        F.sort_array(F.collect_list("said")).alias("messages")
    )
    turns = F.col("turns")
    return grouped.withColumn("turns", _merge_same_role(F.col("messages"))).select(
        "conv_id",
        "part",
        "n_parts",
        F.concat_ws("", F.transform(turns, _render_turn)).alias("text"),
        _compute_loss_spans(turns, escape(F.lit(loss_role))).alias("loss_spans"),
    )


def _assign_parts(messages: DataFrame, part_size: int) -> DataFrame:
    """Add `part` and `n_parts`. Only conversations with more than `part_size` messages need to be ranked."""
    single_part_exprs = ["conv_id", "said", "0L AS part", "1L AS n_parts"]
    # Wrap the id in an array for a null-safe join key: arrays compare equal even when they contain nulls.
    keyed = messages.withColumn("key", F.array("conv_id"))
    oversized_keys = stored(
        keyed.groupBy("key").count().where(F.col("count") > part_size).select("key")
    )
    if oversized_keys.isEmpty():
        return messages.selectExpr(*single_part_exprs)

    oversized_lookup = SkewAwareLookup.measured(oversized_keys)
    # The input partition id lets identical messages be spread across ranges. Range boundaries are sampled, so
    # materialize the result to keep them stable.
    partitioned = oversized_lookup.join(
        keyed.withColumn("origin", F.spark_partition_id()), ["key"], "left_semi"
    )
    partitioned = partitioned.repartitionByRange("conv_id", "said", "origin")
    bucketed = stored(
        partitioned.selectExpr(
            "conv_id", "said", "spark_partition_id() AS band", "1L AS one"
        )
    )
    ranked = running_total(bucketed, ["conv_id"], ["said"], F.col("band"), "one")
    parts = ranked.selectExpr(
        "conv_id",
        "said",
        f"(running_total - 1) div {part_size}",
        f"(group_total - 1) div {part_size} + 1",
    )
    return (
        oversized_lookup.join(keyed, ["key"], "left_anti")
        .selectExpr(*single_part_exprs)
        .union(parts)
    )


def _merge_same_role(messages: Column) -> Column:
    def append_message(turns: Column, message: Column) -> Column:
        last_turn = F.try_element_at(turns, F.lit(-1))
        role = escape(message["role"])
        new_texts = F.array(escape(message["text"]))
        is_same_role = last_turn["role"] == role
        previous_turns = F.when(
            is_same_role, F.slice(turns, 1, F.size(turns) - 1)
        ).otherwise(turns)
        texts = F.when(is_same_role, F.concat(last_turn["texts"], new_texts)).otherwise(
            new_texts
        )
        return F.concat(
            previous_turns, F.array(F.struct(role.alias("role"), texts.alias("texts")))
        )

    return F.aggregate(
        messages,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_message,
    )


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(OPEN),
        turn["role"],
        F.lit(BODY),
        F.concat_ws(MORE, turn["texts"]),
        F.lit(CLOSE),
    )


def _compute_loss_spans(turns: Column, loss_role: Column) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def scan_turn(acc: Column, turn: Column) -> Column:
        def scan_text(state: Column, text: Column) -> Column:
            end = state["at"] + F.length(text)
            new_spans = F.concat(
                state["spans"],
                F.array(F.struct(state["at"].alias("start"), end.alias("end"))),
            )
            return make_state(
                end + len(MORE),
                F.when(turn["role"] == loss_role, new_spans).otherwise(state["spans"]),
            )

        body_state = make_state(
            acc["at"] + len(OPEN) + F.length(turn["role"]) + len(BODY), acc["spans"]
        )
        return F.aggregate(
            turn["texts"],
            body_state,
            scan_text,
            lambda state: make_state(
                state["at"] - len(MORE) + len(CLOSE), state["spans"]
            ),
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(turns, make_state(F.lit(0), empty_spans), scan_turn)["spans"]


def parse_messages(text: Column) -> Column:
    """Parse rendered text into each message's original `role` and `text`, reversing the merging and escaping."""

    def parse_turn(role_and_body: Column) -> Column:
        role = unescape(role_and_body[0]).alias("role")
        return F.transform(
            F.split(role_and_body[1], MORE),
            lambda msg: F.struct(role, unescape(msg).alias("text")),
        )

    turns = F.regexp_extract_all(text, F.lit(f"(?s){OPEN}(.*?){CLOSE}"), 1)
    return F.flatten(
        F.transform(F.transform(turns, lambda turn: F.split(turn, BODY)), parse_turn)
    )


def extract_loss_span_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
