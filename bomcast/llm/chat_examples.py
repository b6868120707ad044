"""Convert chats to prefix-target examples: one per assistant turn, with loss on that reply only.

The module uses only built-in Spark functions. Examples have the following format::

    <s>[SYSTEM]be brief[/SYSTEM][INST]hello[/INST]hi</s>[ROLE]tool[/ROLE]42[/TURN]it is 42</s>

Control tokens in a text or role are escaped with a backslash after their first character:
``[INST]`` becomes ``[\\INST]``, which in turn becomes ``[\\\\INST]``. Escaping prevents turn
injection, is reversible, and leaves all other text unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    flatten,
    isnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from bomcast.operators.shuffles import (
    broadcast_if_small,
    row_size_sql,
    repartition_by_keys,
)
from bomcast.sources.scratch import store_with_metrics

REPLIES_PER_TILE = 256

BOS_TOKEN = "<s>"
# Opening and closing delimiters for each role.
ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
# For other roles, the first two delimiters wrap the role name and the third ends the turn.
FALLBACK_DELIMITERS = ("[ROLE]", "[/ROLE]", "[/TURN]")

_CLOSING_TOKENS = [suffix for _, suffix in ROLE_DELIMITERS.values()] + [
    FALLBACK_DELIMITERS[2]
]
_CONTROL_TOKENS = [
    BOS_TOKEN,
    *_CLOSING_TOKENS,
    *FALLBACK_DELIMITERS[:2],
    *(prefix for prefix, _ in ROLE_DELIMITERS.values() if prefix),
]


def _control_token_pattern(escape_pattern: str) -> str:
    """Build a regex matching the first character of a control token at any escape depth."""
    return "|".join(
        f"({re.escape(first_char)}){escape_pattern}(?=\\\\*+(?:"
        + "|".join(
            re.escape(token[1:]) for token in _CONTROL_TOKENS if token[0] == first_char
        )
        + "))"
        for first_char in "<["
    )


def escape(text: Column) -> Column:
    """Escape all control tokens in the text."""
    return regexp_replace(text, _control_token_pattern(""), r"$1$2\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return regexp_replace(text, _control_token_pattern(r"\\"), "$1$2")


def _render_turn(role: Column, text: Column) -> Column:
    role_start, role_end, turn_end = map(lit, FALLBACK_DELIMITERS)
    prefix = concat(role_start, escape(role), role_end)
    suffix = turn_end
    for name, delimiters in ROLE_DELIMITERS.items():
        prefix = when(role == name, delimiters[0]).otherwise(prefix)
        suffix = when(role == name, delimiters[1]).otherwise(suffix)
    return concat(prefix, escape(text), suffix)


def _replicate_turns_to_tiles(turns: DataFrame, replies_per_tile: int) -> DataFrame:
    """Replicate each turn to every ``tile`` (salt bucket) of its conversation's ``tiles``.

    All turns of a tile go to the same partition. Replies are counted without reading any text.
    """
    n_tiles = ceil(count_if(col("role") == "assistant") / replies_per_tile).alias(
        "tiles"
    )
    long_convs = (
        turns.groupBy(col("conv_id").alias("long_id")).agg(n_tiles).filter("tiles > 1")
    )
    long_convs, metrics = store_with_metrics(
        long_convs, size=f"sum({row_size_sql(long_convs)})"
    )
    if not metrics["size"]:
        return turns.repartition("conv_id").selectExpr("*", "1 AS tiles", "0 AS tile")
    replicated = (
        turns.join(
            broadcast_if_small(long_convs, metrics["size"]),
            expr("conv_id <=> long_id"),
            "left",
        )
        .fillna({"tiles": 1})
        .selectExpr(*turns.columns, "tiles", "explode(sequence(0, tiles - 1)) AS tile")
    )
    return repartition_by_keys(replicated, "conv_id", "tile")


def expand_conversations(
    turns: DataFrame, replies_per_tile: int = REPLIES_PER_TILE
) -> DataFrame:
    """Build training examples from rows of conv_id, turn, role and text.

    The result has conv_id, ``n_turns`` (turns in the example), ``text``, ``trainable`` and the loss
    mask as the zero-based code point range [``loss_start``, ``loss_end``). The mask covers the
    reply but not the EOS token directly after it. ``is_last`` flags the example containing the full
    conversation. If it does not end with an assistant reply, that example has an empty mask and is
    not trainable, but is still emitted so that no turn is lost.

    A null role or text is treated as empty. Turns are sorted by ``turn`` (nulls last), role and
    text, and are not deduplicated. Rows with a null ``conv_id`` form one conversation. Each
    conversation must fit in a single row, because its last example contains every turn.

    Output size is quadratic in conversation length. To limit skew, the examples of a long
    conversation are spread over tiles of about ``replies_per_tile``, expanded by separate tasks.
    """
    if replies_per_tile < 1:
        raise ValueError("replies_per_tile must be at least 1")
    role = coalesce("role", lit(""))
    text = coalesce("text", lit(""))
    turn_struct = struct(isnull("turn"), "turn", role.alias("role"), text.alias("text"))
    conversations = (
        _replicate_turns_to_tiles(
            turns.select("conv_id", "turn", "role", "text"), replies_per_tile
        )
        .groupBy("conv_id", "tiles", "tile")
        .agg(sort_array(collect_list(turn_struct)).alias("turns"))
    )
    rendered = conversations.select(
        "*",
        col("turns.role").alias("roles"),
        transform("turns", lambda turn: _render_turn(turn.role, turn.text)).alias(
            "parts"
        ),
    )
    examples = (
        rendered.select("*", posexplode("roles").alias("index", "role"))
        .filter("pmod(xxhash64(index), tiles) = tile")
        .withColumn("trainable", col("role") == "assistant")
        .withColumn("is_last", col("index") == size("parts") - 1)
        .filter("trainable OR is_last")
        .withColumn(
            "text", expr(f"concat_ws('', '{BOS_TOKEN}', slice(parts, 1, index + 1))")
        )
    )
    eos_length = len(ROLE_DELIMITERS["assistant"][1])
    return examples.selectExpr(
        "conv_id",
        "bigint(index + 1) AS n_turns",
        "text",
        "trainable",
        "bigint(length(text) - if(trainable, length(parts[index]), 0)) AS loss_start",
        f"bigint(length(text) - if(trainable, {eos_length}, 0)) AS loss_end",
        "is_last",
    )


def loss_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        expr("substr(text, int(loss_start + 1), int(loss_end - loss_start))")
    )


def parse_turns(example: Column) -> Column:
    """Parse an example's text into an array of (role, text) structs."""
    split_pattern = "(?<=" + "|".join(map(re.escape, _CLOSING_TOKENS)) + ")"
    parts = split(substr(example, lit(len(BOS_TOKEN) + 1)), split_pattern)
    return transform(array_remove(parts, ""), _parse_turn)


def _parse_turn(part: Column) -> Column:
    def strip_delimiters(prefix: str, suffix: str) -> Column:
        return substr(part, lit(len(prefix) + 1), length(part) - len(prefix + suffix))

    role_and_text = strip_delimiters(FALLBACK_DELIMITERS[0], FALLBACK_DELIMITERS[2])
    role = unescape(substring_index(role_and_text, FALLBACK_DELIMITERS[1], 1))
    text = substring_index(role_and_text, FALLBACK_DELIMITERS[1], -1)
    for name, (prefix, suffix) in ROLE_DELIMITERS.items():
        role = when(part.endswith(suffix), name).otherwise(role)
        text = when(part.endswith(suffix), strip_delimiters(prefix, suffix)).otherwise(
            text
        )
    return struct(role.alias("role"), unescape(text).alias("text"))


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute counts and checksums per conversation, using only its rendered training examples.

    ``n_turns`` counts the turns and ``turns_sha256`` hashes their roles and texts, each followed by
    a newline. ``loss_chars`` and ``loss_sha256`` cover all text in the loss masks, in order.
    ``formatted_chars`` is the total length of all examples.
    """
    aggregated = examples.groupBy("conv_id").agg(
        collect_list(when(col("is_last"), parse_turns(col("text")))).alias("whole"),
        sort_array(collect_list(struct("n_turns", loss_text().alias("text")))).alias(
            "masks"
        ),
        F.sum(length("text")).alias("formatted_chars"),
    )
    turns = flatten("whole")
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    target_text = concat_ws("", "masks.text")
    return aggregated.select(
        "conv_id",
        size(turns).cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length(target_text).cast("long").alias("loss_chars"),
        sha2(target_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
