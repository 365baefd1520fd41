"""Chat formatting by prefix-target expansion, using only built-in Spark SQL functions.

Every assistant turn becomes one training example: all earlier turns are its context, and the loss
mask covers only the reply itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    element_at,
    expr,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from riskloom.errors import require_columns
from riskloom.operators.skew import MAX_SKEWED_KEYS, null_safe_join
from riskloom.runtime import materialize, get_parallelism
from riskloom.settings import ConfigLimit

# Approximate bytes of examples written per task. A conversation's output grows quadratically with
# its length, so conversations that exceed this limit are sharded across multiple tasks.
EXAMPLE_BYTES = ConfigLimit("spark.riskloom.llm.exampleBytes", 64 << 20)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, role, ``separator``, text, ``closing``.

    Within roles and texts, these delimiters, the ``reserved`` strings and the ``escape`` character
    are each replaced by ``escape`` followed by an uppercase letter. This prevents text from
    injecting a turn and is fully reversible.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        controls = self._controls
        if len(self.escape) != 1 or any(self.escape in control for control in controls):
            raise ValueError(
                "The escape must be one character that no control string contains"
            )
        if len(set(controls)) != len(controls) or len(controls) >= len(ascii_uppercase):
            raise ValueError(
                f"Give fewer than {len(ascii_uppercase)} distinct control strings"
            )
        if any(
            not token or token[0] in ascii_uppercase
            for token in [self.escape, *controls]
        ):
            raise ValueError(
                "A control string cannot be empty or begin with a capital letter"
            )
        if any(
            _can_overlap(first, second) for first in controls for second in controls
        ):
            raise ValueError(
                "Control strings that can overlap would make turns ambiguous"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    @property
    def _codes(self) -> list[tuple[str, str]]:
        tokens = (self.escape, *self._controls)
        return [
            (token, self.escape + letter)
            for token, letter in zip(tokens, ascii_uppercase)
        ]

    def escaped(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        for token, escape_sequence in self._codes:
            text = replace(text, lit(token), lit(escape_sequence))
        return text

    def unescaped(self, text: Column) -> Column:
        """Restore text that was encoded by :meth:`escaped`."""
        for token, escape_sequence in reversed(self._codes):
            text = replace(text, lit(escape_sequence), lit(token))
        return text

    def render(self, role: Column, text: Column) -> Column:
        """Format a single turn."""
        opening, separator, closing = map(
            lit, (self.opening, self.separator, self.closing)
        )
        return concat(
            opening, self.escaped(role), separator, self.escaped(text), closing
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted example into an array of (``role``, ``text``) structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(turn, self.separator, 1)
            text = substring_index(
                substring_index(turn, self.separator, -1), self.closing, 1
            )
            return struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        segments = split(formatted, re.escape(self.opening))
        return transform(F.filter(segments, lambda _, index: index > 0), parse_turn)


def _can_overlap(first: str, second: str) -> bool:
    """Return whether an occurrence of ``second`` can start inside ``first``."""
    suffixes = (first[start:] for start in range(first == second, len(first)))
    return any(
        suffix.startswith(second) or second.startswith(suffix) for suffix in suffixes
    )


DEFAULT_TEMPLATE = ChatTemplate()


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trainable_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per reply in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example_no`` (zero-based), ``n_turns``, ``formatted``, and the loss mask
    as ``loss_start`` (zero-based) and ``loss_length``, in code points of ``formatted``. ``is_last``
    flags the longest example of each conversation. With ``keep_unanswered``, a conversation that
    does not end in a reply gets a final example with all of its turns and an empty mask.

    A null role or text is treated as an empty string. Turns are ordered by ``turn`` (nulls last),
    then by role and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces no examples. Long
    conversations are sharded across tasks, but each must still fit in a single row, as its last
    example does.
    """
    require_columns(
        turns.columns, ["conv_id", "turn", "role", "text"], "The table of turns"
    )
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    filled = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    overhead = length(template.render(lit(trainable_role), lit("")))
    sharded = _shard_conversations(
        filled, col("role") == trainable_role, overhead + octet_length("text")
    )
    conversations = sharded.groupBy("conv_id", "share", "shares").agg(
        expr(
            "sort_array(collect_list(struct(isnull(turn), turn, role, text))) AS turns"
        )
    )

    def build_target(turn: Column, index: Column) -> Column:
        is_reply = turn.role == trainable_role
        is_target = is_reply | (lit(keep_unanswered) & (index + 1 == size("turns")))
        return when(
            is_target, struct((index + 1).alias("n_turns"), is_reply.alias("is_reply"))
        )

    rendered = conversations.select(
        "conv_id",
        "share",
        "shares",
        transform("turns", lambda turn: template.render(turn.role, turn.text)).alias(
            "rendered"
        ),
        array_compact(transform("turns", build_target)).alias("targets"),
    )
    examples = rendered.select(
        "*",
        size("targets").alias("n_examples"),
        posexplode("targets").alias("example_no", "target"),
    ).where("example_no % shares = share")
    reply_length = length(element_at("rendered", col("target.n_turns"))) - overhead
    masked = examples.select(
        "conv_id",
        "example_no",
        "target.n_turns",
        array_join(F.slice("rendered", 1, col("target.n_turns")), "").alias(
            "formatted"
        ),
        when(col("target.is_reply"), reply_length).otherwise(0).alias("loss_length"),
        (col("example_no") + 1 == col("n_examples")).alias("is_last"),
    )
    loss_start = length("formatted") - len(template.closing) - col("loss_length")
    return masked.select(
        "conv_id",
        "example_no",
        "n_turns",
        "formatted",
        loss_start.alias("loss_start"),
        "loss_length",
        "is_last",
    )


def _shard_conversations(
    turns: DataFrame, is_reply: Column, turn_bytes: Column
) -> DataFrame:
    """Replicate turns per shard, adding the shard index (``share``) and shard count (``shares``).

    Only the largest conversations are sharded, which bounds the size of the broadcast table. The
    resulting examples do not depend on the shard count.
    """
    spark = turns.sparkSession
    max_shards = 4 * get_parallelism(spark)
    estimated_tasks = (
        F.sum(turn_bytes) / 2 * count_if(is_reply) / EXAMPLE_BYTES.of(spark)
    )
    oversized = (
        turns.groupBy("conv_id").agg(estimated_tasks.alias("work")).where("work > 1")
    )
    largest = oversized.orderBy(desc("work")).limit(MAX_SKEWED_KEYS)
    shard_counts = materialize(
        largest.selectExpr("conv_id", f"least(ceil(work), {max_shards}) shares")
    )
    if shard_counts.isEmpty():
        return turns.repartition("conv_id").selectExpr("*", "0 AS share", "1 AS shares")
    joined = null_safe_join(turns, broadcast(shard_counts), ["conv_id"], "left").fillna(
        1, "shares"
    )
    replicated = joined.withColumn("share", expr("explode(sequence(0, shares - 1))"))
    # Shards are cheap to shuffle but slow to expand, so Spark must not coalesce partitions by size.
    return replicated.repartition(max_shards, "conv_id", "share")


def audit_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Reconstruct conversations from their examples and return checksums for source reconciliation.

    ``n_turns`` and ``turns_sha256`` (role and text of every turn, each followed by a newline) come
    from the last example. ``loss_chars`` and ``loss_sha256`` cover the unescaped text of all loss
    masks, in order. ``formatted_chars`` is the total length of all ``n_examples`` examples.
    """
    formatted = col("formatted")
    loss_text = substring(formatted, col("loss_start") + 1, col("loss_length"))
    parsed = examples.select(
        "conv_id",
        when(col("is_last"), template.parse(formatted)).alias("turns"),
        struct("example_no", template.unescaped(loss_text).alias("text")).alias("loss"),
        length(formatted).alias("chars"),
    )
    lines_sql = "transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n'))"
    conversations = parsed.groupBy("conv_id").agg(
        expr("bigint(max(array_size(turns))) AS n_turns"),
        expr(f"max(sha2(array_join({lines_sql}, ''), 256)) AS turns_sha256"),
        expr("array_join(sort_array(collect_list(loss)).text, '') AS loss"),
        expr("sum(chars) AS formatted_chars"),
        expr("count(*) AS n_examples"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )
