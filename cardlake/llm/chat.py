"""Format conversations as training text with a loss mask, using only native Spark expressions.

Each conversation's turns are collected and sorted, consecutive turns with the same role are merged
into one message, and the messages are concatenated::

    <|im_start|>user<|im_sep|>Hello<|im_next|>Anyone?<|im_end|><|im_start|>assistant<|im_sep|>Yes.<|im_end|>

Control strings in the text are escaped with a backslash after their first character, even if they
already have backslashes there. This prevents marker injection and keeps the escaping reversible.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    concat,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from cardlake.errors import SettingsError
from cardlake.functions.sql import named_exprs
from cardlake.llm.columns import Text, bind_once, null_to_empty
from cardlake.operators.ordering import scan_in_slices
from cardlake.sources.scratch import materialize_with_metrics

# Conversations with more characters than this are split into parts. Each turn also counts a fixed overhead.
PART_CHARS = 2**20
_TURN_OVERHEAD_CHARS = 256

_TURN_ORDER = ("turn IS NULL", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Message markers, other special tokens reserved by the tokenizer, and the roles to train on."""

    start: str = "<|im_start|>"
    after_role: str = "<|im_sep|>"
    between_turns: str = "<|im_next|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.controls
        first_chars = set(self._openers)
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in controls
        ):
            raise SettingsError(
                "a control string has no backslash, and the first character of none occurs within any"
            )
        if any(
            sum(other.startswith(control) for other in controls) > 1
            for control in controls
        ):
            raise SettingsError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.after_role, self.between_turns, self.end, *self.reserved

    def escape(self, text: Text) -> Column:
        pattern = "|".join(
            rf"\Q{control[0]}\E(?=\\*+\Q{control[1:]}\E)" for control in self.controls
        )
        return regexp_replace(text, rf"(?=[\Q{self._openers}\E])(?:{pattern})", r"$0\\")

    def unescape(self, text: Text) -> Column:
        pattern = "|".join(
            rf"(?<=\Q{control[0]}\E\\)(?=\\*+\Q{control[1:]}\E)"
            for control in self.controls
        )
        return regexp_replace(text, rf"\\(?:{pattern})", "")

    def render(self, turns: Column) -> Column:
        """Render an ordered array of ``role, text`` turns as a struct of ``text`` and ``loss_spans``."""

        def build_segments(message: Column) -> Column:
            header = concat(
                lit(self.start), self.escape(message["role"]), lit(self.after_role)
            )
            return transform(
                message["texts"],
                lambda text, index: struct(
                    when(index == 0, header)
                    .otherwise(self.between_turns)
                    .alias("lead"),
                    self.escape(text).alias("body"),
                    when(index == size(message["texts"]) - 1, self.end)
                    .otherwise("")
                    .alias("tail"),
                    message["role"].isin(*self.trained_roles).alias("is_trained"),
                ),
            )

        def concat_segments(segments: Column) -> Column:
            texts = transform(
                segments,
                lambda segment: concat(
                    segment["lead"], segment["body"], segment["tail"]
                ),
            )
            return struct(
                array_join(texts, "").alias("text"),
                _compute_loss_spans(segments).alias("loss_spans"),
            )

        return bind_once(
            flatten(transform(_merge_consecutive_turns(turns), build_segments)),
            concat_segments,
        )

    def read_turns(self, text: Text) -> Column:
        """Parse formatted text back into its ``role, text`` turns."""

        def parse_message(header_and_body: Column) -> Column:
            role = self.unescape(substr(header_and_body[0], lit(len(self.start) + 1)))
            texts = split(header_and_body[1], rf"\Q{self.between_turns}\E")
            return transform(
                texts,
                lambda body: struct(
                    role.alias("role"), self.unescape(body).alias("text")
                ),
            )

        messages = array_remove(split(text, rf"\Q{self.end}\E"), "")
        split_messages = transform(
            messages, lambda message: split(message, rf"\Q{self.after_role}\E")
        )
        return flatten(transform(split_messages, parse_message))

    def read_trained(self, text: Text, loss_spans: Column | str) -> Column:
        """Extract the original, unescaped text of each loss span."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                substr(text, span["start"] + 1, span["end"] - span["start"])
            ),
        )

    @property
    def _openers(self) -> str:
        return "".join(sorted({control[:1] for control in self.controls}))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, part, is_whole, text, loss_spans``.

    ``loss_spans`` holds the code point offsets (``start``, exclusive ``end``) of each turn of a trained
    role, excluding markers. A conversation produces one row with ``part`` 0 unless it exceeds
    ``part_chars``. In that case it is split at turn boundaries into parts of about that size, numbered
    in ascending order, so that no task has to hold all of it. Turns are never split or dropped.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are
    kept as repeated turns. A null role or text is treated as empty, and all rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    grouped = _assign_parts(normalized_df, part_chars).groupBy(
        "conv_id", "part", "is_whole"
    )
    sorted_turns_df = grouped.agg(
        *named_exprs(
            turns=f"sort_array(collect_list(struct({', '.join(_TURN_ORDER)})))"
        )
    )
    return sorted_turns_df.select(
        "conv_id", "part", "is_whole", inline(array(template.render(col("turns"))))
    )


def _assign_parts(df: DataFrame, part_chars: int) -> DataFrame:
    """Add ``part`` and ``is_whole`` columns, sorting only the turns of oversized conversations."""
    # Wrap the ID in a struct to make the join key null-safe.
    keyed_df = df.select(
        "*",
        *named_exprs(
            key="struct(conv_id)",
            chars=f"{_TURN_OVERHEAD_CHARS}L + length(role) + length(text)",
        ),
    )
    oversized = materialize_with_metrics(
        keyed_df.groupBy("key")
        .agg(*named_exprs(total="sum(chars)"))
        .filter(f"total > {part_chars}")
    )
    single_part_exprs = [*df.columns, "0L AS part", "true AS is_whole"]
    if not oversized.count:
        return df.selectExpr(*single_part_exprs)
    cumulative_df = scan_in_slices(
        keyed_df.join(oversized.rows, "key", "semi"),
        ["key"],
        _TURN_ORDER,
        running={"reach": "chars"},
    )
    parts_df = cumulative_df.selectExpr(
        *df.columns, f"(reach - chars) DIV {part_chars} AS part", "false AS is_whole"
    )
    return (
        keyed_df.join(oversized.rows, "key", "anti")
        .selectExpr(*single_part_exprs)
        .union(parts_df)
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge each run of consecutive turns with the same role into one ``role, texts`` message."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last_message = get(messages, size(messages) - 1)
        extended_message = last_message.withField(
            "texts", array_append(last_message["texts"], turn["text"])
        )
        new_message = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        return when(
            last_message["role"] == turn["role"],
            concat(F.slice(messages, 1, size(messages) - 1), array(extended_message)),
        ).otherwise(concat(messages, array(new_message)))

    return aggregate(
        turns, array().cast("array<struct<role string, texts array<string>>>"), add_turn
    )


def _compute_loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc["reach"] + length(segment["lead"])
        end = start + length(segment["body"])
        extended_spans = concat(
            acc["spans"], array(struct(start.alias("start"), end.alias("end")))
        )
        spans = when(segment["is_trained"], extended_spans).otherwise(acc["spans"])
        return struct(
            (end + length(segment["tail"])).alias("reach"), spans.alias("spans")
        )

    initial_value = expr(
        "struct(0 AS reach, CAST(array() AS array<struct<start int, end int>>) AS spans)"
    )
    return aggregate(segments, initial_value, add_segment, lambda acc: acc["spans"])
