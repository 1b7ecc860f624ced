"""Build pairs for preference tuning: a shared prompt and two completions with loss masks."""

import base64
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    expr,
    floor,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from spokecast.llm import arrays, frames, spans
from spokecast.llm.arrays import Columns
from spokecast.llm.vocabularies import read_vocabulary
from spokecast.operators.frames import with_columns_evaluated_once

SIDES = ("chosen", "rejected")
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for this family of byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A part is skewed when its distinct turn count exceeds this multiple of `part_turns`.
SKEW_TURNS_PER_NUMBER = 4

_PART_KEY = ["conv_id", "part"]
_NULL_SENTINEL = -(1 << 63)


class ChatTemplate(NamedTuple):
    """The format of a chat turn: `opener`, role, newline, text, `closer`, newline."""

    opener: str = "<|im_start|>"
    closer: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


CHATML = ChatTemplate()


def format_preferences(pairs: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Split conversations `chosen` and `rejected`, arrays of (`role`, `text`), where they diverge.

    Adds `prompt_turns`, the length of their longest common prefix of turns, and `prompt`, the
    rendered prefix. Each side gets its remaining turns as `<side>_completion`, and
    `<side>_loss_spans`: the character spans to train on, covering the trained role's texts and
    closing markers. A pair `is_trainable` if both sides have at least one loss span.

    Null conversations and texts are treated as empty, and null roles as `missing_role`. Identical
    conversations have empty completions. Rows are formatted independently and are never dropped or
    truncated.
    """
    return _format_pairs(pairs, template, has_parted=lit(False))


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, part_turns: int = 1_000
) -> DataFrame:
    """Apply `format_preferences` to rows of `conv_id`, `side` (in `SIDES`), `turn`, `role`, `text`.

    Each output row is one `part` of a pair, starting at turn number `part * part_turns`. A typical
    pair fits in one row, while very long pairs are split so that no task has to hold one in full.
    Concatenate the parts in order to get the full prompt and completions.

    Rows are deduplicated. Turns are ordered by turn number, role and text, with null turn numbers
    first in part 0. Each distinct turn with a null `conv_id` forms its own pair.

    A part skewed by repeated or null turn numbers is split further into buckets of about
    `part_turns` turns, with one row per bucket, identified by `share`. Turns with the same number
    are assigned to buckets by hash. All other parts have `share` 0.
    """
    part = zeroifnull(expr(f"turn div {part_turns:d}")).alias("part")
    turns = _with_turn_bucket(
        turns.select("conv_id", "side", "turn", "role", "text", part), part_turns
    )
    multipart_ids = frames.stored(
        turns.filter("part != 0 OR share != 0").select("conv_id").distinct()
    )
    chosen, rejected = (_clean_turns(side, template) for side in SIDES)
    differing_parts = _collect_turns(
        turns.join(multipart_ids, "conv_id", "left_semi")
    ).filter(chosen != rejected)
    position = struct("part", "share")
    divergence_points = frames.stored(
        differing_parts.groupBy("conv_id").agg(F.min(position).alias("parting"))
    )
    parts = _collect_turns(turns).join(divergence_points, "conv_id", "left")
    return _format_pairs(parts, template, position > col("parting")).drop("parting")


def _with_turn_bucket(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add the bucket id `share`, ordered by turn number and equal for identical turns on both sides."""
    skew_threshold = SKEW_TURNS_PER_NUMBER * part_turns
    # A row count rules out skew for most parts without reading the text column.
    part_counts = turns.filter(col("conv_id").isNotNull()).groupBy(*_PART_KEY).count()
    large_parts = frames.stored(part_counts.filter(col("count") > skew_threshold))
    if large_parts.isEmpty():
        return turns.withColumn("share", lit(0).cast("long"))

    numbered = turns.withColumn("number", coalesce("turn", lit(_NULL_SENTINEL)))
    content_hash = xxhash64("role", "text")
    tie_count = col("tied")
    part_window = Window.partitionBy(*_PART_KEY)
    by_number = numbered.join(large_parts, _PART_KEY, "left_semi").groupBy(
        *_PART_KEY, "number"
    )
    turn_stats = by_number.agg(count_distinct(content_hash).alias("tied")).withColumns(
        {
            "earlier": F.sum(tie_count).over(part_window.orderBy("number")) - tie_count,
            "crowded": F.sum(tie_count).over(part_window) > skew_threshold,
        }
    )
    with_stats = numbered.join(
        frames.stored(turn_stats.filter("crowded")), [*_PART_KEY, "number"], "left"
    )
    bucket = floor((col("earlier") + pmod(content_hash, tie_count)) / part_turns)
    return with_stats.select(*turns.columns, zeroifnull(bucket).alias("share"))


def _collect_turns(turns: DataFrame) -> DataFrame:
    turn_struct = struct("turn", "role", "text")

    def collect_sorted_turns(side: str) -> Column:
        side_turns = sort_array(collect_set(when(col("side") == side, turn_struct)))
        return transform(side_turns, lambda turn: turn.dropFields("turn")).alias(side)

    fallback_key = when(col("conv_id").isNull(), turn_struct).alias("apart")
    return (
        turns.groupBy(*_PART_KEY, "share", fallback_key)
        .agg(*map(collect_sorted_turns, SIDES))
        .drop("apart")
    )


def _format_pairs(
    pairs: DataFrame, template: ChatTemplate, has_parted: Column
) -> DataFrame:
    turn_cols = {side: frames.temp_column_name() for side in SIDES}
    prefix_len_col = frames.temp_column_name()
    cleaned = with_columns_evaluated_once(
        pairs, {turn_cols[side]: _clean_turns(side, template) for side in SIDES}
    )
    turns_match = zip_with(*turn_cols.values(), lambda a, b: a.eqNullSafe(b))
    prefix_len = (array_position(array_append(turns_match, False), False) - 1).cast(
        "int"
    )
    with_prefix = with_columns_evaluated_once(
        cleaned, {prefix_len_col: when(has_parted, 0).otherwise(prefix_len)}
    )

    prompt = F.slice(turn_cols["chosen"], 1, col(prefix_len_col))
    columns = {
        "prompt_turns": col(prefix_len_col),
        "prompt": _render_turns(prompt, template),
    }
    for side in SIDES:
        completion = F.slice(
            turn_cols[side], col(prefix_len_col) + 1, size(turn_cols[side])
        )
        columns[f"{side}_completion"] = _render_turns(completion, template)
        columns[f"{side}_loss_spans"] = _loss_spans(completion, template)
    is_trainable = least(*(size(f"{side}_loss_spans") for side in SIDES)) > 0
    formatted = with_prefix.withColumns(columns).withColumn(
        "is_trainable", is_trainable
    )
    return formatted.drop(prefix_len_col, *turn_cols.values())


def tokenize_preferences(
    formatted: DataFrame,
    ranks_file: str = DEFAULT_RANKS,
    template: ChatTemplate = CHATML,
) -> DataFrame:
    """Add `prompt_ids`, `<side>_ids` and `<side>_mask` to the result of `format_preferences`.

    The mask is true for tokens inside the loss spans. The template's opener and closer get the two
    ids after the rank file's end-of-text id. Turns are encoded separately, so no token crosses a
    span boundary, and special tokens that appear inside a message are encoded as ordinary text.
    """
    lines = map(bytes.split, read_vocabulary(ranks_file).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {template.opener: len(ranks) + 1, template.closer: len(ranks) + 2}
    encoding = tiktoken.Encoding(
        "chat",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    broadcast_encoding = frames.share(formatted, encoding)
    prompt_turns = col("prompt_turns")
    # Send each turn to the Python worker only once, and leave the rendered text in the JVM.
    inputs = {
        "size": sum(
            map(octet_length, ("prompt", *(f"{side}_completion" for side in SIDES)))
        ),
        "prompt": _clean_turns(F.slice("chosen", 1, prompt_turns), template),
        **{
            side: _clean_turns(
                F.slice(side, prompt_turns + 1, array_size(side)), template
            )
            for side in SIDES
        },
    }
    side_fields = ", ".join(
        f"{side}_ids array<int>, {side}_mask array<boolean>" for side in SIDES
    )
    encode = partial(_encode_pairs, encoding=broadcast_encoding, template=template)
    return frames.with_arrow_columns(
        formatted, inputs, encode, f"prompt_ids array<int>, {side_fields}"
    )


def _clean_turns(turns: Column | str, template: ChatTemplate) -> Column:
    def clean_turn(turn: Column) -> Column:
        role = make_valid_utf8(coalesce(turn["role"], lit(template.missing_role)))
        text = make_valid_utf8(coalesce(turn["text"], lit("")))
        return struct(role.alias("role"), text.alias("text"))

    return coalesce(transform(turns, clean_turn), array())


def _turn_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.opener), turn["role"], lit("\n"))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render(turn: Column) -> Column:
        return concat(
            _turn_header(turn, template), turn["text"], lit(f"{template.closer}\n")
        )

    return concat_ws("", transform(turns, render))


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def make_accumulator(length: Column, loss_spans: Column) -> Column:
        return struct(
            length.cast("long").alias("length"),
            loss_spans.cast(spans.SPANS_TYPE).alias("spans"),
        )

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(_turn_header(turn, template))
        end = start + F.length(turn["text"]) + len(template.closer)
        updated_spans = concat(acc["spans"], array(spans.span(start, end)))
        is_trained = turn["role"] == template.trained_role
        return make_accumulator(
            end + 1, when(is_trained, updated_spans).otherwise(acc["spans"])
        )

    return aggregate(turns, make_accumulator(lit(0), array()), add_turn)["spans"]


def _encode_pairs(
    _: pa.Array,
    prompts: pa.Array,
    *sides: pa.Array,
    encoding: Broadcast,
    template: ChatTemplate,
) -> Columns:
    encode = partial(_encode_turns, encoding=encoding.value, template=template)
    columns = {"prompt_ids": encode(prompts)[0]}
    for side, completions in zip(SIDES, sides):
        columns[f"{side}_ids"], columns[f"{side}_mask"] = encode(completions)
    return columns


def _encode_turns(
    conversations: pa.Array, encoding: tiktoken.Encoding, template: ChatTemplate
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the token ids and loss mask for each list of turns."""
    encode_text = partial(encoding.encode_to_numpy, disallowed_special=())
    special_ids = map(encoding.encode_single_token, (template.opener, template.closer))
    opener, closer = (np.array([token_id], np.uint32) for token_id in special_ids)
    encode_header = cache(lambda role: np.append(opener, encode_text(f"{role}\n")))
    newline = encode_text("\n")

    roles, texts = (field.to_pylist() for field in conversations.flatten().flatten())
    turns = (
        (encode_header(role), encode_text(text), closer, newline)
        for role, text in zip(roles, texts)
    )
    segments = [segment for turn in turns for segment in turn]
    is_trained = np.array([role == template.trained_role for role in roles], bool)
    segment_mask = np.outer(is_trained, [False, True, True, False])

    lengths = np.array([len(segment) for segment in segments], np.int64)
    turn_offsets = arrays.lengths_to_offsets(conversations.value_lengths().to_numpy())
    offsets = arrays.lengths_to_offsets(
        lengths.reshape(segment_mask.shape).sum(axis=1)
    )[turn_offsets]
    ids = np.concatenate([np.empty(0, np.uint32), *segments])
    mask = np.repeat(segment_mask, lengths)
    return pa.ListArray.from_arrays(offsets, ids), pa.ListArray.from_arrays(
        offsets, mask
    )
