"""Per-participant chat template rendering, implemented with DataFrame functions only.

A multi-party conversation yields one training example per participant. That participant's turns
take the assistant role and contribute to the loss; the other participants become named users and
their turns are masked.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmill.llm.texts import text_or_empty
from deedmill.operators.sequences import with_running_aggregates

TURNS_PER_EXAMPLE = 512
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Role headers and delimiters, ChatML by default. ``%s`` in ``user`` is the speaker name."""

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name=%s\n"
    assistant: str = "<|im_start|>assistant\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"


def render_per_participant(
    turns: DataFrame,
    *,
    template: ChatTemplate = ChatTemplate(),
    system_speaker: str = "system",
    turns_per_example: int = TURNS_PER_EXAMPLE,
    key: str = "conv_id",
    order: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    Returns ``key``, ``part``, ``perspective`` (the participant), ``n_turns``, the rendered ``text``
    and ``loss_spans``: the ``start`` and exclusive ``end`` offsets, in code points, of each of the
    participant's turns, including the end-of-turn marker. All other text is masked. Spans are
    computed from lengths rather than by string search, so a turn that contains template markers
    cannot shift them. Other input columns are ignored.

    Conversations longer than ``turns_per_example`` turns are split into chunks, with ``part``
    numbered from 0. Each chunk starts with the most recent system message and is rendered for the
    participants who speak in it. This keeps every turn without requiring a single row or task to
    hold a very large conversation.

    ``system_speaker`` is not a participant, so system-only conversations produce no rows. Turns are
    sorted by ``order``, nulls last, with ties broken by speaker and text; duplicate rows are kept
    as separate turns. Null text is treated as empty, a null speaker becomes the participant
    ``unknown``, and all turns with a null key form one conversation.
    """
    if turns_per_example < 1:
        raise ValueError("an example has at least one turn")
    normalized_df = turns.select(
        F.col(key).alias("id"),
        F.col(order).isNull().alias("unordered"),
        F.col(order).alias("turn"),
        F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        text_or_empty(text).alias("content"),
    )
    chunks_df = _chunk_conversations(normalized_df, system_speaker, turns_per_example)
    participants = F.array_remove(F.array_distinct("turns.speaker"), system_speaker)
    examples_df = chunks_df.select(
        "*", F.explode(participants).alias("perspective")
    ).withColumn(
        "messages",
        F.transform(
            "turns", lambda turn: _render_message(turn, template, system_speaker)
        ),
    )
    rendered = F.transform(
        "messages",
        lambda message: F.concat(message.head, message.body, F.lit(template.separator)),
    )
    return examples_df.select(
        F.col("id").alias(key),
        "part",
        "perspective",
        F.size("messages").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        _loss_spans(F.col("messages"), len(template.separator)).alias("loss_spans"),
    )


def _chunk_conversations(
    df: DataFrame, system_speaker: str, turns_per_example: int
) -> DataFrame:
    """Return one row per conversation chunk, with its ``turns`` in order."""
    numbered_df = with_running_aggregates(
        df,
        ["id"],
        ["unordered", "turn", "speaker", "content"],
        sums={"position": F.lit(1)},
        lasts={
            "instructions": F.when(F.col("speaker") == system_speaker, F.col("content"))
        },
        sized_like=df,
    )
    chunk_index = F.floor(F.col("position") / turns_per_example).alias("part")
    is_chunk_start = F.col("position") % turns_per_example == 0
    chunks_df = numbered_df.groupBy("id", chunk_index).agg(
        F.sort_array(F.collect_list(F.struct("position", "speaker", "content"))).alias(
            "own"
        ),
        F.max(F.when(is_chunk_start, F.col("instructions"))).alias("carried"),
    )
    system_turn = F.struct(
        F.lit(-1).cast("long").alias("position"),
        F.lit(system_speaker).alias("speaker"),
        F.col("carried").alias("content"),
    )
    with_system_turn = F.when(
        F.col("carried").isNotNull(), F.concat(F.array(system_turn), "own")
    )
    return chunks_df.select(
        "id", "part", F.coalesce(with_system_turn, "own").alias("turns")
    )


def _render_message(
    turn: Column, template: ChatTemplate, system_speaker: str
) -> Column:
    is_assistant = turn.speaker == F.col("perspective")
    sanitized_name = F.regexp_replace(turn.speaker, r"[\s<>|]", "_")
    header = (
        F.when(is_assistant, template.assistant)
        .when(turn.speaker == system_speaker, template.system)
        .otherwise(F.format_string(template.user, sanitized_name))
    )
    body = F.concat(turn.content, F.lit(template.end_of_turn))
    return F.struct(
        header.alias("head"), body.alias("body"), is_assistant.alias("is_own")
    )


def _loss_spans(messages: Column, separator_length: int) -> Column:
    def add_message(acc: Column, message: Column) -> Column:
        start = acc.at + F.length(message.head)
        end = start + F.length(message.body)
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(message.is_own, F.concat(acc.spans, F.array(span))).otherwise(
            acc.spans
        )
        return F.struct((end + separator_length).alias("at"), spans.alias("spans"))

    acc_schema = "struct<at: int, spans: array<struct<start: int, end: int>>>"
    return F.aggregate(
        messages, F.struct(F.lit(0), F.array()).cast(acc_schema), add_message
    ).spans
