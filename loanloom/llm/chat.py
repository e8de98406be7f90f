"""Format conversations for fine-tuning: validate turn order, add markers and build a loss mask."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.llm.chat_template import INSTRUCT, ChatTemplate
from loanloom.operators.joins import Lookup
from loanloom.operators.ranking import add_global_row_number
from loanloom.workspace import scratch_table, ship_package

TURNS_PER_PART = 1024

_ROWS_PER_BATCH = 512
_SUMMARY_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, misplaced_turns long, accepted boolean"
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Run the template's state machine over each conversation, in parts of ``turns_per_part``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has one row per ``conv_id`` and ``part`` (zero-based, out of ``n_parts``), with:

    - ``segments``: structs of ``text`` and a ``loss`` flag that concatenate to the training text.
    - ``misplaced``: zero-based positions of turns whose role is not allowed at that point. These
      turns are still formatted, and the state machine continues from their role.
    - ``finished``: whether the final state is accepting; null for all parts but the last.

    Turns are ordered by ``turn`` (nulls last), then role and text. Duplicate rows are separate
    turns. A null role or text is treated as empty, and null ``conv_id`` rows form one conversation.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn_struct = F.struct(
        F.col("turn").isNull(), "turn", role.alias("role"), text.alias("text")
    )
    parts = _chunk_turns(
        turns.select("conv_id", turn_struct).toDF("conv_id", "said"), turns_per_part
    )

    def position_if_misplaced(turn: Column, index: Column) -> Column:
        state = F.when(index == 0, F.col("entry_state")).otherwise(
            F.get("turns", index - 1).role
        )
        return F.when(
            ~_is_valid_transition(template, state, turn.role),
            F.col("part") * turns_per_part + index,
        )

    begin_marker = F.when(F.col("part") == 0, template.begin).otherwise("")
    rendered_turns = F.flatten(
        F.transform("turns", lambda turn: _render_turn(template, turn))
    )
    segments = F.concat(F.array(_make_segment(begin_marker)), rendered_turns)
    is_accepting = F.element_at("turns", -1).role.isin(*template.last)
    return parts.select(
        "conv_id",
        "part",
        "n_parts",
        F.filter(segments, lambda segment: segment.text != "").alias("segments"),
        F.array_compact(F.transform("turns", position_if_misplaced)).alias("misplaced"),
        F.when(F.col("part") == F.col("n_parts") - 1, is_accepting).alias("finished"),
    )


def summarize_formatted_chats(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse the output of ``format_chats`` and return counts and checksums per conversation.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each parsed turn.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Digests must be
    computed sequentially, so all parts of a long conversation are streamed through one task.
    """
    ship_package(formatted.sparkSession)
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_SUMMARY_SCHEMA)]
    )
    summarize = partial(_summarize_batches, template, to_arrow_schema(schema))
    single_part = formatted.where(F.col("n_parts") == 1)
    multi_part = formatted.where(F.col("n_parts") > 1).repartition("conv_id")
    return single_part.union(
        multi_part.sortWithinPartitions("conv_id", "part")
    ).mapInArrow(summarize, schema)


def _chunk_turns(df: DataFrame, chunk_size: int) -> DataFrame:
    """Group sorted ``turns`` into rows of at most ``chunk_size``, each with its entry state."""
    sorted_turns = F.sort_array(F.collect_list("said")).alias("turns")

    def to_single_part(short_df: DataFrame) -> DataFrame:
        part_columns = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
        initial_state = {"entry_state": F.lit(None).cast("string")}
        return (
            short_df.groupBy("conv_id")
            .agg(sorted_turns)
            .withColumns(part_columns | initial_state)
        )

    long_chat_counts = scratch_table(
        df.groupBy("conv_id").count().where(F.col("count") > chunk_size)
    )
    if long_chat_counts.isEmpty():
        return to_single_part(df)

    long_chats = Lookup(long_chat_counts, ["conv_id"])
    numbered = add_global_row_number(
        long_chats.matching(df), ["conv_id", "said"], "position"
    )
    start_positions = scratch_table(
        numbered.groupBy("conv_id").agg(F.min("position").alias("origin"))
    )
    indexed = Lookup(start_positions, ["conv_id"]).attach(numbered)
    indexed = indexed.withColumn("n_parts", F.ceil(F.col("count") / chunk_size))
    index = F.col("position") - F.col("origin")
    part_turns = indexed.select(
        "conv_id", "n_parts", F.floor(index / chunk_size).alias("part"), "said"
    )
    entry_states = indexed.where(
        ((index + 1) % chunk_size == 0) & (index + 1 < F.col("count"))
    ).select(
        "conv_id",
        "n_parts",
        F.floor((index + 1) / chunk_size).alias("part"),
        F.col("said.role").alias("entry_state"),
    )
    parts = (
        part_turns.unionByName(entry_states, allowMissingColumns=True)
        .groupBy("conv_id", "part", "n_parts")
        .agg(sorted_turns, F.max("entry_state").alias("entry_state"))
    )
    return to_single_part(long_chats.unmatched(df)).unionByName(parts)


def _is_valid_transition(template: ChatTemplate, state: Column, role: Column) -> Column:
    """Check if ``role`` may follow ``state`` (initially null). Nothing may follow unknown roles."""
    allowed = F.when(state.isNull(), role.isin(*template.first))
    for name, role_spec in template.roles.items():
        allowed = allowed.when(state == name, role.isin(*role_spec.followed_by))
    return allowed.otherwise(False)


def _render_turn(template: ChatTemplate, turn: Column) -> Column:
    text = template.escape(turn.text)
    prefix, separator, suffix = (F.lit(marker) for marker in template.other)
    header = F.concat(prefix, template.escape(turn.role), separator)
    segments = F.array(
        _make_segment(header), _make_segment(text), _make_segment(suffix)
    )
    for name, role in template.roles.items():
        opening = F.lit(role.opening)
        closing = F.lit(role.closing)
        role_segments = (
            _make_segment(opening),
            _make_segment(text, role.loss),
            _make_segment(closing, role.loss_on_closing),
        )
        segments = F.when(turn.role == name, F.array(*role_segments)).otherwise(
            segments
        )
    return segments


def _make_segment(text: Column, loss: bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _summarize_batches(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for part in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    )
    summaries = (
        {"conv_id": conv_id, **_summarize_conversation(template, conv_parts)}
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(summaries, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows), schema)


def _summarize_conversation(
    template: ChatTemplate, parts: Iterable[dict]
) -> dict[str, object]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    finished = False
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "misplaced_turns"), 0
    )
    for part in parts:
        text = "".join(segment["text"] for segment in part["segments"])
        loss_text = "".join(
            template.unescape(s["text"]) for s in part["segments"] if s["loss"]
        )
        for role, content in template.parse(text):
            turns_digest.update(f"{role}\n{content}\n".encode())
            counts["n_turns"] += 1
        loss_digest.update(loss_text.encode())
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(text)
        counts["misplaced_turns"] += len(part["misplaced"])
        finished = part["finished"]
    return counts | {
        "turns_sha256": turns_digest.hexdigest(),
        "loss_sha256": loss_digest.hexdigest(),
        "accepted": bool(finished) and not counts["misplaced_turns"],
    }
