"""Repair chat transcripts so that each is an optional system turn followed by user/assistant turn pairs.

Turns are globally sorted and split into segments of bounded length; most conversations fit in one segment. Each segment
is searched for edits independently, using a one-character role code and fault code per turn. Multi-segment conversations
then select one candidate path per segment, which matches an unsegmented search without loading all turns into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    monotonically_increasing_id,
    sha2,
    unhex,
)

from lakeferry.llm.arrays import changes, to_list_array, slice_batches
from lakeferry.llm.edit_lattice import (
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    SegmentPath,
    EditCosts,
    select_min_cost_paths,
    crossings,
)
from lakeferry.llm.steps import Steps, stored
from lakeferry.llm.words import WHITESPACE_BYTES

SEGMENT_TURNS = 256
SHAPE_CACHE_SIZE = 10_000
DIGEST_BATCH_SIZE = 4096

_SEGMENT_PATHS_DDL = "array<struct<entry: long, exit: long, cost: long, audit: string, speakers: string>>"
_SEGMENT_PATH_TYPE = pa.struct(
    zip(SegmentPath._fields, [pa.int64()] * 3 + [pa.string()] * 2)
)
_SEGMENT_WINDOW = "OVER (PARTITION BY conv_id ORDER BY segment)"


@dataclass(frozen=True)
class RepairResult:
    """Materialized output of ``repair_conversations``: the segmented turns and the edits selected for each segment."""

    segments: DataFrame
    chosen: DataFrame

    def report(self) -> DataFrame:
        """Return fault counts and the repair's ``cost`` and ``audit`` for each conversation, without reading any text.

        ``gaps`` counts the missing turn numbers between the minimum and maximum, and is null if the count overflows a
        long. ``illegal`` counts the invalid role transitions between adjacent turns.
        """
        turn_span_sql = "CAST(max(last_turn) AS DECIMAL(20)) - min(first_turn) + 1"
        fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
        return self.chosen.groupBy("conv_id").agg(
            expr(
                f"try_cast(coalesce({turn_span_sql}, 0) - sum(new_turns) AS BIGINT) AS gaps"
            ),
            *(
                expr(f"sum(regexp_count(faults, '{code}')) AS {name}")
                for name, code in fault_codes.items()
            ),
            expr("sum(illegal) AS illegal"),
            expr("sum(cost) AS cost"),
            expr(
                "array_join(sort_array(collect_list(struct(segment, audit))).audit, '') AS audit"
            ),
        )

    def edits(self) -> DataFrame:
        """Return one row per edit, with ``conv_id``, the ``edit`` code, the source turn's ``fault`` and the turn columns.

        The turn columns are ``old_turn`` and ``old_role`` (null for inserts), ``turn``, ``role`` and ``text``. Repaired
        turns are numbered consecutively from 0. Deleted turns have a null ``turn`` and retain their role and text.
        """
        return self._edited().select("conv_id", inline("edits"))

    def turns(self) -> DataFrame:
        """Return the repaired conversations with the input's ``conv_id``, ``turn``, ``role`` and ``text`` columns."""
        return (
            self.edits().filter("edit != 'D'").select("conv_id", "turn", "role", "text")
        )

    def digests(self) -> DataFrame:
        """Return ``repaired_sha256`` for each conversation: the hash of its repaired turns as ``role:text`` lines.

        SHA-256 is sequential, so a multi-segment conversation is streamed through a single task, one segment at a time.
        """
        lines_df = self._edited().selectExpr(
            "conv_id",
            "segment",
            "is_first AND is_last AS is_whole",
            """binary(array_join(transform(filter(edits, own -> own.edit != 'D'),
                own -> IF(own.turn = 0, '', '\\n') || own.role || ':' || own.text), '')) AS lines""",
        )
        content_df = lines_df.selectExpr(
            "* EXCEPT (lines)",
            "IF(is_whole, binary(sha2(lines, 256)), lines) AS content",
        )
        sorted_df = content_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "segment"
        )
        return sorted_df.mapInArrow(
            _hash_segments, "conv_id long, repaired_sha256 string"
        )

    def _edited(self) -> DataFrame:
        fault_names_sql = f"map('{BLANK}', 'blank', '{DUPLICATE}', 'duplicate', '{TRUNCATED}', 'truncated')"
        edit_steps_sql = """transform(sequence(1, length(audit)), step -> struct(
            substr(audit, step, 1) AS edit,
            substr(speakers, step, 1) AS speaker,
            IF(substr(audit, step, 1) = 'I', NULL, length(replace(left(audit, step), 'I'))) AS source,
            turns_before + length(replace(left(audit, step), 'D')) - 1 AS turn))"""
        edits_sql = f"""transform({edit_steps_sql}, own -> struct(
            own.edit AS edit,
            try_element_at({fault_names_sql}, substr(faults, own.source, 1)) AS fault,
            turns[own.source - 1].turn AS old_turn,
            turns[own.source - 1].role AS old_role,
            IF(own.edit = 'D', NULL, own.turn) AS turn,
            IF(own.edit IN ('K', 'D'), turns[own.source - 1].role, IF(own.speaker = 'u', 'user', 'assistant')) AS role,
            coalesce(turns[own.source - 1].text, '') AS text))"""
        joined_df = self.segments.join(
            self.chosen.drop("conv_id").hint("shuffle_hash"), "segment"
        )
        return joined_df.selectExpr(
            "conv_id", "segment", "is_first", "is_last", f"{edits_sql} AS edits"
        )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    segment_turns: int = SEGMENT_TURNS,
) -> RepairResult:
    """Find the minimum-cost edit sequence for each conversation, breaking ties lexicographically by edit codes.

    Each turn gets the first fault that applies: blank if its text is only whitespace, duplicate if an earlier turn in
    the conversation has the same role and text, or truncated if it does not end in ``.``, ``!`` or ``?``. Blank and
    duplicate turns must be deleted. Other turns may be kept, deleted or assigned a new role, and empty turns may be
    inserted. Roles are identified by their first letter.

    Turns are ordered by ``turn`` (nulls first), then by role and text; all but one of any identical rows are duplicates.
    A null role or text is treated as empty. Rows with a null ``conv_id`` and extra columns are ignored, and empty input
    produces empty results. A single row holds the text of at most ``segment_turns`` turns.

    :param turns: DataFrame with integer ``conv_id`` and ``turn`` columns, plus ``role`` and ``text``.
    """
    if segment_turns < 1:
        raise ValueError("segment_turns must be positive")
    segments_df = stored(_split_into_segments(turns, segment_turns))
    with Steps(turns.sparkSession) as steps:
        paths_df = steps.store(
            _with_segment_paths(_summarize_segments(segments_df), costs)
        )
        choices_df = (
            paths_df.filter("NOT (is_first AND is_last)")
            .selectExpr(
                "conv_id",
                "segment",
                "transform(crossings, c -> array(c.entry, c.exit, c.cost)) AS options",
            )
            .groupBy("conv_id")
            .applyInArrow(_select_segment_paths, "segment long, choice long")
        )
        chosen_df = paths_df.join(choices_df, "segment", "left").withColumn(
            "way", expr("crossings[int(nvl(choice, 0))]")
        )
        turn_count_sql = "length(replace(way.audit, 'D'))"
        turns_before_sql = f"sum({turn_count_sql}) {_SEGMENT_WINDOW} - {turn_count_sql} AS turns_before"
        return RepairResult(
            segments_df,
            stored(
                chosen_df.selectExpr(
                    "* EXCEPT (crossings, choice, way)", "way.*", turns_before_sql
                )
            ),
        )


def _split_into_segments(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Return ``conv_id``, ``turns`` and ``segment`` for each segment; ``segment`` is its first turn's global row ID."""

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            conv_ids = batch["conv_id"].to_numpy()
            row_ids = batch["place"].to_numpy()
            is_conv_start = changes(conv_ids)
            starts = np.flatnonzero(
                (row_ids - row_ids[is_conv_start][is_conv_start.cumsum() - 1])
                % segment_turns
                == 0
            )
            turn_lists = to_list_array(
                np.append(starts, len(batch)),
                batch.select(["turn", "role", "text"]).to_struct_array(),
            )
            yield pa.record_batch(
                {
                    "conv_id": conv_ids[starts],
                    "segment": row_ids[starts],
                    "turns": turn_lists,
                }
            )

    # Include the input partition ID so that even identical rows can be spread across range partitions.
    sort_keys = ("conv_id", "turn", "role", "text", "split")
    sorted_df = (
        turns_df.filter(col("conv_id").isNotNull())
        .selectExpr(
            "bigint(conv_id) AS conv_id",
            "bigint(turn) AS turn",
            "coalesce(string(role), '') AS role",
            "coalesce(string(text), '') AS text",
            "spark_partition_id() AS split",
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("place", monotonically_increasing_id())
    )
    output_schema = "conv_id long, segment long, turns array<struct<turn: long, role: string, text: string>>"
    return sorted_df.mapInArrow(split_batches, output_schema)


def _summarize_segments(segments_df: DataFrame) -> DataFrame:
    """Compute the metadata that the search and report need about each segment and its neighbours, dropping the text."""
    first_occurrences_df = (
        segments_df.selectExpr(
            "conv_id", "segment", "posexplode(turns) AS (number, own)"
        )
        .groupBy("conv_id", "own.role", unhex(sha2("own.text", 256)))
        .agg(expr("min(segment) AS segment"), expr("min(segment + number) AS place"))
        .groupBy("segment")
        .agg(expr("collect_list(int(place - segment)) AS firsts"))
    )
    last_char_sql = (
        f"right(trim(TRAILING string(X'{WHITESPACE_BYTES.hex()}') FROM own.text), 1)"
    )
    metadata_df = segments_df.selectExpr(
        "conv_id",
        "segment",
        f"transform(turns, own -> {last_char_sql}) AS endings",
        "array_join(transform(turns.role, role -> IF(role RLIKE '^[sua]', left(role, 1), '?')), '') AS initials",
        "array_distinct(array_compact(turns.turn)) AS numbers",
    )
    return metadata_df.join(first_occurrences_df, "segment", "left").selectExpr(
        "conv_id",
        "segment",
        "initials",
        f"""array_join(transform(endings, (ending, number) -> CASE
            WHEN ending = '' THEN '{BLANK}'
            WHEN array_contains(firsts, number) IS NOT TRUE THEN '{DUPLICATE}'
            WHEN ending NOT IN ('.', '!', '?') THEN '{TRUNCATED}'
            ELSE '{SOUND}' END), '') AS faults""",
        f"lag(segment) {_SEGMENT_WINDOW} IS NULL AS is_first",
        f"lead(segment) {_SEGMENT_WINDOW} IS NULL AS is_last",
        f"regexp_count(lag(right(initials, 1), 1, '') {_SEGMENT_WINDOW} || initials, '(?!su|ua|au).(?=.)') AS illegal",
        "array_min(numbers) AS first_turn",
        "array_max(numbers) AS last_turn",
        f"size(array_except(numbers, array(lag(array_max(numbers)) {_SEGMENT_WINDOW}))) AS new_turns",
    )


def _with_segment_paths(summaries_df: DataFrame, costs: EditCosts) -> DataFrame:
    def append_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cache the search, since short conversations have few distinct role and fault patterns.
        find_paths = lru_cache(SHAPE_CACHE_SIZE)(crossings)
        for batch in slice_batches(batches, "faults"):
            rows = zip(
                *(
                    batch[name].to_pylist()
                    for name in ("initials", "faults", "is_first", "is_last")
                )
            )
            paths = pa.array(
                [find_paths(*row, costs) for row in rows], pa.list_(_SEGMENT_PATH_TYPE)
            )
            yield batch.append_column("crossings", paths)

    return summaries_df.mapInArrow(
        append_paths,
        f"{summaries_df.schema.toNullable().toDDL()}, crossings {_SEGMENT_PATHS_DDL}",
    )


def _select_segment_paths(conversation: pa.Table) -> pa.Table:
    conversation = conversation.sort_by("segment")
    return pa.table(
        {
            "segment": conversation["segment"],
            "choice": select_min_cost_paths(conversation["options"].to_pylist()),
        }
    )


def _hash_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation. ``content`` is the precomputed hash if it has one segment, otherwise the segment text."""

    def compute_digest(segments: Iterable[dict]) -> str:
        hasher = hashlib.sha256()
        for segment in segments:
            if segment["is_whole"]:
                return segment["content"].decode()
            hasher.update(segment["content"])
        return hasher.hexdigest()

    rows = (
        row for batch in slice_batches(batches, "content") for row in batch.to_pylist()
    )
    digests = (
        {"conv_id": conv_id, "repaired_sha256": compute_digest(segments)}
        for conv_id, segments in groupby(rows, itemgetter("conv_id"))
    )
    while output_rows := list(islice(digests, DIGEST_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(output_rows)
