r"""Format conversations with the chat template and parse them back losslessly.

A conversation is ``<s>`` followed by its turns, each wrapped in its role's start and end markers::

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][ANSWER]Hi.</s>[ROLE]tool[TEXT]42[/TEXT]

Markers inside a text are escaped with a backslash after the opening bracket: ``</s>`` becomes ``<\/s>``, which in
turn becomes ``<\\/s>``. This prevents a text from injecting a turn and leaves the rest of it unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import let, cumulative_sums, extract_substrings

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_END = "[/TEXT]"
TRAINED_ROLE = "assistant"

_ALL_MARKERS = [
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    OTHER_ROLE,
    OTHER_TEXT,
    OTHER_END,
]
_MARKER_SUFFIX_PATTERN = "|".join(
    rf"(?<={re.escape(marker[0])})\\*+{re.escape(marker[1:])}"
    for marker in _ALL_MARKERS
)
_MARKER_START_PATTERN = rf"([<\[])(?={_MARKER_SUFFIX_PATTERN})"
_TURN_PATTERN = "(?s)({openers}|{role}(.*?){text})(.*?)(?:{closers}|{end})".format(
    openers="|".join(re.escape(opener) for opener, _ in ROLE_MARKERS.values()),
    closers="|".join(re.escape(closer) for _, closer in ROLE_MARKERS.values()),
    role=re.escape(OTHER_ROLE),
    text=re.escape(OTHER_TEXT),
    end=re.escape(OTHER_END),
)


def escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, _MARKER_START_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _MARKER_START_PATTERN + r"\\", "$1")


def apply_chat_template(turns: Column) -> Column:
    """Format an array of turns with non-null ``role`` and ``text`` as a struct of ``text`` and ``loss_mask``.

    The loss mask lists the spans of the assistant's texts, with offsets in code points.
    """

    def build_segment(turn: Column) -> Column:
        fallback = F.array(
            F.concat(
                F.lit(OTHER_ROLE), escape_markers(turn["role"]), F.lit(OTHER_TEXT)
            ),
            F.lit(OTHER_END),
        )
        role_cases = [
            F.when(turn["role"] == role, F.lit(list(pair)))
            for role, pair in ROLE_MARKERS.items()
        ]
        is_trained = (turn["role"] == TRAINED_ROLE).alias("trained")
        return F.struct(
            F.coalesce(*role_cases, fallback).alias("markers"),
            escape_markers(turn["text"]).alias("body"),
            is_trained,
        )

    def render_segment(segment: Column) -> Column:
        return F.concat(segment["markers"][0], segment["body"], segment["markers"][1])

    def get_loss_span(segment: Column, segment_end: Column) -> Column:
        end = len(BOS_TOKEN) + segment_end - F.length(segment["markers"][1])
        return F.when(
            segment["trained"],
            F.struct(
                (end - F.length(segment["body"])).alias("start"), end.alias("end")
            ),
        )

    def render_conversation(segments: Column) -> Column:
        text = F.concat(
            F.lit(BOS_TOKEN), F.array_join(F.transform(segments, render_segment), "")
        )
        end_offsets = cumulative_sums(
            F.transform(segments, lambda segment: F.length(render_segment(segment)))
        )
        loss_mask = F.array_compact(F.zip_with(segments, end_offsets, get_loss_span))
        return F.struct(text.alias("text"), loss_mask.alias("loss_mask"))

    return let(F.transform(turns, build_segment), render_conversation)


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation back into an array of ``role`` and ``text`` structs."""

    def parse_turn(groups: Column) -> Column:
        role_cases = [
            F.when(groups["opener"] == opener, role)
            for role, (opener, _) in ROLE_MARKERS.items()
        ]
        role = F.coalesce(*role_cases, unescape(groups["role"]))
        return F.struct(role.alias("role"), unescape(groups["body"]).alias("text"))

    matches = F.arrays_zip(
        *(
            F.regexp_extract_all(text, F.lit(_TURN_PATTERN), group)
            for group in (1, 2, 3)
        )
    )
    return F.transform(
        matches.cast("array<struct<opener: string, role: string, body: string>>"),
        parse_turn,
    )


def extract_masked_texts(text: Column, loss_mask: Column) -> Column:
    """Extract and unescape the text of each span in the loss mask."""
    return F.transform(extract_substrings(text, loss_mask), unescape)
