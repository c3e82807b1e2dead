"""Format conversations for supervised fine-tuning, using only built-in Spark functions.

A ``ChatTemplate`` defines a finite-state machine whose state is the previous turn's role. Each turn is a
transition: the machine validates the role and emits the turn's markers and text as segments with a loss flag.
After an invalid turn it continues from that turn's role, so every violation is reported.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    get,
    lag,
    last,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wardlight.errors import InvalidSettingsError
from wardlight.llm.columns import as_column, let, text_or_empty

TURNS_PER_PART = 1024

_ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """A role's markers, allowed next roles and loss flags, and whether it may end a conversation."""

    opening: str
    closing: str
    followed_by: Sequence[str]
    loss: bool = False
    closing_loss: bool = False
    final: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: its roles, and those allowed in the ``first`` turn. Unknown roles are formatted with the
    fallback markers in ``stranger``, which go before the role name, before the text and after the text.
    """

    roles: Mapping[str, Role]
    first: Sequence[str]
    begin: str = "<s>"
    stranger: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    def __post_init__(self) -> None:
        referenced_roles = {
            *self.first,
            *(name for role in self.roles.values() for name in role.followed_by),
        }
        if not referenced_roles <= self.roles.keys():
            raise InvalidSettingsError(
                f"the template does not define the roles {sorted(referenced_roles - self.roles.keys())}"
            )
        if len(
            {role.opening for role in self.roles.values()}
            - {self.begin, *self.stranger}
        ) < len(self.roles):
            raise InvalidSettingsError("each role needs an opening marker of its own")
        for marker, other in product(self.controls, repeat=2):
            overlaps = (marker != other and marker in other) or any(
                other.startswith(marker[k:]) for k in range(1, len(marker))
            )
            if len(marker) < 2 or _ESCAPE in marker or overlaps:
                raise InvalidSettingsError(
                    f"the marker {marker!r} is too short, has a backslash or runs into {other!r}"
                )

    @property
    def controls(self) -> list[str]:
        markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return sorted({self.begin, *self.stranger, *markers})

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert a backslash after the first character of each control string."""
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(
            text,
            "|".join([re.escape(_ESCAPE), *control_patterns]),
            f"$0{re.escape(_ESCAPE)}",
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, f"(?s){re.escape(_ESCAPE)}(.)", "$1")

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text back into its ``(role, text)`` turns."""
        before_name, before_text, after_text = map(re.escape, self.stranger)
        openings = "|".join(re.escape(role.opening) for role in self.roles.values())
        closings = "|".join(
            [after_text, *(re.escape(role.closing) for role in self.roles.values())]
        )
        pattern = (
            f"(?s)(?:({openings})|{before_name}(.*?){before_text})(.*?)(?:{closings})"
        )

        def parse_turn(formatted_turn: Column) -> Column:
            opening, name, text = (
                regexp_extract(formatted_turn, pattern, group) for group in (1, 2, 3)
            )
            role = _map_lookup(
                opening,
                {
                    role.opening: lit(role_name)
                    for role_name, role in self.roles.items()
                },
            )
            return struct(
                coalesce(role, self.unescape(name)).alias("role"),
                self.unescape(text).alias("text"),
            )

        return transform(
            regexp_extract_all(as_column(formatted), lit(pattern), 0), parse_turn
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether ``role`` may follow ``state``, the previous role (null for the first turn)."""
        next_roles = _map_lookup(
            state,
            {
                name: _string_array(spec.followed_by)
                for name, spec in self.roles.items()
            },
        )
        # Any defined role may follow an unknown role, since that turn has already been reported as invalid.
        allowed = when(state.isNull(), _string_array(self.first)).otherwise(
            coalesce(next_roles, _string_array([*self.roles]))
        )
        return array_contains(allowed, role)

    def accepts(self, state: Column) -> Column:
        return array_contains(
            _string_array([name for name, role in self.roles.items() if role.final]),
            state,
        )

    def emit(self, role: Column, text: Column) -> Column:
        """Return a turn's three segments: opening marker, escaped text and closing marker."""

        def build_segments(body: Column) -> Column:
            before_name, before_text, after_text = map(lit, self.stranger)
            fallback_header = concat(before_name, self.escape(role), before_text)
            segments_by_role = {
                name: array(
                    _segment(lit(spec.opening)),
                    _segment(body, spec.loss),
                    _segment(lit(spec.closing), spec.closing_loss),
                )
                for name, spec in self.roles.items()
            }
            return coalesce(
                _map_lookup(role, segments_by_role),
                array(*map(_segment, (fallback_header, body, after_text))),
            )

        return let(self.escape(text), build_segments)


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("[SYS]", "[/SYS]", followed_by=["user"]),
        "user": Role("[INST]", "[/INST]", followed_by=["assistant"]),
        "assistant": Role(
            "[REPLY]", "</s>", followed_by=["user", "tool"], loss=True, final=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", followed_by=["assistant", "tool"]),
    },
    first=["system", "user"],
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Conversations are split into parts of ``turns_per_part`` turn numbers, so no task collects an unbounded one.
    Each part is a row with ``conv_id``, ``part``, ``n_turns``, ``segments`` (text and loss flag), their
    concatenation ``text``, and ``faulty_turns`` (the numbers of out-of-order turns). ``valid`` is true if the whole
    conversation has no faulty turns and ends in a final state. Invalid conversations are still formatted.

    A null text or role is treated as empty, and long texts are not split. Rows with a null ``conv_id`` form one
    conversation. Null turn numbers sort last, and ties are broken by role and then text; all such turns, including
    duplicate rows, are kept and reported as faulty. Empty input returns no rows.
    """
    turn_number = col("turn").cast("long")
    part = coalesce(floor(turn_number / turns_per_part), lit(2**63 - 1))
    keyed_turns = turns.select(
        struct("conv_id", part.alias("part")).alias("place"),
        turn_number.alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    segments = flatten(
        transform(
            _collect_sorted_turns("text"),
            lambda turn: template.emit(turn["role"], turn["text"]),
        )
    )
    parts = (
        keyed_turns.groupBy("place")
        .agg(segments.alias("segments"))
        .join(_validate_role_order(keyed_turns, template), "place")
    )
    segments_with_bos = array_prepend("segments", _segment(lit(template.begin)))
    parts = parts.withColumn(
        "segments",
        when(col("state").isNull(), segments_with_bos).otherwise(col("segments")),
    )
    text = concat_ws("", "segments.text").alias("text")
    return parts.select("place.*", "n_turns", "segments", text, "faulty_turns", "valid")


def conversation_digests(
    parts: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Audit ``format_conversations`` by computing per-conversation counts and checksums from its output alone.

    ``turns_sha256`` hashes each parsed turn's role and text, each followed by a newline, and ``loss_sha256`` hashes
    the unescaped text of the loss-flagged segments. Spark cannot compute SHA-256 incrementally across parts, so
    unlike the formatting step, this collects each whole conversation into one row.
    """
    turns = transform(
        template.parse("text"),
        lambda turn: concat_ws("\n", turn["role"], turn["text"], lit("")),
    )
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    loss_text = transform(
        loss_segments, lambda segment: template.unescape(segment["text"])
    )
    parsed_part = struct("part", turns.alias("turns"), loss_text.alias("loss_text"))
    conversations = parts.groupBy("conv_id", "valid").agg(
        sort_array(collect_list(parsed_part)).alias("parts"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    return conversations.selectExpr(
        "conv_id",
        "CAST(size(flatten(parts.turns)) AS BIGINT) AS n_turns",
        "sha2(concat_ws('', flatten(parts.turns)), 256) AS turns_sha256",
        "CAST(length(concat_ws('', flatten(parts.loss_text))) AS BIGINT) AS loss_chars",
        "sha2(concat_ws('', flatten(parts.loss_text)), 256) AS loss_sha256",
        "formatted_chars",
        "valid",
    )


def _validate_role_order(keyed_turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Validate role transitions without reading the text. Each part's ``state`` is the previous part's last role."""
    turns = col("turns")
    last_role = element_at("turns", -1)["role"]
    ordered_window = Window.partitionBy("place.conv_id").orderBy("place.part")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def is_faulty(turn: Column, index: Column) -> Column:
        previous = get(turns, index - 1)
        return (index > 0) & (
            turn["turn"].eqNullSafe(previous["turn"])
            | ~template.allows(previous["role"], turn["role"])
        )

    part_summaries = (
        keyed_turns.groupBy("place")
        .agg(_collect_sorted_turns().alias("turns"))
        .select(
            "place",
            size(turns).cast("long").alias("n_turns"),
            turns[0].alias("opener"),
            last_role.alias("last_role"),
            F.filter(turns, is_faulty)["turn"].alias("faulty_turns"),
        )
    )
    is_first_turn_valid = col("opener.turn").isNotNull() & template.allows(
        col("state"), col("opener.role")
    )
    faulty_turns = when(is_first_turn_valid, col("faulty_turns")).otherwise(
        array_prepend("faulty_turns", col("opener.turn"))
    )
    is_valid = (F.sum(size("faulty_turns")).over(full_window) == 0) & template.accepts(
        last("last_role").over(full_window)
    )
    parts_with_state = part_summaries.withColumn(
        "state", lag("last_role").over(ordered_window)
    )
    return parts_with_state.withColumn("faulty_turns", faulty_turns).withColumn(
        "valid", is_valid
    )


def _collect_sorted_turns(*extra_fields: str) -> Column:
    return sort_array(collect_list(struct("turn", "role", *extra_fields)))


def _segment(text: Column, loss: bool = False) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _string_array(values: Sequence[str]) -> Column:
    return array(*map(lit, values)).cast("array<string>")


def _map_lookup(key: Column, mapping: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(key == map_key, value) for map_key, value in mapping.items())
    )
