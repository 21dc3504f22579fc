"""Normalise JSON chat records to canonical turns, selecting the layout by schema fingerprint."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from xxhash import xxh3_64_hexdigest

from wattmart.llm.batches import map_list_batches
from wattmart.llm.columns import with_struct_fields

_CONVERTED_SCHEMA = (
    "fingerprint string, layout string, turns array<struct<role: string, text: string>>"
)


@dataclass(frozen=True)
class TurnMapping:
    """Maps record fields to turns, using dot-separated paths for nested fields.

    Without ``each``, the mapping produces a single turn with the given ``role``. With ``each``, it
    produces one turn per element of the list at that path, and ``role`` is the path to the
    element's role. The values at the ``text`` paths are joined with a blank line. The list or the
    first text path is required unless the turn is ``optional``. Empty optional turns are skipped.
    """

    role: str
    text: tuple[str, ...]
    each: str | None = None
    optional: bool = False

    @property
    def required_paths(self) -> set[str]:
        """The field paths that a record must have."""
        if self.optional:
            return set()
        return {f"{self.each}[].{self.role}"} if self.each else {self.text[0]}


@dataclass(frozen=True)
class Layout:
    """A record format: ordered turn mappings and a map from source to canonical role names."""

    name: str
    turns: tuple[TurnMapping, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def required_paths(self) -> set[str]:
        """The field paths that a record must have."""
        return set().union(*(mapping.required_paths for mapping in self.turns))


_SYSTEM_TURN = TurnMapping("system", ("system", "system_prompt"), optional=True)


def _make_single_turn_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    return Layout(
        name,
        (
            _SYSTEM_TURN,
            TurnMapping("user", prompt_paths),
            TurnMapping("assistant", (response_path,)),
        ),
    )


LAYOUTS = (
    Layout(
        "messages", (_SYSTEM_TURN, TurnMapping("role", ("content",), each="messages"))
    ),
    Layout(
        "speakers",
        (_SYSTEM_TURN, TurnMapping("from", ("value",), each="conversations")),
        {"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    Layout(
        "parts",
        (TurnMapping("role", ("parts",), each="contents"),),
        {"model": "assistant"},
    ),
    _make_single_turn_layout(
        "instruction and output", ("instruction", "input"), "output"
    ),
    _make_single_turn_layout(
        "instruction and response", ("instruction", "context"), "response"
    ),
    _make_single_turn_layout("prompt and completion", ("prompt",), "completion"),
    _make_single_turn_layout("prompt and response", ("prompt",), "response"),
    _make_single_turn_layout("question and answer", ("question",), "answer"),
)


def get_field_paths(value: object, path: str = "") -> set[str]:
    """Return the paths of all nested fields, using ``[]`` for list elements."""
    if isinstance(value, list):
        return set().union(
            *(get_field_paths(element, f"{path}[]") for element in value)
        )
    if not isinstance(value, dict):
        return set()
    children = {
        f"{path}.{name}" if path else name: child for name, child in value.items()
    }
    return set(children).union(
        *(get_field_paths(child, name) for name, child in children.items())
    )


def _get_nested_field(value: object, path: str) -> object:
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _extract_text(value: object) -> str:
    """Extract text from a string, a number, or a list of parts with optional ``text`` fields."""
    if isinstance(value, list):
        return "".join(map(_extract_text, value))
    if isinstance(value, dict):
        return _extract_text(value.get("text"))
    # JSON can contain lone surrogates, which cannot be encoded as UTF-8.
    return "" if value is None else str(value).encode(errors="replace").decode()


def _extract_turns(record: dict, layout: Layout) -> Iterator[tuple[str, str]]:
    for mapping in layout.turns:
        messages = _get_nested_field(record, mapping.each) if mapping.each else [record]
        for message in messages if isinstance(messages, list) else ():
            role = (
                _extract_text(_get_nested_field(message, mapping.role))
                if mapping.each
                else mapping.role
            )
            text = "\n\n".join(
                filter(
                    None,
                    (
                        _extract_text(_get_nested_field(message, path))
                        for path in mapping.text
                    ),
                )
            )
            if text or not mapping.optional:
                yield layout.roles.get(role, role), text


def _make_converter(
    layouts: Sequence[Layout], pinned: Mapping[str, Layout]
) -> Callable[[list[bytes]], Iterator[tuple]]:
    def convert(lines: list[bytes]) -> Iterator[tuple]:
        layout_cache = dict(pinned)
        for line in lines:
            try:
                paths = get_field_paths(record := json.loads(line))
            except (ValueError, RecursionError):
                yield None, None, None
                continue
            fingerprint = xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
            if fingerprint not in layout_cache:
                matching_layouts = (
                    layout for layout in layouts if layout.required_paths <= paths
                )
                layout_cache[fingerprint] = next(matching_layouts, None)
            if layout := layout_cache[fingerprint]:
                yield fingerprint, layout.name, list(_extract_turns(record, layout))
            else:
                yield fingerprint, None, None

    return convert


def to_canonical_turns(
    records_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Parse the JSON in ``record`` and add ``fingerprint``, ``layout`` and ``turns`` (role, text).

    The fingerprint is a hash of the record's field paths, independent of field order and values.
    The layout ``pinned`` to that fingerprint takes precedence; otherwise the first layout whose
    required paths are present is used. If none matches, ``layout`` and ``turns`` are null. Count
    these rows by fingerprint to see which layouts are worth adding.

    Null, empty or malformed records also get a null fingerprint. A null role or text is treated
    as empty, and text is never truncated. Duplicate rows are preserved, existing output columns
    are overwritten, and empty input produces empty output.
    """
    lines = coalesce(col("record"), lit(""))
    convert = _make_converter(layouts, pinned or {})
    return with_struct_fields(
        records_df, map_list_batches(lambda: convert, _CONVERTED_SCHEMA, lines)
    )


def aggregate_turns(turns_df: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``messages`` arrays.

    Each conversation produces one row per ``part``, a range of ``turns_per_part`` turn numbers, so
    a very long conversation is spread across tasks instead of overloading one. Rows with a null
    turn number form a final part whose number is null. Ties on turn number are ordered by role and
    text, and duplicate rows are preserved. A null role or text is treated as empty, and rows with
    a null ``conv_id`` are grouped into one conversation.
    """
    message = "struct(turn, nvl(role, '') AS role, nvl(text, '') AS content)"
    sorted_messages = f"sort_array(collect_list({message}))"
    part = expr(f"turn DIV {turns_per_part} AS part")
    return turns_df.groupBy("conv_id", part).agg(
        expr(
            f"transform({sorted_messages}, m -> struct(m.role, m.content)) AS messages"
        )
    )
