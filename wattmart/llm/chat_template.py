"""Format canonical turns as a single training text with a loss mask, and parse them back."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wattmart.functions import strings_sql
from wattmart.llm.columns import (
    utf32_substring_sql,
    let_sql,
    prefix_scan_sql,
    with_struct_fields,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    Any of these delimiters or a ``reserved`` string inside a role or text is escaped by inserting
    a backslash after its first character, and literal backslashes are doubled. This prevents
    content from being parsed as a delimiter, and unescaping restores the original. The loss mask
    covers the text of ``trained_role`` turns.
    """

    opening: str = "<s>[INST]"
    separator: str = "[/INST]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "<<SYS>>", "<</SYS>>", "<unk>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string has two characters or more, and no backslash"
            )
        suffixes = (
            control[i:] for control in self.controls for i in range(1, len(control))
        )
        end_delimiters = self.separator, self.closing
        if any(
            delim[: len(suffix)] == suffix[: len(delim)]
            for suffix in suffixes
            for delim in end_delimiters
        ):
            raise ValueError(
                "A marker could complete a control string that a text leaves open"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear unescaped in a formatted role or text."""
        return self.opening, self.separator, self.closing, *self.reserved

    def escaped_sql(self, text: str) -> str:
        """A text, null as empty, with its control strings broken up."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        arguments = strings_sql("|".join([r"\\", *patterns]), r"$0\\")
        return f"regexp_replace(nvl({text}, ''), {arguments})"


def _unescape_sql(text: str) -> str:
    arguments = strings_sql(r"(?s)\\(.)", "$1")
    return f"regexp_replace({text}, {arguments})"


def format_turns(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render ``turns`` as a single ``formatted`` string and add its ``loss_mask`` spans.

    Each span holds the ``start`` and exclusive ``end`` offsets, in code points, of the text of one
    ``trained_role`` turn, excluding delimiters. Null ``turns`` produce nulls, and an empty array
    produces an empty string. A null role or text is treated as empty, and nothing is truncated.
    Duplicate rows are preserved, existing output columns are overwritten, and empty input produces
    empty output.
    """
    opening, separator, closing, trained_role = map(
        strings_sql, (*template.controls[:3], template.trained_role)
    )
    formatted_sql = let_sql(
        f"""named_struct(
            'formatted', array_join(written, ''),
            'loss_mask', array_compact(transform(turns, (turn, at) -> if(
                turn.role <=> {trained_role},
                named_struct(
                    'start', ends[at] - length({closing}) - length(bodies[at]),
                    'end', ends[at] - length({closing})),
                NULL))))""",
        bodies=f"transform(turns, turn -> {template.escaped_sql('turn.text')})",
        written=f"""transform(turns, (turn, at) -> concat(
            {opening}, {template.escaped_sql("turn.role")}, {separator}, bodies[at], {closing}))""",
        ends=prefix_scan_sql("transform(written, turn -> length(turn))"),
    )
    return with_struct_fields(conversations_df, expr(formatted_sql))


def parse_formatted_turns(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Invert ``format_turns``, adding ``turns`` and ``loss_text`` (all text in the loss mask).

    Both are derived only from ``formatted`` and ``loss_mask``, and null inputs propagate.
    """
    opening, separator, closing = map(re.escape, template.controls[:3])
    turn_pattern = strings_sql(f"(?s){opening}(.*?){separator}(.*?){closing}")
    span_text = _unescape_sql(utf32_substring_sql("wide", "span.start", "span.end"))
    loss_text = let_sql(
        f"array_join(transform(loss_mask, span -> {span_text}), '')",
        wide="encode(formatted, 'UTF-32')",
    )
    parsed_sql = f"""named_struct(
        'turns', zip_with(
            regexp_extract_all(formatted, {turn_pattern}, 1),
            regexp_extract_all(formatted, {turn_pattern}, 2),
            (role, text) -> named_struct(
                'role', {_unescape_sql("role")}, 'text', {_unescape_sql("text")})),
        'loss_text', {loss_text})"""
    return with_struct_fields(formatted_df, expr(parsed_sql))
