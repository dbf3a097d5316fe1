"""Chat templates and template-agnostic detection of turn spans.

A template is any function that maps a list of turns to a string. Rendering successive prefixes of
the conversation shows what each turn adds, and rendering a turn with two placeholder texts locates
its text within that. If adding a turn changes previously rendered output, the template *rewrites
history*: any span this invalidates is set to None rather than reported with incorrect offsets.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from os.path import commonprefix
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "[ROLE]",
    "[/ROLE]",
)
# Prefix and suffix for each standard role's text. Other roles are named in a [ROLE] tag.
_ROLE_DELIMITERS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>\n"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": (" ", "</s>"),
}
_ROLE_BY_PREFIX = {prefix: role for role, (prefix, _) in _ROLE_DELIMITERS.items()}
_TURN_START_PATTERN = re.compile(
    "|".join([*map(re.escape, _ROLE_BY_PREFIX), r"\[ROLE\](.*?)\[/ROLE\]"]), re.DOTALL
)
_ESCAPABLE = re.compile(
    "|".join(
        [
            r"\\",
            *(
                f"{re.escape(token[0])}(?={re.escape(token[1:])})"
                for token in _CONTROL_TOKENS
            ),
        ]
    )
)


def escape(text: str) -> str:
    """Double each backslash and insert a backslash after each control token's first character."""
    return _ESCAPABLE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"\\(\\?)", r"\1", text)


def _get_role_delimiters(role: str) -> tuple[str, str]:
    return _ROLE_DELIMITERS.get(role) or (f"[ROLE]{escape(role)}[/ROLE]", "</s>")


def instruction_template(turns: Sequence[Turn]) -> str:
    """Render the default template, escaping text and roles to prevent control token injection."""
    parts = ["<s>"]
    for role, text in turns:
        prefix, suffix = _get_role_delimiters(role)
        parts += [prefix, escape(text), suffix]
    return "".join(parts)


def parse_turns(output: str) -> Iterator[Turn]:
    """Parse turns from :func:`instruction_template` output, or any turn-aligned slice of it.

    Like a model, the parser relies only on control tokens, so an injected turn would parse as a
    real one. Raises ``ValueError`` if the output is not a sequence of complete turns.
    """
    output, offset = output.removeprefix("<s>"), 0
    while prefix_match := _TURN_START_PATTERN.match(output, offset):
        role = _ROLE_BY_PREFIX.get(prefix_match[0]) or unescape(prefix_match[1])
        _, suffix = _get_role_delimiters(role)
        if (end := output.find(suffix, prefix_match.end())) < 0:
            break
        yield Turn(role, unescape(output[prefix_match.end() : end]))
        offset = end + len(suffix)
    if offset < len(output):
        raise ValueError(
            f"the last {len(output) - offset} characters do not begin a complete turn"
        )


class TurnSpan(NamedTuple):
    """Code point offsets of a turn and its text in the output. End offsets are exclusive."""

    start: int
    text_start: int
    text_end: int
    end: int


class Rendering(NamedTuple):
    """Rendered text, per-turn spans (None if not located), and whether earlier output changed."""

    text: str
    spans: list[TurnSpan | None]
    rewrites_history: bool


def _common_prefix_length(left: str, right: str) -> int:
    """Return the common prefix length, using binary search since the strings can be long."""
    low, high = 0, min(len(left), len(right))
    while high - low > 32:
        middle = (low + high) // 2
        low, high = (
            (middle, high) if left[low:middle] == right[low:middle] else (low, middle)
        )
    return low + len(commonprefix([left[low:high], right[low:high]]))


def _find_last_text_span(
    template: Template, turns: Sequence[Turn], output: str
) -> tuple[int, int] | None:
    """Find the span of the last turn's text by diffing renderings of two placeholder texts."""
    probe_x, probe_y = (
        template([*turns[:-1], Turn(turns[-1].role, text)]) for text in "xy"
    )
    start = _common_prefix_length(probe_x, probe_y)
    prefix = probe_x[:start]
    suffix = probe_x[start + 1 :]
    is_rendered_once = start < len(probe_x) and suffix == probe_y[start + 1 :]
    if (
        is_rendered_once
        and output.startswith(prefix)
        and output.endswith(suffix, start)
    ):
        return start, len(output) - len(suffix)
    return None


def locate_turns(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Render the turns and find each turn's span in the output.

    A span is None if the template does not render the turn's text exactly once, or if a later turn
    changes the output before the end of that text. If a turn only removes trailing output, such as
    a closing delimiter, the boundary between the two turns moves and the span stays valid.
    """
    output, spans, rewrites_history = "", [], False
    for num_turns in range(1, len(turns) + 1):
        previous_output = output
        output = template(turns[:num_turns])
        start = len(previous_output)
        if not output.startswith(previous_output):
            start, rewrites_history = (
                _common_prefix_length(previous_output, output),
                True,
            )
            spans = [
                (
                    span._replace(end=min(span.end, start))
                    if span and span.text_end <= start
                    else None
                )
                for span in spans
            ]
        text_span = _find_last_text_span(template, turns[:num_turns], output)
        spans.append(
            text_span and TurnSpan(min(start, text_span[0]), *text_span, len(output))
        )
    return Rendering(output, spans, rewrites_history)


def locate_part(
    template: Template, turns: Sequence[Turn], first: int, end: int
) -> tuple[Rendering, str]:
    """Render all turns and return the slice for ``turns[first:end]`` and the text after it.

    The surrounding turns provide context, so the template delimits and rewrites the part as it
    would in the full conversation.
    """
    text, spans, rewrites_history = locate_turns(template, turns)

    def find_boundary(turn_index: int) -> int:
        prefix_length = _common_prefix_length(template(turns[:turn_index]), text)
        return min(
            [prefix_length, *(span.start for span in spans[turn_index:] if span)]
        )

    start = find_boundary(first) if first else 0
    stop = find_boundary(end) if end < len(turns) else len(text)
    part_spans = [
        span and TurnSpan(*(pos - start for pos in span)) for span in spans[first:end]
    ]
    return Rendering(text[start:stop], part_spans, rewrites_history), text[stop:]
