"""Render and parse a chat template in pure Spark SQL, escaping content to prevent marker injection.

Escaping doubles each backslash and inserts a backslash after the first character of every marker.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.functions.expressions import ColumnOrName, lookup
from vigia.llm.corpus import null_to_empty

# Opening and closing markers for the standard roles. Other roles use the generic form [ROLE]tool[/ROLE]text[END].
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_ROLE_START = "[ROLE]"
_ROLE_END = "[/ROLE]"
_TURN_END = "[END]"

_OPENERS = {role: opener for role, (opener, _) in ROLE_MARKERS.items()}
_CLOSERS = {role: closer for role, (_, closer) in ROLE_MARKERS.items()}
MARKERS = (*_OPENERS.values(), *_CLOSERS.values(), _ROLE_START, _ROLE_END, _TURN_END)


def _marker_pattern(*markers: str) -> str:
    return "|".join(map(re.escape, markers))


def _replace_if_present(
    text: ColumnOrName, pattern: str, replacement: str, start_chars: str
) -> Column:
    """Replace ``pattern``, whose matches must begin with one of ``start_chars``.

    Most texts contain none of these characters and skip the regex.
    """
    may_match = reduce(
        or_, (F.contains(text, F.lit(char)) for char in sorted(set(start_chars)))
    )
    return F.coalesce(
        F.when(may_match, F.regexp_replace(text, pattern, replacement)), text
    )


def escape(text: ColumnOrName) -> Column:
    start_pattern = "|".join(
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in MARKERS
    )
    return _replace_if_present(
        text,
        rf"\\|{start_pattern}",
        r"$0\\",
        "\\" + "".join(marker[0] for marker in MARKERS),
    )


def unescape(text: ColumnOrName) -> Column:
    return _replace_if_present(text, r"(?s)\\(.)", "$1", "\\")


def render_turn(role: ColumnOrName, text: ColumnOrName) -> Column:
    """Render a turn as a struct of ``head``, ``body`` and ``tail``, which concatenate to its formatted text.

    A null ``role`` or ``text`` is treated as empty.
    """
    role = null_to_empty(role)
    head = F.coalesce(
        lookup(role, _OPENERS),
        F.concat(F.lit(_ROLE_START), escape(role), F.lit(_ROLE_END)),
    )
    tail = lookup(role, _CLOSERS, _TURN_END)
    return F.struct(
        head.alias("head"),
        escape(null_to_empty(text)).alias("body"),
        tail.alias("tail"),
    )


def parse_turns(conversation: ColumnOrName) -> Column:
    """Parse a formatted conversation into an array of structs with the ``role`` and ``text`` of each turn."""
    head_regex = f"^(?:{_marker_pattern(*_OPENERS.values())}|{re.escape(_ROLE_START)}((?s:.*?)){re.escape(_ROLE_END)})"

    def parse_turn(raw_turn: Column) -> Column:
        head = F.regexp_extract(raw_turn, head_regex, 0)
        standard_role = lookup(
            head, {opener: role for role, opener in _OPENERS.items()}
        )
        role = F.coalesce(
            standard_role, unescape(F.regexp_extract(raw_turn, head_regex, 1))
        )
        return F.struct(
            role.alias("role"), F.substr(raw_turn, F.length(head) + 1).alias("text")
        )

    raw_turns = F.array_remove(
        F.split(conversation, _marker_pattern(*_CLOSERS.values(), _TURN_END)), ""
    )
    return F.transform(
        F.transform(raw_turns, parse_turn),
        lambda turn: turn.withField("text", unescape(turn.text)),
    )
