"""Conversations as training text that reads back turn for turn.

Each turn stands between control marks; users ask inside ``[INST]``, assistants answer up
to ``</s>``, and any other role is named in front of its text:

    [INST] question [/INST] answer</s><ROLE>system</ROLE>text</s>

Texts may hold such marks themselves.  So every turn is read again by the parser of this
grammar right after it is written.  If something else comes back, the marks inside it get
a backslash (``[\\INST]``; one that has backslashes gets one more), which the parser takes
away again.  Texts without conflicts stay as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, functions as F

from lading.operators.groups import through_groups

USER, ASSISTANT = "user", "assistant"
_MARK = r"(?=/?INST\]|/?ROLE>|/s>)"
_escape = re.compile(r"([\[<])(\\*)" + _MARK).sub
_unescape = re.compile(r"([\[<])\\(\\*)" + _MARK).sub
# A conversation longer than this many characters is returned in several parts.
PART_CHARS = 4_000_000


def escape(text: str) -> str:
    """``text`` with one more backslash in every control mark."""
    return _escape(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _unescape(r"\1\2", text)


def _written(role: str, text: str) -> str:
    if role == USER:
        return f"[INST] {text} [/INST]"
    if role == ASSISTANT:
        return f" {text}</s>"
    return f"<ROLE>{role}</ROLE>{text}</s>"


def read_turns(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """(role, text, start, end) of every turn; ``formatted[start:end]`` is the text as written.

    The first characters of a turn name its kind and the next closing mark ends it, so there
    is only one way to read a string.  Raises ``ValueError`` if it isn't a whole conversation.
    """
    at = 0
    while at < len(formatted):
        if formatted.startswith("[INST] ", at):
            role, start, close = USER, at + 7, " [/INST]"
        elif formatted.startswith("<ROLE>", at):
            named = formatted.index("</ROLE>", at)
            role, start, close = unescape(formatted[at + 6:named]), named + 7, "</s>"
        elif formatted.startswith(" ", at):
            role, start, close = ASSISTANT, at + 1, "</s>"
        else:
            raise ValueError(f"no turn starts at character {at}")
        end = formatted.index(close, start)
        yield role, unescape(formatted[start:end]), start, end
        at = end + len(close)


def write_turn(role: str, text: str) -> str:
    """One turn as it stands in the training text, escaped if it wouldn't read back otherwise."""
    for written in (_written(role, text), _written(role if role in (USER, ASSISTANT) else escape(role), escape(text))):
        try:
            if [turn[:2] for turn in read_turns(written)] == [(role, text)]:
                return written
        except ValueError:
            pass
    raise ValueError("the turn doesn't read back")


def _formatted(key: tuple, turns: Iterator[tuple]) -> Iterator[tuple]:
    part, pieces, loss, at = 0, [], [], 0
    for turn in turns:
        role, text = turn.role or "", turn.text or ""
        written = write_turn(role, text)
        if pieces and at + len(written) > PART_CHARS:
            yield key[0], part, "".join(pieces), loss
            part, pieces, loss, at = part + 1, [], [], 0
        if role == ASSISTANT:
            loss.append((at + 1, at + len(written) - 4))
        pieces.append(written)
        at += len(written)
    yield key[0], part, "".join(pieces), loss


def format_conversations(turns: DataFrame, *, id_col: str = "conv_id", order_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The training text of every conversation: ``conv_id``, ``part``, ``formatted`` and ``loss``.

    ``loss`` lists the spans of ``formatted`` (start and end in characters) that a model
    should learn to say: the assistants' texts without any mark.  Each row of ``turns`` is a
    turn, repeated ones too, in the order of ``order_col`` with nulls first; equal places go by
    role and text.  A null role or text is empty, rows without an id are one conversation,
    and further columns are ignored.  An empty table gives an empty one.

    A conversation has one row unless it is longer than `PART_CHARS`; its parts (from 0) hold
    whole turns and follow each other when put together.  Turns are streamed in order, so
    neither many turns nor long texts have to fit in memory together.
    """
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(order_col).alias("place"), F.col(role_col).alias("role"),
                        F.col(text_col).alias("text"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    return through_groups(rows, ["conv_id"], ["place", "role", "text"], _formatted,
                          f"conv_id {kind}, part int, formatted string, loss array<struct<start: int, end: int>>")


def _digests(key: tuple, parts: Iterator[tuple]) -> Iterator[tuple]:
    said, learnt, n_turns, n_learnt, n_formatted = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
    for part in parts:
        for role, text, _, _ in read_turns(part.formatted):
            said.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part.loss:
            text = unescape(part.formatted[span["start"]:span["end"]])
            learnt.update(text.encode())
            n_learnt += len(text)
        n_formatted += len(part.formatted)
    yield key[0], n_turns, said.hexdigest(), n_learnt, learnt.hexdigest(), n_formatted


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What a reader finds in the result of `format_conversations`, to compare with the source.

    One row per conversation: ``n_turns``; ``turns_sha256`` over role, newline, text and newline
    of every turn read back; ``loss_chars`` and ``loss_sha256`` of the texts to learn; and
    ``formatted_chars``.  ``formatted`` has to come straight from `format_conversations`, whose
    tasks it shares.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return through_groups(formatted, ["conv_id"], [], _digests,
                          f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                          "formatted_chars long", placed=True)
