"""Parse a message into its unquoted text and its passages at each quote level."""

import re
import string
from itertools import groupby
from typing import NamedTuple

import xxhash

_LINE_END = re.compile(r"\r?\n")
_QUOTE_MARKERS = re.compile(r"(?:[ \t]*>)+[ \t]?")
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|schrieb|a écrit|escribió)\s?:\s*$")
_SENTENCE_END = re.compile(r"[.!?]\s")
_IGNORED_BYTES = (string.punctuation + string.whitespace).encode()


class Passage(NamedTuple):
    """A normalised passage's ``hash``, quote ``level`` (0 if unquoted) and ``size`` in bytes."""

    hash: int
    level: int
    size: int


def parse_message(text: str) -> tuple[str, list[Passage]]:
    """Return a message's unquoted text and its distinct passages at every quote level.

    A line's level is its number of leading ``>``. Attribution lines such as "Kim wrote:" are
    dropped when they introduce a quote. Passages include both paragraphs and sentences, so quotes
    still match after rewrapping or trimming. Case, whitespace and ASCII punctuation are ignored.
    """
    lines = _strip_attributions(
        [_parse_quote_line(line) for line in _LINE_END.split(text)]
    )
    passages = set()
    for (level, _), group in groupby(
        lines, lambda line: (line[0], bool(line[1].strip()))
    ):
        paragraph = " ".join(content for _, content in group).casefold()
        for passage in (paragraph, *_SENTENCE_END.split(paragraph)):
            if normalized := passage.encode().translate(None, _IGNORED_BYTES):
                passages.add(
                    Passage(
                        xxhash.xxh3_64_intdigest(normalized) - 2**63,
                        level,
                        len(normalized),
                    )
                )
    unquoted_text = "\n".join(content for level, content in lines if not level)
    return unquoted_text.strip(), sorted(passages)


def _parse_quote_line(line: str) -> tuple[int, str]:
    markers = _QUOTE_MARKERS.match(line)
    return (markers[0].count(">"), line[markers.end() :]) if markers else (0, line)


def _strip_attributions(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    filtered_lines, next_level = [], 0
    for level, content in reversed(lines):
        if level >= next_level or not _ATTRIBUTION.search(content):
            filtered_lines.append((level, content))
        if content.strip():
            next_level = level
    return filtered_lines[::-1]
