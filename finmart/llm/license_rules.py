"""Signature rules for detecting license notices.

``license_rules.txt`` defines one rule per line, in tie-breaking order: label, kind, keywords and pattern.
A pattern is a Java regex matched against the lowercased words of a text joined by single spaces, so ``CC-BY 4.0``
is normalized to ``cc by 4 0``. It must start and end with a word, and every match must contain one of the keywords.
"""

from importlib.resources import files
from typing import NamedTuple

# Priority by rule kind.
PRIORITIES = {
    "base": 30,
    "hint": 40,
    "name": 60,
    "version": 80,
    "wording": 90,
    "link": 95,
    "tag": 100,
}
TOP_PRIORITY = max(PRIORITIES.values())

# Regex fragments shared across patterns.
_PATTERN_MACROS = {
    "{license}": "licen[cs]e",
    "{v}": "(?:version |ver |v ?)?",
    "{later}": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "{fsf}": "(?:as published by the free software foundation )?(?:either )?",
    "{cc}": "creative commons (?:licen[cs]e )?attribution",
    "{nc}": "non ?commercial",
    "{sa}": "share ?alike",
    "{nd}": "no ?deriv(?:s|atives|ative works)",
    "{spdx}": "spdx license identifier",
}


class Rule(NamedTuple):
    """Maps a ``pattern`` to a license ``label``. Matches of a ``base`` rule are reported even when suppressed."""

    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str
    base: bool = False


def parse_rules(rules_text: str) -> tuple[Rule, ...]:
    """Parse rule definitions, skipping blank lines and lines that start with ``#``."""
    rules = []
    for line in rules_text.splitlines():
        if line.strip() and not line.startswith("#"):
            label, kind, keywords, pattern = line.split(maxsplit=3)
            for macro, expansion in _PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            rules.append(
                Rule(
                    label,
                    PRIORITIES[kind],
                    tuple(keywords.split(",")),
                    pattern.strip(),
                    kind == "base",
                )
            )
    return tuple(rules)


RULES = parse_rules(
    files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8")
)
