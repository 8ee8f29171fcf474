"""License detection signatures and a parser for their text format."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from importlib.resources import files

# Regex fragments shared by many signatures; documented in ``license_signatures.txt``.
_SHORTHANDS = {
    "{L}": "(?:license|licence)",
    "{V}": "(?:version |ver |v ?)?",
    "{FSF}": "(?:gpl |lgpl |agpl )?(?:as published by the free software foundation )?(?:either )?",
    "{LATER}": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)",
    "{CC}": "(?:cc|commons)",
    "{BY}": "(?:by|attribution)",
    "{NC}": "(?:nc|non ?commercial)",
    "{SA}": "(?:sa|share ?alike)",
    "{ND}": "(?:nd|no ?deriv(?:s|atives|ative works))",
}
_KEYWORDS = re.compile(r"@(?:\(\?:([a-z0-9|]+)\)|([a-z0-9]+))")


@dataclass(frozen=True)
class Signature:
    """A regex over a text's words, with ``@`` marking the keyword. Unlabeled signatures only suppress other matches."""

    label: str | None
    tier: str
    priority: int
    pattern: str

    def __post_init__(self) -> None:
        if self.pattern.count("@") != 1 or not _KEYWORDS.search(self.pattern):
            raise ValueError(
                f"mark exactly one keyword, or group of keywords, with @ in {self.pattern!r}"
            )
        if not 0 <= self.priority <= 100:
            raise ValueError("a priority lies between 0 and 100")

    @property
    def keywords(self) -> list[str]:
        """Keywords that trigger a match attempt for this signature."""
        match = _KEYWORDS.search(self.pattern)
        return match[match.lastindex].split("|")


def parse_signatures(text: str) -> tuple[Signature, ...]:
    """Parse signatures in the ``license_signatures.txt`` format."""
    signatures, tier, priority = [], "", "0"
    for line in map(str.strip, text.splitlines()):
        if line.startswith("["):
            tier, priority = line.strip("[]").split()
        elif line and not line.startswith("#"):
            label, pattern = line.split(maxsplit=1)
            pattern = re.sub(
                r"\{[A-Z]+\}", lambda match: _SHORTHANDS[match[0]], pattern
            )
            signatures.append(
                Signature(None if label == "-" else label, tier, int(priority), pattern)
            )
    return tuple(signatures)


@cache
def default_signatures() -> tuple[Signature, ...]:
    """Load the signatures bundled with the package."""
    return parse_signatures(
        (files(__package__) / "license_signatures.txt").read_text(encoding="utf-8")
    )
