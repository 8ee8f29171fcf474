"""Lexer that extracts source code and configuration assignments from arbitrary text.

Supports the assignment syntax common to most languages and does not require well-formed input, so it also handles
snippets embedded in prose, comments, and connection string settings. Runs in time linear in the text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_NAME = r"[A-Za-z_][\w.-]*+"
_TYPE = r"(?:&?str|[Ss]tring|bytes|(?:Final|Optional)(?:\[\w+\])?)\??"

# Matches everything before the value. Exactly one named group matches; it captures the name and identifies the syntax.
_TARGET = re.compile(
    rf"""
      <(?P<element>{_NAME})>(?=[^<>\s])                                            # <name>
    | \(\ *["'](?P<argument>{_NAME})["']\ *,\ *(?=["'])                            # define("name",
    | (?<![\w.-])(?:
          (?:name|key)["']?\ *[:=]\ *["']?(?P<entry>{_NAME})["']?[\s,]++["']?value["']?\ *[:=]\ *
        | (?:ENV|ARG|setenv|\#define)\ +(?P<directive>\w++)\ +(?!=)                # ENV name
        | (?:[\w.]*\.)?(?:set|with)_?(?P<setter>[A-Za-z]\w*+)\(\ *                 # client.setName(
        | --(?P<option>{_NAME})[=\ ](?!-)                                          # --name
        | (?P<variable>{_NAME})(?:\[\d*\])?["']?\]?(?:(?:\ *:\ *|\ +){_TYPE}(?=\ *=))?
          [\ \t]*+(?:[:+?]=|=>|<-|=(?!=)|:(?![:/]))[\ \t]*                         # name = , "name": , name: str =
    )
    """,
    re.VERBOSE | re.ASCII,
)
_STRING = re.compile(
    r'''(?:[rbfuRBFU]{1,2}|[@$])?(?:"""(.*?)"""|"((?:[^"\\\n]++|\\.)*+)"|'((?:[^'\\\n]++|\\.)*+)'|`([^`\n]*+)`)''',
    re.DOTALL,
)
_REFERENCE = re.compile(r"(?:\$\{|[$@*%])?([A-Za-z_][\w.]*+)[}%]?(?![(\[-])", re.ASCII)
_INTERPOLATION = re.compile(r"[$#]?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)", re.ASCII)
_CONCATENATION = re.compile(
    r"[ \t]*+(?:\+|\.\.?(?=[ \"'$])|\|\||\?\?|or\b)\s*+|[ \t]++(?=[\"'])"
)
_BARE = re.compile(r"""[^\s"'`,;&<>(){}\[\]]++""")
_URL_PASSWORD = re.compile(r"""://[^\s:/@"']*+:([^\s/@"']++)@""")
_IDENTIFIER = re.compile(r"[$@]?[A-Za-z_.-]+")
_RECEIVER = re.compile(r"\A(?:self|this|cls)\.")


@dataclass(frozen=True)
class Literal:
    """Character span of a literal value, excluding its quotes."""

    start: int
    end: int
    quoted: bool


@dataclass(eq=False)
class Assignment:
    """An assigned name and the components of its value: literals and references to earlier assignments."""

    name: str
    literals: list[Literal] = field(default_factory=list)
    sources: list[Assignment] = field(default_factory=list)


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield the assignments in ``text`` that have a constant component, in order, then any passwords in URLs.

    References resolve to the latest assignment to that name. Assigning a non-constant value clears the binding.
    """
    constants: dict[str, Assignment] = {}
    pos = unquoted_end = 0
    while target := _TARGET.search(text, pos):
        assignment = Assignment(target[target.lastgroup])
        pos = target.end()
        variable = _RECEIVER.sub("", assignment.name)
        if "+=" in target[0] and variable in constants:
            assignment.sources.append(constants[variable])
        if not _parse_expression(text, pos, constants, assignment) and (
            unquoted := _BARE.match(text, pos)
        ):
            # An unquoted value may contain another assignment, as in "note: key=1", but is scanned at most twice.
            pos = pos if pos >= unquoted_end else unquoted_end
            unquoted_end = unquoted.end()
            if _is_unquoted_literal(unquoted, target):
                assignment.literals.append(Literal(*unquoted.span(), quoted=False))
        if assignment.literals or assignment.sources:
            constants[variable] = assignment
            yield assignment
        else:
            constants.pop(variable, None)
    for password_match in _URL_PASSWORD.finditer(text):
        assignment = Assignment("password")
        _parse_string(text, *password_match.span(1), constants, assignment)
        yield assignment


def _parse_expression(
    text: str, pos: int, constants: dict[str, Assignment], assignment: Assignment
) -> bool:
    """Parse strings and known names joined by concatenation or fallback operators. Return whether any were found."""
    found = False
    while True:
        if term := _STRING.match(text, pos):
            _parse_string(text, *term.span(term.lastindex), constants, assignment)
        elif (term := _REFERENCE.match(text, pos)) and (
            source := constants.get(_RECEIVER.sub("", term[1]))
        ):
            assignment.sources.append(source)
        else:
            return found
        found = True
        if not (operator := _CONCATENATION.match(text, term.end())):
            return True
        pos = operator.end()


def _parse_string(
    text: str,
    start: int,
    end: int,
    constants: dict[str, Assignment],
    assignment: Assignment,
) -> None:
    for placeholder in _INTERPOLATION.finditer(text, start, end):
        source = constants.get(_RECEIVER.sub("", placeholder[placeholder.lastindex]))
        if source:
            assignment.sources.append(source)
        # Without braces, an unknown name is more likely part of a password than a variable.
        if source or placeholder[1] or placeholder.span() == (start, end):
            if placeholder.start() > start:
                assignment.literals.append(
                    Literal(start, placeholder.start(), quoted=True)
                )
            start = placeholder.end()
    if end > start:
        assignment.literals.append(Literal(start, end, quoted=True))


def _is_unquoted_literal(value: re.Match, target: re.Match) -> bool:
    """Whether an unquoted value is a literal, and not a call, a lookup, an unknown variable or a word of prose."""
    if value.string.startswith(("(", "[", "{"), value.end()):
        return False
    expects_literal = (
        target.lastgroup in ("element", "directive")
        or target[0].isupper()
        and target[0].endswith("=")
    )
    return (
        not _IDENTIFIER.fullmatch(value[0])
        or expects_literal
        and not value[0].startswith("$")
    )
