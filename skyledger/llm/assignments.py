"""Language-agnostic extraction of name-literal pairs from source code and configuration.

Supports `name = value`, `name: value`, `name := value` and `name => value`, with quoted,
subscripted or type-annotated names; `--name value` options; and `<name>value</name>` elements. A
value is a quoted string, a bare word, an earlier constant (`NAME`, `$NAME`, `${NAME}`, also inside
a string) or a concatenation of these. It may span lines as a triple-quoted string, a YAML block
scalar, a multiline concatenation or adjacent strings in parentheses. Constants are propagated, so
a literal is paired with every name it is assigned to, directly or indirectly.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*+"
_TARGET = re.compile(
    rf"""
      (?<![\w.-]) --(?P<option>{_NAME}) (?: = | [ \t]++(?!-) )
    | <(?P<element>{_NAME})> (?=[^<\n]++</(?P=element)>)
    | (?<![\w.-]) [.-]? (?P<name>{_NAME}) ["']? \]? [ \t]*+
      (?: :[ \t]++ (?P<type_or_name>[A-Za-z_&][\w.\[\]<>]*+) [ \t]++ (?==) )?
      (?: := | => | =(?!=) | :(?![:/]) )
    """,
    re.ASCII | re.VERBOSE,
)
_TERM = re.compile(
    r"""
    [ \t]*+
    (?: [rbfu]{0,2} (?P<quote>(?P<triple>"{3}|'{3})|["'`])
        (?P<string>(?:\\(?s:.)|(?!(?P=quote))(?(triple)[^\\]|[^\\\n]))*+) (?P=quote)
      | (?P<bare>(?:\$\{\w+\}|[^\s"'`,;<>()\[\]{}])++) (?![(\[]) )
    """,
    re.ASCII | re.VERBOSE,
)
_BEFORE_STRING = r"""\s*+(?=[rbfu]{0,2}["'])"""
_OPEN_PAREN = re.compile(rf"[ \t]*+\({_BEFORE_STRING}", re.ASCII)
# A plus at the start of a line may be a diff marker, so it only concatenates if a string follows.
_PLUS = re.compile(rf"[ \t]*+\+[\s\\]*+|\s*+\+{_BEFORE_STRING}", re.ASCII)
_PLUS_OR_IMPLICIT_CONCAT = re.compile(rf"{_PLUS.pattern}|{_BEFORE_STRING}", re.ASCII)
_BLOCK_HEADER = re.compile(r"[ \t]++[|>][+-]?[ \t\r]*+\n(?P<indent> ++)(?=\S)")
# Chained assignment, as in `a = b = "x"` or after a label in `Note: "b" => "x"`.
_CHAINED = re.compile(
    rf"""[ \t]*+ (?=(["']?){_NAME}\1 [ \t]*+ (?::=|=>|[=:]) [ \t]*+ ["'])""",
    re.ASCII | re.VERBOSE,
)
_REFERENCE = re.compile(r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)", re.ASCII)
_OPERATORS = ("=", ":", "--", "</")


class Literal(NamedTuple):
    """The span of a literal in the source text, in code points and excluding quotes."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """An assignment's target names, literals and indices of earlier assignments it references."""

    names: list[str]
    literals: list[Literal]
    sources: list[int]


def parse_assignments(text: str) -> list[Assignment]:
    """Parse the assignments in `text` in order. Names resolve to their latest prior assignment.

    A multiline value may be an embedded file, so its lines are lexed too. Nested values stop at
    the end of the line, which keeps the running time linear.
    """
    assignments: list[Assignment] = []
    symbol_table: dict[str, int] = {}
    parsed_until = 0
    for line_start, line_end in _lines_with_operators(text):
        position, names = line_start, []
        while target := _TARGET.search(text, position, line_end):
            position = target.end()
            names.extend(filter(None, target.groups()))
            if not _CHAINED.match(text, position, line_end):
                assignment, names = Assignment(names, [], []), []
                end = line_end if position < parsed_until else len(text)
                if block := _parse_yaml_block(text, line_start, position, end):
                    assignment.literals.append(block)
                    position = block.end
                else:
                    position = _parse_value(
                        text, position, end, assignment, symbol_table
                    )
                parsed_until = max(parsed_until, position)
                symbol_table.update(dict.fromkeys(assignment.names, len(assignments)))
                assignments.append(assignment)
    return assignments


def _lines_with_operators(text: str) -> Iterator[tuple[int, int]]:
    if any(operator in text for operator in _OPERATORS):
        for line in re.finditer(r".+", text):
            if any(operator in line[0] for operator in _OPERATORS):
                yield line.span()


def _parse_yaml_block(
    text: str, line_start: int, start: int, end: int
) -> Literal | None:
    """Parse the YAML block scalar at `start`, if any. It must be indented deeper than its key."""
    header = _BLOCK_HEADER.match(text, start, end)
    if not header or text.startswith(header["indent"], line_start):
        return None
    dedent = re.compile(rf"\r?\n(?!{header['indent']})|\Z").search(
        text, header.end(), end
    )
    return Literal(header.end(), dedent.start(), quoted=True)


def _parse_value(
    text: str,
    start: int,
    end: int,
    assignment: Assignment,
    symbol_table: dict[str, int],
) -> int:
    """Add the terms of the value at `start` to `assignment` and return the offset to resume at."""
    open_paren = _OPEN_PAREN.match(text, start, end)
    start, concat_pattern = (
        (open_paren.end(), _PLUS_OR_IMPLICIT_CONCAT) if open_paren else (start, _PLUS)
    )
    while term := _TERM.match(text, start, end):
        quoted = term["bare"] is None
        group_name = "string" if quoted else "bare"
        if not quoted and term[group_name] in symbol_table:
            assignment.sources.append(symbol_table[term[group_name]])
        else:
            names = (ref[1] or ref[2] for ref in _REFERENCE.finditer(term[group_name]))
            assignment.sources.extend(
                symbol_table[name] for name in names if name in symbol_table
            )
            if not _REFERENCE.fullmatch(term[group_name]):
                assignment.literals.append(Literal(*term.span(group_name), quoted))
        if not (concat_match := concat_pattern.match(text, term.end(), end)):
            return term.end()
        start = concat_match.end()
    return start
