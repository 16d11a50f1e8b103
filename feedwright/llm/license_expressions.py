"""Parse and evaluate licence expressions such as ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND BSD-3-Clause``."""

from collections.abc import Sequence
from typing import NamedTuple

UNKNOWN = "unknown"

# How much each licence family restricts reuse, from 0 (unrestricted) to 1 (no reuse permitted).
RESTRICTION_SCORES = {
    "cc0": 0.0,
    "public-domain": 0.0,
    "unlicense": 0.0,
    "apache": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "mit": 0.1,
    "zlib": 0.1,
    "cc-by": 0.2,
    "epl": 0.4,
    "lgpl": 0.4,
    "mpl": 0.4,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    UNKNOWN: 0.7,
    "cc-by-nc": 0.8,
    "cc-by-nc-sa": 0.8,
    "cc-by-nd": 0.8,
    "cc-by-nc-nd": 0.9,
    "proprietary": 1.0,
}
# A licence exception, such as a linking exception, caps the score at the weak copyleft level.
RESTRICTION_SCORE_WITH_EXCEPTION = 0.4
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_FAMILIES_LONGEST_FIRST = sorted(RESTRICTION_SCORES, key=len, reverse=True)


class LicenseTerms(NamedTuple):
    """The licence families in an expression and the restriction score of its most permissive option."""

    labels: frozenset[str]
    restriction: float


class MalformedExpression(ValueError):
    pass


def family(identifier: str) -> str:
    """Return the licence family of a lowercase identifier, e.g. ``gpl`` for ``gpl-2.0-or-later``."""
    matches = (
        name
        for name in _FAMILIES_LONGEST_FIRST
        if identifier == name or identifier.startswith((f"{name}-", f"{name}v"))
    )
    return next(matches, UNKNOWN)


def to_postfix(tokens: Sequence[str]) -> list[str]:
    """Convert infix tokens to postfix order using the shunting-yard algorithm."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token in PRECEDENCE or token == ")"):
            raise MalformedExpression(f"unexpected {token!r}")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            output.append(token)
            expects_operand = False
        else:
            while (
                operator_stack
                and operator_stack[-1] != "("
                and PRECEDENCE[operator_stack[-1]] >= PRECEDENCE.get(token, 0)
            ):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
                expects_operand = True
            elif operator_stack:
                operator_stack.pop()
            else:
                raise MalformedExpression("a bracket is closed but not opened")
    if expects_operand or "(" in operator_stack:
        raise MalformedExpression("the expression breaks off")
    return output + operator_stack[::-1]


def evaluate(tokens: Sequence[str]) -> LicenseTerms:
    """Evaluate an expression: ``or`` takes the lower score, ``and`` the higher, and ``with`` applies an exception."""
    stack: list[LicenseTerms] = []
    for token in to_postfix(tokens):
        if token not in PRECEDENCE:
            label = family(token)
            stack.append(LicenseTerms(frozenset([label]), RESTRICTION_SCORES[label]))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            exception_applies = left.labels.isdisjoint([UNKNOWN, "proprietary"])
            stack.append(
                LicenseTerms(
                    left.labels,
                    min(
                        left.restriction,
                        RESTRICTION_SCORE_WITH_EXCEPTION if exception_applies else 1,
                    ),
                )
            )
        else:
            combine = min if token == "or" else max
            stack.append(
                LicenseTerms(
                    left.labels | right.labels,
                    combine(left.restriction, right.restriction),
                )
            )
    return stack[0]
