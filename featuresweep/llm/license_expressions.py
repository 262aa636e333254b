"""Licence expressions such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0 AND ISC)``."""

import re
from typing import NamedTuple

# Restrictiveness of each license family, from 0 (unrestricted) to 1 (no reuse permitted).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.4,
    "cc-by-sa": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.9,
    "unknown": 0.9,
    "proprietary": 1.0,
}
# SPDX identifier prefixes that differ from their family name.
_ALIASES = {"cc0": "public-domain", "unlicense": "public-domain", "0bsd": "bsd"}
# Exceptions that allow linking, which makes a strong copyleft license about as strict as the LGPL.
_LINKING_EXCEPTIONS = ("classpath-", "gcc-", "linux-syscall-", "llvm-")

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[a-z0-9]+(?:[-.:][a-z0-9]+)*\+?|\S")


class Terms(NamedTuple):
    """The license families in an expression and the lowest ``restriction`` score it permits."""

    labels: frozenset[str]
    restriction: float

    @classmethod
    def of(cls, label: str) -> "Terms":
        """Return the terms for a single license family."""
        return cls(frozenset([label]), RESTRICTION_SCORES[label])


def evaluate_expression(expression: str) -> Terms:
    """Evaluate the SPDX expression at the start of a line, returning ``unknown`` if malformed.

    OR takes the less restrictive operand, AND the more restrictive, and WITH applies an exception.
    """
    try:
        postfix = to_postfix(expression)
    except ValueError:
        return Terms.of("unknown")
    stack: list[Terms] = []
    for prev_token, token in zip(["", *postfix], postfix):
        if token not in _PRECEDENCE:
            stack.append(Terms.of(get_license_family(token)))
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            combine = min if token == "or" else max
            left = Terms(
                left.labels | right.labels, combine(left.restriction, right.restriction)
            )
        elif prev_token.startswith(_LINKING_EXCEPTIONS) and left.labels <= {
            "gpl",
            "agpl",
        }:
            left = left._replace(restriction=RESTRICTION_SCORES["lgpl"])
        stack.append(left)
    return stack.pop()


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to postfix with the shunting-yard algorithm, ignoring trailing text."""
    output = []
    operator_stack = []
    expect_operand = True
    for token in (match[0] for match in _TOKEN.finditer(expression.lower())):
        if expect_operand and token == "(":
            operator_stack.append(token)
        elif expect_operand:
            if token in _PRECEDENCE or not token[0].isalnum():
                raise ValueError(f"Expected a licence, not {token!r}.")
            output.append(token)
            expect_operand = False
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expect_operand = True
        elif token == ")" and "(" in operator_stack:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        else:
            break
    if expect_operand or "(" in operator_stack:
        raise ValueError("The expression is incomplete.")
    return output + operator_stack[::-1]


def get_license_family(identifier: str) -> str:
    """Return the license family of a lowercase SPDX identifier by longest prefix match."""
    parts = identifier.rstrip("+").split("-", 3)
    for length in range(len(parts), 0, -1):
        prefix = "-".join(parts[:length])
        if (label := _ALIASES.get(prefix, prefix)) in RESTRICTION_SCORES:
            return label
    return "unknown"
