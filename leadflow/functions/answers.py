"""Classification of robot answers and captured portal cells.

The interpretation rules are an ordered list, so a deployment can add or change
a rule without touching the job code; the first matching rule wins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.text import blank_to_null, col_of, strip

# Response catalogue ids and the task status each one implies.
RESPONSE_ACTIVE = 1
RESPONSE_INACTIVE = 2
RESPONSE_NOT_HOLDER = 3
RESPONSE_PENDING = 4

# Error-text fragment meaning "the entered data does not belong to the current
# holder of the installation" (compared on the lower-cased error).
NOT_HOLDER_FRAGMENTS = ("does not belong to the current holder",)

# Message the robot writes when the portal shows an inactive installation.
INACTIVE_MESSAGE = "Installation inactive"


@dataclass(frozen=True)
class AnswerRule:
    """One classification rule: flag value, optional error fragments, outcome."""

    flag: str
    response_id: int
    status: str
    error_fragments: tuple[str, ...] = field(default_factory=tuple)


DEFAULT_RULES: tuple[AnswerRule, ...] = (
    AnswerRule("S", RESPONSE_ACTIVE, "active"),
    AnswerRule("N", RESPONSE_NOT_HOLDER, "inactive", NOT_HOLDER_FRAGMENTS),
    AnswerRule("N", RESPONSE_INACTIVE, "inactive"),
)
FALLBACK = (RESPONSE_PENDING, "pending")


def interpret(flag: Column | str, error: Column | str, rules=DEFAULT_RULES) -> Column:
    """Struct(response_id int, status string) for a (flag, error) answer.

    The flag is stripped and upper-cased, the error lower-cased; anything no rule
    matches (null and blank flags included) means the lookup is still pending.
    """
    f = F.upper(strip(flag))
    e = F.lower(F.coalesce(col_of(error), F.lit("")))
    expr = None
    for rule in rules:
        cond = f == rule.flag
        if rule.error_fragments:
            frag = None
            for text in rule.error_fragments:
                c = e.contains(text.lower())
                frag = c if frag is None else (frag | c)
            cond = cond & frag
        out = F.struct(F.lit(rule.response_id).cast("int").alias("response_id"), F.lit(rule.status).alias("status"))
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    fallback = F.struct(F.lit(FALLBACK[0]).cast("int").alias("response_id"), F.lit(FALLBACK[1]).alias("status"))
    return fallback if expr is None else expr.otherwise(fallback)


def clean_partner_no(c: Column | str) -> Column:
    """Partner number stripped; null when null or blank."""
    return blank_to_null(strip(c))


def classify_cells(cell3: Column | str, cell4: Column | str) -> Column:
    """Struct(partner_no, flag, error) as the robot writes a portal lookup.

    All-digit cell 3: partner number found (``S``). Empty cell 3 with an
    "inactive" status cell: the installation is inactive (``N``). Anything else:
    ``N`` with cell 3 as the error text.
    """
    c3 = F.coalesce(strip(cell3), F.lit(""))
    c4 = F.lower(F.coalesce(col_of(cell4), F.lit("")))
    empty = F.lit("")
    return (
        F.when(
            c3.rlike("^[0-9]+$"),
            F.struct(c3.alias("partner_no"), F.lit("S").alias("flag"), empty.alias("error")),
        )
        .when(
            (c3 == "") & c4.contains("inactive"),
            F.struct(empty.alias("partner_no"), F.lit("N").alias("flag"), F.lit(INACTIVE_MESSAGE).alias("error")),
        )
        .otherwise(F.struct(empty.alias("partner_no"), F.lit("N").alias("flag"), c3.alias("error")))
    )
