"""A caller's own event types and named rules.

A rule names what it reads, event types or other rules, and gets one DataFrame
for each.  ``deploy`` checks the whole set before anything runs: every name a
rule reads must be declared, no name may be given twice, and rules may not read
each other in a circle.  Rules that aren't published still feed others.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrivalcep.sources.typed import conform


class RuleSetError(ValueError):
    """The rules can't be deployed; nothing has run."""


@dataclass(frozen=True)
class Rule:
    """A named rule: ``run`` gets one DataFrame for each name in ``reads``, in that order."""

    name: str
    reads: tuple[str, ...]
    run: Callable[..., DataFrame]
    published: bool = True


def check(types: Sequence[str], rules: Sequence[Rule]) -> list[Rule]:
    """The rules in an order in which each follows what it reads."""
    by_name = {r.name: r for r in rules}
    if len(by_name) < len(rules) or set(types) & set(by_name):
        raise RuleSetError("a name is given to two rules, or to a rule and an event type")
    for rule in rules:
        if unknown := [n for n in rule.reads if n not in by_name and n not in types]:
            raise RuleSetError(f"rule {rule.name} reads undeclared {', '.join(unknown)}")
    try:
        order = TopologicalSorter({r.name: r.reads for r in rules}).static_order()
        return [by_name[n] for n in order if n in by_name]
    except CycleError as e:
        raise RuleSetError(f"rules read each other in a circle: {' -> '.join(e.args[1])}") from e


def admit(events: DataFrame, types: Mapping[str, StructType], type_col: str = "event_type") -> tuple[dict[str, DataFrame], DataFrame]:
    """Events of each declared type with that type's fields, and the events of no declared type.

    Types match exactly.  Fields must have their declared types.
    """
    admitted = {name: conform(events.where(F.col(type_col) == name), fields) for name, fields in types.items()}
    return admitted, events.where(~F.coalesce(F.col(type_col).isin(list(types)), F.lit(False)))


def deploy(inputs: Mapping[str, DataFrame], rules: Sequence[Rule]) -> dict[str, DataFrame]:
    """The outputs of all published rules by name."""
    found = dict(inputs)
    ordered = check(list(inputs), rules)
    for rule in ordered:
        found[rule.name] = rule.run(*(found[n] for n in rule.reads))
    return {rule.name: found[rule.name] for rule in rules if rule.published}


def as_topics(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """All outputs as one table, each row labelled with its rule's name as ``topic``."""
    labelled = [df.select(F.lit(name).alias("topic"), *df.columns) for name, df in outputs.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)
