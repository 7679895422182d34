"""Callers' own event types and rules: what is refused before anything runs, and what runs."""

import pytest
from pyspark.sql.types import LongType, StringType, StructType

from arrivalcep.plans.rules import Rule, RuleSetError, admit, as_topics, check, deploy
from arrivalcep.sources.typed import SchemaMismatch

from conftest import rows_of


def never(*_):
    raise AssertionError("a refused rule set ran")


@pytest.mark.parametrize("rules,why", [
    ([Rule("A", ("Login", "Logout"), never)], "undeclared Logout"),
    ([Rule("A", ("Login",), never), Rule("A", ("Login",), never)], "two rules"),
    ([Rule("Login", ("Login",), never)], "event type"),
    ([Rule("A", ("B",), never), Rule("B", ("A",), never)], "circle"),
])
def test_refused_before_running(rules, why):
    with pytest.raises(RuleSetError, match=why):
        deploy({"Login": None}, rules)


def test_rules_follow_what_they_read():
    rules = [Rule("C", ("B", "A"), never), Rule("B", ("A",), never), Rule("A", ("Login",), never)]
    assert [r.name for r in check(["Login"], rules)] == ["A", "B", "C"]


def test_own_types_and_chained_rules(spark):
    events = spark.createDataFrame(
        [(1, "Login", "ann"), (2, "login", "bob"), (3, "Logout", "ann"), (4, None, "cid"), (5, "Login", "dee")],
        "id bigint, event_type string, who string",
    )
    fields = StructType().add("id", LongType()).add("who", StringType())
    inputs, refused = admit(events, {"Login": fields, "Logout": fields})
    assert rows_of(refused.select("id")) == [(2,), (4,)]
    rules = [
        Rule("Left", ("Gone", "Logout"), lambda gone, out: out.join(gone, "who").select("who")),
        Rule("Gone", ("Login", "Logout"), lambda a, b: a.join(b, "who").select("who"), published=False),
        Rule("Seen", ("Login",), lambda a: a.select("id")),
    ]
    rows = as_topics(deploy(inputs, rules))
    assert rows.columns == ["topic", "who", "id"]
    assert rows_of(rows) == sorted([("Left", "ann", None), ("Seen", None, 1), ("Seen", None, 5)], key=repr)
    with pytest.raises(SchemaMismatch):
        admit(events, {"Login": StructType().add("id", StringType())})
