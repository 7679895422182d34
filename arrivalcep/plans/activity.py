"""A rule set on user activity: whose spending rises, and who buys again after an error.

The event types and rules are declared here, as any caller can declare theirs
(see ``arrivalcep.plans.rules``).  Events have no arrival number; they are
ordered by id, then type, then value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from arrivalcep.functions.columns import gt, left_sum
from arrivalcep.operators.joins import next_match
from arrivalcep.operators.positions import DEFAULT_ROWS_PER_BUCKET, keyed_history
from arrivalcep.operators.windows import window_values
from arrivalcep.plans.rules import Rule, admit, as_topics, deploy
from arrivalcep.sources.tables import read_table

ACTIVITY = StructType().add("event_id", LongType()).add("user_id", LongType()).add("event_type", StringType()).add("value", DoubleType())
TYPES = {"purchase": ACTIVITY, "error": ACTIVITY}
WINDOW = 4


def _ordered(events: DataFrame) -> DataFrame:
    known = events.where(F.col("user_id").isNotNull() & F.col("value").isNotNull())
    return known.select("user_id", F.struct("event_id", "event_type", "value").alias("at"))


def rising(purchases: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """After every fourth purchase of a user: their mean value, where it exceeds the first one's."""
    hist = keyed_history(_ordered(purchases), ["user_id"], "at", depth=WINDOW - 1, rows_per_bucket=rows_per_bucket)
    values = [v["value"] for v in window_values(WINDOW, "at")]
    mean = left_sum(values) / F.lit(float(WINDOW))
    return hist.where((F.col("rn") % WINDOW == 0) & gt(mean, values[0])).select(
        F.col("at.event_id").alias("event_id"), F.col(f"back{WINDOW - 1}.at.event_id").alias("first_id"), "user_id", mean.alias("value")
    )


def recovery(errors: DataFrame, purchases: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every error with the user's next purchase, whatever lies between."""
    found = next_match(_ordered(errors), {"next": _ordered(purchases)}, ["user_id"], "at", rows_per_bucket=rows_per_bucket)
    return found.select(
        F.col("next.at.event_id").alias("event_id"), F.col("at.event_id").alias("first_id"), "user_id", F.col("next.at.value").alias("value")
    )


RULES = (Rule("Rising", ("purchase",), rising), Rule("Recovery", ("error", "purchase"), recovery))


def user_activity_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rules ``Rising`` and ``Recovery`` on the stored events, each output under its rule's name."""
    inputs, _ = admit(read_table(spark, data_dir, "events"), TYPES)
    return as_topics(deploy(inputs, RULES))
