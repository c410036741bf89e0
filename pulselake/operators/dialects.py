"""Convert observations from the legacy bare format to the qualified format.

Older loaders stored the name ``restingHeartRate`` with the value ``57``. Analytics reads only the
qualified format, ``heart_rate.restingHeartRate`` with ``{"restingHeartRate": 57}``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, to_json, when

from pulselake.functions import json_values
from pulselake.operators.scans import with_obs_date
from pulselake.plans.ordering import keep_first_per_key
from pulselake.plans.reuse import with_column_evaluated_once
from pulselake.vocabulary import OBSERVATION_KEY


def qualify_bare_rows(observations: DataFrame) -> DataFrame:
    """Convert every bare row with valid JSON to the qualified format.

    ``is_shadowed`` flags rows whose new key conflicts with an existing row.
    """
    prefix = concat("data_type", lit("."))
    is_qualified = col("metric_name").startswith(prefix)
    is_step_total = (col("data_type") == "steps") & (col("metric_name") == "steps")
    member = when(is_step_total, "count").otherwise(col("metric_name"))

    bare_df = observations.filter(~is_qualified)
    parsed_df = with_column_evaluated_once(
        bare_df, "value", json_values.parse(col("value_json"))
    )
    qualified_df = parsed_df.filter(col("value").isNotNull()).select(
        "user_id",
        "ts",
        "data_type",
        col("metric_name").alias("bare_name"),
        concat(prefix, member).alias("metric_name"),
        json_values.single_member_object(member, col("value")).alias("value_json"),
        json_values.number(to_json("value")).alias("reading"),
        "created_at",
    )
    existing_keys = observations.filter(is_qualified).select(
        *OBSERVATION_KEY, lit(True).alias("taken")
    )
    # Force a sort-merge join: keys compress so well that Spark could auto-broadcast all of them.
    joined_df = qualified_df.join(
        existing_keys.hint("merge"), list(OBSERVATION_KEY), "left"
    )
    return joined_df.select(
        *qualified_df.columns, col("taken").isNotNull().alias("is_shadowed")
    )


def rows_to_insert(qualified_df: DataFrame) -> DataFrame:
    """Return the converted rows whose keys are not yet in the time series, deduplicated by key.

    Two bare names can map to the same key: ``steps`` and ``count`` both become ``steps.count``.
    """
    deduped_df = keep_first_per_key(
        qualified_df.filter(~col("is_shadowed")), OBSERVATION_KEY, ["bare_name"]
    )
    return deduped_df.select(*OBSERVATION_KEY, "value_json", "created_at")


def with_bare_rows_qualified(observations: DataFrame) -> DataFrame:
    """Return the observations as they would be after migration, without writing anything."""
    inserts_df = with_obs_date(rows_to_insert(qualify_bare_rows(observations)))
    return with_obs_date(observations).unionByName(inserts_df, allowMissingColumns=True)
