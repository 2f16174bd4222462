"""Model and judge calls backed by a persistent response cache, to avoid paying for duplicate requests."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, isnotnull, now

from folioguard.operators.inference import Model, call_model
from folioguard.operators.judging import gives_verdicts, judge_responses
from folioguard.operators.relational import latest_per_key, lookup_join
from folioguard.operators.scoring import ALL_GUIDELINES
from folioguard.session import materialize
from folioguard.sources.tenant import TenantSchema

RESPONSES_TABLE = "model_responses"
JUDGE_RESPONSES_TABLE = "judge_responses"
_RESPONSE_SCHEMA = (
    "call_id string, response string, error_message string, called_at timestamp"
)


def call_model_cached(
    schema: TenantSchema,
    prompts: DataFrame,
    model: Model,
    table: str = RESPONSES_TABLE,
    is_valid_response: Callable[[Column], Column] = isnotnull,
) -> DataFrame:
    """Replace each row's ``prompt_text`` with the model's ``response`` or ``error_message``, plus ``called_at``.

    Every attempt is appended to ``table`` before it is read. Identical prompts are deduplicated into one call. Cached
    responses that pass ``is_valid_response`` are reused, even from a failed run, and the rest are retried. Calls are
    partitioned evenly by row count rather than by size in bytes.
    """
    observation = Observation()
    keyed_prompts = prompts.withColumn("call_id", model.call_id(col("prompt_text")))
    requests = materialize(keyed_prompts.observe(observation, count("*").alias("rows")))
    pending_df = requests.select("call_id", "prompt_text")
    is_rerun = schema.exists(table)
    if is_rerun:
        cached_ids = (
            schema.read(table, _RESPONSE_SCHEMA)
            .where(is_valid_response(col("response")))
            .select("call_id")
        )
        pending_df = lookup_join(pending_df, cached_ids, ["call_id"], "left_anti")
    if num_calls := pending_df.count() if is_rerun else observation.get.get("rows", 0):
        num_partitions = max(
            ceil(num_calls / model.calls_per_task),
            min(num_calls, schema.spark.sparkContext.defaultParallelism),
        )
        attempts = call_model(
            pending_df.dropDuplicates(["call_id"]).repartition(num_partitions),
            col("prompt_text"),
            model,
        )
        schema.append(
            table,
            attempts.drop("prompt_text").withColumn("called_at", now()),
            keep_partial=True,
        )

    responses = schema.read(table, _RESPONSE_SCHEMA)
    if is_rerun:
        responses = responses.join(
            requests.select("call_id").distinct(), "call_id", "left_semi"
        )
        responses = latest_per_key(responses, ["call_id"], ["called_at"])
    return lookup_join(
        requests.drop("prompt_text"), responses.hint("merge"), ["call_id"]
    ).drop("call_id")


def judge_responses_cached(
    schema: TenantSchema,
    runs: DataFrame,
    judge: Model,
    guidelines: Sequence[str] = ALL_GUIDELINES,
) -> DataFrame:
    """Run ``judge_responses``, calling the judge only for cases without cached verdicts."""

    def call_judge(cases: DataFrame) -> DataFrame:
        return call_model_cached(
            schema, cases, judge, JUDGE_RESPONSES_TABLE, gives_verdicts
        )

    return judge_responses(runs, call_judge, guidelines)
