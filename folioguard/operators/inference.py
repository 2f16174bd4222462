"""Run inference with a user-supplied language model from the executors, one call per row."""

import json
import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, concat_ws, lit, sha2

JSON_ONLY_SYSTEM_PROMPT = "You extract data from documents. Answer with one valid JSON value and no other text."
NO_TEXT_ERROR = "no text"


@dataclass(frozen=True)
class Model:
    """A language model callable and its inference settings.

    Attributes:
        call: Takes the prompt and the keyword arguments ``system``, ``temperature`` and ``max_tokens``, and
            returns the response or raises. It is sent to the executors, so it must be picklable.
        concurrency: Concurrent calls per task. Total endpoint concurrency is this times the number of running tasks.
        retries: Maximum number of retries after a ``transient`` error.
        backoff: Maximum delay before the first retry, in seconds. Doubles with each subsequent retry.
        stop_on_error: Fail the job on the first failed call instead of recording the error on its row.
        calls_per_task: Number of calls a job assigns to each task, and so the number billed again if a task fails.
        name: Identifies the model in stored responses. Must be unique per model, or one reuses another's responses.
    """

    call: Callable[..., str]
    system: str = JSON_ONLY_SYSTEM_PROMPT
    temperature: float = 0.0
    max_tokens: int = 1000
    concurrency: int = 1
    retries: int = 0
    backoff: float = 1.0
    transient: tuple[type[Exception], ...] = (OSError,)
    stop_on_error: bool = False
    calls_per_task: int = 500
    name: str = "default"

    def call_id(self, prompt: Column) -> Column:
        """Return a SHA-256 hash of the prompt and the model settings that affect the response."""
        settings = json.dumps(
            [self.name, self.system, self.temperature, self.max_tokens]
        )
        return sha2(concat_ws("\n", lit(settings), prompt), 256)

    def answer(self, prompt: str | None) -> tuple[bytes | None, str | None]:
        """Return the UTF-8 encoded response and the error message for a prompt. Exactly one of them is None."""
        if prompt is None:
            return None, NO_TEXT_ERROR
        try:
            response = self._call_patiently(prompt)
            if not isinstance(response, str):
                raise TypeError(
                    f"the model returned {type(response).__name__}, not text"
                )
            return response.encode(), None
        except Exception as error:
            if self.stop_on_error:
                raise
            return None, format_error(error)

    def _call_patiently(self, prompt: str) -> str:
        settings = {
            "system": self.system,
            "temperature": self.temperature,
            "max_tokens": self.max_tokens,
        }
        for attempt in range(self.retries):
            try:
                return self.call(prompt, **settings)
            except self.transient:
                # Exponential backoff with jitter keeps thousands of tasks from retrying at the same time.
                time.sleep(random.uniform(0, self.backoff * 2**attempt))
        return self.call(prompt, **settings)


def call_model(df: DataFrame, prompt: Column, model: Model) -> DataFrame:
    """Call the model once per row and add ``response`` and ``error_message``. Null prompts skip the call.

    Every action on the result calls the model again, so materialize it before reusing it.
    """

    @arrow_udf("response string, error_message string")
    def generate_responses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct({"response": pa.string(), "error_message": pa.string()})
        with ThreadPoolExecutor(model.concurrency) as pool:
            map_fn = pool.map if model.concurrency > 1 else map
            for prompts in batches:
                yield pa.array(
                    list(map_fn(model.answer, prompts.to_pylist())), result_type
                )

    # Mark the UDF as non-deterministic so that the optimizer does not duplicate or reorder it.
    responses = df.withColumn(
        "_answer", generate_responses.asNondeterministic()(prompt)
    )
    return responses.select(*df.columns, "_answer.*")


def format_error(error: Exception) -> str:
    """Format an exception as a non-empty message that is safe to store as UTF-8."""
    return str(error).encode(errors="replace").decode() or type(error).__name__
