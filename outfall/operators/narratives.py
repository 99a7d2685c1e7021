"""Root-cause analysis by a language model that the caller supplies."""

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from outfall.operators.alerts import render_event_template
from outfall.operators.context import with_context_text

Model = Callable[[str], str]


@dataclass(frozen=True)
class ModelCallLimits:
    """How a model is called. At most ``tasks`` times ``calls_per_task`` calls are awaited at once.

    A call that takes longer than the timeout counts as failed, and the pause between attempts doubles each time.
    """

    tasks: int | None = None
    calls_per_task: int = 4
    timeout_seconds: float = 300
    attempts: int = 3
    backoff_seconds: float = 2


def with_prompts(
    events: DataFrame,
    history: DataFrame,
    audit: DataFrame,
    billing: DataFrame,
    template: str,
) -> DataFrame:
    """Add ``prompt``: the template filled from each event and its context.

    The placeholders are ``{anomaly_type}``, ``{resource_id}``, ``{cost_impact}``, ``{anomaly_details}``
    and ``{context_data}``, and ``{log_snippets}`` for events that have a ``snippet_text``.
    """
    with_context = with_context_text(events, history, audit, billing)
    return with_context.withColumn("prompt", render_event_template(template)).drop(
        "context_text"
    )


def generate_analyses(
    prompts: DataFrame, model: Model, limits: ModelCallLimits = ModelCallLimits()
) -> DataFrame:
    """Replace each row's ``prompt`` by the model's ``analysis``, or by the ``error`` of its last attempt.

    The model is called from threads on the executors. A prompt that keeps failing does not fail the job. Every action
    on the result calls the model again, so store it once.
    """
    tasks, calls_per_task, timeout_seconds, attempts, backoff_seconds = astuple(limits)

    def call(prompt: str) -> str:
        outcome = Future()

        def run() -> None:
            try:
                outcome.set_result(model(prompt))
            except Exception as failure:
                outcome.set_exception(failure)

        # A call that hangs cannot be stopped, so it gets a thread that nothing waits for.
        threading.Thread(target=run, daemon=True).start()
        return outcome.result(timeout_seconds)

    def ask(prompt: str) -> tuple[str | None, str | None]:
        for attempt in range(attempts):
            if attempt:
                time.sleep(backoff_seconds * 2 ** (attempt - 1))
            try:
                answer = call(prompt)
            except Exception as failure:
                error = f"{type(failure).__name__}: {failure}"
            else:
                if isinstance(answer, str) and answer.strip():
                    return answer, None
                error = "The model returned no text."
        return None, error

    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with ThreadPoolExecutor(calls_per_task) as callers:
                answers = list(callers.map(ask, batch["prompt"].to_pylist()))
            answered = batch.drop_columns("prompt")
            for index, name in enumerate(("analysis", "error")):
                answered = answered.append_column(
                    name, pa.array([pair[index] for pair in answers], pa.string())
                )
            yield answered

    if attempts < 1:
        raise ValueError("attempts must be at least 1")
    schema = (
        prompts.drop("prompt").schema.add("analysis", "string").add("error", "string")
    )
    tasks = tasks or prompts.sparkSession.sparkContext.defaultParallelism
    return prompts.repartition(tasks, "event_id").mapInArrow(ask_all, schema)
