"""Calling a caller-supplied chat model on executors, one client per task.

The model is given as a picklable *factory*: a zero-argument callable, run once per task, that
returns ``call(prompt: str, max_tokens: int) -> str``. Requests are spread over a fixed number
of tasks with an explicit ``repartition`` (adaptive execution would otherwise merge the small
request set into one task), and each task may run a few calls at once on threads, since calls
wait on the network. A failed call is retried after a wait that doubles with every try, and a limit on
calls per second keeps a task within what the endpoint allows. Every try gives a row of its own: the
answer, or a null response and the error. A failing request never stops the others.
"""

from __future__ import annotations

import random
import threading
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from enrichflow.schemas import MAX_OUTPUT_TOKENS

ModelCall = Callable[[str, int], str]
ModelFactory = Callable[[], ModelCall]

RESPONSE_SCHEMA = StructType([
    StructField("run_id", StringType(), False),
    StructField("bucket", StringType(), True),
    StructField("batch_no", LongType(), True),
    StructField("attempt", IntegerType(), True),
    StructField("items", ArrayType(StringType()), True),
    StructField("prompt", StringType(), True),
    StructField("requested_at", TimestampNTZType(), True),
    StructField("response", StringType(), True),
    StructField("error", StringType(), True),
])


def _utc_now() -> datetime:
    """Now in UTC, without a zone: answers of different executors must compare."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Pace:
    """How often a task calls the model, and how long it waits after a failure."""

    max_attempts: int = 3
    # Seconds before the second try. Each further wait is twice as long, up to the longest, and all
    # are stretched by up to a half at random, so tasks do not call again in step.
    first_wait: float = 1.0
    longest_wait: float = 60.0
    # Most calls a task starts in a second (None: no limit).
    calls_per_second: float | None = None


class _Caller:
    """Makes the calls of one task, on any of its threads."""

    def __init__(self, call: ModelCall, max_tokens: int, pace: Pace) -> None:
        self._call, self._max_tokens, self._pace = call, max_tokens, pace
        self._lock = threading.Lock()
        self._next_start = 0.0

    def _wait_for_turn(self) -> None:
        if not self._pace.calls_per_second:
            return
        with self._lock:
            start = max(time.monotonic(), self._next_start)
            self._next_start = start + 1 / self._pace.calls_per_second
        time.sleep(max(start - time.monotonic(), 0))

    def tries(self, prompt: str, most: int) -> list[tuple[int, datetime, str | None, str | None]]:
        """Number, start, response and error of each try; the last one is the request's outcome."""
        made = []
        wait = self._pace.first_wait
        for attempt in range(1, most + 1):
            if attempt > 1:
                time.sleep(wait * random.uniform(1, 1.5))
                wait = min(2 * wait, self._pace.longest_wait)
            self._wait_for_turn()
            started = _utc_now()
            try:
                answer = str(self._call(prompt, self._max_tokens))
                return [*made, (attempt, started, answer, None)]
            except Exception as error:  # a failed call is recorded, not raised
                made.append((attempt, started, None, str(error)))
        return made


def _invoke_partitions(factory: ModelFactory, run_id: str, max_tokens: int, pace: Pace,
                       threads: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from concurrent.futures import ThreadPoolExecutor

        caller = None
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for requests in batches:
                if requests.empty:
                    continue
                caller = caller or _Caller(factory(), max_tokens, pace)
                tries = list(pool.map(caller.tries, requests["prompt"], requests["max_tries"]))
                answered = requests.drop(columns="max_tries").assign(run_id=run_id, tries=tries)
                rows = answered.explode("tries", ignore_index=True)
                made = pd.DataFrame(rows.pop("tries").tolist(),
                                    columns=["attempt", "requested_at", "response", "error"])
                yield pd.concat([rows, made], axis=1)[RESPONSE_SCHEMA.names]
    return run


def invoke_model(requests: DataFrame, factory: ModelFactory, run_id: str, num_tasks: int = 16,
                 max_tokens: int = MAX_OUTPUT_TOKENS, pace: Pace = Pace(),
                 threads_per_task: int = 1) -> DataFrame:
    """Lazy frame of all tries made for ``requests`` (``bucket, batch_no, items, prompt``).

    A request may carry ``max_tries`` to be tried less often than ``pace`` allows. Evaluating the frame
    calls the model, so write it once (see ``store_responses``) and read the stored copy: every
    further evaluation would call the model again.
    """
    tries = F.lit(pace.max_attempts)
    if "max_tries" in requests.columns:
        tries = F.least(tries, "max_tries")
    fn = _invoke_partitions(factory, run_id, max_tokens, pace, threads_per_task)
    return (requests.select("bucket", "batch_no", "items", "prompt", tries.alias("max_tries"))
                    .where("max_tries > 0")
                    .repartition(num_tasks)
                    .mapInPandas(fn, RESPONSE_SCHEMA))


def unanswered_requests(requests: DataFrame, stored: DataFrame, run_id: str) -> DataFrame:
    """Requests of ``run_id`` with no stored answer yet, so a rerun makes no repeated calls."""
    done = stored.where(F.col("run_id") == F.lit(run_id)).select("bucket", "batch_no")
    return requests.join(done, ["bucket", "batch_no"], "left_anti")
