"""A relay that retries failed sends, restarts after feed errors, and logs the outcome of every message."""

import itertools
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.functions.times import utc_now
from docloom.operators.messages import HEADERS, to_messages, with_header_columns
from docloom.session import cached
from docloom.sources.store import Draft, Store
from docloom.sources.tables import create_small_df
from docloom.sources.topics import MessageSink
from docloom.streaming.runner import get_batch_key, start_store_updates, await_queries

_RETRYABLE_ERRORS = (PySparkException, Py4JJavaError, OSError)
_OUTCOME_SCHEMA = ", ".join(
    ["outcome string, detail string, attempts int", *map(" ".join, HEADERS.items())]
)


@dataclass(frozen=True)
class LoggedRelay:
    """Sends changes to ``topic`` and records the outcomes in the ``log`` table of ``store``.

    ``entries`` builds log rows from the message headers, ``logged_at``, ``attempts``, the error ``detail`` and
    ``outcome`` (``published``, ``publish_error``, or ``feed_error``, which has no associated message).
    """

    topic: MessageSink
    store: Store
    entries: Callable[[DataFrame], DataFrame]
    retries: int = 3
    reopen_seconds: float = 3
    max_reopenings: int = 10

    def run(
        self, open_feed: Callable[[], DataFrame], trigger_interval: str | None = None
    ) -> DataFrame:
        """Relay the feed, restarting from its checkpoint on failure, and return the log.

        The error is re-raised after ``max_reopenings`` consecutive restarts without a committed batch.
        """
        if not self.store.current().has("log"):
            self._log([])
        restarts, last_error_version = 0, None
        while (error := self._until_broken(open_feed, trigger_interval)) is not None:
            restarts = (
                restarts + 1 if self.store.current().number == last_error_version else 1
            )
            last_error_version = self._log([("feed_error", _root_cause_message(error))])
            if restarts > self.max_reopenings:
                raise error
            time.sleep(self.reopen_seconds)
        return self.store.read("log")

    def _until_broken(
        self, open_feed: Callable[[], DataFrame], trigger_interval: str | None
    ) -> Exception | None:
        """Run the query until it terminates and return the first retryable error, if any.

        Spark reports errors inside a micro-batch only as text, so the original exception is captured here.
        """
        errors = []

        def send_batch(draft: Draft, batch: DataFrame) -> None:
            try:
                # Cache the batch before sending so that a feed error is not reported as a publish error.
                with cached(with_header_columns(to_messages(batch))) as messages:
                    self._append(
                        draft, reduce(DataFrame.union, self._outcomes(messages))
                    )
            except _RETRYABLE_ERRORS as error:
                errors.append(error)
                raise

        try:
            await_queries(
                start_store_updates(
                    open_feed(), self.store, send_batch, trigger_interval
                )
            )
        except _RETRYABLE_ERRORS as error:
            errors.append(error)
        return errors[0] if errors else None

    def _outcomes(self, pending: DataFrame) -> Iterator[DataFrame]:
        """Send messages with retries and yield their final outcomes.

        The delivery ID advances only after a successful send, so replaying a batch does not send duplicates.
        """
        delivery_ids = (
            f"{get_batch_key(pending)}-{number}" for number in itertools.count()
        )
        delivery_id = next(delivery_ids)
        for attempt in range(1, self.retries + 2):
            pending = pending.withColumn("attempts", F.lit(attempt))
            try:
                send_results = self.topic.send(pending, delivery_id)
                delivery_id = next(delivery_ids)
            except _RETRYABLE_ERRORS as error:
                send_results = pending.withColumn(
                    "refusal", F.lit(_root_cause_message(error))
                )
            completed = (
                send_results
                if attempt > self.retries
                else send_results.filter("refusal IS NULL")
            )
            yield completed.selectExpr(
                "nvl2(refusal, 'publish_error', 'published') outcome",
                "refusal detail",
                "*",
            )
            pending = send_results.filter("refusal IS NOT NULL").drop("refusal")
            if pending.isEmpty():
                return

    def _append(self, draft: Draft, outcomes: DataFrame) -> None:
        draft.append("log", self.entries(outcomes.withColumn("logged_at", utc_now())))

    def _log(self, outcomes: list[tuple]) -> int:
        with self.store.publish() as draft:
            self._append(draft, create_small_df(draft.spark, outcomes, _OUTCOME_SCHEMA))
        return draft.number


def _root_cause_message(error: Exception) -> str:
    """Return the underlying error message without the wrapper that Spark adds to query errors."""
    message = (
        (error.getMessageParameters() or {}).get("errorMessage")
        if isinstance(error, PySparkException)
        else None
    )
    text = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message or text.strip().partition("\n")[0]
