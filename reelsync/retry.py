"""Retries with exponential backoff for database, file system and search server outages."""

from __future__ import annotations

import logging
import math
import re
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar
from urllib.error import URLError

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

log = logging.getLogger(__name__)

V = TypeVar("V")

# Failures other than connection errors may be permanent, so cap their attempts.
MAX_NON_OUTAGE_ATTEMPTS = 6

# Matches the connection errors reported by Spark, the JVM and databases.
_CONNECTION_ERROR_PATTERN = re.compile(
    r"FAILED_JDBC\.CONNECTION|ConnectionProvider\.getConnection"
    r"|java\.net\.(Connect|Socket|SocketTimeout|UnknownHost|NoRouteToHost)Exception"
    r"|SQL(TransientConnection|NonTransientConnection|Recoverable)Exception"
    r"|terminating connection|the database system is|An I/O error occurred"
)


@dataclass(frozen=True)
class Backoff:
    """Exponential backoff retry policy.

    Makes up to ``attempts`` tries (unlimited by default). The delay doubles from ``first_wait`` up to
    ``max_wait`` seconds.
    """

    attempts: float = math.inf
    first_wait: float = 1.0
    max_wait: float = 60.0

    def __post_init__(self) -> None:
        if self.attempts < 1 or not 0 <= self.first_wait <= self.max_wait:
            raise ValueError(
                f"need at least one attempt and 0 <= first_wait <= max_wait, got {self}"
            )

    def run(self, func: Callable[[], V]) -> V:
        """Call ``func``, which must be idempotent, with retries. Re-raise the last error if it does not succeed."""
        attempt = 1
        non_outage_count = 0
        delay = self.first_wait
        while True:
            try:
                return func()
            except Exception as error:
                non_outage_count += not is_outage(error)
                if (
                    attempt >= self.attempts
                    or non_outage_count >= MAX_NON_OUTAGE_ATTEMPTS
                    or not is_retryable(error)
                ):
                    raise
                log.warning(
                    "attempt %d failed, waiting %.1f s: %.300s", attempt, delay, error
                )
            time.sleep(delay)
            attempt = attempt + 1
            delay = min(2 * delay, self.max_wait)


def is_outage(error: Exception) -> bool:
    """Return whether the error indicates a dropped, timed-out or failed connection."""
    if isinstance(error, PySparkException | Py4JJavaError):
        return bool(_CONNECTION_ERROR_PATTERN.search(str(error)))
    return isinstance(error, ConnectionError | TimeoutError | URLError)


def is_retryable(error: Exception) -> bool:
    """Return whether the error is a Spark job or connection failure. Retries cannot fix an invalid plan or config."""
    if isinstance(error, PySparkException):
        return (error.getCondition() or "").startswith("FAILED_JDBC")
    return isinstance(error, Py4JJavaError | OSError)
