"""Retry actions that may fail with transient errors."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of attempts and the fixed delay between them."""

    attempts: int = 3
    delay_seconds: float = 1.0

    def run(self, label: str, action: Callable[[], Result]) -> Result:
        """Return the first successful result, or raise the last error if all attempts fail."""
        for attempt in range(1, self.attempts):
            try:
                return action()
            except Exception as error:
                logging.getLogger(__name__).warning(
                    "%s failed on attempt %d of %d: %s",
                    label,
                    attempt,
                    self.attempts,
                    error,
                )
                time.sleep(self.delay_seconds)
        return action()
