"""Exceptions that give the caller the full list of valid choices."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_CHOICES_IN_MESSAGE = 10


class ChoiceNeeded(ValueError):
    """Raised when a request does not identify a required value.

    `choices` is a sorted, lazily evaluated DataFrame of all valid choices, and `total` is its row
    count. The list is truncated only in the error message, which ends up in logs.
    """

    def __init__(self, reason: str, choices_label: str, choices: DataFrame):
        self.choices = choices.orderBy(*choices.columns)
        self.total = choices.count()
        shown = [row[0] for row in self.choices.take(MAX_CHOICES_IN_MESSAGE)]
        suffix = f" and {self.total - len(shown)} more in `choices`" * (
            self.total > len(shown)
        )
        super().__init__(
            f"{reason}; the {self.total} {choices_label} are {shown}{suffix}"
        )


class NoMatchError(ChoiceNeeded):
    """Raised when nothing matches. `choices` lists all available values."""


class AmbiguousMatchError(ChoiceNeeded):
    """Raised when several values match but only one is expected. `choices` lists the matches."""
