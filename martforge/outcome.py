"""Pass/fail statuses and reports for validation jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from martforge.errors import ValidationFailed

PASS = "PASS"
FAIL = "FAIL"
UNTESTED = "UNTESTED"


def pass_if(condition: Column) -> Column:
    """Return PASS where the condition is true, and FAIL where it is false or null."""
    return when(condition, PASS).otherwise(FAIL)


@dataclass(frozen=True)
class Outcome:
    """Validation results with one status per row. The report passes if no row failed."""

    subject: str
    rows: DataFrame
    status_column: str = "status"

    @cached_property
    def failures(self) -> int:
        return self.rows.filter(col(self.status_column) == FAIL).count()

    @property
    def passed(self) -> bool:
        return self.failures == 0

    def raise_on_failure(self) -> None:
        if not self.passed:
            raise ValidationFailed(f"{self.subject}: {self.failures} failed")

    def report(self, raise_on_failure: bool = False) -> DataFrame:
        """Return the result rows, optionally raising ``ValidationFailed`` if any failed."""
        if raise_on_failure:
            self.raise_on_failure()
        return self.rows
