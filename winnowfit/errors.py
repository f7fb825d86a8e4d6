"""Exception types and error handling helpers."""

import re

MIN_TRAINING_ROWS = 10

_CANCELLED = re.compile(r"\bJob \d+ cancelled")


class InvalidInput(ValueError):
    """Raised when an invalid setting or input schema prevents the job from running."""


class NothingToFit(InvalidInput):
    """Raised when there are too few valid rows, or too little variance, to fit a model."""


class SizeLimitError(InvalidInput):
    """Raised when data that must fit in a single process exceeds its size limit."""


def require_training_rows(n_rows: int, n_folds: int = 1) -> None:
    if n_rows < (min_rows := max(MIN_TRAINING_ROWS, n_folds)):
        raise NothingToFit(
            f"{n_rows} usable training rows, but at least {min_rows} are needed"
        )


def summarize_failure(error: Exception) -> str:
    """Return a one-line error summary for a job to record before continuing.

    Spark job cancellations are re-raised instead, since they are a request to stop the whole job.
    """
    lines = str(error).strip().splitlines() or [""]
    if any(_CANCELLED.search(line) for line in lines[:3]):
        raise error
    from_python_task = any(line.startswith("Traceback") for line in lines[:3])
    return f"{type(error).__name__}: {lines[-1 if from_python_task else 0].strip()}"
