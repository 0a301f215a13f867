"""Exceptions raised when a job cannot produce a correct result."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class FitmillError(Exception):
    """Base class for all errors explicitly raised by this library."""


class ConfigurationError(FitmillError):
    """The SparkSession is missing configuration required by the job."""


class InputError(FitmillError):
    """An input is missing, unreadable or not in the expected format."""


class RejectedLineError(InputError):
    """A line was rejected while loading in strict mode."""


class TrainingDataError(FitmillError, ValueError):
    """The training data is empty, is missing a class or has an empty fold."""


class OutputError(FitmillError):
    """A result could not be written."""


def wrap_read_errors(path: str) -> AbstractContextManager[None]:
    """Re-raise Spark errors within the block as ``InputError``."""
    return _wrap_spark_errors(InputError, f"Cannot read {path}")


def wrap_write_errors(path: str) -> AbstractContextManager[None]:
    """Re-raise Spark errors within the block as ``OutputError``."""
    return _wrap_spark_errors(OutputError, f"Cannot write {path}")


@contextmanager
def _wrap_spark_errors(kind: type[FitmillError], message: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise kind(f"{message}: {_root_cause(error)}") from error


def _root_cause(error: Exception) -> str:
    """Return the first line of the root cause's message; outer exceptions only report that a task failed."""
    if not isinstance(error, Py4JJavaError):
        return str(error).strip().partition("\n")[0]
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.toString().partition("\n")[0]
