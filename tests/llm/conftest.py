"""The session of the other tests; rows are built by each test."""

from tests.conftest import spark  # the shared fixture

__all__ = ["spark"]
