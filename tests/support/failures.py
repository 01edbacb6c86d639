"""Fault injection for simulating a job crash at a specific write."""

from unittest.mock import patch


class InjectedFailure(RuntimeError):
    """Raised deliberately by a test to simulate a failure."""


def inject_failure(table_class, method_name, at):
    """Return a context manager that makes `method_name` fail for tables whose path ends in `at`."""
    original_method = getattr(table_class, method_name)

    def maybe_fail(table, *args, **kwargs):
        if table.path.endswith(at):
            raise InjectedFailure(f"stopped before writing {at}")
        return original_method(table, *args, **kwargs)

    return patch.object(table_class, method_name, maybe_fail)
