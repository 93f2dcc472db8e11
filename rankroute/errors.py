"""Exceptions that callers may want to handle."""


class NotConvergedError(RuntimeError):
    """Raised when an iterative algorithm fails to converge and produces no result."""


class NegativeCycleError(NotConvergedError):
    """Raised when a negative cycle is reachable from the source, making some distances unbounded."""


def require_non_negative(name: str, value: int) -> None:
    if value < 0:
        raise ValueError(f"{name} must not be negative, but is {value}")
