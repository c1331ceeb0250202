"""Fault injection helpers for failing a job at a specific step."""

from collections.abc import Callable


class InjectedFailure(RuntimeError):
    """Raised to simulate a crash."""


def fail_on_call(
    monkeypatch,
    target: object,
    method_name: str,
    predicate: Callable[..., bool],
    after: bool = False,
) -> None:
    """Patch a method to fail on the first call matching ``predicate``. With ``after``, the original runs first."""
    original = getattr(target, method_name)
    pending = [True]

    def fail_once(*args, **kwargs):
        if not (pending and predicate(*args)):
            return original(*args, **kwargs)
        pending.clear()
        if after:
            original(*args, **kwargs)
        raise InjectedFailure(method_name)

    monkeypatch.setattr(target, method_name, fail_once)
