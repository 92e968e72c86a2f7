"""Custom exceptions raised by jobs."""


class VerificationError(RuntimeError):
    """A job's output failed verification."""


class ConcurrentWriteError(RuntimeError):
    """Two jobs rewrote the same rows concurrently; the later writer must retry."""


def verify_equal(label: str, actual: object, expected: object) -> None:
    """Raise VerificationError if the actual value differs from the expected value."""
    if actual != expected:
        raise VerificationError(f"{label}: found {actual}, expected {expected}")
