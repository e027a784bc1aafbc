"""Fault injection helpers for crash recovery tests."""

from contextlib import contextmanager
from itertools import count

import pytest

from keyferry.storage.store import Transaction


@contextmanager
def crash_after(commits):
    """Inject and expect a crash after ``commits`` successful commits, leaving data written but uncommitted."""
    original_commit = Transaction.commit
    call_counter = count()

    def commit_or_crash(transaction):
        if next(call_counter) >= commits:
            raise OSError("injected crash")
        original_commit(transaction)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="injected crash"
    ):
        patch.setattr(Transaction, "commit", commit_or_crash)
        yield
