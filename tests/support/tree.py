"""Helpers for building input directories for file-based jobs and simulating mid-job crashes."""

import os
from contextlib import contextmanager
from itertools import count

import pytest

from rowmill.sources.dated_table import DatedTable
from tests.support.compare import line, write_log

DAY_1, DAY_2 = "20240101", "20240102"


class LogTree:
    def __init__(self, spark, root):
        self.root = root
        self.input = str(root / "in")
        self.output = str(root / "out")
        self.table = DatedTable(spark, self.output, "Shop")

    def write(self, date, *payloads, name="SHOP{date}.log", raw=(), arrived=None):
        """Write the payloads and ``raw`` lines to a log file and return its path."""
        path = self.root / "in" / date / name.format(date=date)
        write_log(path, *map(line, payloads), *raw)
        if arrived:
            os.utime(path, (arrived.timestamp(), arrived.timestamp()))
        return str(path)


class SimulatedCrash(BaseException):
    """Raised to simulate the application being killed."""


@contextmanager
def killed_at(target, method_name, call=1):
    """Inject a crash just before the given call of a method and assert that the block raises it."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(target, method_name, crash_on_nth_call)
        yield
