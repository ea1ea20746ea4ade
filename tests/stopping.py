"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tallyhouse.storage.folders import Folder
from tallyhouse.storage.warehouse import Warehouse


@contextmanager
def stop_at_write(warehouse: Warehouse, write_number: int) -> Iterator[None]:
    """Fail the n-th and all later warehouse writes in the block, after the data is written but before it is committed."""
    write_counter = count(1)
    original_rename = Folder.rename_to

    def failing_rename(source: Folder, target: Folder) -> None:
        if (
            target.path.startswith(warehouse.root.path)
            and next(write_counter) >= write_number
        ):
            raise OSError("stopped on purpose")
        original_rename(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Folder, "rename_to", failing_rename)
        yield
