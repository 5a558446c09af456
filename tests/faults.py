"""Fault injection helpers."""

from tallyhouse.storage.table import Table


def inject_merge_failures(monkeypatch, table_suffix: str, times: int) -> None:
    """Make the next ``times`` merges into the table matching ``table_suffix`` fail just before publishing."""
    original_publish = Table.publish
    remaining_failures = iter(range(times))

    def flaky_publish(table, snapshot):
        if (
            table.name.endswith(table_suffix)
            and next(remaining_failures, None) is not None
        ):
            raise OSError("the store is unreachable")
        original_publish(table, snapshot)

    monkeypatch.setattr(Table, "publish", flaky_publish)
