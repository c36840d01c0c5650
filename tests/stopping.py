"""Fault injection: a warehouse that simulates a job crash right after each table commit."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException

from shelfledger.storage.table import Table
from shelfledger.storage.warehouse import Warehouse


class Stopped(Exception):
    pass


class _CrashingTable(Table):
    stops: set

    def _publish(self, version, batch):
        super()._publish(version, batch)
        if (self.spec.name, batch) not in self.stops:
            self.stops.add((self.spec.name, batch))
            raise Stopped


class CrashingWarehouse(Warehouse):
    """Warehouse that raises `Stopped` once per table and batch."""

    def __init__(self, *args):
        super().__init__(*args)
        self.stops = set()

    def table(self, spec, export=None):
        table = _CrashingTable(self.spark, f"{self.root}/{spec.name}", spec, export)
        table.stops = self.stops
        return table


def restart_until_done(job: Callable[[], object]) -> None:
    while True:
        try:
            job()
        except Stopped:
            continue
        except StreamingQueryException as error:
            if Stopped.__name__ in str(error):
                continue
            raise
        return
