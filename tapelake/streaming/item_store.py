"""The store of live items as a log-structured merge of micro-batches.

Each micro-batch adds one run of items.  Once ``fanout`` runs of a level have
piled up they are merged into one run of the next level, so a read touches a
few runs however many batches there were, and each item is rewritten once per
level.  Merged runs lie in one folder per event day: an item expires a day
after its event, so whole days leave the store without being read or
rewritten.  A release names the runs of the moment; readers of an earlier one
are not disturbed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.operators.live import expire_items, upsert_latest
from tapelake.schemas import SPEED_ITEM_COLUMNS, SPEED_ITEM_SCHEMA
from tapelake.sources.releases import Release, find_release, new_folder, publish
from tapelake.sources.sinks import write_parquet
from tapelake.sources.streams import list_names, remove

_DAY_MS, _DAY_S = 86_400_000, 86_400
#: Days outside this range share a folder, so senseless times don't make a folder each.
_FIRST_DAY, _LAST_DAY = -1, 99_999
_RELEASE = "items"


def _paths(runs: list[dict]) -> set[str]:
    return {p for r in runs for p in r["days"].values()}


class ItemStore:
    """Items under ``folder``, one per symbol and millisecond, the latest write winning.

    ``reduce`` decides what a merge keeps of the items it reads; by default the
    latest write of each key.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 4, reduce: Callable[[DataFrame], DataFrame] = upsert_latest):
        self.spark, self.folder, self.fanout, self.reduce = spark, folder.rstrip("/"), fanout, reduce
        self._made: set[str] = set()  # folders written through this object, which alone it may remove
        self._unnamed: dict[str, int] = {}  # those that releases name no more, and since which batch

    def state(self) -> Release:
        return find_release(self.spark, self.folder, _RELEASE) or Release(_RELEASE, {}, {"runs": [], "clock": None})

    def add(self, path: str, batch_id: int, expired_at: int | None = None, clock: int | None = None, own: bool = False) -> None:
        """Take in the items of a micro-batch, written at ``path``, and merge runs where enough have piled up.

        A batch that the store already holds is left out.  Days that expired
        before ``expired_at`` (epoch seconds) go.  ``own`` folders are removed
        once they are merged and no recent release names them; without it the
        caller's log stays.  ``clock`` is kept with the runs for the caller.
        """
        facts = self.state().facts
        runs, clock = facts["runs"], max((c for c in (facts["clock"], clock) if c is not None), default=None)
        if not runs or runs[-1]["last"] < batch_id:
            runs = [*runs, {"level": 0, "last": batch_id, "days": {"": path}}]
        named = _paths(runs)
        if own:
            self._made.add(path)
        while len(runs) >= self.fanout and len({r["level"] for r in runs[-self.fanout :]}) == 1:
            old = self._live(runs[-self.fanout :], expired_at)
            runs = [*runs[: -self.fanout], self._merge(old)]
        runs = [r for r in self._live(runs, expired_at) if r["days"]] or runs[-1:]
        publish(self.spark, self.folder, Release(_RELEASE, {}, {"runs": runs, "clock": clock}))
        self._tidy((named - _paths(runs)) & self._made, batch_id)

    def _live(self, runs: list[dict], expired_at: int | None) -> list[dict]:
        """The runs without the days whose items have all expired."""
        if expired_at is None:
            return runs
        return [r | {"days": {d: p for d, p in r["days"].items() if not d or int(d) == _LAST_DAY or (int(d) + 2) * _DAY_S > expired_at}} for r in runs]

    def _merge(self, runs: list[dict]) -> dict:
        path = new_folder(self.folder)
        day = F.greatest(F.lit(_FIRST_DAY), F.least(F.lit(_LAST_DAY), F.floor(F.col("timestamp") / _DAY_MS)))
        items = self.reduce(self._read(runs)).select(*SPEED_ITEM_COLUMNS, day.cast("int").alias("event_day"))
        write_parquet(items, path, ["event_day"])
        days = {n.split("=")[1]: f"{path}/{n}" for n in list_names(self.spark, path) if n.startswith("event_day=")}
        self._made.update(days.values())
        return {"level": runs[-1]["level"] + 1, "last": runs[-1]["last"], "days": days}

    def _tidy(self, gone: set[str], batch_id: int) -> None:
        """Remove folders that were already unnamed one batch ago, when slow readers may still have used them."""
        for path in [p for p, since in self._unnamed.items() if since < batch_id]:
            remove(self.spark, path)
            del self._unnamed[path]
        self._unnamed.update(dict.fromkeys(gone, batch_id))

    def _read(self, runs: list[dict]) -> DataFrame:
        paths = [p for r in runs for p in r["days"].values()]
        if not paths:
            return self.spark.createDataFrame([], SPEED_ITEM_SCHEMA)
        return self.spark.read.schema(SPEED_ITEM_SCHEMA).parquet(*paths)

    def writes(self, live_at: int | None = None) -> DataFrame:
        """All items in the store's runs, replaced ones that are not merged yet included."""
        return self._read(self._live(self.state().facts["runs"], live_at))

    def items(self, as_of: int | None = None) -> DataFrame:
        """The latest write of each key, at ``as_of`` (epoch seconds) without expired items."""
        writes = self.writes(as_of)
        return upsert_latest(writes if as_of is None else expire_items(writes, as_of))
