"""All layers of one conversion, each derived lazily from the source on first access."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from secweave.operators.hierarchy import explode_copies
from secweave.plans import mart
from secweave.plans.class_map import (
    CLASS_MAP_OUTPUT_COLUMNS,
    fill_unknown_class,
    map_asset_classes,
    with_target_class,
)
from secweave.plans.options import Options
from secweave.plans.staging import stage_asset_classes_with_counts, stage_securities
from secweave.plans.strategy_map import map_strategies
from secweave.session import run_concurrently
from secweave.sources.raw import Source, Tables
from secweave.sources.scratch import materialize
from secweave.sources.sizes import measure_size


class Conversion:
    """Provides the source tables and the five derived relations by name, e.g. `conversion["securities_mart"]`.

    Assigning a relation, such as a revised crosswalk or a published table, overrides it as the input
    to any relation derived afterwards.
    """

    def __init__(self, source: Tables, options: Options | None = None):
        self.source = source
        self.options = options or Options()
        self._relations: dict[str, DataFrame] = {}
        self._assigned: set[str] = set()
        self._placed: DataFrame | None = None
        self._recipes: dict[str, Callable[[], DataFrame]] = {
            "stage_securities": self._stage_securities,
            "stage_asset_classes": self._stage_asset_classes,
            "map_asset_classes": self._map_asset_classes,
            "map_strategies": self._map_strategies,
            "securities_mart": self._securities_mart,
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._relations:
            df = self.derive(name)
            # Materialize the class map: it is read several times, and its size determines whether it is broadcast.
            self._relations[name] = (
                materialize(df) if name == "map_asset_classes" else df
            )
        return self._relations[name]

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        self._relations[name] = rows
        self._assigned.add(name)

    def __contains__(self, name: str) -> bool:
        return name in self._relations or name in self._recipes or name in self.source

    def placed_classes(self) -> DataFrame:
        """Return the staged classes before fan-out from duplicate ancestors. The first call traverses the taxonomy."""
        if self._placed is None:
            self._placed = stage_asset_classes_with_counts(
                self["asset_classes"], self.options.strict
            )
        return self._placed

    @cached_property
    def master_buckets(self) -> int | None:
        """The bucket count of the raw security master, or None if it is not bucketed by ID."""
        return (
            self.source.buckets("securities", "sec_id")
            if isinstance(self.source, Source)
            else None
        )

    def derive(self, name: str) -> DataFrame:
        """Recompute a relation from its upstream relations without caching it, for callers that will persist it."""
        return self._recipes[name]() if name in self._recipes else self.source[name]

    def mart_columns(self, *names: str) -> DataFrame:
        """Compute the requested mart columns, skipping any mapping level they do not depend on."""
        columns_by_name = {column.name: column for column in mart.FULL_LAYOUT}
        layout = [columns_by_name[name] for name in names]
        source_cols = {column.source for column in layout}
        if "securities_mart" in self._relations or source_cols.intersection(
            mart.STRATEGY_MAP_OUTPUT_COLUMNS
        ):
            return self["securities_mart"].select(*names)
        df = self["stage_securities"]
        if source_cols.intersection(CLASS_MAP_OUTPUT_COLUMNS):
            df = fill_unknown_class(
                with_target_class(df, self["map_asset_classes"]), self.options
            )
        return mart.to_layout(df, self.options, layout)

    def _stage_securities(self) -> DataFrame:
        return stage_securities(self["securities"], self.options.strict)

    def _stage_asset_classes(self) -> DataFrame:
        return explode_copies(self.placed_classes())

    def _map_asset_classes(self) -> DataFrame:
        def get_staged_classes() -> DataFrame:
            return (
                self["stage_asset_classes"]
                if "stage_asset_classes" in self._assigned
                else self.placed_classes()
            )

        inputs = self._side_by_side(
            get_staged_classes, partial(self._measured_crosswalk, "class_crosswalk")
        )
        return map_asset_classes(*inputs, self.options)

    def _map_strategies(self) -> DataFrame:
        return map_strategies(
            *self._beside_the_mappings(lambda: self["stage_securities"]), self.options
        )

    def _securities_mart(self) -> DataFrame:
        if "map_strategies" in self._assigned:
            maps = self["map_asset_classes"], self["map_strategies"]
            return mart.mart_from_maps(
                self["stage_securities"],
                *maps,
                self.options,
                self.master_buckets is not None,
            )
        duplicate_id_codes, *mappings = self._beside_the_mappings(
            lambda: mart.get_duplicate_id_codes(self["stage_securities"])
        )
        return mart.securities_mart(
            self["stage_securities"], *mappings, self.options, duplicate_id_codes
        )

    def _measured_crosswalk(self, name: str) -> DataFrame:
        measure_size(self[name])
        return self[name]

    def _beside_the_mappings(
        self, prepare_securities: Callable[[], DataFrame]
    ) -> list[DataFrame]:
        """Return the `prepare_securities` result, the class map and the strategy crosswalk, computed concurrently."""
        load_crosswalk = partial(self._measured_crosswalk, "strategy_crosswalk")
        return self._side_by_side(
            prepare_securities, lambda: self["map_asset_classes"], load_crosswalk
        )

    def _side_by_side(self, *steps: Callable[[], DataFrame]) -> list[DataFrame]:
        """Run steps with no shared inputs concurrently, so that query planning overlaps with execution."""
        return run_concurrently(
            (
                self.source.spark
                if isinstance(self.source, Source)
                else SparkSession.active()
            ),
            steps,
        )
