"""Jobs that build and publish the layers, either in full or after a crosswalk update.

Only a full build takes raw tables as input. Later jobs resolve them from the warehouse metadata, so they cannot
fall back to stale tables that the build no longer uses.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.plans.conversion import Conversion
from secweave.plans.options import Options
from secweave.plans.staging import SECURITY_CASTS
from secweave.plans.warehouse import (
    LAYER_BY_RELATION,
    LAYERS,
    RAW_TABLES,
    VIEWS,
    Warehouse,
)
from secweave.quality.checks import Check
from secweave.quality.runner import CheckRun, select_checks
from secweave.quality.suites import CLASS_MAP, MART, STRATEGY_MAP, declared_tests
from secweave.session import run_concurrently
from secweave.sources import schemas
from secweave.sources.bucketing import Bucketing
from secweave.sources.raw import Source, Tables

CROSSWALK_SCHEMAS = {
    "class_crosswalk": schemas.CLASS_CROSSWALK,
    "strategy_crosswalk": schemas.STRATEGY_CROSSWALK,
}

# Relations that depend on each crosswalk, in rebuild order.
DOWNSTREAM_RELATIONS = {
    "class_crosswalk": (CLASS_MAP, STRATEGY_MAP, MART),
    "strategy_crosswalk": (STRATEGY_MAP, MART),
}


def build(
    source: Tables,
    warehouse: Warehouse,
    options: Options,
    resume: bool = False,
    checks: Iterable[Check] | None = None,
) -> DataFrame:
    """Publish and validate every layer, and return the check results. `checks` defaults to the declared tests.

    Row-level checks run while each table is written. Failed checks are reported but do not roll back the build.
    """
    inspection = CheckRun(declared_tests() if checks is None else checks)
    return inspection.results(
        publish_layers(source, warehouse, options, resume=resume, inspection=inspection)
    )


def publish_layers(
    source: Tables,
    warehouse: Warehouse,
    options: Options,
    last_layer: str = LAYERS[-1],
    resume: bool = False,
    inspection: CheckRun | None = None,
) -> Conversion:
    """Publish the layers in order through `last_layer`, deriving each from the published upstream layers.

    With `resume`, tables completed by an interrupted build with the same run time are reused. Raw tables
    passed as plain DataFrames are persisted in the warehouse so that later sessions can read them.
    """
    publisher = _Publisher(
        Conversion(_ensure_persistent_source(source, warehouse), options),
        warehouse,
        inspection,
        resume,
    )
    selected = [
        name
        for name, layer in LAYER_BY_RELATION.items()
        if LAYERS.index(layer) <= LAYERS.index(last_layer)
    ]
    independent_steps = [partial(publisher.table, name) for name in CROSSWALK_SCHEMAS]
    if "stage_securities" in selected:
        independent_steps.append(
            partial(
                publisher.staging,
                flatten=CLASS_MAP in selected and not publisher.keeps(CLASS_MAP),
            )
        )
    run_concurrently(warehouse.spark, independent_steps)
    publisher.tables(
        [name for name in DOWNSTREAM_RELATIONS["class_crosswalk"] if name in selected]
    )
    return publisher.conversion


def publish_staging(source: Tables, warehouse: Warehouse, options: Options) -> None:
    """Create or replace only the two staging views. They reflect all later loads of their underlying tables."""
    _Publisher(
        Conversion(_ensure_persistent_source(source, warehouse), options), warehouse
    ).staging()


def rebuild_mart(
    warehouse: Warehouse,
    options: Options,
    inspection: CheckRun | None = None,
    **maps: DataFrame,
) -> Conversion:
    """Rebuild only the mart from the current raw tables and the published maps, which `maps` overrides by name."""
    conversion = Conversion(warehouse.source(), options)
    for relation in (CLASS_MAP, STRATEGY_MAP):
        conversion[relation] = (
            maps[relation] if relation in maps else warehouse[relation]
        )
    _Publisher(conversion, warehouse, inspection).tables([MART])
    return conversion


def refresh_crosswalk(
    warehouse: Warehouse, crosswalk_name: str, entries: DataFrame, options: Options
) -> DataFrame:
    """Replace one stored crosswalk, rebuild only its downstream relations, and return the mart's test results."""
    conversion = Conversion(warehouse.source(), options)
    inspection = create_mart_check_run()
    for relation in LAYER_BY_RELATION.keys() - {
        crosswalk_name,
        *DOWNSTREAM_RELATIONS[crosswalk_name],
        *VIEWS,
    }:
        conversion[relation] = warehouse[relation]
    conversion[crosswalk_name] = warehouse.publish(
        crosswalk_name, _cast_crosswalk(crosswalk_name, entries), options.run_tag
    )
    _Publisher(conversion, warehouse, inspection).tables(
        DOWNSTREAM_RELATIONS[crosswalk_name]
    )
    return inspection.results(conversion)


def create_mart_check_run() -> CheckRun:
    """Create a check run for the mart's declared tests."""
    return CheckRun(select_checks(declared_tests(), relations=[MART]))


def open_build(warehouse: Warehouse) -> Conversion:
    """Load an earlier build's raw tables and published relations. Staging relations without a view are recomputed."""
    conversion = Conversion(warehouse.source())
    for relation in LAYER_BY_RELATION:
        if relation not in VIEWS or warehouse.has_view(relation):
            conversion[relation] = warehouse[relation]
    return conversion


def publish_relation(
    conversion: Conversion, warehouse: Warehouse, relation: str
) -> DataFrame:
    """Derive and publish one table without publishing its upstream dependencies."""
    _Publisher(conversion, warehouse).table(relation)
    return conversion[relation]


class _Publisher:
    """Publishes a conversion's relations and points downstream relations at the published tables."""

    def __init__(
        self,
        conversion: Conversion,
        warehouse: Warehouse,
        inspection: CheckRun | None = None,
        resume: bool = False,
    ):
        self.conversion = conversion
        self.warehouse = warehouse
        self.inspection = inspection or CheckRun()
        self.resume = resume

    def keeps(self, relation: str) -> bool:
        return self.resume and self.warehouse.holds(
            relation, self.conversion.options.run_tag
        )

    def staging(self, flatten: bool = False) -> None:
        """Publish the staging views. With `flatten`, also flatten the taxonomy for the class map."""
        conversion = self.conversion
        strict = self.conversion.options.strict
        if strict:
            # Force the casts: a view casts only the columns read, and no downstream layer reads the record timestamps.
            conversion["stage_securities"].select(*SECURITY_CASTS).write.format(
                "noop"
            ).mode("append").save()
        if strict or flatten:
            conversion.placed_classes()
        self.warehouse.publish_staging(conversion.source, strict)

    def tables(self, relations: Sequence[str]) -> None:
        """Publish tables in dependency order, checking all upstream relations while the last table is written."""
        for relation in relations[:-1]:
            self.table(relation)
        if relations:
            upstream = {
                *RAW_TABLES,
                *list(LAYER_BY_RELATION)[
                    : list(LAYER_BY_RELATION).index(relations[-1])
                ],
            }
            steps = [
                partial(self.table, relations[-1]),
                partial(self.inspection.measure, self.conversion, upstream),
            ]
            run_concurrently(self.warehouse.spark, steps)

    def table(self, relation: str) -> None:
        conversion = self.conversion
        warehouse = self.warehouse
        bucketing = None
        if self.keeps(relation):
            warehouse.announce(relation)
            conversion[relation] = warehouse[relation]
            return
        df = conversion.derive(relation)
        if relation in CROSSWALK_SCHEMAS:
            df = _cast_crosswalk(relation, df)
        elif relation == STRATEGY_MAP:
            bucketing = Bucketing.like_shuffles(warehouse.spark, "security_id")
            bucketing = bucketing._replace(
                count=conversion.master_buckets or bucketing.count
            )
            df = bucketing.cluster(df, shuffled=True)
        conversion[relation] = warehouse.publish(
            relation, df, conversion.options.run_tag, bucketing, self.inspection
        )


def _ensure_persistent_source(source: Tables, warehouse: Warehouse) -> Source:
    return (
        source if isinstance(source, Source) else warehouse.keep_raw({}, beside=source)
    )


def _cast_crosswalk(name: str, entries: DataFrame) -> DataFrame:
    return entries.select(
        *(F.col(field.name).cast(field.dataType) for field in CROSSWALK_SCHEMAS[name])
    )
