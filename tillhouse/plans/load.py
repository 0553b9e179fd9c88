"""Load the warehouse from the two CSV feeds through to the monthly fact, end to end or one layer at a time."""

from datetime import date
from functools import cache

from tillhouse.plans import dimensions, entities, maps
from tillhouse.plans.fact import FACT, ROLLING_MONTHS, SalesFact
from tillhouse.plans.run import LoadRun, Target, resolve_dependencies
from tillhouse.plans.sales import SALES
from tillhouse.plans.staging import StagedLines, FeedStager
from tillhouse.sources.feeds import OFFLINE, ONLINE
from tillhouse.sources.warehouse import Warehouse

# Layers that are loaded from stored tables, in dependency order.
STORED_LAYERS = {
    "maps": maps.ALL,
    "entities": entities.ALL,
    "sales": (SALES,),
    "dimensions": dimensions.ALL,
    "fact": (FACT,),
}


class StaleUpstreamError(RuntimeError):
    """Raised when refreshing a layer that depends on a stale upstream layer."""


def load_warehouse(
    warehouse: Warehouse,
    offline_path: str,
    online_path: str,
    run_date: date,
    *,
    months_back: int = ROLLING_MONTHS,
    keep_going: bool = False,
    hold_future: bool = False,
    piece_bytes: int | None = None,
) -> LoadRun:
    """Bring a warehouse up to date with the CSV files of both feeds.

    Handles the initial load, incremental loads and restarts after a failure: each step resumes
    from the stored tables and watermarks, and commits atomically. Reruns are idempotent apart
    from the log. With `keep_going`, a failed step is logged and the remaining steps continue.
    For `hold_future` and `piece_bytes`, see `stage_feeds`.
    """
    run = LoadRun(warehouse, run_date, StagedLines(warehouse), keep_going)
    run.load(
        *_build_staging_targets(
            offline_path, online_path, run_date, hold_future, piece_bytes
        ),
        *dimensions.CALENDARS,
    )
    return load_layers(run, SALES, SalesFact(months_back))


def stage_feeds(
    warehouse: Warehouse,
    offline_path: str,
    online_path: str,
    run_date: date,
    *,
    hold_future: bool = False,
    piece_bytes: int | None = None,
) -> LoadRun:
    """Stage the CSV files of both feeds without loading the other layers.

    With `hold_future`, lines dated after `run_date` are not staged and do not advance the watermarks.
    Files are read in splits of up to `piece_bytes`, even if they contain multiline fields.
    """
    targets = _build_staging_targets(
        offline_path, online_path, run_date, hold_future, piece_bytes
    )
    return LoadRun(warehouse, run_date).load(*targets)


def refresh_layer(
    warehouse: Warehouse, layer: str, run_date: date, months_back: int = ROLLING_MONTHS
) -> LoadRun:
    """Load one of STORED_LAYERS from its upstream layers, without reading the feeds or changing any other layer.

    An unmatched foreign key is stored permanently as -1, so if a required upstream layer has not yet
    processed all staged lines, nothing is loaded and `StaleUpstreamError` is raised.
    """
    targets = [SalesFact(months_back)] if layer == FACT.layer else STORED_LAYERS[layer]
    staged_lines = StagedLines(warehouse)

    @cache
    def is_stale(target: Target) -> bool:
        return target.is_behind(warehouse, staged_lines) or any(
            map(is_stale, target.inputs)
        )

    upstream = [
        source
        for source in resolve_dependencies(targets)
        if source.layer not in (layer, None)
    ]
    if stale_layers := {source.layer for source in upstream if is_stale(source)}:
        layer_names = ", ".join(name for name in STORED_LAYERS if name in stale_layers)
        raise StaleUpstreamError(
            f"cannot refresh {layer}: refresh {layer_names} first, to take in the staged lines"
        )
    return LoadRun(warehouse, run_date, staged_lines).load(*targets, only_layer=layer)


def _build_staging_targets(
    offline_path: str,
    online_path: str,
    run_date: date,
    hold_future: bool,
    piece_bytes: int | None,
) -> list[FeedStager]:
    cutoff_date = run_date if hold_future else date.max
    paths = {OFFLINE: offline_path, ONLINE: online_path}
    return [
        FeedStager(feed, path, cutoff_date, piece_bytes) for feed, path in paths.items()
    ]


def load_layers(run: LoadRun, sales: Target, fact: Target) -> LoadRun:
    """Load the maps, entities, sales, dimensions and fact from the staged lines, in that order."""
    run.load(*maps.ALL, *entities.ALL).load(sales).load(*dimensions.ALL).load(fact)
    # Create each table even if its initial load failed, in which case it holds only its default member.
    for target in (*maps.ALL, *entities.ALL, *dimensions.ALL):
        target.table(run.warehouse).create()
    return run
