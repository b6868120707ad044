"""Registry, by name, of the batch and streaming job variants that write only to scratch storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from bomcast.jobs.explosion import (
    bom_closure_restart,
    bom_explosion_job,
    bom_explosion_publish,
)
from bomcast.jobs.forecast import (
    forecast_database_publish,
    forecast_result_upsert,
    sales_forecast_job,
)
from bomcast.jobs.late_sales import forecast_backfill_restart, forecast_late_refresh
from bomcast.jobs.material_plan import material_plan_job
from bomcast.jobs.recipe_edits import bom_change_merge, bom_incremental_refresh
from bomcast.jobs.requests import forecast_task_batch
from bomcast.jobs.sales_loads import sales_validated_load
from bomcast.streaming.forecast import stream_forecast_overrun, stream_forecast_refresh
from bomcast.streaming.materials import stream_bom_explosion, stream_material_depletion
from bomcast.streaming.online import stream_online_regression
from bomcast.streaming.sales import (
    stream_prediction_point,
    stream_sales_landing,
    stream_sliding_sales,
)

_TRIALS = (
    sales_forecast_job,
    forecast_database_publish,
    forecast_result_upsert,
    forecast_late_refresh,
    forecast_task_batch,
    forecast_backfill_restart,
    bom_explosion_job,
    bom_explosion_publish,
    bom_closure_restart,
    bom_change_merge,
    bom_incremental_refresh,
    material_plan_job,
    sales_validated_load,
    stream_sales_landing,
    stream_sliding_sales,
    stream_prediction_point,
    stream_forecast_refresh,
    stream_forecast_overrun,
    stream_online_regression,
    stream_material_depletion,
    stream_bom_explosion,
)

TRIALS: dict[str, Callable[..., DataFrame]] = {
    trial.__name__: trial for trial in _TRIALS
}
