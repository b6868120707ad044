"""DuckDB reference queries for testing the evaluation reports."""

from bomcast.plans.common_sql import (
    RUN_DATE,
    SALES_CTES,
    forecast_ctes,
    key_sales_sql,
    runs_cte,
    build_query,
    weekly_runs_cte,
)

_ACTUAL = f"{key_sales_sql('f', 'f.run_date', 'f.run_date + 7')} AS actual"
_ERROR_METRICS = "avg(abs(prediction - actual)) AS mae, sqrt(avg(pow(prediction - actual, 2))) AS rmse"
_STEP_SIZES = "unnest([0.01, 0.1, 0.5]::DOUBLE[]) AS sizes(step)"

FORECAST_BACKTEST = build_query(
    SALES_CTES,
    weekly_runs_cte(-6, 1),
    forecast_ctes(),
    f"""scored AS (
        SELECT *, {_ACTUAL}, {key_sales_sql("f", "f.run_date - 7", "f.run_date")} AS naive
        FROM forecast f)""",
    f"""SELECT run_date, pt, result_type, count(*) AS key_count, sum(actual) AS actual_sum,
        sum(prediction) AS prediction_sum, {_ERROR_METRICS}, avg(abs(naive - actual)) AS naive_mae
    FROM scored GROUP BY ALL""",
)

FORECAST_PARAMETER_SEARCH = build_query(
    SALES_CTES,
    runs_cte(
        f"{_STEP_SIZES}, unnest([20, 60, 200]) AS counts(n), unnest([0, 7]) AS dates(back)",
        run="concat_ws(' ', step, n, back)",
        run_date=f"{RUN_DATE} - back",
        step_size="step",
        iterations="n",
    ),
    forecast_ctes(
        "product_id IN "
        f"(SELECT product_id FROM gate WHERE run_date = {RUN_DATE} AND result_type = 1)"
    ),
    f"""trials AS (
        SELECT product_id, pt, step_size, iterations, abs(modeled - actual) AS validation_error
        FROM (SELECT *, {_ACTUAL} FROM forecast f WHERE run_date < {RUN_DATE})
        QUALIFY validation_error
            <= min(validation_error) OVER (PARTITION BY product_id, pt) + 1e-9)""",
    f"""SELECT t.*, f.prediction
    FROM trials t JOIN forecast f USING (product_id, pt, step_size, iterations)
    WHERE f.run_date = {RUN_DATE}
    QUALIFY row_number() OVER (PARTITION BY product_id, pt ORDER BY step_size, iterations) = 1""",
)

GATE_THRESHOLD_SWEEP = build_query(
    SALES_CTES,
    runs_cte(),
    forecast_ctes("true"),
    f"""scored AS (
        SELECT threshold, pt, active_rows, {_ACTUAL},
            if(active_rows < threshold, 0.5 * sales_14d, modeled) AS prediction
        FROM forecast f, unnest([0, 5, 10, 20, 40, 80]) AS thresholds(threshold))""",
    f"""SELECT threshold, pt, count(*) AS key_count,
        count(*) FILTER (active_rows >= threshold) AS regression_keys, {_ERROR_METRICS}
    FROM scored GROUP BY ALL""",
)

REGRESSION_CONVERGENCE = build_query(
    SALES_CTES,
    runs_cte(_STEP_SIZES, run="step", step_size="step", iterations="200"),
    forecast_ctes(),
    """SELECT run AS step_size, n::INT AS iteration, count(*) AS key_count,
        count(*) FILTER (stopped) AS stopped_keys, avg(mse) AS mean_mse, max(mse) AS max_mse
    FROM (SELECT *, unnest(generate_series(k, if(stopped, 200, k))) AS n FROM iterates WHERE k > 0)
    GROUP BY ALL""",
)

ROUTE_HISTORY = build_query(
    SALES_CTES,
    runs_cte("range(167) AS days(n)", run="n", run_date="DATE '2024-01-31' + n::INT"),
    forecast_ctes(),
    """routes AS (
        SELECT *,
            run - row_number() OVER (PARTITION BY product_id, result_type ORDER BY run) AS stay
        FROM (SELECT DISTINCT product_id, run, run_date, result_type FROM gate))""",
    """SELECT product_id, min(run_date) AS first_date, max(run_date) AS last_date, result_type,
        count(*)::INT AS day_count
    FROM routes GROUP BY product_id, result_type, stay""",
)

AVERAGE_COEFFICIENT_FIT = build_query(
    SALES_CTES,
    weekly_runs_cte(-8, -1),
    forecast_ctes(),
    f"examples AS (SELECT pt, sales_14d AS x, {_ACTUAL} FROM gate f WHERE result_type = 0)",
    """fits AS (
        SELECT pt, coalesce(sum(x * actual) / nullif(sum(x * x), 0), 0.5) AS coefficient
        FROM examples GROUP BY pt)""",
    """SELECT pt, count(*) AS example_count, coefficient,
        avg(pow(actual - coefficient * x, 2)) AS fitted_mse,
        avg(pow(actual - 0.5 * x, 2)) AS default_mse
    FROM examples JOIN fits USING (pt) GROUP BY ALL""",
)

FORECAST_INTERVALS = build_query(
    SALES_CTES,
    weekly_runs_cte(-4, 0),
    forecast_ctes(),
    f"scored AS (SELECT *, sqrt(1 + greatest(prediction, 0)) AS spread, {_ACTUAL} FROM forecast f)",
    """pools AS (
        SELECT result_type, list_sort(list((actual - prediction) / spread)) AS errors
        FROM scored WHERE run < 0 GROUP BY ALL)""",
    """SELECT product_id, pt, result_type, prediction,
        errors[(len(errors) + 9) // 10] AS low_error,
        errors[(9 * len(errors) + 9) // 10] AS high_error,
        if(prediction + low_error * spread < 1e-6, 0, prediction + low_error * spread)
            AS lower_bound,
        if(prediction + high_error * spread < 1e-6, 0, prediction + high_error * spread)
            AS upper_bound
    FROM scored LEFT JOIN pools USING (result_type) WHERE run = 0""",
)
