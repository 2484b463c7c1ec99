"""caskcast: prepare, forecast and score many retail sales time series on Spark.

The package turns wholesale invoice lines into gap-free daily and weekly
store x category series, fits one ARIMA model with calendar regressors per
series in parallel, scores the models on a holdout period and publishes
forecasts with prediction intervals.  Every step is a lazy DataFrame
function; only sinks and jobs trigger Spark actions.

Sub-packages:

- ``sources``   table schemas, validated readers and table writers
- ``functions`` column expressions (dates, calendar flags, text, money)
- ``operators`` reusable DataFrame operators (gap filling, latest versions,
                top-k, the ARIMA kernel and its grouped fit)
- ``plans``     the analytical jobs, one module per stage of the workflow
- ``streaming`` Structured Streaming versions of the ingest and totals jobs
"""

__version__ = "0.1.0"
