"""DataFrame -> DataFrame operators, each a small step of the analytics flow.

* ``fact``             -- payment totals, the five left joins, hot-key salting,
                          date parsing, cleaning and rejected rows
* ``quantiles``        -- exact order statistics by bracketing; sketch quantiles
* ``outliers``         -- quartile fences, the price-quantile flag, report rows
* ``isolation_forest`` -- sampling, tree growing, vectorised scoring, cut-off
* ``series``           -- monthly roll-ups, the incomplete-tail rule, lags, holdout
* ``models``           -- MLlib backtests, selection, refit, recursive forecasts
* ``reports``          -- KPIs, rankings and chart series
"""
