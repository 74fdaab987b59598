select
    model_name, cinema_id, series, ts, issued_on, forecast, lower_bound, upper_bound,
    count(*) over same_key as n_runs
from predictions
where isfinite(forecast)
window same_key as (partition by model_name, cinema_id, series, ts)
qualify issued_on = max(issued_on) over same_key
