select
    model_name, cinema_id, ticket_type,
    count(*) as n_points,
    avg(abs(forecast - actual)) as mae,
    sqrt(avg((forecast - actual) ** 2)) as rmse,
    avg(abs((forecast - actual) / nullif(actual, 0))) as mape,
    count(*) filter (forecast > actual) as n_over,
    avg((actual between lower_bound and upper_bound)::int) filter (isfinite(lower_bound) and isfinite(upper_bound))
        as coverage
from scored_predictions
group by all
